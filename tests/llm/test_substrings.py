"""Repeated byte strings against a brute-force search; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from chainloom.llm import substrings
from chainloom.llm.suffixes import repeated_starts


def brute_force(texts, length):
    """The removed runs and the bytes left of each text."""
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in bodies for i in range(len(b) - length + 1))
    out = []
    for b in bodies:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = [i for i in range(len(b)) if gone[i] and (i == 0 or not gone[i - 1])]
        out.append((len(runs), sum(gone), bytes(c for c, g in zip(b, gone) if not g)))
    return out


def sample_texts():
    rng = random.Random(3)

    def words(n):
        return " ".join(rng.choice(["ab", "the", "é", "line\n", f"w{rng.randrange(999)}"]) for _ in range(n))

    passage, head = words(120), words(60)
    texts = [words(rng.randrange(150)) + passage[rng.randrange(80) :] + words(rng.randrange(90)) for _ in range(40)]
    texts += [head + words(100) for _ in range(40)] + [words(80) + head for _ in range(9)]
    edited = [passage[:k] + "X" + passage[k:] for k in (100, 199, 200, 201, 300)]
    return texts + texts[:3] + edited + ["a" * 700, "ab" * 150, "a" * 199, "a" * 200, "", None, None, words(9000), "x" + words(50) * 40]


@pytest.mark.parametrize("settings", [{}, {"BUCKET_STRETCHES": 1}, {"BLOCK_BYTES": 1, "CHUNK_BYTES": 500}])
def test_equal_to_brute_force(spark, documents, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(substrings, name, value)
    texts = sample_texts()
    rows = substrings.remove_repeated_bytes(documents(texts)).collect()
    found = {r["doc_id"]: (len(r["spans"]), sum(s["stop"] - s["first"] for s in r["spans"]), bytes(r["kept"])) for r in rows}
    assert len(rows) == len(texts)
    assert found == dict(enumerate(brute_force(texts, 200)))


def test_repeated_rows_missing_ids_and_empty_tables(spark, documents):
    text = " ".join(f"w{i}" for i in range(100))
    rows = substrings.remove_repeated_bytes(documents([(1, text), (1, text), (None, "short"), (None, text + "!")])).collect()
    assert sorted((r["doc_id"] or 0, len(r["kept"])) for r in rows) == [(0, 1), (0, 5), (1, 0), (1, 0)]
    assert substrings.remove_repeated_bytes(documents([])).collect() == []


@pytest.mark.parametrize("letters", [1, 2, 60])
def test_suffix_buckets_find_equal_strings(letters, monkeypatch):
    monkeypatch.setattr("chainloom.llm.suffixes.BUCKET", 500)
    rng = np.random.default_rng(letters)
    part = rng.integers(0, letters, 700).astype(np.uint8)
    data = np.concatenate([part, rng.integers(0, letters, 900).astype(np.uint8), part[:333], part[100:]])
    starts = np.sort(rng.choice(len(data) - 90, 1500, replace=False))
    held = Counter(bytes(data[i : i + 90]) for i in starts)
    assert repeated_starts(data, starts, 90).tolist() == [held[bytes(data[i : i + 90])] > 1 for i in starts]
