"""Repeated passages are found whatever stands around them; all texts are made up."""

from __future__ import annotations

import random

import pytest

from chainloom.llm import passages
from chainloom.llm.components import connected_components
from chainloom.llm.families import sorted_ties
from chainloom.llm.passages import remove_repeated_passages, repeated_passages


def pairs(layout: str, count: int = 25, size: int = 60, seed: int = 3):
    """Texts of which 0 and 1, 2 and 3 and so on share a passage of ``size`` words."""
    rng = random.Random(seed)

    def words(n):
        return [f"w{rng.randrange(10**7)}" for _ in range(n)]

    def lines(items, width):
        return "\n".join(" ".join(items[i : i + width]) for i in range(0, len(items), width))

    texts, passages = [], []
    for _ in range(count):
        passage = words(size)
        for width in (7, 9):
            head, tail = words(rng.randrange(80, 200)), words(rng.randrange(80, 200))
            texts.append(
                {
                    "own line": f"{lines(head, 40)}\n{' '.join(passage)}\n{lines(tail, 40)}",
                    "blank lines": f"{lines(head, 9)}\n\n{lines(passage, 8)}\n\n{lines(tail, 9)}",
                    "short lines": lines(head + passage + tail, width),
                    "long line": " ".join(head + passage + tail),
                }[layout]
            )
            passages.append(passage)
    return texts, passages


@pytest.mark.parametrize("layout", ["own line", "blank lines", "short lines", "long line"])
def test_shared_passages_are_found(spark, documents, layout):
    texts, passages = pairs(layout)
    texts += pairs("long line", count=10, size=0, seed=4)[0]
    rows = repeated_passages(documents(texts)).collect()
    assert {r["doc_id"] for r in rows} == set(range(len(passages)))
    for r in rows:
        assert r["kept"] == (r["doc_id"] % 2 == 0) and r["component_id"] == r["doc_id"] // 2 * 2
        # A near copy may begin or end a word outside the passage.
        assert len(set(texts[r["doc_id"]][r["first"] : r["stop"]].split()) - set(passages[r["doc_id"]])) <= 2


def test_copies_near_copies_and_odd_rows(spark, documents):
    text = pairs("long line", count=1)[0][0]
    near = text + " one more word"
    rows = [(5, text), (7, near), (7, near), (None, text), (8, None), (9, ""), (10, "too few words"), (11, "é " * 400), (12, "é " * 400)]
    left = {r["doc_id"]: r["text"] for r in remove_repeated_passages(documents(rows)).collect() if r["doc_id"] is not None}
    assert left[5] == text and len(left[7].split()) < 70
    assert (left[8], left[9], left[10]) == ("", "", "too few words")
    assert repeated_passages(documents([])).collect() == []


def test_no_linked_pair_of_paragraphs_is_missed(spark):
    """All pairs of made-up paragraphs, some plain and some with words that come back, without any help from MinHash."""
    rng = random.Random(5)
    texts = []
    for period in [20] * 40 + [1, 2, 3, 4, 5, 6, 7, 9, 11, 13, 14, 15, 16, 17, 18, 19] * 8:
        cycle = [f"w{rng.randrange(10**6)}" for _ in range(period)]
        words = [cycle[i % period] for i in range(24)]
        texts += [words[i : i + 20] for i in range(3)]
        for at in (0, 1, 10, 18, 19):
            texts.append([*words[:at], f"x{rng.randrange(10**6)}", *words[at + 1 : 20]])
            texts.append((words[:at] + words[at + 1 :])[:20])
    sets = [{tuple(t[i : i + 5]) for i in range(16)} for t in texts]
    linked = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if x != y and 100 * len(x & y) >= 80 * len(x | y)]
    assert len(linked) > 500

    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    signed = passages.sign_passages(docs, 5, 80, True).collect()
    id_of, of_id = {r["doc_id"]: r["id"] for r in signed}, {r["id"]: sets[r["doc_id"]] for r in signed}
    assert len(of_id) == len({frozenset(s) for s in sets})
    keys = [(r["id"], key) for r in signed for key in r["keys"][passages.BANDS :]]
    ties = sorted_ties(spark.createDataFrame(keys, "id long, key long")).collect()
    true = [(r["a"], r["b"]) for r in ties if 100 * len(of_id[r["a"]] & of_id[r["b"]]) >= 80 * len(of_id[r["a"]] | of_id[r["b"]])]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(true, "a long, b long")).collect()}
    assert [(a, b) for a, b in linked if found.get(id_of[a], a) != found.get(id_of[b], b)] == []
