"""Near-duplicate operators against all-pairs comparison in plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from chainloom.llm import caps, hyperminhash, line_chunks, paragraphs
from chainloom.llm.components import connected_components
from chainloom.llm.families import common_counts, sorted_ties

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs(text, width):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def components(items, linked):
    """The least key reachable from each key over pairs for which ``linked`` holds."""
    least = {key: key for key in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if least[a] > least[b] and linked(items[a], items[b]):
                    least[a], changed = least[b], True
    return least


def alike(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def edited(rng, words, changes):
    out = list(words)
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


def sample_texts():
    """Families of edited copies around the limit, with odd rows between them."""
    rng = random.Random(4)
    texts = [None, "", "  \t\n ", "one", "One", "two words", "TWO\twords", "a b c", "word " * 3000]
    for size in (12, 40, 200):
        words = [f"w{rng.randrange(10**5)}" for _ in range(size)]
        texts += [edited(rng, words, rng.randrange(1 + size // 12)) for _ in range(9)]
    return texts


def test_near_duplicates_equal_all_pairs(documents):
    texts = sample_texts()
    for width in (2, 5):
        expected = components({i: runs(t, width) for i, t in enumerate(texts)}, alike)
        rows = hyperminhash.near_duplicates(documents(texts), width=width).collect()
        assert {r["doc_id"]: r["component_id"] for r in rows} == expected
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
        assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(runs(t, width)) for i, t in enumerate(texts)}


def test_near_duplicates_of_odd_tables(documents):
    assert hyperminhash.near_duplicates(documents([])).collect() == []
    rows = hyperminhash.near_duplicates(documents([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f")])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in rows) == [(0, 1, True), (1, 1, True), (1, 1, True)]


def test_a_family_of_several_blocks_is_compared_whole(documents, monkeypatch):
    monkeypatch.setattr("chainloom.llm.families.BLOCK_TEXTS", 5)
    rng = random.Random(1)
    words = [f"w{i}" for i in range(100)]
    texts = [edited(rng, words, rng.randrange(7)) for _ in range(30)]
    expected = components({i: runs(t, 2) for i, t in enumerate(texts)}, alike)
    rows = hyperminhash.near_duplicates(documents(texts), width=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected


def test_common_counts_equal_set_intersections():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 50)).astype(np.uint64)) for _ in range(9)]
    assert common_counts(sets).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(200, 100), (100, 200), (7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 200: 100}


def test_ties_join_a_key_that_fills_several_tasks(spark):
    keys = [(i, 7 if i < 600 else i % 250) for i in range(1000)]
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        ties = sorted_ties(spark.createDataFrame(keys, "id long, key long"))
        found = {r["node"]: r["component"] for r in connected_components(ties).collect()}
    finally:
        spark.conf.set(name, before)
    groups = {}
    for i, key in keys:
        groups.setdefault(key, []).append(i)
    assert found == {i: min(g) for g in groups.values() if len(g) > 1 for i in g}


def test_ties_hold_every_id_that_shares_a_key(spark):
    # Ids 0 to 99 are alone, 100 to 199 are held twice, and each of 400 to 499 shares a key with its neighbour.
    keys = [(i, i) for i in range(100)] + [(i, i) for i in range(100, 200) for _ in range(2)] + [(i, 1000 + i // 2) for i in range(400, 500)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        ties = sorted_ties(spark.createDataFrame(keys, "id long, key long")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    held = {x for r in ties for x in (r["a"], r["b"])}
    assert held >= set(range(100, 200)) | set(range(400, 500))
    assert all(r["a"] == r["b"] for r in ties if r["a"] < 100 or r["b"] < 100)


def test_repeated_paragraphs_equal_all_pairs(documents):
    rng = random.Random(9)
    passage = [f"p{i}" for i in range(60)]
    texts = [None, "", "short line\nshort line"]
    for i in range(8):
        own = " ".join(f"o{rng.randrange(10**6)}" for _ in range(30))
        texts.append(f"{own}\n{edited(rng, passage, i % 3)}\nend")
    texts.append(" ".join(passage) + "\n" + " ".join(passage))
    lines = {(i, j): runs(x, 5) for i, t in enumerate(texts) for j, x in enumerate((t or "").split("\n")) if len(x.split()) >= 20}
    least = components(lines, alike)
    groups = {k: [x for x in lines if least[x] == k] for k in set(least.values())}
    expected = {(i, j, k[0], (i, j) == k) for k, members in groups.items() if len(members) > 1 for i, j in members}
    found = paragraphs.repeated_paragraphs(documents(texts))
    assert {tuple(r) for r in found.collect()} == expected
    left = {r["doc_id"]: r["text"] for r in paragraphs.remove_repeated_paragraphs(documents(texts)).collect()}
    gone = {(i, j) for i, j, _, kept in expected if not kept}
    assert left == {
        i: t if t is None else "\n".join(x for j, x in enumerate(t.split("\n")) if (i, j) not in gone) for i, t in enumerate(texts)
    }
    assert paragraphs.repeated_paragraphs(documents([])).collect() == []


def test_repeated_paragraphs_of_short_lines(documents):
    def wrapped(name, width):
        words = [f"{name}{i}" for i in range(60)]
        return "\n".join(" ".join(words[i : i + width]) for i in range(0, 60, width))

    long = " ".join(f"long{i}" for i in range(30))
    texts = [
        f"{wrapped('a', 8)}\n\n{wrapped('verse', 6)}",
        f"{wrapped('b', 8)}\n \n{wrapped('verse', 6)}\n\n{wrapped('c', 8)}",
        f"{long}\n{wrapped('verse', 9)}\n{long} end\nshort line",
        "short line\n\nshort line",
    ]
    found = paragraphs.repeated_paragraphs(documents(texts), with_lengths=True).collect()
    assert {tuple(r) for r in found} == {
        (0, 9, 0, True, 10), (1, 9, 0, False, 10), (2, 1, 0, False, 7), (2, 0, 2, True, 1), (2, 8, 2, False, 1)
    }
    left = {r["doc_id"]: r["text"] for r in paragraphs.remove_repeated_paragraphs(documents(texts)).collect()}
    assert left == {0: texts[0], 1: f"{wrapped('b', 8)}\n \n\n{wrapped('c', 8)}", 2: f"{long}\nshort line", 3: texts[3]}


def test_repeated_line_chunks_keep_their_first_place(documents):
    passage = "\n".join(f"line {i} of the shared passage" for i in range(30))
    texts = [None, "", "one line", f"first\n{passage}\nend", f"x\ny\n{passage}", f"{passage}\n", "own\nlines\nonly"]
    rows = line_chunks.repeated_chunks(documents(texts)).collect()
    by_content = {}
    for r in rows:
        content = "\n".join(texts[r["doc_id"]].split("\n")[r["line"] : r["line"] + r["n_lines"]])
        by_content.setdefault(content, []).append((r["doc_id"], r["line"], r["kept"]))
    assert len(by_content) > 3
    for places in by_content.values():
        assert len(places) > 1 and [kept for *_, kept in sorted(places)] == [True] + [False] * (len(places) - 1)
    left = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(documents(texts)).collect()}
    assert [left[i] for i in (0, 1, 2, 3, 6)] == [texts[i] for i in (0, 1, 2, 3, 6)]
    assert len(left[4]) < len(texts[4]) / 2
    assert line_chunks.repeated_chunks(documents([])).collect() == []


def test_repeated_passages_are_found_whole(documents):
    rng = random.Random(3)
    passages = [[f"passage {k} line {i}" for i in range(2 + k % 5)] for k in range(12)]
    texts = [None, "", "same\nsame\nsame", "\n\n\n", "\n\n\n"]
    for i in range(40):
        parts = [[f"own {i} {j}"] * (j % 2) + rng.choice(passages) for j in range(rng.randrange(1, 4))]
        texts.append("\n".join(sum(parts, [])) + "\n" * (i % 2))
    seen, gone = set(), set()
    for i, text in enumerate(texts):
        lines = (text or "").removesuffix("\n").split("\n")
        for j, pair in enumerate(zip(lines, lines[1:])):
            if pair in seen and "".join(pair) and i != 2:
                gone |= {(i, j), (i, j + 1)}
            seen.add(pair)
    rows = line_chunks.repeated_passages(documents(texts)).collect()
    found = [(r["doc_id"], r["line"] + k) for r in rows if not r["kept"] for k in range(r["n_lines"])]
    assert all(r["n_lines"] > 1 for r in rows) and len(found) == len(set(found))
    assert set(found) == gone
    left = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(documents(texts)).collect()}
    assert left == {
        i: t if t is None else "\n".join(x for j, x in enumerate(t.split("\n")) if (i, j) not in gone) for i, t in enumerate(texts)
    }


def test_copies_behind_different_neighbours_give_the_same_chunks(documents):
    copy = "\n".join(f"line {i} of the copy" for i in range(9))
    texts = [x for i in range(20) for x in (f"neighbour {i}\nwith its end {i}", copy)]
    rows = line_chunks.repeated_chunks(documents(texts).coalesce(1)).collect()
    places = {i: {(r["line"], r["n_lines"]) for r in rows if r["doc_id"] == i} for i in range(40)}
    assert places[1] and all(places[i] == (places[1] if i % 2 else set()) for i in range(40))
    left = line_chunks.remove_repeated_chunks(documents(texts)).collect()
    assert {r["doc_id"]: r["text"] for r in left} == {i: "" if i % 2 and i > 1 else t for i, t in enumerate(texts)}


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 32))
    vectors = [(c + rng.normal(size=32) * rng.choice([0, 0.05, 0.15])).tolist() for c in centres for _ in range(12)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    n = len(rows)
    rows += [(n, None, 0), (n + 1, [], 0), (n + 2, [0.0] * 32, 0), (n + 3, [None] * 32, 0), (n + 4, [float("nan")] * 32, 0), (n + 5, vectors[0], None)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(n) % 2
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    least = components({i: i for i in range(n)}, lambda a, b: linked[a, b])
    expected = {i: (int(linked[i].sum()) - 1, least[i]) for i in range(n)} | {i: (0, i) for i in range(n, n + 6)}
    schema = "vec_id long, embedding array<double>, label int"
    found = caps.near_vectors(spark.createDataFrame(rows, schema)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected
    assert caps.near_vectors(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("size", [1e-170, 1.0, 1e170])
def test_cosines_of_very_large_and_very_small_vectors(spark, size):
    # The first two are at a cosine of 0.953, the last two at 0.995.
    vectors = [[1.0, 0.0, 0.0], [1.0, 0.3178, 0.0], [0.0, 0.0, 1.0], [0.0, 0.1, 1.0]]
    rows = [(i, [x * size for x in v + [0.0] * 29], "a") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in caps.near_vectors(table).collect()}
    assert found == {0: (0, 0), 1: (0, 1), 2: (1, 2), 3: (1, 2)}


def test_a_repeated_passage_is_held_whole_by_its_first_document(documents):
    rng = random.Random(8)
    # Few different lines, so that passages meet, overlap and go on elsewhere in many ways.
    texts = ["a\nb\nx", "b\nc\ny", "a\nb\nc", "a\nb\na\nb\na", "z\nz\nz\nz"]
    texts += ["\n".join(rng.choice("defghijk") for _ in range(rng.randrange(1, 30))) for _ in range(30)]
    lines = [text.split("\n") for text in texts]
    seen, expected = {}, set()
    for i, own in enumerate(lines):
        for j, pair in enumerate(zip(own, own[1:])):
            first = seen.setdefault(pair, (i, j))
            if first not in ((i, j), (i, j - 1)):
                expected |= {(i, j), (i, j + 1)}
    rows = line_chunks.repeated_passages(documents(texts)).collect()
    copies = [r for r in rows if not r["kept"]]
    for r in copies:
        place, first = (r["doc_id"], r["line"]), (r["first_id"], r["first_line"])
        assert first < place and r["n_lines"] > 1
        assert lines[place[0]][place[1] :][: r["n_lines"]] == lines[first[0]][first[1] :][: r["n_lines"]]
    assert {(r["doc_id"], r["line"] + k) for r in copies for k in range(r["n_lines"])} == expected
    assert sorted((r["line"], r["n_lines"], r["first_id"]) for r in copies if r["doc_id"] == 2) == [(0, 2, 0), (1, 2, 1)]
    left = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(documents(texts)).collect()}
    assert left == {i: "\n".join(x for j, x in enumerate(own) if (i, j) not in expected) for i, own in enumerate(lines)}


def test_chunks_of_a_passage_do_not_depend_on_what_stands_before():
    passage = [b"line %d" % i for i in range(200)]
    for before in (1, 2, 7):
        starts = line_chunks.chunk_starts([b"other %d" % i for i in range(before)] + passage)
        inside = {s - before for s in starts if s >= before + line_chunks.WINDOW}
        assert inside == {s for s in line_chunks.chunk_starts(passage) if s >= line_chunks.WINDOW}
        assert 25 < len(inside) < 100


def test_chunks_of_one_digest_but_other_bytes_stay(documents, spark, monkeypatch):
    texts = ["a\nb", "c\nd", "a\nb", "e\nf"]
    repeated = spark.createDataFrame([(line_chunks.digest(t.encode()),) for t in texts[:1]], "chunk binary")
    assert line_chunks.unequal_chunks(documents(texts), repeated).collect() == []
    # A digest of the length alone is the same for all of these texts.
    same_length = lambda data: len(data).to_bytes(16)
    monkeypatch.setattr(line_chunks, "digest", same_length)
    repeated = spark.createDataFrame([(same_length(b"a\nb"),)], "chunk binary")
    assert [bytes(r["chunk"]) for r in line_chunks.unequal_chunks(documents(texts), repeated).collect()] == [same_length(b"a\nb")]
