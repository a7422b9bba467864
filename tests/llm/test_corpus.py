"""Mixing, quality, toxicity, sharding and encoding on small tables and by round trips."""

from __future__ import annotations

import hashlib
import os
import random
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chainloom.llm import hilbert, huffman, line_rules, mixture, piece_bpe, toxicity
from chainloom.session import new_work_path

ODD = [None, "", " \n\t ", "word", "don't  stop\n\n  here 12½ <|endoftext|>  é漢字🙂", "a b " * 4000, "same text", "same text"]


def test_mix_comes_near_its_targets_and_reruns_agree(documents):
    rng = random.Random(3)
    docs = documents(ODD[:3] + ["w " * rng.randrange(1, 60) for _ in range(300)])
    rows = mixture.mix_sources(docs).collect()
    assert sorted(rows) == sorted(mixture.mix_sources(docs.repartition(5)).collect())
    total = sum(r["size"] for r in rows)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * total)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["target"] <= 2 * own[0]["source_size"] + 1e-6
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=10)
        assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in own)
    taken = mixture.take_copies(docs, mixture.mix_sources(docs))
    assert taken.count() == sum(r["copies"] for r in rows) and taken.columns == docs.columns
    assert mixture.mix_sources(documents([])).collect() == []


def test_longer_documents_are_drawn_more_often(documents):
    sizes = [20 if i % 2 else 300 for i in range(3000)]
    docs = documents(["w " * n for n in sizes]).withColumn("source", F.lit("one"))
    rows = mixture.mix_sources(docs, percent=40).collect()
    assert sum(r["taken"] for r in rows) == pytest.approx(0.4 * sum(sizes), abs=150)
    scores = {n: n * 1000 // (n + 100) for n in (20, 300)}
    mean = sum(n * scores[n] for n in sizes) / sum(sizes)
    for n in (20, 300):
        drawn = sum(r["copies"] for r in rows if r["size"] == n) / 1500
        assert drawn == pytest.approx(0.4 + 0.4 * (scores[n] - mean) / 1000, abs=0.05)


def test_rows_without_an_id_or_source_are_mixed_too(documents):
    texts = [(None if i % 4 == 0 else i, f"some words of text {i}") for i in range(40)]
    source = F.expr("element_at(array('a', 'b', null), cast(length(text) + substring(text, -1) as int) % 3 + 1)")
    docs = documents(texts).withColumn("source", source)
    mix = mixture.mix_sources(docs)
    wanted = Counter()
    for r in mix.collect():
        wanted[r["doc_id"], r["source"]] += r["copies"]
    taken = Counter((r["doc_id"], r["source"]) for r in mixture.take_copies(docs, mix).collect())
    assert taken == +wanted and len({source for i, source in taken if i is None}) > 1


def test_quality_measures_and_verdicts(documents):
    prose = " ".join(f"word{i} and" for i in range(60))
    texts = {
        0: None,
        1: "too short",
        2: prose,
        3: f"{prose}\nAll rights reserved.",
        4: " | ".join(f"Page{i}" for i in range(80)),
        5: "LOOK!! " * 3 + " ".join(f"HERE{i}!!" for i in range(80)),
        6: " ".join(f"x{i}***" for i in range(80)),
        7: "the same words " * 40,
        8: f"{prose}\nx\nx\n \nx",
    }
    rows = {r["doc_id"]: r for r in line_rules.judge_documents(documents(list(texts.items()))).collect()}
    assert [i for i in rows if rows[i]["kept"]] == [2, 3, 8]
    assert rows[3]["clean_text"] == prose and rows[0]["clean_text"] is None
    assert (rows[7]["n_words"], rows[7]["n_repeat_words"], rows[7]["base_failed"]) == (120, 120, True)
    assert (rows[8]["n_dup_lines"], rows[6]["n_symbols"], rows[1]["word_chars"]) == (2, 240, 8)
    assert line_rules.judge_documents(documents([])).collect() == []


def test_toxicity_is_learnt_from_the_text(spark, documents):
    rng = random.Random(8)
    bad = ["vileword", "nastyword", "rudeword"]  # stand-ins made up for the test
    texts, labels = [], []
    for i in range(600):
        words = [f"{rng.choice('abcdefgh')}{rng.randrange(200)}" for _ in range(rng.randrange(5, 80))]
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(bad) + rng.choice(["", ",", "!"]))
        texts.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    docs = documents(texts + ODD)
    rows = toxicity.score_documents(docs, spark.createDataFrame(labels + [(3, None)], "doc_id long, toxic int")).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 600]
    assert sum(r["predicted"] == int(r["doc_id"] % 4 == 0) for r in held) >= 0.95 * len(held)


def test_every_labelled_document_is_learnt_from(spark):
    """Over 3,000 toxic texts come before those with the second word in the order of their hashes; all words are made up."""
    rows = spark.range(18000).withColumn("word", F.when(F.col("id") < 9000, "vileword").when(F.col("id") < 10000, "nastyword").otherwise("fineword"))
    docs = rows.select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("some"), "word", F.concat(F.lit("n"), "id")).alias("text"), F.lit("en").alias("lang"), "word")
    first = F.xxhash64("text", F.lit(1)) < 0
    docs = docs.filter((F.col("word") == "fineword") | (first == (F.col("word") == "vileword")))
    labels = docs.select("doc_id", (F.col("word") != "fineword").cast("int").alias("toxic"))
    scores = toxicity.score_documents(docs, labels).filter("held_out").join(labels, "doc_id").collect()
    assert len(scores) > 1000 and all(r["predicted"] == r["toxic"] for r in scores)


@pytest.mark.parametrize("labels", [[], [(0, 1), (3, 1)], [(0, 0), (5, None)]])
def test_labels_of_one_kind_reject_nothing(spark, documents, labels):
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    rows = toxicity.score_documents(documents(ODD), marks).collect()
    assert len(rows) == len(ODD) and len({r["score"] for r in rows}) == 1
    assert not any(r["predicted"] or r["rejected"] for r in rows)
    assert toxicity.score_documents(documents([]), marks).collect() == []


def test_curve_goes_from_cell_to_neighbour(spark):
    side = range(1 << hilbert.BITS)
    cells = spark.createDataFrame([(x, y, z) for x in side for y in side for z in side], "x int, y int, z int")
    at = {r[0]: r[1:] for r in cells.select(hilbert.curve_index(cells.x, cells.y, cells.z), "x", "y", "z").collect()}
    assert sorted(at) == list(range(len(side) ** 3))
    assert all(sum(abs(a - b) for a, b in zip(at[i], at[i + 1])) == 1 for i in range(len(at) - 1))


def test_shards_are_even_and_keep_equal_texts_together(documents):
    rng = random.Random(5)
    texts = ODD + ["t" * rng.randrange(400) + str(i % 150) for i in range(400)]
    rows = hilbert.shard_documents(documents(texts)).collect()
    sizes = np.zeros(8)
    of_text = {}
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        assert of_text.setdefault(text, r["shard"]) == r["shard"]
        sizes[r["shard"]] += r["size"]
    assert max(abs(sizes - sizes.mean())) <= max(len((t or "").encode()) for t in texts)
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert hilbert.shard_documents(documents([])).collect() == []


def test_pieces_encode_as_the_rank_file_says(documents):
    import tiktoken

    pieces = piece_bpe.read_rank_file()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    own = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={})
    for r in piece_bpe.encode_documents(documents(ODD), pieces).collect():
        text = ODD[r["doc_id"]] or ""
        ids = own.encode_ordinary(text)
        assert bytes(r["ids"]) == struct.pack(f"<{len(ids)}I", *ids) and r["n_tokens"] == len(ids)
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert piece_bpe.encode_documents(documents([]), pieces).collect() == []


@pytest.mark.parametrize("kind", ["pieces", "tokenizer"])
def test_words_are_encoded_once_and_have_the_same_ids_everywhere(kind):
    # Texts are made up: words, signs and white space of all kinds in any order.
    rng = random.Random(5)
    parts = [" ", " ", "  ", "\n", "\t", "\x85", "\x1c", "\u00a0", "\u3000", "the", "a", "'s", ",", "42", "\u00e9", "\U0001f600", "<s>"]
    texts = ["a ", "a  ", "\n ", " a", *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000))]
    if kind == "pieces":
        coder = piece_bpe.PieceCoder(piece_bpe.read_rank_file())
        assert [bytes(x) for x in coder.decode(coder.encode(pa.array(texts)))] == [x.encode() for x in texts]
    else:
        coder = huffman.TokenizerCoder(huffman.read_tokenizer())
        whole = coder.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert coder.encode(pa.array(texts)) == [np.array(x.ids, "<u2").tobytes() for x in whole]
    coder.encode_joined = None
    assert b"".join(coder.encode(pa.array([None, *reversed(texts)]))) == b"".join(reversed(coder.encode(pa.array(texts))))


def test_code_lengths_are_limited_and_fill_the_code_space():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89])
    lengths = huffman.code_lengths(counts)
    assert lengths[0] == 0 and sum(0.5 ** lengths[1:].astype(float)) == 1
    # Fibonacci counts give the deepest code. Its bits are the sums that merging the least two gives in turn.
    assert sum(counts * lengths) == sum([2, 4, 7, 12, 20, 33, 54, 88, 143, 232])
    short = huffman.code_lengths(counts, 4)
    assert short.max() == 4 and sum(0.5 ** short[1:].astype(float)) == 1


def test_packed_ids_round_trip():
    rng = np.random.default_rng(1)
    for ids in (np.array([7]), np.minimum(rng.geometric(0.01, 5000), 60000), rng.integers(0, 50000, 3000)):
        lengths = huffman.code_lengths(np.bincount(ids, minlength=1 << 16))
        bits, checkpoints = huffman.pack(ids, lengths, huffman.canonical_codes(lengths))
        assert (huffman.unpack(bits, checkpoints, len(ids), huffman.decoding_table(lengths)) == ids).all()


def test_stored_ids_read_back_in_order(spark, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], huffman.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    path = new_work_path(spark, "token-test")
    huffman.store_documents(documents(ODD).repartition(3), huffman.read_tokenizer(), path)
    start = 0
    for r in sorted(huffman.read_blocks(spark, path).collect()):
        ids = [*tokenizer.encode(ODD[r["doc_id"]] or "", add_special_tokens=False).ids, huffman.END_ID]
        assert tuple(r)[1:] == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert start
    empty = new_work_path(spark, "token-test")
    huffman.store_documents(documents([]), huffman.read_tokenizer(), empty)
    assert huffman.read_blocks(spark, empty).collect() == []
