"""The stages of the corpus pipeline on small tables; all texts are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

import corpus_pipeline


def test_exact_copies_of_several_lines_leave_one_document(spark, documents):
    rng = random.Random(5)
    originals = ["\n".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(2 + i % 7)) for i in range(30)]
    texts = originals + rng.sample(originals, 30) + rng.sample(originals, 30)
    docs = documents(texts)
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates):
        docs = stage(spark, docs, "")
    assert {r["doc_id"]: r["text"] for r in docs.collect()} == dict(enumerate(originals))


def test_the_last_stage_returns_the_ids(spark, documents, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.piece_bpe, "read_rank_file", lambda: [bytes([i]) for i in range(256)])
    rows = corpus_pipeline.encode(spark, documents(["two words", None]), "").collect()
    assert sorted((r["doc_id"], len(r["ids"]) // 4) for r in rows) == [(0, 9), (1, 0)]
    assert all(hashlib.sha256(r["ids"]).hexdigest() == r["ids_sha256"] for r in rows)


def odd_documents(spark):
    """Made-up texts with rows that are equal, rows without an id, and columns named as if an operator had made them."""
    rng = random.Random(8)
    texts = ["\n".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(5)) for _ in range(12)]
    rows = [(i, text, "en", "a" if i % 3 else None, i) for i, text in enumerate(texts)]
    rows += [rows[1], rows[1], (None, texts[2], "en", "a", 5), (None, texts[2] + " end", None, "a", 5), (None, None, None, None, None)]
    rows.append((77, "a vile brute of a text", "en", "a", 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _id long")
    return docs.selectExpr("*", "_id as row", "_id as _runs", "text as body", "_id as copies"), texts


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates])
def test_copies_go_with_or_without_an_id(spark, stage):
    docs, texts = odd_documents(spark)
    left = stage(spark, docs, "")
    assert left.columns == docs.columns
    found = [r["text"] for r in left.collect()]
    assert len(found) == len(set(found)) and None in found
    # The fixed end of one near copy may stay where lines are compared.
    assert sum(text in found for text in texts) >= len(texts) - 1 and len(found) <= len(texts) + 3


def test_odd_rows_are_mixed(spark):
    docs, _ = odd_documents(spark)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert docs.count() <= mixed.count() <= 2 * docs.count()
    assert mixed.exceptAll(docs.unionAll(docs)).isEmpty()


def test_rejected_texts_go_without_an_id_too(spark, tmp_path):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["calm", "words", "here", "tree", "song"], k=12)) for _ in range(600)]
    texts = [text + " vile brute" * (i % 3 == 0) for i, text in enumerate(texts)]
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(
        [(i if i % 2 else None if i > 500 else i, text, "en", i) for i, text in enumerate(texts)], "doc_id long, text string, lang string, _id long"
    )
    left = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    found = {r["_id"] for r in left.collect()}
    assert len(found ^ {i for i in range(600) if i % 3}) < 12


def test_all_stages_run_on_odd_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.piece_bpe, "read_rank_file", lambda: [bytes([i]) for i in range(256)])
    docs, _ = odd_documents(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(rows) >= 13 and all(len(r["ids"]) // 4 == r["n_tokens"] for r in rows)
