"""From raw documents to token ids: the stages that make a training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with the columns of ``documents``; the last one returns their ids with
digests. ``run`` applies all stages, writing each one's result before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.llm import hyperminhash, line_chunks, mixture, piece_bpe, toxicity
from chainloom.session import materialize
from chainloom.sources.tables import read_table


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row``, a number for each row that rises with its id; nulls come first.

    The operators take it as the id, so that rows without an id and repeated
    rows are documents like all others. ``text`` and ``source`` keep their
    names; other columns get names that no operator uses (see :func:`restore`).
    """
    order = [F.col("doc_id"), F.xxhash64("text")]
    placed = docs.repartitionByRange(*order).sortWithinPartitions(*order).toDF(*plain_names(docs))
    return materialize(placed.withColumn("row", F.monotonically_increasing_id()), "numbered")


def plain_names(docs: DataFrame) -> list[str]:
    """The names that :func:`number_rows` gives the columns."""
    return [c if c in ("text", "source") else f"c{i}" for i, c in enumerate(docs.columns)]


def restore(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows``, made from :func:`number_rows`, with the columns of ``docs``."""
    return rows.select(*plain_names(docs)).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return toxicity.drop_rejected(docs, read_table(spark, tables_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the line chunks that an earlier document holds.

    A document of which nothing is left goes; one that was empty before stays.
    """
    worded = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cleaned = line_chunks.remove_repeated_chunks(number_rows(docs).withColumn("had", worded), "row")
    left = restore(cleaned.filter(F.coalesce(~F.col("had") | worded, F.lit(True))), docs)
    return left.select(*[F.length("text").cast("long").alias("n_chars") if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the least id."""
    rows = number_rows(docs)
    gone = hyperminhash.near_duplicates(rows, "row").filter("not kept").select("row")
    return restore(rows.join(gone, "row", "left_anti"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    rows = number_rows(docs)
    return restore(mixture.take_copies(rows, mixture.mix_sources(rows, "row"), "row"), docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's byte-level BPE ids with their digests."""
    return piece_bpe.encode_documents(docs, piece_bpe.read_rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
