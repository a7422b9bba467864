"""The corpus operators as jobs over a folder of tables, with their standard settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.llm import caps, hilbert, huffman, hyperminhash, line_chunks, line_rules, mixture, passages, piece_bpe, substrings, toxicity
from chainloom.session import new_work_path
from chainloom.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's near-duplicate component, on runs of two words at a similarity of 0.8."""
    return hyperminhash.near_duplicates(read_table(spark, tables_dir, "documents"), width=2)


def repeated_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage that another place holds too, exactly or nearly, with its component."""
    return passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is taken into a mix of 150% of the words, sources weighing 5, 2, 1 in turn."""
    return mixture.mix_sources(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality measures and verdict, lines judged first."""
    return line_rules.judge_documents(read_table(spark, tables_dir, "documents")).drop("clean_text")


def repeated_line_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of two lines or more that occurs more than once, place by place."""
    return line_chunks.repeated_passages(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score, learnt from the labelled documents that are not held out."""
    return toxicity.score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in eight shards of nearly equal bytes along a Hilbert curve."""
    return hilbert.shard_documents(read_table(spark, tables_dir, "documents"))


def byte_piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes decoded from them."""
    docs = read_table(spark, tables_dir, "documents")
    return piece_bpe.encode_documents(docs, piece_bpe.read_rank_file(), with_ids=False)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's links to vectors of its label at a cosine of 0.98, and its component."""
    return caps.near_vectors(read_table(spark, tables_dir, "embeddings"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place and checksum in Huffman-coded token files, read back from them."""
    path = new_work_path(spark, "token-blocks")
    huffman.store_documents(read_table(spark, tables_dir, "documents"), huffman.read_tokenizer(), path)
    return huffman.read_blocks(spark, path)


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that occur twice, as counts and a digest."""
    results = [
        F.length("body").cast("long").alias("n_bytes"),
        (F.length("body") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    ]
    return substrings.remove_repeated_bytes(read_table(spark, tables_dir, "documents"), *results)
