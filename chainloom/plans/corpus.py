"""Jobs over plain text lines (``text_lines``): tokens, sequences and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainloom.functions import grams as G
from chainloom.functions import text as T
from chainloom.operators import collocations as CO
from chainloom.operators import ngrams as NG
from chainloom.operators.records import plain_records
from chainloom.plans.common import load


def plain_lines(spark: SparkSession, tables_dir: str, spread_rows: bool = True) -> DataFrame:
    """``ord, text``: one record per ``text_lines`` row, text exactly as stored."""
    return plain_records(load(spark, tables_dir, "text_lines", spread_rows))


def tokenized_lines(
    spark: SparkSession, tables_dir: str, profile: str = "lossless", max_len: int | None = None
) -> DataFrame:
    """``ord, text, tokens`` for every plain line."""
    return NG.tokenize_records(plain_lines(spark, tables_dir), profile=profile, max_len=max_len)


def padded_lines(spark: SparkSession, tables_dir: str, profile: str = "lossless") -> DataFrame:
    """``ord, text, tokens, padded`` for every plain line."""
    return NG.with_padded(tokenized_lines(spark, tables_dir, profile))


def read_plain_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain lines as records with their arrival order."""
    return plain_lines(spark, tables_dir, spread_rows=False)


def tokenize_lossless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ord, tokens``: words, abbreviations, numbers, handles, punctuation and symbols."""
    return tokenized_lines(spark, tables_dir, "lossless").select("ord", "tokens")


def tokenize_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ord, tokens`` under the compat profile (the character after each token is lost)."""
    return tokenized_lines(spark, tables_dir, "compat").select("ord", "tokens")


def cap_token_length(spark: SparkSession, tables_dir: str, max_len: int = 255) -> DataFrame:
    """``ord, tokens`` with every token longer than ``max_len`` cut into pieces."""
    return tokenized_lines(spark, tables_dir, "lossless", max_len=max_len).select("ord", "tokens")


def pad_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ord, padded``: ``<END>``, the tokens, ``<END>``."""
    return padded_lines(spark, tables_dir).select("ord", "padded")


def reverse_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ord, reversed``: the padded sequence in reverse order."""
    return padded_lines(spark, tables_dir).select("ord", F.reverse("padded").alias("reversed"))


def expand_ngrams(spark: SparkSession, tables_dir: str, max_n: int = G.MAX_N) -> DataFrame:
    """``ord, pos, n, gram``: every forward occurrence, never crossing records."""
    return NG.expand_ngrams(padded_lines(spark, tables_dir), max_n=max_n)


def line_key_counts(spark: SparkSession, tables_dir: str, profile: str = "lossless") -> DataFrame:
    """``key, n, cnt``: forward gram counts over the plain lines."""
    return NG.forward_key_counts(padded_lines(spark, tables_dir, profile))


def forward_ngram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n, gram, cnt`` for each distinct left-to-right gram of length 1 to 4."""
    return NG.counts_as_grams(line_key_counts(spark, tables_dir))


def reverse_ngram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n, gram, cnt`` for each right-to-left gram, mirrored from the forward counts."""
    return NG.counts_as_grams(line_key_counts(spark, tables_dir), reverse=True)


def token_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ttext, rcnt, ncnt``: occurrences and distinct grams ending in each token, both directions."""
    return NG.token_counters_from_forward(line_key_counts(spark, tables_dir))


def ngram_count_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dir, n, cnt, grams``: how many distinct grams occur exactly ``cnt`` times."""
    return NG.count_spectrum(line_key_counts(spark, tables_dir))


def build_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``gram, parent, last, myval``: each forward gram linked to its prefix."""
    return NG.trie_edges(line_key_counts(spark, tables_dir))


def top_forward_4grams(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """``rank, gram, cnt``: the ``k`` most frequent forward 4-grams, ties by gram."""
    padded = F.col("padded")
    keys = F.transform(
        F.sequence(F.lit(4), F.greatest(F.size(padded), F.lit(4))),
        lambda i: F.when(i <= F.size(padded), F.array_join(F.slice(padded, i - 3, 4), G.SEP)),
    )
    counts = (
        padded_lines(spark, tables_dir)
        .select(F.explode(keys).alias("key"))
        .filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(G.key_gram(F.col("key")).alias("gram"), F.col("cnt").cast("long").alias("cnt"))
    )
    order = [F.col("cnt").desc(), F.col("gram").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "gram", "cnt")


def token_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ttext, occurrences, lines``: word frequency, unpadded, as distinct from ``rcnt``."""
    per_line = (
        tokenized_lines(spark, tables_dir)
        .select("ord", F.explode("tokens").alias("ttext"))
        .groupBy("ttext", "ord")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    return per_line.groupBy("ttext").agg(
        F.sum("_c").cast("long").alias("occurrences"), F.count(F.lit(1)).cast("long").alias("lines")
    )


def compat_token_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ord, lossless, compat, same``: how the compat tokens of each line differ."""
    lines = plain_lines(spark, tables_dir)
    lossless = T.lossless_tokens(F.col("text"))
    compat = T.compat_tokens(F.col("text"))
    return lines.select("ord", lossless.alias("_l"), compat.alias("_c")).select(
        "ord",
        F.size("_l").cast("int").alias("lossless"),
        F.size("_c").cast("int").alias("compat"),
        (F.col("_l") == F.col("_c")).alias("same"),
    )


def approx_distinct_ngrams(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """``dir, n, approx_distinct``: HyperLogLog++ estimates of distinct grams.

    Only sketches cross the shuffle. Reverse grams are the mirrors of forward
    grams, one to one, so both directions share each estimate.
    """
    occ = padded_lines(spark, tables_dir).select(F.inline(G.occurrences(F.col("padded"))))
    est = occ.groupBy("n").agg(F.approx_count_distinct("key", rsd).alias("approx_distinct"))
    return est.select(F.explode(F.array(F.lit(1), F.lit(-1))).alias("dir"), "n", "approx_distinct").select(
        F.col("dir").cast("int").alias("dir"),
        F.col("n").cast("int").alias("n"),
        F.col("approx_distinct").cast("long").alias("approx_distinct"),
    )


def approx_heavy_ngrams(spark: SparkSession, tables_dir: str, phi: float = 0.001) -> DataFrame:
    """``n, gram, est_cnt``: forward grams with at least ``phi`` of their length's occurrences.

    Counts come from the partially aggregated exact count, so every reported
    estimate is exact and the report holds every heavy gram and nothing
    below the threshold.
    """
    counts = line_key_counts(spark, tables_dir)
    totals = counts.groupBy("n").agg(F.sum("cnt").alias("_total"))
    return (
        counts.join(F.broadcast(totals), "n")
        .filter(F.col("cnt") >= F.lit(phi) * F.col("_total"))
        .select(
            F.col("n").cast("int").alias("n"),
            G.key_gram(F.col("key")).alias("gram"),
            F.col("cnt").cast("long").alias("est_cnt"),
        )
    )


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``left_token, right_token, cnt, expected, g2`` for each pair of neighbouring tokens of a plain line."""
    return CO.collocations(tokenized_lines(spark, tables_dir))
