"""Analyses of a keyed feed: revisions, late dates, resent lines and batch growth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions import grams as G
from chainloom.operators.skew import prior_max
from chainloom.session import materialize


def occurrences_per_record(padded: str = "padded", max_n: int = G.MAX_N):
    """Forward occurrences of a padded sequence of length ``L``: sum of min(i, max_n)."""
    length = F.size(padded)
    full = F.lit(max_n * (max_n + 1) // 2) + (length - F.lit(max_n)) * F.lit(max_n)
    return F.when(length <= max_n, (length * (length + 1) / 2).cast("long")).otherwise(full).cast("long")


def revision_history(valid: DataFrame) -> DataFrame:
    """``post_id, revisions, first_ord, last_ord, last_date, last_len`` per post.

    Every aggregate is algebraic (count, min, max, max_by on primitives), so
    a post that holds a large share of the lines is pre-aggregated per task.
    """
    return valid.groupBy("post_id").agg(
        F.count(F.lit(1)).cast("long").alias("revisions"),
        F.min("ord").alias("first_ord"),
        F.max("ord").alias("last_ord"),
        F.max_by("post_date", "ord").alias("last_date"),
        F.max_by(F.size("tokens"), "ord").cast("int").alias("last_len"),
    )


def date_regressions(valid: DataFrame, registry: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """``ord, post_id, post_date, prev_max`` for lines dated before an earlier loaded date.

    The earlier maximum covers the post's earlier valid lines and its stored
    date. It is computed with a chunked prefix scan, so one busy post never
    lands in a single window task.
    """
    lines = valid.select("ord", "post_id", "post_date")
    with_prior = prior_max(lines, ["post_id"], "ord", "post_date", out_col="_prior", chunk=chunk)
    # Written first, so that the join can split a post with very many lines.
    stored = materialize(
        registry.filter(F.col("post_id").isNotNull()).groupBy("post_id").agg(F.max("post_date").alias("_stored")),
        "stored-dates",
    )
    return (
        with_prior.join(stored, "post_id", "left")
        .withColumn("prev_max", F.greatest("_prior", "_stored"))
        .filter(F.col("post_date") < F.col("prev_max"))
        .select("ord", "post_id", "post_date", "prev_max")
    )


def resent_lines(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """``ord, first_ord`` for each line equal, byte for byte, to a line with smaller ord.

    Lines are grouped on a 64-bit hash plus the text itself, so equal hashes
    of different texts never merge.
    """
    keyed = feed.select("ord", F.xxhash64(line_col).alias("_h"), F.col(line_col).alias("_line"))
    firsts = keyed.groupBy("_h", "_line").agg(F.min("ord").alias("first_ord"), F.count(F.lit(1)).alias("_n"))
    # Written first, so that the join can split a line that is repeated very often.
    repeated = materialize(firsts.filter(F.col("_n") > 1).drop("_n"), "repeated-lines")
    return (
        keyed.join(repeated, ["_h", "_line"])
        .filter(F.col("ord") > F.col("first_ord"))
        .select("ord", "first_ord")
    )


def record_length_stats(records: DataFrame, cap: int = 255) -> DataFrame:
    """Per ``batch_no``: records, tokens, max_tokens, empty_records, over_cap."""
    k = F.size("tokens")
    return records.groupBy("batch_no").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.sum(k).cast("long").alias("tokens"),
        F.max(k).cast("long").alias("max_tokens"),
        F.count_if(k == 0).cast("long").alias("empty_records"),
        F.sum(F.size(F.filter("tokens", lambda t: F.length(t) > cap))).cast("long").alias("over_cap"),
    ).select(F.col("batch_no").cast("int"), "records", "tokens", "max_tokens", "empty_records", "over_cap")


def growth_by_batch(records: DataFrame, vocabulary: DataFrame, stored_forward_keys: DataFrame) -> DataFrame:
    """Per batch: records, forward occurrences, and tokens and grams new to the model.

    A text or gram is new in the first batch where it occurs, unless the
    stored model already has it. Each is attributed with one ``min(batch_no)``
    aggregate, so batches need not be replayed one after another.
    """
    base = records.groupBy("batch_no").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.sum(occurrences_per_record()).cast("long").alias("occurrences"),
    )
    token_first = (
        records.select("batch_no", F.explode("tokens").alias("ttext"))
        .groupBy("ttext")
        .agg(F.min("batch_no").alias("batch_no"))
        .join(vocabulary.select("ttext"), "ttext", "left_anti")
        .groupBy("batch_no")
        .agg(F.count(F.lit(1)).cast("long").alias("new_tokens"))
    )
    gram_first = (
        records.select("batch_no", F.explode(G.occurrence_keys(F.col("padded"))).alias("key"))
        .groupBy("key")
        .agg(F.min("batch_no").alias("batch_no"))
        .join(stored_forward_keys.select("key"), "key", "left_anti")
        .groupBy("batch_no")
        .agg(F.count(F.lit(1)).cast("long").alias("new_ngrams"))
    )
    return (
        base.join(token_first, "batch_no", "left")
        .join(gram_first, "batch_no", "left")
        .select(
            F.col("batch_no").cast("int"),
            "records",
            "occurrences",
            F.coalesce("new_tokens", F.lit(0)).cast("long").alias("new_tokens"),
            F.coalesce("new_ngrams", F.lit(0)).cast("long").alias("new_ngrams"),
        )
    )
