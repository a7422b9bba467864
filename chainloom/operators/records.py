"""Records from raw lines: splitting, validation, key casts and resume.

Arrival order is the ``ord`` column. Rules that speak of "the first S lines"
or "lines before the first bad one" become a threshold on ``ord``, found with
counts of its ranges or a global aggregate. The threshold is then an ordinary
filter that Parquet can push down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions import keys as K

#: Ranges of ``ord`` that one pass counts.
RANGES = 4096

TOO_FEW_FIELDS = "too_few_fields"
BAD_ID = "bad_id"
BAD_DATE = "bad_date"
OK = "ok"


def split_post_fields(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """``ord, id_field, date_field, text, n_fields`` for every raw keyed line.

    Fields are cut at the first two tabs, with no quoting, escapes or
    trimming; missing fields are null.
    """
    parts = K.split_fields(F.col(line_col))
    return feed.select(
        "ord",
        F.get(parts, 0).alias("id_field"),
        F.get(parts, 1).alias("date_field"),
        F.get(parts, 2).alias("text"),
        K.field_count(F.col(line_col)).alias("n_fields"),
    )


def with_fields(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """``feed`` plus ``id_field, date_field, text, n_fields`` (other columns kept)."""
    parts = K.split_fields(F.col(line_col))
    return feed.select(
        "*",
        F.get(parts, 0).alias("id_field"),
        F.get(parts, 1).alias("date_field"),
        F.get(parts, 2).alias("text"),
        K.field_count(F.col(line_col)).alias("n_fields"),
    )


def with_keys(fields: DataFrame) -> DataFrame:
    """Add ``post_id``, ``post_date`` and ``key_ok`` from the id and date fields."""
    return (
        fields.withColumn("post_id", K.cast_post_id(F.col("id_field")))
        .withColumn("post_date", K.cast_post_date(F.col("date_field")))
        .withColumn("key_ok", F.col("post_id").isNotNull() & F.col("post_date").isNotNull())
    )


def keyed_records(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Well-formed keyed lines (three or more fields) with cast keys.

    Columns of ``feed`` other than the line are kept (``batch_no`` for
    example), plus ``text, post_id, post_date, key_ok``.
    """
    keep = [c for c in feed.columns if c != line_col]
    return with_keys(with_fields(feed, line_col).filter(F.col("n_fields") >= 3)).select(
        *keep, "text", "post_id", "post_date", "key_ok"
    )


def short_lines(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines with fewer than three fields, unchanged, plus ``n_fields`` and ``reason``."""
    return (
        feed.withColumn("n_fields", K.field_count(F.col(line_col)))
        .filter(F.col("n_fields") < 3)
        .withColumn("reason", F.lit(TOO_FEW_FIELDS))
    )


def cast_post_keys(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """``ord, post_id, post_date, key_ok`` for each line with three or more fields."""
    return keyed_records(feed, line_col).select("ord", "post_id", "post_date", "key_ok")


def validate_skip(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """``ord, n_fields, ok, reason``: lines with too few fields are flagged, not fatal."""
    n_fields = K.field_count(F.col(line_col))
    return feed.select(
        "ord",
        n_fields.alias("n_fields"),
        (n_fields >= 3).alias("ok"),
        F.when(n_fields < 3, F.lit(TOO_FEW_FIELDS)).alias("reason"),
    )


def first_short_ord(feed: DataFrame, line_col: str = "line"):
    """The ord of the first line with fewer than three fields, or None."""
    return (
        feed.filter(K.field_count(F.col(line_col)) < 3).agg(F.min("ord").alias("first")).first()["first"]
    )


def validate_stop(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """``ord, status``: 'loaded' before the first short line, which is 'rejected'; the rest 'unread'."""
    first = first_short_ord(feed, line_col)
    if first is None:
        return feed.select("ord", F.lit("loaded").alias("status"))
    return feed.select(
        "ord",
        F.when(F.col("ord") < first, "loaded")
        .when(F.col("ord") == first, "rejected")
        .otherwise("unread")
        .alias("status"),
    )


def resume_threshold(feed: DataFrame, start: int):
    """The ord of the line ranked ``start`` (0-based, by ord); None past the end.

    Each pass counts the lines in at most ``RANGES`` ranges of ord and goes on
    inside the one that holds the rank. Nothing is sorted or written.
    """
    low, high, lines = feed.agg(F.min("ord"), F.max("ord"), F.count("ord")).first()
    if start <= 0:
        return low
    if start >= lines:
        return None
    while low < high:
        width = (high - low) // RANGES + 1
        inside = feed.filter(F.col("ord").between(low, high))
        for place, held in sorted(inside.groupBy(F.expr(f"(ord - ({low})) div {width}L")).count().collect()):
            if start < held:
                break
            start -= held
        low += place * width
        high = min(high, low + width - 1)
    return low


def skip_lines(feed: DataFrame, start: int) -> DataFrame:
    """The lines whose rank by ord is at least ``start``, unchanged."""
    if start <= 0:
        return feed
    threshold = resume_threshold(feed, start)
    if threshold is None:
        return feed.limit(0)
    return feed.filter(F.col("ord") >= F.lit(threshold))


def ingest_stats(feed: DataFrame, start: int = 0, line_col: str = "line") -> DataFrame:
    """One row ``total, skipped, loaded`` for a resumed load under the stop rule."""
    spark = feed.sparkSession
    lines = feed.count()
    skipped = min(max(start, 0), lines)
    remaining = skip_lines(feed, start)
    first = first_short_ord(remaining, line_col)
    loaded_df = remaining if first is None else remaining.filter(F.col("ord") < F.lit(first))
    loaded = loaded_df.count()
    return spark.createDataFrame(
        [(skipped + loaded, skipped, loaded)], "total bigint, skipped bigint, loaded bigint"
    )


def load_report(feed: DataFrame, start: int = 0, line_col: str = "line") -> DataFrame:
    """One row ``total, skipped, loaded`` for a resumed load that quarantines short lines and goes on."""
    rest = skip_lines(feed, start)
    counts = rest.agg(F.count(F.lit(1)).alias("rest"), F.count_if(K.field_count(F.col(line_col)) >= 3).alias("loaded"))
    total = feed.agg(F.count(F.lit(1)).alias("total"))
    return total.join(counts, F.lit(True)).select("total", (F.col("total") - F.col("rest")).alias("skipped"), "loaded")


def line_reasons(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Each line's single reason: too_few_fields, else bad_id, else bad_date, else ok."""
    fields = with_keys(with_fields(feed, line_col))
    return fields.withColumn(
        "reason",
        F.when(F.col("n_fields") < 3, F.lit(TOO_FEW_FIELDS))
        .when(F.col("post_id").isNull(), F.lit(BAD_ID))
        .when(F.col("post_date").isNull(), F.lit(BAD_DATE))
        .otherwise(F.lit(OK)),
    )


def quarantine_report(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """``batch_no, reason, lines, first_ord`` per batch and reason that occurs."""
    return (
        line_reasons(feed, line_col)
        .groupBy("batch_no", "reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("ord").alias("first_ord"))
        .select(
            F.col("batch_no").cast("int"), "reason", F.col("lines").cast("long"), F.col("first_ord").cast("long")
        )
    )


def plain_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``ord, text`` with the text exactly as read."""
    return lines.select("ord", F.col(line_col).alias("text"))
