"""The positional index, written twice, so that a look-up opens only the files of its terms.

``by_post`` is in order of token, post and rank, ``by_rank`` in order of token,
rank and post. Beside each stands a small table with the first and last key of
every file; a look-up reads it, opens the files that may hold its keys, and
Parquet's statistics skip the rest inside them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDERS = {"by_post": ["tok_id", "post_seq", "rnk"], "by_rank": ["tok_id", "rnk", "post_seq"]}
SCHEMA = "tok_id bigint, post_seq bigint, rnk int"


def write_index(posts_token: DataFrame, path: str, files: int | None = None) -> None:
    """Write both orders of the positions that have a token under ``path``, in as many ``files`` each as Spark thinks fit."""
    spark = posts_token.sparkSession
    rows = posts_token.filter("tok_id is not null").dropDuplicates(["post_seq", "rnk"]).select("tok_id", "post_seq", "rnk")
    for name, order in ORDERS.items():
        rows.repartitionByRange(*([files] if files else []), *order).sortWithinPartitions(*order).write.parquet(f"{path}/{name}")
        key = F.struct(*order[:2])
        spark.read.schema(SCHEMA).parquet(f"{path}/{name}").groupBy(F.col("_metadata.file_path").alias("file")).agg(
            F.min(key).alias("first"), F.max(key).alias("last")
        ).write.parquet(f"{path}/{name}_files")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Every position of the index."""
    return spark.read.schema(SCHEMA).parquet(f"{path}/by_post")


def look_up(spark: SparkSession, path: str, token: DataFrame, terms: Sequence[str], rank: int | None = None) -> DataFrame:
    """``ttext, post_seq, rnk``: where the index holds each of ``terms``, at ``rank`` only if it is given.

    Terms that the vocabulary lacks give no rows.
    """
    ids = {r["seq"]: r["ttext"] for r in token.filter(F.col("ttext").isin(list(terms))).select("seq", "ttext").collect()}
    name = "by_post" if rank is None else "by_rank"
    wanted = spark.createDataFrame([(i, rank) for i in ids], "tok_id bigint, rnk int")
    reaches = "first.tok_id <= tok_id and last.tok_id >= tok_id"
    if rank is not None:
        reaches += " and first <= struct(tok_id, rnk) and last >= struct(tok_id, rnk)"
    files = spark.read.parquet(f"{path}/{name}_files").join(F.broadcast(wanted), F.expr(reaches), "left_semi")
    opened = [r["file"] for r in files.select("file").collect()]
    if not opened:
        return spark.createDataFrame([], "ttext string, post_seq bigint, rnk int")
    rows = spark.read.schema(SCHEMA).parquet(*opened).filter(F.col("tok_id").isin(list(ids)))
    if rank is not None:
        rows = rows.filter(F.col("rnk") == rank)
    texts = spark.createDataFrame(list(ids.items()), "tok_id bigint, ttext string")
    return rows.join(F.broadcast(texts), "tok_id").select("ttext", "post_seq", "rnk")


def index_summary(index: DataFrame, token: DataFrame) -> DataFrame:
    """``ttext, positions, posts, first_rnk`` for each token text that the index holds."""
    held = index.groupBy("tok_id", "post_seq").agg(F.count(F.lit(1)).alias("n"), F.min("rnk").alias("low"))
    sums = held.groupBy("tok_id").agg(
        F.sum("n").alias("positions"), F.count(F.lit(1)).alias("posts"), F.min("low").cast("int").alias("first_rnk")
    )
    return sums.join(token.filter("ttext is not null").select(F.col("seq").alias("tok_id"), "ttext"), "tok_id").select(
        "ttext", "positions", "posts", "first_rnk"
    )
