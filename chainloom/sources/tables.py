"""Readers for the input tables and the stored model tables.

A table folder holds one Parquet dataset per table, named ``<name>.parquet``.
Stored model tables are read with explicit schemas so downstream plans never
depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ttext", T.StringType()),
        T.StructField("rcnt", T.LongType()),
        T.StructField("ncnt", T.LongType()),
    ]
)
NODE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("par", T.LongType()),
        T.StructField("tok", T.LongType()),
        T.StructField("myval", T.LongType()),
        T.StructField("sumval", T.LongType()),
    ]
)
POSTS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("post_date", T.TimestampNTZType()),
    ]
)
POSTS_TOKEN_SCHEMA = T.StructType(
    [
        T.StructField("post_seq", T.LongType()),
        T.StructField("rnk", T.IntegerType()),
        T.StructField("tok_id", T.LongType()),
    ]
)

MODEL_SCHEMAS = {
    "token": TOKEN_SCHEMA,
    "node": NODE_SCHEMA,
    "posts": POSTS_SCHEMA,
    "posts_token": POSTS_TOKEN_SCHEMA,
}

# The stored model as it arrives from an earlier load, by table role.
SOURCE_TABLES = {
    "token": "lex_entries",
    "node": "chain_nodes",
    "posts": "post_registry",
    "posts_token": "post_positions",
}


#: Most bytes of a table's files that one task takes where its lines grow in work.
TASK_BYTES = 4 << 20


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a table folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a table folder."""
    return spark.read.parquet(table_path(folder, name))


def spread(table: DataFrame) -> DataFrame:
    """Deal the rows of a table over tasks that each take at most ``TASK_BYTES`` of its files.

    A line has about four n-grams for each token, which a task counts in memory, so a
    task that reads a whole file or a usual split of it would need a multiple of that.
    Only the lines themselves are shuffled.
    """
    size = table.select("_metadata.file_path", "_metadata.file_size").distinct().agg(F.sum("file_size")).first()[0] or 0
    tasks = max(table.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    return table.repartition(tasks) if table.rdd.getNumPartitions() < tasks else table


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``; missing columns become nulls."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_model_table(spark: SparkSession, path: str, role: str) -> DataFrame:
    """Read one stored model table by its role (token, node, posts, posts_token)."""
    return conform(spark.read.parquet(path), MODEL_SCHEMAS[role])


def positions_deduplicated(posts_token: DataFrame) -> DataFrame:
    """Positions with one row per ``(post_seq, rnk)``; stored copies collapse."""
    return posts_token.dropDuplicates(["post_seq", "rnk"])


def table_glob(folder: str, name: str) -> str:
    """A pattern matching table ``name`` whether it is one file or a folder.

    File streams need a folder or a pattern; a bracketed last letter is a
    pattern that matches exactly the table's own path.
    """
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"
