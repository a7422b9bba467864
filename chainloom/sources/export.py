"""Tab-separated export of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tsv_lines(df: DataFrame) -> DataFrame:
    """``value``: one header line, then one tab-separated line per row, no quoting."""
    spark = df.sparkSession
    body = df.select(
        F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]).alias("value")
    )
    header = spark.createDataFrame([("\t".join(df.columns),)], "value string").coalesce(1)
    return header.unionAll(body)


def export_tsv(df: DataFrame, path: str) -> None:
    """Write ``df`` as tab-separated text files with a header line.

    The header is the union's first partition, so it is the first part file
    (``part-00000``); the rows are written in parallel, one file per
    partition, never funnelled through one task.
    """
    tsv_lines(df).write.mode("errorifexists").text(path)
