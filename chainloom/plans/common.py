"""Shared helpers for the named jobs.

Every job takes ``(spark, tables_dir)``: a folder holding the input tables as
``<name>.parquet``. Jobs that write put their output under the session's
shared checkpoint folder unless given a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainloom.sources.tables import read_table, spread


def load(spark: SparkSession, tables_dir: str, name: str, spread_rows: bool = True) -> DataFrame:
    """Read an input table, spread over the task slots when it is small."""
    df = read_table(spark, tables_dir, name)
    return spread(df) if spread_rows else df
