"""Taking lines out of texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def remove_lines(docs: DataFrame, gone: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the runs of lines in ``gone``: ``id_col``, ``line`` (from 0) and ``n_lines``.

    Runs of one text do not overlap. Texts without a run stay as they are.
    """
    runs = gone.groupBy(F.col(id_col).alias("_id")).agg(F.sort_array(F.collect_set(F.struct("line", "n_lines"))).alias("_runs"))
    # What is left are the stretches before, between and after the runs.
    start = "if(k = 0, 0, get(_runs, k - 1).line + get(_runs, k - 1).n_lines)"
    stop = "coalesce(get(_runs, k).line, size(_lines))"
    left = F.expr(f"array_join(flatten(transform(sequence(0, size(_runs)), k -> slice(_lines, {start} + 1, {stop} - {start}))), '\n')")
    return (
        docs.join(runs, F.col(id_col) == F.col("_id"), "left")
        .withColumn("_lines", F.when(F.col("_runs").isNotNull(), F.split(text_col, "\n")))
        .withColumn(text_col, F.when(F.col("_runs").isNull(), F.col(text_col)).otherwise(left))
        .select(*docs.columns)
    )
