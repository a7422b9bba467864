"""Dense, ordered ids at scale, and first-seen ordering keys.

A global ``row_number()`` window moves every row into one task. Instead the
rows are range-partitioned on the ordering key, numbered inside each
partition, and shifted by the sizes of all earlier partitions. Only one small
row per partition is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainloom.session import materialize, shuffle_partitions

_PART = "_dense_part"
_LOCAL = "_dense_local"


def dense_ids(
    df: DataFrame,
    order_cols: list[str] | str,
    start: Column | int = 1,
    id_col: str = "seq",
    num_partitions: int | None = None,
    drop: Sequence[str] = (),
    written: list[DataFrame] | None = None,
) -> DataFrame:
    """Add ``id_col`` = ``start``, ``start + 1``, ... in ascending ``order_cols``.

    ``order_cols`` must be unique per row; then the ids are dense,
    deterministic and independent of the partition count. ``start`` may be a
    literal or a column of a one-row frame folded in as a literal-like value.
    Columns in ``drop`` are only sorted by. The table that holds the numbered rows
    is added to ``written``, for a caller that discards it.
    """
    spark = df.sparkSession
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    parts = num_partitions or shuffle_partitions(spark)
    # Partition ids and positions are fixed once, in a written table, so the
    # offsets and the rows they shift always agree.
    numbered = materialize(
        df.repartitionByRange(parts, *cols)
        .sortWithinPartitions(*cols)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _LOCAL,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33),
        )
        .drop(*drop),
        "dense-ids",
    )
    if written is not None:
        written.append(numbered)
    # One row per partition: the bound on what is broadcast is the partition count.
    offsets = (
        numbered.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select(_PART, "_offset")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        numbered.join(F.broadcast(offsets), _PART)
        .withColumn(id_col, (start_col + F.col("_offset") + F.col(_LOCAL)).cast("long"))
        .drop(_PART, _LOCAL, "_offset")
    )


def pack_order(parts: list[tuple[Column, int]]) -> Column:
    """Pack non-negative integer columns into one sortable long.

    ``parts`` lists ``(column, bits)`` from most to least significant. The
    caller checks that the bits add up to at most 63.
    """
    total = sum(bits for _, bits in parts)
    if total > 63:
        raise ValueError(f"packed key needs {total} bits; at most 63 fit in a long")
    key = F.lit(0).cast("long")
    for col, bits in parts:
        key = F.shiftleft(key, bits) + col.cast("long")
    return key


def bits_for(max_value: int) -> int:
    """Bits needed to hold 0 .. max_value."""
    return max(1, int(max_value).bit_length())
