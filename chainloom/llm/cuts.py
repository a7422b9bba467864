"""Cut points in an ordered, weighted table, without sorting it.

Where do the rows in ascending order of a key reach a given total weight? A
running sum over a sorted table would move each group's rows into one task.
Here each pass adds up the weights of a few thousand key ranges and goes on
inside the one range that holds the cut, so only small tables are ever sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainloom.session import materialize

#: Bits of the key that one pass resolves: a pass sums up to 4096 ranges for each cut.
STEP_BITS = 12


def find_cuts(rows: DataFrame, targets: DataFrame, key_bits: int) -> DataFrame:
    """``targets`` with the key at which each one is reached.

    ``rows`` has ``grp``, ``key`` (a long from 0, under ``2 ** key_bits``)
    and ``weight`` (a long, 0 or more); ``targets`` has ``grp``, ``cut`` (a number) and
    ``target``. Added are ``key``, the least key whose rows and all before them
    weigh at least ``target``; ``before``, the weight of lesser keys; and
    ``here``, the weight at the key. Groups are matched null-safely. A target
    beyond a group's weight gives no row.
    """
    found = materialize(
        targets.select("grp", "cut", "target", F.lit(0).cast("long").alias("prefix"), F.lit(0).cast("long").alias("before")),
        "cuts",
    )
    left = key_bits
    while left > 0:
        rest = max(0, left - STEP_BITS)
        ranges = found.select("grp", "prefix").distinct()
        spans = rows.select("grp", "weight", F.shiftright("key", left).alias("prefix"), F.shiftright("key", rest).alias("span"))
        sums = (
            spans.alias("s")
            .join(F.broadcast(ranges).alias("r"), F.expr("s.grp <=> r.grp and s.prefix = r.prefix"))
            .groupBy("s.grp", "s.prefix", "s.span")
            .agg(F.sum("weight").alias("here"))
        )
        running = Window.partitionBy("grp", "prefix").orderBy("span")
        sums = sums.withColumn("upto", F.sum("here").over(running))
        reached = (
            found.alias("f")
            .join(sums.alias("s"), F.expr("f.grp <=> s.grp and f.prefix = s.prefix and f.before + s.upto >= f.target"))
            .groupBy("f.grp", "f.cut", "f.target", "f.before")
            .agg(F.min(F.struct("s.span", "s.upto", "s.here")).alias("at"))
        )
        found = materialize(
            reached.select(
                "grp",
                "cut",
                "target",
                F.col("at.span").alias("prefix"),
                (F.col("before") + F.col("at.upto") - F.col("at.here")).alias("before"),
                F.col("at.here").alias("here"),
            ),
            "cuts",
        )
        left = rest
    return found.withColumnRenamed("prefix", "key")
