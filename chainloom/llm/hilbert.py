"""Shards of nearly equal size along a Hilbert curve over document metadata.

Source, language and length are quantised to 32 steps each. The cell of a
document in this cube has an index on the Hilbert curve, which keeps cells with
near indices near in every dimension, so that a run of the curve spans a narrow
range of each and a reader can skip shards by any of them. The curve is cut
into runs of nearly equal bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainloom.llm.cuts import find_cuts
from chainloom.operators.ids import dense_ids
from chainloom.session import materialize

DIMENSIONS, BITS = 3, 5
HASH_BITS = 45


def curve_steps() -> list[tuple[int, int]]:
    """For each orientation of the curve and each corner of a cell, the corner's place and the next orientation.

    An orientation is the corner where the curve enters and the axis along
    which it leaves; entry ``(corner_in * 3 + axis) * 8 + corner`` holds the
    step. Corners on the curve follow the binary reflected Gray code.
    """
    n, size = DIMENSIONS, 1 << DIMENSIONS

    def turn(x: int, by: int) -> int:
        by %= n
        return (x >> by | x << (n - by)) & (size - 1)

    def ones(x: int) -> int:
        return (~x & x + 1).bit_length() - 1

    gray = [x ^ x >> 1 for x in range(size)]
    steps = []
    for enter in range(size):
        for axis in range(n):
            for corner in range(size):
                place = gray.index(turn(corner ^ enter, axis + 1))
                entry = 0 if place == 0 else gray[(place - 1) // 2 * 2]
                along = 0 if place == 0 else ones(place if place % 2 else place - 1) % n
                steps.append((place, (enter ^ turn(entry, -(axis + 1))) * n + (axis + along + 1) % n))
    return steps


def curve_index(*steps: Column) -> Column:
    """The Hilbert index of a cell, given its step from 0 to 31 in each dimension."""
    table = F.array(*[F.struct(F.lit(place).alias("place"), F.lit(then).alias("then")) for place, then in curve_steps()])
    corners = F.array(
        *[
            sum(F.shiftright(step.cast("int"), bit).bitwiseAND(1) * (1 << k) for k, step in enumerate(steps))
            for bit in reversed(range(BITS))
        ]
    )
    start = F.struct(F.lit(0).alias("index"), F.lit(0).alias("state"))

    def walk(at: Column, corner: Column) -> Column:
        step = F.get(table, at["state"] * (1 << DIMENSIONS) + corner)
        return F.struct((at["index"] * (1 << DIMENSIONS) + step["place"]).alias("index"), step["then"].alias("state"))

    return F.aggregate(corners, start, walk, lambda at: at["index"])


def quantise(groups: DataFrame, column: str) -> DataFrame:
    """``column`` and ``step``: its values in order, cut into 32 steps of about equally many groups.

    One task sorts one row for each distinct value.
    """
    counts = groups.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy(F.col(column).asc_nulls_last())) - F.col("n")
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return materialize(counts.select(column, F.floor(before * (1 << BITS) / total).cast("int").alias("step")), "steps")


def shard_documents(
    docs: DataFrame,
    shards: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
) -> DataFrame:
    """``id_col, size, text_crc32, law, shard, slot, grown_shard, curve`` for each row of ``docs``.

    ``size`` is the text's bytes in UTF-8 plus 1, and shards hold nearly equal
    sizes (the law ``bytes``). Rows with equal texts share a shard, so a shard
    may be off by half of the largest such group. ``slot`` numbers a shard's
    rows from 0 along the curve. ``grown_shard`` is null: another number of
    shards cuts the curve anew.

    A null text counts as empty. Null is a source and a language of its own.
    Repeated rows get slots of their own. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.col(lang_col).alias("lang"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("hash"),
        ),
        "sizes",
    )
    same = ["hash", "text_crc32", "size"]
    groups = materialize(
        rows.groupBy(*same)
        .agg(F.count(F.lit(1)).alias("held"), F.min("source").alias("source"), F.min("lang").alias("lang"))
        .withColumn("length", F.floor(2 * F.log2("size")).cast("int")),
        "groups",
    )
    placed = groups
    for column in ("source", "lang", "length"):
        steps = quantise(groups, column).select(F.col(column).alias("_value"), F.col("step").alias(f"{column}_step"))
        placed = placed.join(steps, placed[column].eqNullSafe(steps["_value"])).drop("_value")
    curve = curve_index(F.col("source_step"), F.col("lang_step"), F.col("length_step")).cast("long")
    key = F.shiftleft(F.col("curve"), HASH_BITS) + F.shiftrightunsigned("hash", 64 - HASH_BITS)
    placed = materialize(placed.withColumn("curve", curve).select(*same, "held", "curve", key.alias("key")), "curve")

    weights = placed.select(F.lit(0).alias("grp"), "key", (F.col("size") * F.col("held")).alias("weight"))
    total = weights.agg(F.sum("weight")).first()[0] or 0
    targets = docs.sparkSession.range(1, shards).select(
        F.lit(0).alias("grp"), F.col("id").alias("cut"), (F.col("id") * F.lit(total) / shards).alias("target")
    )
    # The texts at a cut go to the side that leaves the sizes more equal.
    nearer = F.expr("key + if(2 * (target - before) > here, 1, 0)")
    cuts = [r[0] for r in find_cuts(weights, targets, DIMENSIONS * BITS + HASH_BITS).select(nearer).collect()]
    shard = sum(((F.col("key") >= F.lit(cut)).cast("int") for cut in cuts), F.lit(0))
    sharded = rows.select("id", *same).join(placed.select(*same, "curve", "key", shard.alias("shard")), same)
    numbered = materialize(dense_ids(sharded, ["shard", "key", "id"], start=0, id_col="place"), "places")
    first = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("place") - F.col("first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )
