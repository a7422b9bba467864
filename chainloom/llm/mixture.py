"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the mix, measured in words. A source whose target
is twice its size or less is taken in whole copies first, and what is left of
the target is drawn: every document gets a random number, the ranking variable
is the odds of that number over the odds of the wanted inclusion chance, and
the documents with the least values are taken until the target is reached.
This gives a sample of fixed size with the wanted chances, without replacement.
Longer documents of a source have the higher chances (see :func:`inclusion_chance`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainloom.llm.cuts import find_cuts
from chainloom.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Most copies of one document in the mix.
MOST_COPIES = 2
KEY_BITS = 60
#: The number of words at which a document's length counts half.
HALF_WORDS = 100


def word_count(text: Column) -> Column:
    """The number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def length_score(size: Column) -> Column:
    """0 to 999, rising with the number of words; a whole number, so that sums do not depend on their order."""
    return F.floor(size * 1000 / (size + HALF_WORDS)).cast("long")


def inclusion_chance(share: Column, size: Column, mean_score: Column) -> Column:
    """A document's chance to be drawn when ``share`` of its source's words is wanted.

    It is ``share``, more for long documents and less for short ones, always
    between 0 and 1. With the source's mean score by word, the expected number
    of drawn words is exactly the wanted one.
    """
    return share + F.least(share, 1 - share) * (length_score(size) - mean_score) / 1000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], percent: int) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share ``percent`` of all sizes. No target exceeds ``MOST_COPIES`` times its source's size; the
    excess is shared anew among the others by weight until none does.

    The sources are sorted in one task: there is one small row for each.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))).cast("int")
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    # A source is filled up when the level, words per unit of weight, reaches its most words per weight.
    # Sources fill up in ascending order of that ratio, so the level follows from running sums.
    weighed = weighed.withColumn("most", F.lit(float(MOST_COPIES)) * F.col("source_size")).withColumn(
        "ratio", F.col("most") / F.col("weight")
    )
    everyone = Window.partitionBy(F.lit(0))
    rising = everyone.orderBy("ratio", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.coalesce(F.sum("most").over(rising), F.lit(0.0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(rising), F.lit(0.0))
    level = (F.lit(percent / 100) * F.sum("source_size").over(everyone) - filled) / open_weight
    leveled = weighed.withColumn("level", level)
    # The first source that the level does not fill decides; if all are full, there is none.
    final = F.min(F.when(F.col("level") < F.col("ratio"), F.struct("ratio", "level"))).over(everyone)["level"]
    return leveled.withColumn("final", final).select(
        "source",
        "source_size",
        F.when(F.col("final").isNull(), F.col("most"))
        .otherwise(F.least("most", F.col("final") * F.col("weight")))
        .alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: tuple[int, ...] = (5, 2, 1),
    percent: int = 150,
    seed: int = 7,
) -> DataFrame:
    """``id_col, source, size, source_size, target, copies, taken`` for each row of ``docs``.

    ``size`` counts the words of the text and ``taken`` is ``copies`` times
    it, 0 to 2 times. A source's taken words fall short of its target by less
    than its smallest document that is not in the last draw. The draw
    depends on the ids and ``seed`` alone, so that reruns agree.

    A null text has size 0, and documents of size 0 take 0 words. Null is a
    source of its own. Rows that are equal in id and source are drawn
    together. Other columns are ignored.
    """
    rows = materialize(
        docs.select(
            F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
        ),
        "sizes",
    )
    sizes = materialize(
        rows.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.sum(F.col("size") * length_score(F.col("size"))).alias("score")
        ),
        "source-sizes",
    )
    scores = sizes.select(F.col("source").alias("_of"), F.coalesce(F.col("score") / F.nullif("source_size", F.lit(0)), F.lit(0.0)).alias("mean_score"))
    targets = source_targets(sizes.drop("score"), weights, percent)
    plan = materialize(
        targets.join(scores, F.col("source").eqNullSafe(F.col("_of")))
        .drop("_of")
        .withColumn("whole", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("share", F.coalesce(F.col("rest") / F.nullif("source_size", F.lit(0)), F.lit(0.0))),
        "targets",
    )
    # The odds over the wanted odds, pressed into whole numbers that keep their order.
    draw = (F.shiftright(F.xxhash64("id", F.lit(seed)), 11).bitwiseAND((1 << 53) - 1) + 0.5) / float(1 << 53)
    chance = inclusion_chance(F.col("share"), F.col("size"), F.col("mean_score"))
    odds = draw / (1 - draw) * (1 - chance) / chance
    key = F.least(F.floor(odds / (1 + odds) * float(1 << KEY_BITS)).cast("long"), F.lit((1 << KEY_BITS) - 1))
    ranked = materialize(
        rows.join(plan.hint("shuffle_hash"), rows["source"].eqNullSafe(plan["source"]))
        .select("id", rows["source"], "size", "source_size", "target", "whole", F.when(F.col("share") > 0, key).alias("key")),
        "ranked",
    )
    drawn = ranked.filter("key is not null and size > 0").select(F.col("source").alias("grp"), "key", F.col("size").alias("weight"))
    wanted = plan.filter("share > 0").select(F.col("source").alias("grp"), F.lit(0).alias("cut"), F.col("rest").alias("target"))
    cuts = find_cuts(drawn, wanted, KEY_BITS).select(
        F.col("grp"), F.col("key").alias("last"), (F.col("target") - F.col("before")).alias("gap")
    )
    # What the documents before the cut leave open goes to the one that fits it best.
    open_ = ranked.alias("d").join(cuts.alias("c"), F.expr("d.source <=> c.grp and d.key >= c.last and d.size > 0"))
    best = open_.groupBy("c.grp").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "key", "id", F.col("size").alias("fit"), "gap")).alias("b"))
    closing = best.filter("abs(b.fit - b.gap) < b.gap").select("grp", F.col("b.key").alias("last_key"), F.col("b.id").alias("last_id"))
    ends = materialize(cuts.alias("c").join(closing.alias("b"), F.expr("c.grp <=> b.grp"), "left").select("c.grp", "last", "last_key", "last_id"), "ends")
    extra = F.coalesce((F.col("key") < F.col("last")) | ((F.col("key") == F.col("last_key")) & F.col("id").eqNullSafe(F.col("last_id"))), F.lit(False))
    return (
        ranked.join(ends, ranked["source"].eqNullSafe(ends["grp"]), "left")
        .withColumn("copies", (F.col("whole") + extra.cast("long")).cast("int"))
        .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def take_copies(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as ``mix`` says (see :func:`mix_sources`), also without an id."""
    copies = (
        mix.filter("copies > 0")
        .select(F.col(id_col).alias("_id"), F.col("source").alias("_source"), F.col("copies").alias("_copies"))
        .distinct()
    )
    return (
        docs.join(copies, docs[id_col].eqNullSafe(F.col("_id")) & docs[source_col].eqNullSafe(F.col("_source")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )
