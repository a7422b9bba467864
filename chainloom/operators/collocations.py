"""Word pairs that stand together more, or less, often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.session import materialize


def collocations(lines: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``left_token, right_token, cnt, expected, g2`` for each pair of neighbouring tokens.

    ``g2`` is the log-likelihood ratio of the table "starts with the left token
    or not" by "ends in the right one or not". Pairs are added up before they
    meet the sums of their tokens, so a common token is one row for each partner.
    """
    steps = F.expr(
        f"if(size({tokens_col}) < 2, array(), transform(sequence(0, size({tokens_col}) - 2),"
        f" i -> struct(get({tokens_col}, i) as left_token, get({tokens_col}, i + 1) as right_token)))"
    )
    pairs = materialize(
        lines.select(F.inline(steps)).groupBy("left_token", "right_token").agg(F.count(F.lit(1)).alias("cnt")), "pairs"
    )
    starts = materialize(pairs.groupBy("left_token").agg(F.sum("cnt").alias("r")), "pair-starts")
    ends = materialize(pairs.groupBy("right_token").agg(F.sum("cnt").alias("s")), "pair-ends")
    total = starts.agg(F.sum("r")).first()[0] or 0

    def cell(count: str, row: str, column: str) -> str:
        return f"if({count} = 0, 0D, {count} * ln({count} / (({row}) * cast({column} as double) / n)))"

    ratio = " + ".join(
        [cell("cnt", "r", "s"), cell("(r - cnt)", "r", "(n - s)"), cell("(s - cnt)", "n - r", "s"), cell("(n - r - s + cnt)", "n - r", "(n - s)")]
    )
    return (
        pairs.join(starts, "left_token")
        .join(ends, "right_token")
        .withColumn("n", F.lit(total).cast("long"))
        .select("left_token", "right_token", "cnt", F.expr("r * cast(s as double) / n").alias("expected"), F.expr(f"2 * ({ratio})").alias("g2"))
    )
