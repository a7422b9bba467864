"""Answers to posts: new text grown in both directions from a post's rarest known word.

All posts grow at once, several tokens in a job, so the number of jobs follows
the greatest length of an answer and not the number of posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions import grams as G
from chainloom.functions.text import END
from chainloom.operators.chain import child_ranges, hash_uniform
from chainloom.session import materialize

#: Tokens that are drawn in one job.
STEPS = 5


def keywords(lines: DataFrame, grams: DataFrame) -> DataFrame:
    """``post_id, keyword``: the token of each line with the lowest forward count above 0, the earliest of equals.

    Null where the model knows none of them.
    """
    known = grams.filter("dir = 1 and n = 1 and myval > 0").select(F.col("key").alias("ttext"), "myval")
    words = lines.select("post_id", F.posexplode_outer("tokens").alias("at", "ttext")).join(known, "ttext", "left")
    rarest = F.min(F.when(F.col("myval").isNotNull(), F.struct("myval", "at", "ttext")))
    return words.groupBy("post_id").agg(rarest["ttext"].alias("keyword"))


def grow(state: DataFrame, grams: DataFrame, direction: int, seed: int, max_tokens: int, max_context: int = G.MAX_N - 1) -> DataFrame:
    """``state`` (``post_id, near``) with ``grown``, the tokens drawn one after the other.

    ``near`` holds the tokens next to the growing end, the nearest last. Each
    token is drawn in proportion to its count after the longest history that
    has children. Growth stops at ``<END>``, which isn't kept, or after
    ``max_tokens``.
    """
    ranges = materialize(child_ranges(grams, direction), "child-ranges")
    contexts = materialize(ranges.select("ctx_key", "total", "_width").distinct(), "histories")
    state = state.select("post_id", "near", F.array().cast("array<string>").alias("grown"), F.col("near").isNull().alias("done"))
    for step in range(max_tokens):
        found = []
        for size in range(max_context, 0, -1):
            key = F.when(~F.col("done") & (F.size("near") >= size), F.array_join(F.slice("near", -size, size), G.SEP))
            own = contexts.select(F.col("ctx_key").alias(f"_k{size}"), F.struct("ctx_key", "total", "_width").alias(f"_c{size}"))
            state = state.withColumn(f"_k{size}", key).join(own, f"_k{size}", "left")
            found.append(f"_c{size}")
        draw = F.floor(hash_uniform(F.lit(seed), F.lit(direction), F.col("post_id"), F.lit(step)) * F.col("_h.total")).cast("long")
        state = state.withColumn("_h", F.coalesce(*found)).withColumn("_r", draw).select(
            "post_id", "near", "grown", "done", F.col("_h.ctx_key").alias("ctx_key"), "_r", F.floor(F.col("_r") / F.col("_h._width")).alias("_bucket")
        )
        picks = ranges.select("ctx_key", "_bucket", "next", "_lo", "_hi").alias("p")
        hit = F.expr("s.ctx_key = p.ctx_key and s._bucket = p._bucket and p._lo <= s._r and s._r < p._hi")
        grows = F.expr(f"next is not null and next != '{END}'")
        state = state.alias("s").join(picks, hit, "left").select(
            "post_id",
            F.when(grows, F.slice(F.array_append("near", F.col("next")), -F.least(F.size("near") + 1, F.lit(max_context)), max_context))
            .otherwise(F.col("near"))
            .alias("near"),
            F.when(grows, F.array_append("grown", F.col("next"))).otherwise(F.col("grown")).alias("grown"),
            (~F.coalesce(grows, F.lit(False))).alias("done"),
        )
        if step % STEPS == STEPS - 1 or step == max_tokens - 1:
            state = materialize(state, "growing")
            if state.filter("not done").isEmpty():
                break
    return state.select("post_id", "grown")


def generate_replies(lines: DataFrame, grams: DataFrame, seed: int = 7, max_tokens: int = 50) -> DataFrame:
    """``post_id, keyword, keyword_pos, reply`` for each of ``lines`` (``post_id, tokens``, one per post).

    From the keyword, text grows to the left by reverse grams and then to the
    right by forward grams. A post without a known token gets an empty reply.
    The same seed gives the same replies.
    """
    start = materialize(keywords(lines, grams), "keywords")
    left = grow(start.select("post_id", F.expr("if(keyword is null, null, array(keyword))").alias("near")), grams, -1, seed, max_tokens)
    begun = materialize(
        start.join(left, "post_id").withColumn(
            "begun", F.when(F.col("keyword").isNotNull(), F.array_append(F.reverse("grown"), F.col("keyword")))
        ),
        "begun-replies",
    )
    near = F.slice("begun", -F.least(F.size("begun"), F.lit(G.MAX_N - 1)), G.MAX_N - 1)
    right = grow(begun.select("post_id", F.when(F.col("begun").isNotNull(), near).alias("near")), grams, 1, seed, max_tokens)
    return begun.drop("grown").join(right, "post_id").select(
        "post_id",
        "keyword",
        F.when(F.col("keyword").isNotNull(), F.size("begun")).cast("int").alias("keyword_pos"),
        F.coalesce(F.concat("begun", "grown"), F.array().cast("array<string>")).alias("reply"),
    )
