"""Flat n-gram view of a stored trie.

The stored node table is an adjacency list: a node's ``par`` is the node of
the same n-gram without its last token, and ``tok`` is that last token. Nodes
1 and -1 are the forward and reverse roots, node 0 the shared root. A gram is
the token texts on the path from a direction root down to the node.

Each node climbs its parent links up to a root. Every climb is one equi-join
against the node table; nodes that reach a root leave the loop, so later joins
only carry the longer grams. Grams are usually four tokens deep at most; only a
deeper trie costs further climbs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.grams import MAX_N, SEP

SEED_NODES = (0, 1, -1)
ROOTS = (1, -1)


def _depth(node: DataFrame) -> int:
    """The length of the longest gram, ``MAX_N`` at least.

    Climbs ids alone, and takes nodes out as they reach a root. Where deeper
    nodes are left, each climb finishes some; if none does, the rest is a circle.
    """
    links = node.filter(~F.col("seq").isin(*SEED_NODES)).select("seq", "par")
    parents = links.select(F.col("seq").alias("par"), F.col("par").alias("up"))
    below, depth, before = links, 1, None
    while True:
        below = below.filter(~F.col("par").isin(*ROOTS)).join(parents, "par").select("seq", F.col("up").alias("par"))
        depth += 1
        if depth > MAX_N:
            left = below.count()
            if not left or left == before:
                return depth - 1
            before = left


def stored_grams(token: DataFrame, node: DataFrame) -> DataFrame:
    """One row per non-seed node that reaches a direction root.

    Columns: ``dir`` (1 forward, -1 reverse), ``n``, ``key`` (tokens joined by
    U+0000), ``gram``, ``seq``, ``par``, ``tok``, ``myval`` and ``path_min``,
    the smallest ``myval`` on the path from the root down to the node.
    Nodes whose parent chain is broken or leads in a circle are left out.
    """
    texts = token.select(F.col("seq").alias("tok"), F.col("ttext"))
    named = (
        node.filter(~F.col("seq").isin(*SEED_NODES))
        .select("seq", "par", "tok", "myval")
        .join(texts, "tok", "left")
    )
    parents = named.select(
        F.col("seq").alias("_up"),
        F.col("par").alias("_up_par"),
        F.col("ttext").alias("_up_text"),
        F.col("myval").alias("_up_val"),
    )
    current = named.select(
        "seq",
        "par",
        "tok",
        "myval",
        F.coalesce(F.col("ttext"), F.lit("")).alias("key"),
        F.lit(1).alias("n"),
        F.col("par").alias("_up"),
        F.col("myval").alias("path_min"),
        F.col("ttext").isNull().alias("_broken"),
    )
    at_root = F.col("_up").isin(*ROOTS)
    finished = []
    for _ in range(_depth(node) - 1):
        finished.append(current.filter(at_root))
        current = (
            current.filter(~at_root)
            .join(parents, "_up")
            .select(
                "seq",
                "par",
                "tok",
                "myval",
                F.concat_ws(SEP, F.coalesce(F.col("_up_text"), F.lit("")), F.col("key")).alias("key"),
                (F.col("n") + 1).alias("n"),
                F.col("_up_par").alias("_up"),
                F.least(F.col("path_min"), F.col("_up_val")).alias("path_min"),
                (F.col("_broken") | F.col("_up_text").isNull()).alias("_broken"),
            )
        )
    finished.append(current.filter(at_root))
    resolved = finished[0]
    for part in finished[1:]:
        resolved = resolved.unionByName(part)
    return resolved.filter(~F.col("_broken")).select(
        F.col("_up").cast("int").alias("dir"),
        F.col("n").cast("int").alias("n"),
        "key",
        F.split(F.col("key"), SEP, -1).alias("gram"),
        "seq",
        "par",
        "tok",
        "myval",
        "path_min",
    )


def nodes_with_grams(token: DataFrame, node: DataFrame) -> DataFrame:
    """Every stored node with its gram: ``dir, n, key, seq, par, tok, myval, sumval``.

    The first three are null for the seed nodes and those that reach no direction root.
    """
    grams = stored_grams(token, node).select("seq", "dir", "n", "key")
    return node.join(grams, "seq", "left").select("dir", "n", "key", "seq", "par", "tok", "myval", "sumval")


def forward_counts(grams: DataFrame) -> DataFrame:
    """``(key, n, cnt)`` of the forward grams of a flat gram table."""
    return grams.filter(F.col("dir") == 1).select("key", "n", F.col("myval").alias("cnt"))
