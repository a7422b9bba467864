"""Connected components of a graph too large for one machine.

Edges are rewritten until every node points straight at the least node of its
component: first each node's greater neighbours, then its lesser ones, are
linked to its least neighbour. The number of passes grows with the logarithm
of the longest chain. Each pass is written to the shared checkpoint folder, so
a lost executor costs one pass at most. Least neighbours are aggregated before
the shuffle and joined back from a written table, so that adaptive execution
can split a node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.session import discard, materialize


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one edge down at most, and none has edges both up and down."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionAll(
        edges.select(F.col("lo").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up"))
    )
    nodes = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.filter("down + up > 1").isEmpty()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node with an edge to another; the component is its least node.

    ``edges`` has two columns of longs in any order; repeats, loops and nulls
    are allowed. An empty table gives an empty table.
    """
    links = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    current = materialize(links.filter("lo < hi").distinct(), "links")
    while not _settled(current):
        both = current.unionByName(current.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = materialize(both.groupBy("hi").agg(F.min("lo").alias("least")), "least")
        up = both.filter("lo > hi").join(least, "hi")
        raised = materialize(up.select(F.col("lo").alias("hi"), F.least("hi", "least").alias("lo")).distinct(), "links")
        discard(current, least)
        least = materialize(raised.groupBy("hi").agg(F.min("lo").alias("least")), "least")
        down = raised.join(least, "hi")
        current = materialize(
            down.select(F.expr("if(lo = least, hi, lo)").alias("hi"), F.col("least").alias("lo")).distinct(), "links"
        )
        discard(raised, least)
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionAll(roots)
