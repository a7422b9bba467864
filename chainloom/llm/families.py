"""Exact near-duplicate links of texts, from candidates that share a band.

Texts whose sketches agree in a whole band may be near copies. Comparing all
pairs of a band would grow with the square of a group of copies, so each
band's texts are first tied to one of them, which gives *families* of texts.
Inside a family every pair is then compared on its full shingle sets, as
products of small matrices in blocks, and only the links that join further
texts leave the task. A family too large for one task is cut into blocks, and
each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainloom.llm.words import flat_texts, shingles, word_hashes
from chainloom.session import materialize

BLOCK_SHINGLES = 1 << 19
BLOCK_TEXTS = 1024


def band_ties(keys: DataFrame) -> DataFrame:
    """``a, b``: each text of a band tied to one text of the band, without repeats.

    ``keys`` has ``id``, ``band`` and ``value``, longs. The text the others are
    tied to differs from band to band, so no single one decides for a group.
    """
    masked = F.col("id").bitwiseXOR(F.shiftright(F.xxhash64("band"), 2))
    shared = materialize(
        keys.groupBy("band", "value").agg(F.min(masked).alias("head"), F.count(F.lit(1)).alias("n")).filter("n > 1"),
        "bands",
    ).select("band", "value", F.col("head").bitwiseXOR(F.shiftright(F.xxhash64("band"), 2)).alias("a"))
    return keys.join(shared, ["band", "value"]).select("a", F.col("id").alias("b")).filter("a != b").distinct()


def sorted_ties(keys: DataFrame) -> DataFrame:
    """``a, b``: links that join all rows of ``keys`` (``id, key``, longs) with an equal key, maybe repeated.

    So every id that shares a key with another row is in a link, if only with
    itself where that row has the same id. Of the other ids, only those at the
    edges of a task are, with themselves.

    One shuffle by range puts equal keys side by side and spreads a very
    common key over several tasks. Each task ties the rows of a key to the
    first one; the keys at its edges, which may go on in the next task, are
    tied across tasks at the end, from two rows a task.
    """

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(a, b, edge):
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(edge, pa.int64())], ["a", "b", "edge"])

        first = last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, own = batch.column("key").to_numpy(), batch.column("id").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            heads = own[starts]
            tied = np.ones(len(key), bool)
            tied[starts] = False
            if last and last[0] == key[0]:
                heads[0], tied[0] = last[1], True
            first, last = first or (key[0], heads[0]), (key[-1], heads[-1])
            head = np.repeat(heads, np.diff(np.append(starts, len(key))))
            # Of the rows that repeat an id, one is enough.
            tied[1:] &= ~(tied[:-1] & (own[1:] == own[:-1]) & (key[1:] == key[:-1]))
            yield rows(head[tied], own[tied], [None] * int(tied.sum()))
        if first:
            edges = [first, last]
            yield rows([h for _, h in edges], [h for _, h in edges], [k for k, _ in edges])

    # The task that a row comes from lets rows with equal keys and ids go to several tasks.
    salted = keys.select("id", "key", F.spark_partition_id().alias("salt"))
    placed = salted.repartitionByRange("key", "id", "salt").select("id", "key").sortWithinPartitions("key", "id")
    ties = materialize(placed.mapInArrow(tie, "a bigint, b bigint, edge bigint"), "ties")
    across = ties.filter("edge is not null").withColumn("a", F.min("a").over(Window.partitionBy("edge")))
    return ties.filter("edge is null").unionByName(across).select("a", "b")


def in_blocks(members: DataFrame) -> DataFrame:
    """``members`` (``id, family, n``) with the pairs of blocks, ``left`` and ``right``, each takes part in.

    ``n`` is a text's number of shingles. A family within the limits of one
    block gives one pair.
    """
    sizes = materialize(
        members.groupBy("family")
        .agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("texts"))
        .select(
            "family",
            F.ceil(F.greatest(F.col("total") / BLOCK_SHINGLES, F.col("texts") / BLOCK_TEXTS)).cast("int").alias("blocks"),
        ),
        "family-sizes",
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.explode(F.expr("if(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x != own))"))
    return (
        members.join(sizes, "family")
        .withColumn("own", own)
        .withColumn("other", others)
        .select("id", "family", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    )


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every pair of sorted sets of hashes."""
    m = len(sets)
    if m == 2:
        both = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle that only one text has cannot be in an intersection.
    shared = np.cumsum(held > 1) - 1
    keep = held[column] > 1
    owner, column = owner[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((m, m), np.float64)
    step = max(1, (1 << 22) // m)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [low, low + step])
        dense = np.zeros((m, min(step, int(column[-1]) + 1 - low)), np.float32)
        dense[owner[a:b], column[a:b] - low] = 1
        counts += dense @ dense.T
    np.fill_diagonal(counts, [len(s) for s in sets])
    return counts.astype(np.int64)


def least_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the least row reachable from it."""
    label = np.full(len(linked), -1)
    for first in range(len(linked)):
        if label[first] < 0:
            front = np.array([first])
            while len(front):
                label[front] = first
                front = np.flatnonzero(linked[front].any(axis=0) & (label < 0))
    return label


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(a, b)`` that join the texts with ``100 * common >= percent * union``, fewer than texts."""
    common = common_counts(sets)
    sizes = np.diag(common)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    label = least_linked(linked)
    apart = label != np.arange(len(label))
    return ids[label[apart]], ids[apart]


def verified_links(texts: DataFrame, width: int, percent: int, lower: bool) -> DataFrame:
    """``a, b``: links that join all texts of a family which are near copies of each other.

    ``texts`` has ``id``, ``family``, ``left``, ``right`` and ``text``. Two
    texts are linked when 100 times the number of distinct runs of ``width``
    words they share is at least ``percent`` times the number either has.
    """

    def compare(table: pa.Table) -> pa.Table:
        column = table.column("text").combine_chunks()
        values, bounds = shingles(*word_hashes(*flat_texts(column), lower=lower), width)
        sets = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        a, b = link_sets(table.column("id").to_numpy(), sets, percent)
        return pa.table({"a": a, "b": b})

    return texts.groupBy("family", "left", "right").applyInArrow(compare, "a bigint, b bigint")
