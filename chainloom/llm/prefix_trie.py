"""A z-fast trie of conversations: which beginnings do they share, and what does sharing save?

Conversations are strings of turns. A turn prefix is known by its *mark*, a
128-bit sum of hashes of its turns with their places. The trie is compacted:
a node stands for an edge of prefixes without branches or ends, from depth
``top`` to depth ``extent``, as spelt by its ``owner``. Nodes are stored under
the mark at their *handle*, the depth in the edge that is divisible by the
greatest power of two. A conversation finds where it leaves the trie by a
binary search over such depths, in as many joins as its length has bits.
Conversations are inserted in batches that grow, so that later ones only bring
what is new in them, and edges are expanded to one row for each prefix at the
end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainloom.llm.words import mix
from chainloom.session import discard, materialize

#: Shares of the conversations that the batches hold, the rest comes last.
BATCHES = (1 / 16, 1 / 4)
#: Ids whose digits are put together before they are sent on, as a power of two.
ID_BITS = 10

_PLACES = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)


def turn_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, depth, marks, sizes``: the mark of every prefix of a conversation and the bytes of its texts, from depth 0."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column(1)
            counts = items.value_lengths().to_numpy()
            bounds = np.concatenate([[0], np.cumsum(counts + 1)])
            later = np.ones(bounds[-1], bool)
            later[bounds[:-1]] = False
            place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts + 1)
            sums = np.zeros((3, bounds[-1]), np.uint64)
            for row, name in enumerate(("a", "b", "bytes")):
                sums[row, later] = items.flatten().field(name).to_numpy().view(np.uint64)
            sums[:2] = np.where(later, mix(sums[:2] + place.astype(np.uint64) * _PLACES), np.uint64(0))
            sums = np.cumsum(sums, axis=1, dtype=np.uint64)
            sums -= np.repeat(sums[:, bounds[:-1]], counts + 1, axis=1)
            ends = pa.py_buffer(np.arange(bounds[-1] + 1, dtype=np.int32) * 16)
            marks = pa.Array.from_buffers(pa.binary(), int(bounds[-1]), [None, ends, pa.py_buffer(np.ascontiguousarray(sums[:2].T))])
            lists = [pa.ListArray.from_arrays(bounds.astype(np.int32), x) for x in (marks, pa.array(sums[2].view(np.int64)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts.astype(np.int32)), *lists], ["conv_id", "depth", "marks", "sizes"]
            )

    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    item = F.struct(
        "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), item.alias("item"))
    if conversations is not None:
        ids = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    # Missing items only say that the conversation exists; lists leave them out.
    lists = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return lists.mapInArrow(add_up, "conv_id bigint, depth int, marks array<binary>, sizes array<bigint>")


def fattest(low: Column, high: Column) -> Column:
    """The number above ``low`` and up to ``high`` that the greatest power of two divides; 0 where ``low`` is below 0."""
    bits = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.when(low < 0, F.lit(0)).otherwise(F.call_function("shiftleft", F.call_function("shiftright", high, bits), bits))


def with_marks(nodes: DataFrame, sequences: DataFrame) -> DataFrame:
    """``nodes`` (``owner, top, extent``) with the marks at the handle, at ``top`` (``name``) and at ``extent`` (``mark``)."""
    handle = fattest(F.col("top") - 1, F.col("extent"))
    return nodes.join(sequences.select(F.col("id").alias("owner"), "marks"), "owner").select(
        "owner",
        "top",
        "extent",
        F.get("marks", handle).alias("handle"),
        F.get("marks", F.col("top")).alias("name"),
        F.get("marks", F.col("extent")).alias("mark"),
    )


def locate(batch: DataFrame, trie: DataFrame, sequences: DataFrame, longest: int) -> DataFrame:
    """``batch`` (``id, depth, marks``) with ``known``, the depth of the longest prefix in the trie.

    ``edge``, ``edge_top`` and ``edge_extent`` name the node whose edge it ends in, where it is not the edge's end.
    """
    state = batch.select("id", "depth", "marks", F.lit(-1).alias("low"), F.col("depth").alias("high"))
    nodes = trie.select("handle", F.col("top").alias("_top"), F.col("extent").alias("_extent"), F.col("mark").alias("_mark"))
    for _ in range(longest.bit_length() + 1):
        state = state.withColumn("at", F.when(F.col("low") < F.col("high"), fattest(F.col("low"), F.col("high"))))
        state = state.withColumn("handle", F.get("marks", F.col("at"))).join(nodes, "handle", "left")
        passes = F.expr("_extent <= depth and get(marks, _extent) = _mark")
        low = F.when(passes, F.col("_extent")).when(F.col("_top").isNotNull(), F.col("_top") - 1).otherwise(F.col("low"))
        high = F.when(F.col("at").isNull() | passes, F.col("high")).when(F.col("_top").isNotNull(), low).otherwise(F.col("at") - 1)
        state = state.select("id", "depth", "marks", low.alias("low"), high.alias("high"))
    edges = trie.select("name", F.col("owner").alias("edge"), F.col("top").alias("edge_top"), F.col("extent").alias("edge_extent"))
    spelt = sequences.select(F.col("id").alias("edge"), F.col("marks").alias("other"))
    left = state.withColumn("name", F.when(F.col("low") < F.col("depth"), F.get("marks", F.col("low") + 1)))
    shared = "size(filter(sequence(edge_top, least(edge_extent, depth)), d -> get(marks, d) = get(other, d)))"
    return (
        left.join(edges, "name", "left")
        .join(spelt, "edge", "left")
        .withColumn("known", F.expr(f"low + if(edge is null, 0, {shared})").cast("int"))
        .select("id", "depth", "marks", "known", "edge", "edge_top", "edge_extent")
    )


def insert(trie: DataFrame, batch: DataFrame, sequences: DataFrame, longest: int) -> DataFrame:
    """The trie with the sequences of ``batch``, written."""
    found = materialize(locate(batch, trie, sequences, longest), "located")
    edge = {"edge": "owner", "edge_top": "top", "edge_extent": "extent"}
    cuts = found.filter("edge is not null").groupBy(*edge).agg(F.sort_array(F.collect_set("known")).alias("cuts"))
    cuts = materialize(cuts.withColumnsRenamed(edge), "cut-edges")
    pieces = cuts.withColumn("cuts", F.array_append("cuts", F.col("extent"))).select(
        "owner", F.expr("inline(transform(cuts, (c, k) -> named_struct('top', if(k = 0, top, get(cuts, k - 1) + 1), 'extent', c)))")
    )
    steps = found.filter("known < depth").select(
        "id", "known", F.explode(F.expr("transform(sequence(known + 1, depth), d -> struct(d as at, get(marks, d) as mark, get(marks, d + 1) as next))")).alias("s")
    ).select("id", "known", "s.*")
    # A node ends where a sequence does, or where the next turns differ.
    ends = steps.groupBy("mark").agg(F.expr("bool_or(next is null) or min(next) < max(next)").alias("ends")).filter("ends")
    path = Window.partitionBy("id").orderBy("at")
    grown = (
        steps.join(ends.select("mark"), "mark")
        .withColumn("top", F.coalesce(F.lag("at").over(path), F.col("known")) + 1)
        .groupBy("mark")
        .agg(F.min(F.struct(F.col("id").alias("owner"), "top", F.col("at").alias("extent"))).alias("node"))
        .select("node.*")
    )
    whole = trie.join(cuts, ["owner", "top", "extent"], "left_anti").select("owner", "top", "extent")
    larger = materialize(with_marks(whole.unionByName(pieces).unionByName(grown), sequences), "trie")
    discard(trie, found, cuts)
    return larger


def digest_members(paths: DataFrame) -> DataFrame:
    """``mark, ends_sha256``: for each whole conversation, a digest of the ids of all that equal it, ascending and comma-joined."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A digest takes its input in order, so one task reads the ids of a conversation, a piece at a time.
        last, state = None, None
        for batch in batches:
            marks, made = [], []
            for mark, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if mark != last:
                    if last is not None:
                        marks.append(last)
                        made.append(state.hexdigest())
                    last, state = mark, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(marks, pa.binary()), pa.array(made, pa.string())], ["mark", "ends_sha256"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], ["mark", "ends_sha256"])

    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    parts = paths.select("conv_id", F.get("marks", F.col("depth")).alias("mark"), F.shiftright("conv_id", ID_BITS).alias("part"))
    parts = parts.groupBy("mark", "part").agg(ids.alias("ids"))
    return parts.repartition("mark").sortWithinPartitions("mark", "part").select("mark", "ids").mapInArrow(
        digest, "mark binary, ends_sha256 string"
    )


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``, and ``conversations`` lists
    ids that may have no turns. A conversation is its turns in the order of
    ``turn``, null first and ties in an order that depends on their content. The
    columns are those of a tree: ``conv_id``, the least member; ``depth``;
    ``parent_conv_id``; ``n_convs``, the members; ``n_children``; ``n_leaves``,
    the nodes without children at or below; ``saved_tokens``, the bytes of last
    texts at or below that members share with an earlier one; ``ends_sha256``, a
    digest of the ids of members that end here.

    A null role or text is empty. Rows without a ``conv_id`` are left out, and a
    repeated row is a turn more. Other columns are ignored. Without any
    conversation there is no row.
    """
    paths = materialize(turn_paths(turns, conversations), "paths")
    end = F.get("marks", F.col("depth")).alias("mark")
    firsts = paths.groupBy(end).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("convs")).drop("mark")
    sequences = materialize(paths.join(firsts, "conv_id").withColumnRenamed("conv_id", "id"), "sequences")
    row = sequences.agg(F.min("id"), F.max("depth")).first()
    longest = row[1] or 0
    root = sequences.filter(F.col("id") == row[0]).select(F.col("id").alias("owner"), F.lit(0).alias("top"), F.lit(0).alias("extent"))
    trie = materialize(with_marks(root, sequences), "trie")
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    for low, high in zip((0, *BATCHES), (*BATCHES, 1)):
        trie = insert(trie, sequences.filter((share >= low) & (share < high)), sequences, longest)

    steps = sequences.select("id", "convs", "depth", "sizes", F.explode("marks").alias("mark"))
    passed = materialize(
        steps.join(trie.select("mark", "top", "extent"), "mark").select(
            "id", "convs", "depth", "mark", "extent", F.expr("get(sizes, extent) - if(top = 0, 0, get(sizes, top - 1))").alias("bytes")
        ),
        "passed-nodes",
    )
    members = materialize(passed.groupBy("mark").agg(F.sum("convs").alias("n_convs"), F.min("id").alias("conv_id")), "members")
    path = Window.partitionBy("id").orderBy("extent")
    below = Window.partitionBy("id").orderBy(F.desc("extent"))
    walked = passed.join(members, "mark").select(
        "mark",
        "n_convs",
        "conv_id",
        F.lag("mark").over(path).alias("parent"),
        F.lag("conv_id").over(path).alias("parent_conv_id"),
        # What a member shares at or below a node, if it is not the first one there.
        F.sum(F.expr("bytes * (convs - if(id = conv_id, 1, 0))")).over(below).alias("saved"),
        # The last node of a path is a leaf if nobody goes on.
        F.max(F.expr("if(extent = depth and n_convs = convs, 1, 0)")).over(below).alias("leaf"),
    )
    nodes = materialize(
        walked.groupBy("mark", "n_convs", "conv_id").agg(
            F.min("parent").alias("parent"),
            F.min("parent_conv_id").alias("parent_conv_id"),
            F.sum("saved").alias("saved"),
            F.sum("leaf").alias("n_leaves"),
        ),
        "nodes",
    )
    children = nodes.groupBy(F.col("parent").alias("mark")).agg(F.count(F.lit(1)).alias("children"))
    edges = (
        trie.select("mark", "owner", "top", "extent")
        .join(nodes, "mark")
        .join(children, "mark", "left")
        .join(digest_members(paths), "mark", "left")
        .join(sequences.select(F.col("id").alias("owner"), "sizes"), "owner")
        .select("*", F.explode(F.sequence("top", "extent")).alias("depth"))
    )
    return edges.select(
        "conv_id",
        F.col("depth").cast("long"),
        F.expr("if(depth = top, parent_conv_id, conv_id)").alias("parent_conv_id"),
        "n_convs",
        F.expr("if(depth = extent, coalesce(children, 0), 1)").cast("long").alias("n_children"),
        F.col("n_leaves").cast("long"),
        F.expr("saved - if(depth = top, 0, (n_convs - 1) * (get(sizes, depth - 1) - if(top = 0, 0, get(sizes, top - 1))))").cast("long").alias("saved_tokens"),
        F.expr("if(depth = extent and ends_sha256 is not null, ends_sha256, sha2('', 256))").alias("ends_sha256"),
    )
