"""Removal of every long byte string that occurs twice in a corpus.

A string of ``length`` bytes is dealt by its *anchor*, the run of ``GRAM`` bytes
in it with the least hash. Equal strings have equal anchors, so only stretches
around anchors that occur twice are compared, and equal stretches only once.
The stretches of an anchor form a bucket of suffixes. Buckets are sorted in
blocks of a few megabytes, with ties resolved by difference-cover ranks
(:mod:`chainloom.llm.suffixes`), and neighbours in the order are compared byte
by byte. An anchor with too many different stretches for one task is resolved
start by start instead: digests of its strings are counted across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.llm.suffixes import repeated_starts
from chainloom.llm.words import CHUNK_BYTES, _BYTE, chunks, flat_texts, mix, powers
from chainloom.session import discard, materialize

GRAM = 64
#: Bytes of stretches that are sorted together.
BLOCK_BYTES = 2 << 20
#: An anchor with more different stretches than this is spread over several tasks.
BUCKET_STRETCHES = 8192


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``first, last, hash``: the runs of starts of ``length`` bytes that share an anchor, and its hash.

    ``offsets`` has the ``n + 1`` bounds of the texts in ``data``; a start's
    bytes all lie in one text.
    """
    open_at = offsets[:-1][np.diff(offsets) >= length]
    if not len(open_at):
        return offsets[:0], offsets[:0], np.zeros(0, np.int64)
    close_at = offsets[1:][np.diff(offsets) >= length] - length + 1
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:-1], out=total[1:])
    hashes = mix((total[GRAM:] - total[:-GRAM]) * down[: len(data) - GRAM + 1])
    # Least hash first, then the first place: both depend only on the bytes of a string.
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width = length - GRAM + 1
    rows = np.full((len(ranked) // width + 1) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
    rows[: len(ranked)] = ranked
    rows = rows.reshape(-1, width)
    up_to = np.minimum.accumulate(rows, axis=1).reshape(-1)
    from_on = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    count = len(data) - length + 1
    least = np.minimum(from_on[:count], up_to[width - 1 : width - 1 + count]) & np.uint64(0xFFFFFFFF)
    inside = np.zeros(count + 1, np.int8)
    inside[open_at] += 1
    inside[close_at] -= 1
    starts = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    anchor = least[starts]
    edge = np.flatnonzero((np.diff(starts) != 1) | (anchor[1:] != anchor[:-1]))
    first = np.concatenate([[0], edge + 1])
    last = np.append(edge, len(starts) - 1)
    return starts[first], starts[last], hashes[anchor[first].astype(np.int64)].view(np.int64)


def find_anchors(texts: DataFrame, length: int) -> DataFrame:
    """``no, first, last, anchor`` for each run of starts in ``texts`` (``no, body``) with a common anchor."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_texts(batch.column(1))
            for low, high in chunks(offsets):
                # A very long text is read in pieces that overlap by one string.
                for piece in range(offsets[low], max(offsets[high] - length, offsets[low]) + 1, CHUNK_BYTES):
                    end = min(offsets[high], piece + CHUNK_BYTES + length - 1)
                    bounds = np.clip(offsets[low : high + 1], piece, end) - piece
                    first, last, anchor = anchor_runs(data[piece:end], bounds, length)
                    text = np.searchsorted(offsets[low : high + 1], first + piece, "right") - 1 + low
                    columns = [batch.column(0).take(pa.array(text)), pa.array((first + piece - offsets[text]).astype(np.int32))]
                    columns += [pa.array((last + piece - offsets[text]).astype(np.int32)), pa.array(anchor)]
                    yield pa.RecordBatch.from_arrays(columns, ["no", "first", "last", "anchor"])

    return texts.select("no", "body").mapInArrow(scan, "no bigint, first int, last int, anchor bigint")


def sort_buckets(stretches: DataFrame, length: int) -> DataFrame:
    """``stretch, first, last``: the starts in each stretch whose string another stretch holds too.

    ``stretches`` has ``anchor``, ``stretch`` (a digest) and ``bytes``.
    """

    def compare(table: pa.Table) -> pa.RecordBatch:
        data, offsets = flat_texts(table.column("bytes").combine_chunks())
        counts = np.diff(offsets) - length + 1
        of = np.repeat(np.arange(len(counts)), counts)
        starts = offsets[of] + np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        found = np.flatnonzero(repeated_starts(data, starts, length))
        edge = np.flatnonzero((np.diff(found) != 1) | (of[found[1:]] != of[found[:-1]]))
        first, last = found[np.append(0, edge + 1)[: len(found)]], found[np.append(edge, len(found) - 1)[: len(found)]]
        names = table.column("stretch").combine_chunks().take(pa.array(of[first]))
        places = [pa.array((starts[x] - offsets[of[x]]).astype(np.int32)) for x in (first, last)]
        return pa.RecordBatch.from_arrays([names, *places], ["stretch", "first", "last"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column("bytes").nbytes
            if size >= BLOCK_BYTES:
                table = pa.Table.from_batches(held)
                anchors = table.column("anchor").to_numpy()
                # The last anchor may go on in the next batch.
                cut = int(np.searchsorted(anchors, anchors[-1]))
                if cut:
                    yield compare(table.slice(0, cut))
                    held = table.slice(cut).combine_chunks().to_batches()
                    size = sum(b.column("bytes").nbytes for b in held)
        if held:
            yield compare(pa.Table.from_batches(held))

    dealt = stretches.select("anchor", "stretch", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(blocks, "stretch binary, first int, last int")


def count_strings(stretches: DataFrame, length: int) -> DataFrame:
    """The same as :func:`sort_buckets` for any number of stretches, from digests of all their strings."""
    starts = stretches.select("stretch", "bytes", F.explode(F.expr(f"sequence(0, length(bytes) - {length})")).alias("first"))
    strings = starts.select(
        "stretch", "first", F.unhex(F.md5(F.substring("bytes", F.col("first") + 1, F.lit(length)))).alias("string")
    )
    twice = strings.groupBy("string").agg(F.count(F.lit(1)).alias("held")).filter("held > 1").select("string")
    return strings.join(twice, "string").select("stretch", "first", F.col("first").alias("last"))


def remove_repeated_bytes(
    docs: DataFrame, *results: Column, length: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col`` and ``results`` for each row of ``docs``, without the bytes of any string that occurs twice.

    A byte goes when a string of ``length`` bytes around it also starts anywhere
    else, in the same text or another one. ``results`` are expressions over
    ``body`` (the text's UTF-8 bytes), ``spans`` (the removed runs in order,
    ``first`` and ``stop``) and ``kept`` (the bytes that are left, which may cut
    a character); by default all three. They are worked out once for equal texts.

    A null text is empty. Texts shorter than ``length`` stay whole. A repeated
    row is a copy like any other, so both go. Rows without an id are treated
    like all others. Other columns are ignored, and an empty table gives an
    empty table.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))
    rows = rows.withColumn("name", F.unhex(F.md5("body")))
    texts = materialize(
        rows.groupBy("name")
        .agg(F.first("body").alias("body"), F.count(F.lit(1)).alias("held"))
        .withColumn("no", F.monotonically_increasing_id()),
        "texts",
    )
    runs = materialize(find_anchors(texts, length), "anchors")
    shared = materialize(
        runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor"), "shared-anchors"
    )
    picks = runs.join(shared, "anchor").groupBy("no").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("picks"))
    cut = F.expr(
        "inline(transform(picks, p -> named_struct('begin', p.first, 'anchor', p.anchor,"
        f" 'bytes', substring(body, p.first + 1, p.last - p.first + {length}))))"
    )
    places = materialize(
        texts.select("no", "body").join(picks, "no").select("no", cut).withColumn("stretch", F.unhex(F.md5("bytes"))), "stretches"
    )
    discard(runs, shared)
    # Equal stretches have the same anchor, and all of their strings repeat.
    distinct = materialize(
        places.groupBy("stretch").agg(F.first("anchor").alias("anchor"), F.first("bytes").alias("bytes"), F.count(F.lit(1)).alias("held")),
        "distinct-stretches",
    )
    sizes = materialize(distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "bucket-sizes")
    several = distinct.join(sizes, "anchor")
    whole = distinct.filter("held > 1").select(
        "stretch", F.lit(0).alias("first"), (F.length("bytes") - length).cast("int").alias("last")
    )
    found = materialize(
        whole.unionByName(sort_buckets(several.filter(F.col("n") <= BUCKET_STRETCHES), length)).unionByName(
            count_strings(several.filter(F.col("n") > BUCKET_STRETCHES), length)
        ),
        "repeated-stretches",
    )
    spans = (
        places.select("no", "begin", "stretch")
        .join(found, "stretch")
        .groupBy("no")
        .agg(
            F.collect_list(
                F.struct((F.col("begin") + F.col("first")).alias("first"), (F.col("begin") + F.col("last") + length).alias("stop"))
            ).alias("found")
        )
    )
    cleaned = materialize(
        texts.join(spans, "no", "left")
        .withColumn("found", F.expr(f"if(held > 1 and length(body) >= {length}, array(named_struct('first', 0, 'stop', length(body))), found)"))
        .transform(without_spans)
        .select("name", *(results or ("body", "spans", "kept"))),
        "cleaned-texts",
    )
    discard(texts, places, distinct, sizes, found)
    return rows.select(F.col("id").alias(id_col), "name").join(cleaned, "name").drop("name")


def without_spans(texts: DataFrame) -> DataFrame:
    """``texts`` with ``spans``, the runs of ``found`` (which may overlap) joined, and ``kept``, the other bytes of ``body``."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            body, found = batch.column(1), batch.column(2)
            data, offsets = flat_texts(body)
            of = np.repeat(np.arange(len(body)), found.value_lengths().to_numpy())
            first, stop = (found.flatten().field(k).to_numpy() + offsets[of] for k in (0, 1))
            depth = np.zeros(len(data) + 1, np.int32)
            np.add.at(depth, first, 1)
            np.add.at(depth, stop, -1)
            gone = np.cumsum(depth) > 0
            edge = np.zeros(len(data) + 1, bool)
            edge[offsets] = True
            opens = gone[:-1] & edge[:-1]
            opens[1:] |= gone[1:-1] & ~gone[:-2]
            closes = gone[:-1] & (edge[1:] | ~gone[1:])
            opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            bounds = np.searchsorted(opens, offsets)
            start = offsets[np.searchsorted(offsets, opens, "right") - 1]
            runs = pa.StructArray.from_arrays([pa.array((x - start).astype(np.int32)) for x in (opens, closes)], ["first", "stop"])
            left = np.concatenate([[0], np.cumsum(~gone[:-1])])[offsets]
            kept = pa.Array.from_buffers(
                pa.large_binary(), len(body), [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone[:-1]])]
            )
            columns = [batch.column(0), body, pa.ListArray.from_arrays(bounds.astype(np.int32), runs), kept.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["name", "body", "spans", "kept"])

    found = F.coalesce("found", F.expr("cast(array() as array<struct<first: int, stop: int>>)"))
    return texts.select("name", "body", found.alias("found")).mapInArrow(
        join, "name binary, body binary, spans array<struct<first: int, stop: int>>, kept binary"
    )
