"""Removal of passages of several lines that repeat across a corpus.

Texts are cut into chunks of a few lines where a rolling hash over the last
lines' hashes says so, so that what stands before a passage does not move the
cuts inside it. A chunk reaches to the first line of the next one. Chunks are known by
128-bit digests, and the bytes of those that repeat are compared. Equal chunks are
one, so copies are looked at once, whatever their number.

A passage can be shorter than a chunk or end inside one. So the lines of the
chunks that are left are matched two by two, and matches that go on in the same
document are joined, line by line, to the passages that it holds whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainloom.llm.lines import remove_lines
from chainloom.llm.words import chunks, flat_texts, mix
from chainloom.session import materialize

#: Lines that the rolling hash covers, and lines of a chunk on average.
WINDOW, MEAN_LINES = 3, 4
#: Size of the filter for chunks that may repeat (4 MB), and of the blocks it is made of, which Spark's bitmaps fix.
FILTER_BITS, BLOCK_BITS = 2**25, 2**15

_FACTORS = mix(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)


def chunk_starts(lines: list[bytes]) -> list[int]:
    """The lines at which chunks start: 0, and each one after ``WINDOW`` lines whose rolling hash asks for a cut."""
    hashes = np.array([crc32(line) for line in lines], np.uint64)
    inner = len(lines) - WINDOW
    if inner <= 0:
        return [0]
    rolling = sum(hashes[k : k + inner] * factor for k, factor in enumerate(_FACTORS))
    return [0, *(np.flatnonzero(mix(rolling) % np.uint64(MEAN_LINES) == 0) + WINDOW).tolist()]


def text_chunks(text: bytes) -> Iterator[tuple[int, list[bytes], bytes]]:
    """The first line, the lines and the bytes of each chunk of two lines or more that holds a word."""
    lines = text.split(b"\n")
    # The last line of a text may lack the line feed, which must not tell it from its copies.
    if not lines[-1]:
        lines.pop()
    starts = chunk_starts(lines)
    for start, stop in zip(starts, [*starts[1:], len(lines)]):
        held = lines[start : stop + 1]
        body = b"\n".join(held)
        if len(held) > 1 and body.strip():
            yield start, held, body


def digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def cut_chunks(texts: DataFrame) -> DataFrame:
    """``id, line, n_lines, chunk, pairs`` for each chunk of ``texts`` (``id, text``).

    ``line`` counts from 0, ``chunk`` is a digest of the chunk, and ``pairs``
    has one of every two neighbouring lines, null where they hold no word.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_texts(batch.column(1))
            for low, high in chunks(offsets):
                rows, places, sizes, digests, pairs = [], [], [], [], []
                for row in range(low, high):
                    for start, held, body in text_chunks(data[offsets[row] : offsets[row + 1]].tobytes()):
                        rows.append(row)
                        places.append(start)
                        sizes.append(len(held))
                        digests.append(digest(body))
                        both = map(b"\n".join, zip(held, held[1:]))
                        pairs.append([digest(x) if x.strip() else None for x in both])
                columns = [pa.array(places, pa.int32()), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), pa.array(pairs, pa.list_(pa.binary()))]
                ids = batch.column(0).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *columns], ["id", "line", "n_lines", "chunk", "pairs"])

    return texts.mapInArrow(cut, "id bigint, line int, n_lines int, chunk binary, pairs array<binary>")


def unequal_chunks(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """``chunk``: those of the ``repeated`` digests that chunks of different bytes have.

    Only bytes of chunks that may repeat are moved. They are picked by a filter of
    ``FILTER_BITS`` bits, whatever the number of digests; as it fills, more chunks are compared than need be.
    """
    slot = F.conv(F.hex(F.substring("chunk", 1, 4)), 16, 10).cast("long") % FILTER_BITS
    blocks = repeated.select(slot.alias("slot")).groupBy(F.expr(f"slot div {BLOCK_BITS}").alias("block"))
    marked = np.zeros((FILTER_BITS // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for block, bits in blocks.agg(F.bitmap_construct_agg(F.col("slot") % BLOCK_BITS)).collect():
        marked[block] = np.frombuffer(bits, np.uint8)
    marked = marked.reshape(-1)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_texts(batch.column(0))
            for low, high in chunks(offsets):
                digests, bodies = [], []
                for row in range(low, high):
                    for _, _, body in text_chunks(data[offsets[row] : offsets[row + 1]].tobytes()):
                        name = digest(body)
                        at = int.from_bytes(name[:4]) % FILTER_BITS
                        if marked[at >> 3] >> (at & 7) & 1:
                            digests.append(name)
                            bodies.append(body)
                yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(bodies, pa.binary())], ["chunk", "body"])

    bodies = texts.select("text").mapInArrow(pick, "chunk binary, body binary").distinct()
    return bodies.groupBy("chunk").count().filter("count > 1").select("chunk")


def numbered_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text`` of the rows that have both."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null and text is not null")


def find_chunks(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All chunks as :func:`cut_chunks` gives them, and each one once: ``chunk, pairs, first, several``.

    ``first`` is its first place, and ``several`` says whether it has another
    one. Should chunks of different bytes have one digest, they are left out.
    """
    found = materialize(cut_chunks(texts), "line-chunks")
    place = F.struct("id", "line")
    grouped = found.groupBy("chunk").agg(F.any_value("pairs").alias("pairs"), F.min(place).alias("first"), F.max(place).alias("last"))
    distinct = materialize(grouped.select("chunk", "pairs", "first", (F.col("last") > F.col("first")).alias("several")), "distinct-chunks")
    unequal = materialize(unequal_chunks(texts, distinct.filter("several").select("chunk")), "unequal-chunks")
    return found, distinct.join(unequal, "chunk", "left_anti")


def repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, line, n_lines, first_id, kept`` for each chunk that occurs more than once.

    ``first_id`` is the least id that holds the chunk, and ``kept`` marks its
    first place there. Neighbouring chunks share a line. Texts that are null,
    empty or of one line, and rows without an id, give no rows; repeated rows
    count as one document. Other columns are ignored.
    """
    found, distinct = find_chunks(numbered_texts(docs, id_col, text_col))
    here = F.struct("id", "line") == F.col("first")
    return (
        found.join(distinct.filter("several").select("chunk", "first"), "chunk")
        .select(F.col("id").alias(id_col), "line", "n_lines", F.col("first.id").alias("first_id"), here.alias("kept"))
        .distinct()
    )


def joined_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """``keys, line, stop``: the ``runs`` of lines of equal ``keys``, joined where they touch or overlap."""
    own = Window.partitionBy(*keys).orderBy("line", "stop")
    reached = F.max("stop").over(own.rowsBetween(Window.unboundedPreceding, -1))
    opened = runs.withColumn("opens", F.coalesce(F.col("line") > reached, F.lit(True)).cast("int"))
    return (
        opened.withColumn("run", F.sum("opens").over(own.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "run")
        .agg(F.min("line").alias("line"), F.max("stop").alias("stop"))
        .drop("run")
    )


def fewest_runs(runs: list) -> list[tuple[int, int, int, int]]:
    """``line, n_lines, first_id, first_line``: the fewest of ``runs`` that cover the same lines, cut where they overlap.

    Each has ``line, stop, first_id, shift``. None is cut to less than two
    lines: it takes a line from the one before, or shares it if that has only two.
    """
    runs, chosen, free, i = sorted(runs), [], 0, 0
    while i < len(runs):
        reach, best = max(free, runs[i][0]), runs[i]
        while i < len(runs) and runs[i][0] <= reach:
            best = max(best, runs[i], key=lambda run: run[1])
            i += 1
        line, stop, first_id, shift = best
        if stop <= free:
            continue
        line = max(line, free)
        if stop - line < 2:
            line = stop - 2
            if chosen[-1][1] > 2:
                chosen[-1] = (chosen[-1][0], chosen[-1][1] - 1, *chosen[-1][2:])
        chosen.append((line, stop - line, first_id, line - shift))
        free = stop
    return chosen


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, line, n_lines, first_id, first_line, kept`` for each passage of two lines or more that occurs before.

    Document ``first_id`` holds the whole passage from ``first_line`` on; that
    place is listed too, as ``kept``. Passages that are not kept cover every
    two neighbouring lines that occur before, with as few passages as
    possible. They overlap, by one line, only where a text joins the ends of two
    passages of two lines. Odd rows are treated as in :func:`repeated_chunks`.
    """
    chunks_found, distinct = find_chunks(numbered_texts(docs, id_col, text_col))
    pairs = distinct.select("chunk", "first", "several", F.posexplode("pairs").alias("at", "pair")).filter("pair is not null")
    place = F.struct(F.col("first.id").alias("id"), (F.col("first.line") + F.col("at")).alias("line"))
    firsts = (
        pairs.groupBy("pair")
        .agg(F.min(place).alias("origin"), F.max(place).alias("last"), F.bool_or("several").alias("several"))
        .filter("several or last > origin")
        .select("pair", "origin")
    )
    known = materialize(pairs.select("chunk", "at", "pair").join(materialize(firsts, "first-pairs"), "pair").drop("pair"), "repeated-pairs")
    found = (
        chunks_found.select("id", "line", "chunk")
        .join(known, "chunk")
        .select("id", (F.col("line") + F.col("at")).alias("line"), F.col("origin.id").alias("first_id"), F.col("origin.line").alias("first_line"))
        # Of three equal lines, the last two are not another place of the first two.
        .filter("id != first_id or line not in (first_line, first_line + 1)")
        .select("id", "line", (F.col("line") + 2).alias("stop"), "first_id", (F.col("line") - F.col("first_line")).alias("shift"))
    )
    whole = joined_runs(found, "id", "first_id", "shift").groupBy("id").agg(F.collect_list(F.struct("line", "stop", "first_id", "shift")).alias("runs"))
    fewest = F.udf(fewest_runs, "array<struct<line:int,n_lines:int,first_id:bigint,first_line:int>>", useArrow=False)
    copies = materialize(whole.select("id", F.inline(fewest("runs"))), "line-passages")
    origins = copies.select(F.col("first_id").alias("id"), F.col("first_line").alias("line"), "n_lines", "first_id", "first_line").distinct()
    rows = copies.withColumn("kept", F.lit(False)).unionByName(origins.withColumn("kept", F.lit(True)))
    return rows.select(F.col("id").alias(id_col), "line", "n_lines", "first_id", "first_line", "kept")


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines of repeated passages, but for the first place of each."""
    copies = repeated_passages(docs, id_col, text_col).filter("not kept")
    gone = joined_runs(copies.select(id_col, "line", (F.col("line") + F.col("n_lines")).alias("stop")), id_col)
    return remove_lines(docs, gone.select(id_col, "line", (F.col("stop") - F.col("line")).alias("n_lines")), id_col, text_col)
