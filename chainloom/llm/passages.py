"""Passages that repeat, exactly or nearly, whatever stands around them.

The unit that is compared is a paragraph of ``WORDS`` words that starts where
the text itself says: among the words that could start one, in every window of
``WINDOW``, the one whose next words have the least hash. So two texts that
share a passage of ``WORDS + WINDOW - 1`` words, 51, also share a whole
paragraph of it, however their lines break.

Equal paragraphs are one class, known by a 64-bit sum of its word runs. Classes
are signed with MinHash, and each class of a band is compared with the first one
of it on their full sets of word runs. With 4 bands of 2 values a pair at a similarity of 0.8
meets with a chance of 0.98. The pairs that bands miss meet in what they have in
common: each class also has keys for the sets that are left without a few of
its runs (see :func:`common_part_keys`). The first paragraph of each component
stays, and the others are joined to the passages that are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainloom.llm.components import connected_components
from chainloom.llm.families import sorted_ties
from chainloom.llm.substrings import without_spans
from chainloom.llm.words import chunks, flat_texts, mix, shingles, span_hashes, word_spans
from chainloom.session import discard, materialize

WORDS, WINDOW = 20, 32
BANDS, ROWS = 4, 2

_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def paragraph_starts(values: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The words at which paragraphs start, given the hash of the run of words at each one.

    ``first`` and ``counts`` say which words of each text could start one; in a
    text with fewer than ``WINDOW`` of them the least hash decides alone.
    """
    bounds = np.concatenate([[0], np.cumsum(counts)])
    if not bounds[-1]:
        return bounds[:0]
    at = np.repeat(first - bounds[:-1], counts) + np.arange(bounds[-1])
    ranked = (values[at] & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(at), dtype=np.uint64)
    rows = np.full((len(at) // WINDOW + 2) * WINDOW, np.uint64(0xFFFFFFFFFFFFFFFF))
    rows[: len(at)] = ranked
    rows = rows.reshape(-1, WINDOW)
    up_to = np.minimum.accumulate(rows, axis=1).reshape(-1)
    from_on = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    least = np.minimum(from_on[: len(at)], up_to[WINDOW - 1 : WINDOW - 1 + len(at)])
    whole = np.arange(len(at)) + WINDOW <= np.repeat(bounds[1:], counts)
    short = (counts > 0) & (counts < WINDOW)
    alone = np.minimum.reduceat(ranked, bounds[:-1][counts > 0])[short[counts > 0]]
    chosen = np.unique(np.concatenate([least[whole], alone]) & np.uint64(0xFFFFFFFF))
    return at[chosen.astype(np.int64)]


def differ_in_one_run(width: int, percent: int) -> bool:
    """Whether paragraphs are linked only if each has one run of ``width`` words at most that the other lacks, given equally many."""
    runs = WORDS - width + 1
    return width >= 3 and (runs - 2) * (100 + percent) < 2 * runs * percent


def common_part_keys(runs: np.ndarray, plain: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two keys for each paragraph, then further keys and the paragraph of each, so that linked paragraphs share one.

    ``runs`` has the hashes of each paragraph's runs of words, in order. A key
    stands for a set of runs that two paragraphs may have in common. In a
    ``plain`` paragraph no words come back, so its runs can only follow each
    other as they do: one that shares all but one of them lacks the first or
    the last. Of the few others, every set that holds ``percent`` of the runs is taken.
    """
    scrambled = mix(runs)
    ends = mix(scrambled.sum(axis=1, dtype=np.uint64)[:, None] - scrambled[:, [0, -1]])
    rest = np.flatnonzero(~plain)
    sets = np.sort(scrambled[rest], axis=1)
    new = np.ones(sets.shape, bool)
    new[:, 1:] = sets[:, 1:] != sets[:, :-1]
    sizes = new.sum(axis=1)
    keys, owners = [np.zeros(0, np.uint64)], [rest[:0]]
    for size in np.unique(sizes):
        # Smaller sets are linked to equal ones only.
        if 100 * size < percent * (size + 1):
            continue
        own = sizes == size
        held = sets[own][new[own]].reshape(-1, size)
        total = held.sum(axis=1, dtype=np.uint64)
        for fewer in range(size * (100 - percent) // 100 + 1):
            for gone in combinations(range(size), fewer):
                keys.append(mix(total - held[:, list(gone)].sum(axis=1, dtype=np.uint64)))
                owners.append(rest[own])
    return ends, np.concatenate(keys), np.concatenate(owners)


def sign_passages(texts: DataFrame, width: int, percent: int, lower: bool) -> DataFrame:
    """``doc_id, at, first, stop, id, keys`` for the paragraphs of ``texts`` (``doc_id, text``).

    ``at`` numbers a text's paragraphs, ``first`` and ``stop`` are bytes of it. ``id`` is the same for
    equal sets of runs of ``width`` words, and less for sets of fewer runs. Paragraphs that may be linked share one of ``keys``.
    """
    exact = differ_in_one_run(width, percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_texts(batch.column(1))
            for low, high in chunks(offsets):
                part, bounds = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
                opens, closes, words = word_spans(part, bounds)
                hashes = span_hashes(part, opens, closes, lower)
                values, runs = shingles(hashes, words, width)
                counts = np.maximum(np.diff(words) - WORDS + 1, 0)
                starts = paragraph_starts(values, runs[:-1], counts)
                if not len(starts):
                    continue
                text = np.searchsorted(runs, starts, "right") - 1
                word = starts - runs[text] + words[text]
                number = np.arange(len(text)) - np.searchsorted(text, text)
                in_order = values[starts[:, None] + np.arange(WORDS - width + 1)]
                sets = np.sort(in_order, axis=1)
                new = np.ones(sets.shape, bool)
                new[:, 1:] = sets[:, 1:] != sets[:, :-1]
                bands = np.tile(mix(np.arange(BANDS, dtype=np.uint64)), (len(starts), 1))
                for k, factor in enumerate(_FACTORS):
                    turned = sets * factor
                    bands[:, k // ROWS] = mix(bands[:, k // ROWS] + (turned ^ (turned >> np.uint64(32))).min(axis=1))
                places = [(opens[word] - bounds[text]).astype(np.int32), (closes[word + WORDS - 1] - bounds[text]).astype(np.int32)]
                ids = mix(np.where(new, mix(sets), np.uint64(0)).sum(axis=1, dtype=np.uint64))
                # Smaller sets get lesser ids: of all paragraphs with a common part, the first is linked to
                # every one that is linked to another.
                size = new.sum(axis=1).astype(np.uint64)
                small = np.uint64(1 << 63) | (size << np.uint64(58)) | (ids >> np.uint64(6))
                ids = np.where(size == sets.shape[1], ids >> np.uint64(1), small).view(np.int64)
                keys, held = bands, np.full(len(starts), BANDS)
                if exact:
                    short = shingles(hashes, np.array([0, len(hashes)]), width - 2)[0]
                    short = np.sort(short[word[:, None] + np.arange(WORDS - width + 3)], axis=1)
                    ends, more, owners = common_part_keys(in_order, (short[:, 1:] != short[:, :-1]).all(axis=1), percent)
                    keys = np.concatenate([bands, ends], axis=1)
                    held = keys.shape[1] + np.bincount(owners, minlength=len(starts))
                    keys = np.insert(keys.reshape(-1), (owners + 1) * keys.shape[1], more)
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(held)).astype(np.int32), keys.reshape(-1).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(low + text)), *map(pa.array, [number.astype(np.int32), *places, ids]), lists],
                    ["doc_id", "at", "first", "stop", "id", "keys"],
                )

    return texts.mapInArrow(sign, "doc_id bigint, at int, first int, stop int, id bigint, keys array<bigint>")


def word_sets(paragraphs: DataFrame, width: int, lower: bool) -> DataFrame:
    """``id, runs`` for each of ``paragraphs`` (``id, text``): the distinct hashes of its runs of ``width`` words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_texts(batch.column(1))
            opens, closes, words = word_spans(data, offsets)
            values, bounds = shingles(span_hashes(data, opens, closes, lower), words, width)
            lists = pa.ListArray.from_arrays(bounds.astype(np.int32), values.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "runs"])

    return paragraphs.mapInArrow(hashed, "id bigint, runs array<bigint>").withColumn("runs", F.array_distinct("runs"))


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80, lower: bool = True
) -> DataFrame:
    """``id_col, first, stop, component_id, kept`` for each passage that another place holds too.

    ``first`` and ``stop`` are bytes of the text. Paragraphs are linked when
    100 times the number of runs of ``width`` words that both have is at least
    ``percent`` times the number that either has. Paragraphs that follow each
    other in a text, with fewer than 13 words between them, are one passage,
    where all of them are kept or all are not. Up to 31 words at either end of a
    shared passage may be left out. ``component_id`` is the least id of a document that holds a paragraph
    linked to one of the passage, and ``kept`` marks first occurrences.

    No link is missed with runs of three words or more and a ``percent`` that
    lets paragraphs differ in one run only, such as the standard ones. With
    others a link is found where its paragraphs agree in a MinHash band.

    Texts that are null or have fewer than ``WORDS`` words, and rows without
    an id, give no rows. The passages of a repeated row are the same passages,
    not copies. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter(
        "doc_id is not null and text is not null"
    )
    signed = materialize(sign_passages(texts, width, percent, lower), "passages")
    place = F.struct("doc_id", "first", "stop")
    ties = materialize(sorted_ties(signed.select("id", F.explode("keys").alias("key"))).distinct(), "passage-ties")

    def ends(links: DataFrame) -> DataFrame:
        return links.select(F.col("a").alias("id")).unionAll(links.select(F.col("b").alias("id"))).distinct()

    # Most paragraphs are like no other one; they go no further than this.
    places = materialize(signed.drop("keys").join(ends(ties), "id", "left_semi"), "passage-places")
    discard(signed)
    pairs = ties.filter("a != b")
    heads = materialize(places.groupBy("id").agg(F.min(place).alias("head"), F.count(F.lit(1)).alias("held")), "passage-classes")
    picks = heads.select("id", "head.*").join(ends(pairs), "id").groupBy("doc_id").agg(F.collect_list(F.struct("id", "first", "stop")).alias("picks"))
    cut = F.expr("inline(transform(picks, p -> struct(p.id as id, cast(substring(body, p.first + 1, p.stop - p.first) as string) as text)))")
    bodies = texts.select("doc_id", F.col("text").cast("binary").alias("body")).join(picks, "doc_id").select(cut)
    # A repeated row gives its paragraphs twice.
    sets = materialize(word_sets(bodies, width, lower).dropDuplicates(["id"]), "passage-sets")
    common = F.size(F.array_intersect("x", "y"))
    links = (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("runs").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("runs").alias("y")), "b")
        .filter(common * (100 + percent) >= (F.size("x") + F.size("y")) * percent)
    )
    found = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    grouped = materialize(
        heads.join(found, "id", "left")
        .filter("held > 1 or component is not null")
        .withColumn("component", F.coalesce("component", "id")),
        "passage-components",
    )
    discard(heads, ties, sets)
    firsts = materialize(grouped.groupBy("component").agg(F.min("head").alias("head")), "first-passages")
    repeated = materialize(grouped.select("id", "component").join(firsts, "component"), "repeated-passages")
    # Paragraphs that overlap the first one are parts of the same passage, not copies of it.
    here = (F.col("doc_id") == F.col("head.doc_id")) & (F.col("first") < F.col("head.stop"))
    rows = materialize(places.join(repeated, "id").distinct().withColumn("kept", here), "passage-rows")
    several = materialize(rows.filter("not kept").select("component").distinct(), "passage-copies")
    rows = rows.join(several, "component").select("doc_id", "at", "first", "stop", F.col("head.doc_id").alias("component_id"), "kept")
    own = Window.partitionBy("doc_id", "kept").orderBy("at")
    runs = rows.withColumn("run", F.col("at") - F.row_number().over(own))
    return runs.groupBy("doc_id", "kept", "run").agg(
        F.min("first").alias("first"), F.max("stop").alias("stop"), F.min("component_id").alias("component_id")
    ).select(F.col("doc_id").alias(id_col), "first", "stop", "component_id", "kept")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, text_col`` for each row of ``docs`` with an id, without the passages that repeat an earlier one."""
    gone = repeated_passages(docs, id_col, text_col).filter("not kept").groupBy(F.col(id_col).alias("_id"))
    spans = gone.agg(F.collect_list(F.struct("first", "stop")).alias("found"))
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body")
    named = docs.select(F.col(id_col).cast("long").alias("_id"), body).join(spans, "_id", "left")
    left = without_spans(named.withColumn("name", F.col("_id").cast("string").cast("binary")))
    return left.select(F.col("name").cast("string").cast("long").alias(id_col), F.col("kept").cast("string").alias(text_col))
