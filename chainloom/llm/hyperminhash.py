"""Near-duplicate documents by HyperMinHash sketches and exact verification.

A document is the set of its distinct runs of words. Its sketch cuts the hash
space into equal buckets and keeps the least hash of each, compressed to a
leading-zero count and ten mantissa bits: two bytes a bucket. Documents that
agree in all registers of a band are candidates; the share of equal registers,
corrected for registers that agree by chance, estimates their similarity and
drops candidates that are far apart. What is left is compared on full sets.

With 24 bands of 4 registers a pair at a similarity of 0.8 is missed with a
chance of 3 in a million, and closer pairs less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm.components import connected_components
from chainloom.llm.families import band_ties, in_blocks, verified_links
from chainloom.llm.words import chunks, flat_texts, mix, shingles, word_hashes
from chainloom.session import materialize

BANDS, ROWS = 24, 4
BUCKETS = BANDS * ROWS
MANTISSA = 10
#: Candidates estimated this far under the wanted similarity (about seven standard errors) are dropped.
MARGIN = 0.3

_EDGES = (np.arange(BUCKETS, dtype=object) * (1 << 64) // BUCKETS).astype(np.uint64)
#: For each bucket, the order in which it looks for a bucket that holds a value when it holds none.
_BORROW = np.argsort(
    mix(np.arange(BUCKETS * BUCKETS, dtype=np.uint64) + np.uint64(1)).reshape(BUCKETS, BUCKETS), axis=0
)


def registers(values: np.ndarray) -> np.ndarray:
    """The compressed least hash of each bucket of sorted ``values``; -1 where a bucket is empty."""
    at = np.searchsorted(values, _EDGES)
    ends = np.append(at[1:], len(values))
    held = at < ends
    out = np.full(BUCKETS, -1, np.int32)
    least = (values[at[held]] - _EDGES[held]) * np.uint64(BUCKETS)
    part, power = np.frexp(least.astype(np.float64))
    zeros = np.minimum(64 - power, 62)
    out[held] = (zeros << MANTISSA) + ((part * 2 - 1) * (1 << MANTISSA)).astype(np.int64).clip(0)
    return out


def fill_empty(sketches: np.ndarray) -> np.ndarray:
    """Empty buckets take the register of another bucket, by the same order in every document."""
    out = sketches.copy()
    for turn in _BORROW:
        rows = np.flatnonzero((out < 0).any(axis=1))
        if not len(rows):
            break
        out[rows] = np.where(out[rows] < 0, sketches[rows][:, turn], out[rows])
    return out


def chance_equal(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The chance that registers of disjoint sets of ``n`` and ``m`` runs are equal."""
    edges = 0.5 ** np.arange(62)

    def zeros(size):
        beyond = np.exp(-np.outer(np.maximum(size / BUCKETS, 1), edges))
        return beyond[:, 1:] - beyond[:, :-1]

    return (zeros(n) * zeros(m)).sum(axis=1) / (1 << MANTISSA)


def sketch_documents(docs: DataFrame, width: int, lower: bool) -> DataFrame:
    """``id, n, s1, s2, bands``: set size, two sums that identify the set, and the sketch.

    ``bands`` holds a band's four registers in each value. ``docs`` has ``id``
    and ``text``; a text without words has ``n`` 0.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_texts(batch.column(1))
            for low, high in chunks(offsets):
                part = data[offsets[low] : offsets[high]]
                values, bounds = shingles(*word_hashes(part, offsets[low : high + 1] - offsets[low], lower), width)
                count = high - low
                n, sums = np.zeros(count, np.int64), np.zeros((count, 2), np.uint64)
                sketches = np.zeros((count, BUCKETS), np.int32)
                for i in range(count):
                    own = np.unique(values[bounds[i] : bounds[i + 1]])
                    n[i] = len(own)
                    if len(own):
                        sums[i] = own.sum(), mix(own ^ np.uint64(BUCKETS)).sum()
                        sketches[i] = registers(own)
                bands = fill_empty(sketches).astype(np.uint16).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(low, count),
                        pa.array(n),
                        pa.array(sums[:, 0].view(np.int64)),
                        pa.array(sums[:, 1].view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(count + 1, dtype=np.int32) * BANDS, bands.reshape(-1)),
                    ],
                    ["id", "n", "s1", "s2", "bands"],
                )

    return docs.mapInArrow(sketch, "id bigint, n bigint, s1 bigint, s2 bigint, bands array<bigint>")


def likely_links(ties: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """The ``ties`` (``a, b``) whose sketches estimate a similarity of at least ``least``."""

    def side(name: str) -> DataFrame:
        return classes.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("bands").alias(f"s_{name}"))

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (
                    batch.column(f"s_{x}").flatten().to_numpy().view(np.uint16).reshape(-1, BUCKETS) for x in "ab"
                )
                chance = chance_equal(batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy())
                alike = ((left == right).mean(axis=1) - chance) / (1 - chance)
                yield batch.select(["a", "b"]).filter(pa.array(alike >= least))

    return ties.join(side("a"), "a").join(side("b"), "b").mapInArrow(estimate, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80, lower: bool = True
) -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` for each row of ``docs``.

    Two documents are linked when 100 times the number of runs of ``width``
    words that both have is at least ``percent`` times the number that either
    has; ``component_id`` is the least id reachable over links, and ``kept``
    marks the document that has this id. ``lower`` reads A-Z as a-z.

    A text with fewer than ``width`` words counts as one run. Texts that are
    null, empty or blank are linked with nothing and kept. Repeated rows give
    repeated results. A null id has no component and is kept. Other columns,
    whatever their names, are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = materialize(sketch_documents(texts, width, lower), "sketches")
    # Equal sets are one class from here on, whatever their number.
    alike = ["n", "s1", "s2"]
    named = sketched.filter("n > 0 and id is not null")
    heads = materialize(named.groupBy(*alike).agg(F.min("id").alias("head")), "heads")
    classes = materialize(named.join(heads, alike).filter("id = head").select("id", "n", "bands"), "classes")
    keys = classes.select("id", F.posexplode("bands").alias("band", "value"))
    families = connected_components(likely_links(band_ties(keys), classes, percent / 100 - MARGIN))
    members = classes.select("id", "n").join(families.withColumnRenamed("node", "id"), "id")
    placed = materialize(in_blocks(members.select("id", "n", F.col("component").alias("family"))), "families")
    found = connected_components(verified_links(texts.join(placed, "id"), width, percent, lower))
    roots = heads.join(found.withColumnRenamed("node", "head"), "head", "left").select(
        *alike, F.coalesce("component", "head").alias("component_id")
    )
    return (
        sketched.join(materialize(roots, "roots"), alike, "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(True)))
    )
