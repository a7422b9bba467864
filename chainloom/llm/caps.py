"""Near-duplicate vectors by spherical-cap filters from a random product code.

A filter is a direction; a vector passes it when it lies in the cap around it.
Directions are products: the coordinates are turned at random and cut into two
halves, each half has a code book of random unit vectors, and every pair of
code words is one direction. A vector is decoded to all directions it passes by
going through the best code words of one half and, for each, those of the other
half that still reach the cap. Vectors that pass a common filter are compared
exactly.

Two such codes are used. With the standard settings a vector passes about 80
of the 262,144 filters of each, and a pair at a cosine of 0.98 shares more than
half of them, so a pair that shares none is not to be expected. Signs of random
products, 128 bits, part most far vectors that met in a filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm.components import connected_components
from chainloom.session import materialize

WORDS = 512
#: The share of directions whose caps hold a random vector.
SHARE = 80 / WORDS**2
CODES = 2


@dataclass
class Code:
    """A random turn, the code books of both halves and the least product of a vector with a filter it passes."""

    turn: np.ndarray
    first: np.ndarray
    second: np.ndarray
    least: float


def random_code(size: int, seed: int) -> Code:
    """A product code for vectors of ``size`` components."""
    rng = np.random.default_rng(seed)
    turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
    half = (size + 1) // 2
    books = []
    for width in (half, size - half):
        book = rng.normal(size=(WORDS, width))
        books.append(book / np.maximum(np.linalg.norm(book, axis=1, keepdims=True), 1e-12) / np.sqrt(2))
    probe = rng.normal(size=(256, size))
    probe /= np.linalg.norm(probe, axis=1, keepdims=True)
    left, right = probe[:, :half] @ books[0].T, probe[:, half:] @ books[1][:64].T
    return Code(turn, *books, float(np.quantile(left[:, :, None] + right[:, None, :], 1 - SHARE)))


def sign_bits(vectors: np.ndarray) -> np.ndarray:
    """128 signs of products with random directions, as two longs for each vector."""
    directions = np.random.default_rng(5).normal(size=(vectors.shape[1], 128))
    return np.packbits(vectors @ directions > 0, axis=1).view(np.int64)


def most_unlike_signs(cosine: float) -> int:
    """More signs than two vectors at this cosine differ in, by eight standard deviations."""
    share = np.arccos(cosine) / np.pi
    return int(128 * share + 8 * np.sqrt(128 * share * (1 - share))) + 1


def passed_filters(vectors: np.ndarray, code: Code) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``vectors`` and the filters they pass, at least the best one each."""
    turned, half = vectors @ code.turn, code.first.shape[1]
    left, right = turned[:, :half] @ code.first.T, turned[:, half:] @ code.second.T
    best = right.max(axis=1)
    least = np.minimum(code.least, left.max(axis=1) + best)
    row, word = np.nonzero(left + best[:, None] >= least[:, None])
    limit = least[row] - left[row, word]
    at, other = np.nonzero(right[row] >= limit[:, None])
    return row[at], word[at] * WORDS + other


def near_vectors(
    table: DataFrame, least_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``id_col, n_links, component_id, kept`` for each row of ``table``.

    Vectors of one label are linked when their cosine in double precision is
    at least ``least_cosine``. ``component_id`` is the least id reachable over
    links and ``kept`` marks the vector that has it.

    Vectors that are null, empty or zero or hold a null or non-finite
    component, and those without a label, link with nothing. Vectors of
    different sizes do not link. Repeated rows count as links of each other.
    An empty table gives an empty table. Other columns are ignored.
    """
    rows = table.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("string").alias("label"),
        F.transform(vector_col, lambda x: x.cast("double")).alias("vector"),
    )
    sound = F.expr(
        "id is not null and label is not null and size(vector) > 0"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(vector, x -> x != 0)"
    )
    # Divided by a power of two, which changes no cosine, so that no product overflows or vanishes.
    most = "array_max(transform(vector, x -> abs(x)))"
    scaled = F.expr(f"transform(array({most}), m -> transform(vector, x -> x / power(2D, floor(log2(m)))))[0]")
    # Equal vectors are one class: the filters see it once.
    named = materialize(rows.filter(sound).withColumn("vector", scaled).withColumn("hash", F.xxhash64("label", "vector")), "vectors")
    classes = materialize(
        named.groupBy("label", "hash", "vector").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("held")), "classes"
    )
    sizes = [r[0] for r in classes.select(F.size("vector")).distinct().collect()]
    codes = table.sparkSession.sparkContext.broadcast({size: [random_code(size, k) for k in range(CODES)] for size in sizes})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            for size in np.unique(lengths):
                for own in np.array_split(np.flatnonzero(lengths == size), len(lengths) // 512 + 1):
                    if len(own):
                        part = batch.take(pa.array(own))
                        vectors = part.column(1).flatten().to_numpy().reshape(len(own), size)
                        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                        signs = sign_bits(vectors)
                        for k, one in enumerate(codes.value[size]):
                            row, cap = passed_filters(vectors, one)
                            columns = [part.column(0).take(pa.array(row)), part.column(2).take(pa.array(row))]
                            columns += [pa.array((int(size) * CODES + k) * WORDS**2 + cap), *map(pa.array, signs[row].T)]
                            yield pa.RecordBatch.from_arrays(columns, ["head", "label", "cap", "s1", "s2"])

    passed = materialize(
        classes.select("head", "vector", "label").mapInArrow(decode, "head bigint, label string, cap bigint, s1 bigint, s2 bigint"),
        "caps",
    )
    unlike = most_unlike_signs(least_cosine)
    pairs = (
        passed.alias("a")
        .join(passed.alias("b"), ["label", "cap"])
        .filter(f"a.head < b.head and bit_count(a.s1 ^ b.s1) + bit_count(a.s2 ^ b.s2) <= {unlike}")
        .select(F.col("a.head").alias("a"), F.col("b.head").alias("b"))
        .distinct()
    )

    def side(name: str) -> DataFrame:
        return classes.select(F.col("head").alias(name), F.col("vector").alias(f"v_{name}"), F.col("held").alias(f"held_{name}"))

    dot = "aggregate(zip_with({0}, {1}, (x, y) -> x * y), 0D, (s, x) -> s + x)"
    cosine = f"{dot.format('v_a', 'v_b')} / sqrt({dot.format('v_a', 'v_a')}) / sqrt({dot.format('v_b', 'v_b')})"
    links = materialize(
        pairs.join(side("a"), "a").join(side("b"), "b").filter(f"{cosine} >= {least_cosine}").select("a", "b", "held_a", "held_b"),
        "links",
    )
    counts = (
        links.select(F.col("a").alias("head"), F.col("held_b").alias("n"))
        .unionAll(links.select(F.col("b").alias("head"), F.col("held_a").alias("n")))
        .groupBy("head")
        .agg(F.sum("n").alias("others"))
    )
    found = connected_components(links).withColumnRenamed("node", "head")
    known = materialize(
        classes.join(counts, "head", "left")
        .join(found, "head", "left")
        .select(
            "label",
            "hash",
            "vector",
            (F.col("held") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component", "head").alias("component_id"),
        ),
        "linked",
    )
    linked = named.join(known, ["label", "hash", "vector"]).select("id", "n_links", "component_id")
    alone = rows.filter(~F.coalesce(sound, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionAll(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
    )
