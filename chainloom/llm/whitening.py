"""Whitening of vectors by their leading principal components.

Spark adds up the covariance of all vectors; its size is set by their number of
dimensions, so one machine takes it apart. Each leading eigenvalue is isolated
by slicing the spectrum: an LDL' factorisation of the covariance less a shift
has as many positive pivots as there are eigenvalues above the shift. Inside
an interval that holds one eigenvalue, Rayleigh quotient iteration converges
cubically to its vector, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Tasks that add up the partial sums of all others before they reach the driver.
ADDERS = 32


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above ``shift``.

    By Sylvester's law these are the positive eigenvalues of D in LDL'. Pivots
    of one or two rows (Bunch and Kaufman's choice) keep the factors small; one
    of two rows has one positive and one negative eigenvalue.
    """
    a = matrix - shift * np.eye(len(matrix))
    bound, above, k = (1 + np.sqrt(17)) / 8, 0, 0
    while k < len(a):
        column = np.abs(a[k + 1 :, k])
        rows = 1
        if len(column) and column.max() > 0:
            most, r = column.max(), k + 1 + int(column.argmax())
            others = max(np.abs(a[r, k:r]).max(), np.abs(a[r, r + 1 :]).max(initial=0))
            if abs(a[k, k]) < bound * most and abs(a[k, k]) * others < bound * most**2:
                rows = 1 if abs(a[r, r]) >= bound * others else 2
                swap = k + rows - 1
                a[[swap, r]] = a[[r, swap]]
                a[:, [swap, r]] = a[:, [r, swap]]
        rest = a[k + rows :, k : k + rows]
        if rows == 2:
            above += 1
            a[k + 2 :, k + 2 :] -= rest @ np.linalg.solve(a[k : k + 2, k : k + 2], rest.T)
        elif a[k, k]:
            above += a[k, k] > 0
            a[k + 1 :, k + 1 :] -= np.outer(rest, rest) / a[k, k]
        k += rows
    return int(above)


def iterate_quotient(matrix: np.ndarray, low: float, high: float, found: np.ndarray, slack: float) -> tuple[float, np.ndarray]:
    """The Rayleigh quotient and unit vector reached from the middle of ``(low, high)``, at right angles to ``found``.

    The shift stays in the middle until the quotient is within the interval.
    """
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    shift, value, last = (low + high) / 2, np.inf, np.inf
    for _ in range(60):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            shift += slack
            continue
        vector /= np.abs(vector).max()
        for _ in range(2):
            vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        value = vector @ matrix @ vector
        miss = np.linalg.norm(matrix @ vector - value * vector)
        if low - slack <= value <= high + slack:
            if miss <= slack or miss >= last:
                break
            shift, last = value, miss
    return value, vector


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a covariance in falling order, and their unit vectors as rows.

    Eigenvalues that are 0 up to rounding are left out. Equal ones get vectors
    at right angles to each other.
    """
    size = len(matrix)
    reach = np.abs(matrix).sum(axis=1).max(initial=0)
    slack = 8 * size * np.finfo(float).eps * reach
    values, vectors = np.zeros(0), np.zeros((0, size))
    counts = {-reach - slack: size, reach + slack: 0}
    while reach and len(values) < min(count, size):
        number = len(values) + 1
        while True:
            low = max(s for s, c in counts.items() if c >= number)
            high = min(s for s, c in counts.items() if c < number)
            alone = counts[low] == number and counts[high] == number - 1
            if alone or high - low <= 2 * slack:
                value, vector = iterate_quotient(matrix, low, high, vectors, slack)
                certain = count_above(matrix, value + 4 * slack) < number <= count_above(matrix, value - 4 * slack)
                if certain or high - low <= 2 * slack:
                    break
            middle = (low + high) / 2
            counts[middle] = count_above(matrix, middle)
        if value <= 4 * slack:
            break
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


@dataclass
class Whitening:
    """Means and leading components of the vectors of one size.

    The mean is ``base`` plus ``rest``, whose sum a double could not hold in full.
    ``sums`` are the sums of each dimension, exact for whole numbers below 2**53.
    """

    count: int
    sums: np.ndarray
    base: np.ndarray
    rest: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float
    identity_error: float = 0.0

    def project(self, rows: np.ndarray) -> np.ndarray:
        """The whitened coordinates of vectors."""
        return ((rows - self.base) - self.rest) @ (self.vectors / np.sqrt(self.values)[:, None]).T

    def transform(self, table: DataFrame, vector_col: str = "embedding", out_col: str = "whitened") -> DataFrame:
        """The rows of ``table`` whose vector can be whitened, with its coordinates in ``out_col``, an array."""
        size, model = len(self.sums), table.sparkSession.sparkContext.broadcast(self)
        names = table.columns

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                made = model.value.project(as_matrix(batch.column(len(names)), size))
                bounds = np.arange(len(made) + 1, dtype=np.int32) * made.shape[1]
                columns = [*batch.columns[:-1], pa.ListArray.from_arrays(bounds, pa.array(made.reshape(-1)))]
                yield pa.RecordBatch.from_arrays(columns, [*names, out_col])

        rows = table.filter(is_sound(vector_col) & (F.size(vector_col) == size)).select("*", as_doubles(vector_col).alias("_vector"))
        schema = T.StructType([*table.schema.fields, T.StructField(out_col, T.ArrayType(T.DoubleType()))])
        return rows.mapInArrow(whiten, schema)


def as_doubles(vector_col: str) -> Column:
    return F.transform(vector_col, lambda x: x.cast("double"))


def is_sound(vector_col: str) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(as_doubles(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector_col) > 0), F.lit(False))


def as_matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, size)


def added_up(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all rows of ``vectors``, one column of arrays of ``size``.

    ``part`` turns a matrix of rows into an array of fixed length. Each task adds
    up its own, ``ADDERS`` tasks add up theirs, and the driver the last few.
    """

    def add(batches: Iterator[pa.RecordBatch], make: Callable[[pa.Array], np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = make(batch.column(0))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.reshape(-1)], pa.list_(pa.float64()))], ["total"])

    def first(batches):
        return add(batches, lambda column: part(as_matrix(column, size)))

    def again(batches):
        return add(batches, lambda column: np.sum([x.values.to_numpy() for x in column], axis=0))

    sums = vectors.mapInArrow(first, "total array<double>").repartition(ADDERS).mapInArrow(again, "total array<double>")
    return np.sum([row[0] for row in sums.toLocalIterator()], axis=0)


def fit_whitening(table: DataFrame, vector_col: str = "embedding", components: int = 8) -> Whitening | None:
    """The whitening of all vectors of ``table``, or None where no vector can be used.

    Vectors that are null or empty or hold a null or non-finite component are
    left out, and so are those of another size than most (the greater size where
    two are as common). Repeated rows count each time. Directions in which the
    vectors do not vary give no component. ``identity_error`` is the greatest
    entry of the whitened vectors' covariance less the identity.
    """
    sound = table.filter(is_sound(vector_col))
    sizes = sound.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return None
    size, count = sizes["size"], sizes["count"]
    vectors = sound.filter(F.size(vector_col) == size).select(as_doubles(vector_col).alias("vector"))
    sums = added_up(vectors, size, lambda rows: rows.sum(axis=0))
    base = np.round(sums / count)
    rest = (sums - count * base) / count

    def squares(rows: np.ndarray) -> np.ndarray:
        centred = (rows - base) - rest
        return centred.T @ centred

    covariance = added_up(vectors, size, squares).reshape(size, size) / count
    values, axes = leading_components((covariance + covariance.T) / 2, components)
    model = Whitening(count, sums, base, rest, values, axes, float(np.trace(covariance)))

    def moments(rows: np.ndarray) -> np.ndarray:
        made = model.project(rows)
        return np.concatenate([made.sum(axis=0), (made.T @ made).reshape(-1)])

    if len(values):
        both = added_up(vectors, size, moments) / count
        mean, second = both[: len(values)], both[len(values) :].reshape(len(values), -1)
        model.identity_error = float(np.abs(second - np.outer(mean, mean) - np.eye(len(values))).max())
    return model
