"""Spectrum slicing against numpy's eigenvalues, and whitening of small tables."""

from __future__ import annotations

import numpy as np
import pytest

from chainloom.llm.whitening import count_above, fit_whitening, leading_components

VECTORS = "vec_id long, embedding array<double>, whitened string"


def covariance(kind: str, size: int = 24) -> np.ndarray:
    rng = np.random.default_rng(7)
    turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
    spectra = {
        "spread": 2.0 ** -np.arange(size),
        "equal": np.repeat([5.0, 3.0, 1.0], size // 3),
        "close": 1 + 1e-9 * np.arange(size),
        "flat": np.r_[4.0, 2.0, np.zeros(size - 2)],
        "large": 1e12 * rng.random(size),
    }
    return turn @ np.diag(spectra[kind]) @ turn.T


@pytest.mark.parametrize("kind", ["spread", "equal", "close", "flat", "large"])
def test_counts_and_components_agree_with_numpy(kind):
    matrix = covariance(kind)
    matrix = (matrix + matrix.T) / 2
    known = np.linalg.eigvalsh(matrix)[::-1]
    for shift in np.r_[(known[:-1] + known[1:])[np.diff(known) < -1e-12 * known[0]] / 2, -known[0], 2 * known[0]]:
        assert count_above(matrix, shift) == (known > shift).sum()
    values, vectors = leading_components(matrix, 8)
    assert len(values) == (2 if kind == "flat" else 8)
    assert np.allclose(values, known[: len(values)], rtol=1e-11, atol=1e-13 * known[0])
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-12 * known[0] * len(matrix)


def test_indefinite_matrices_with_zero_diagonals():
    rng = np.random.default_rng(1)
    for size in range(1, 12):
        matrix = rng.integers(-2, 3, (size, size)).astype(float)
        matrix = np.triu(matrix, 1) + np.triu(matrix, 1).T
        known = np.linalg.eigvalsh(matrix)
        shift = 0.0 if np.abs(known).min() > 1e-9 else 1e-4
        assert count_above(matrix, shift) == (known > shift).sum()


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    rng = np.random.default_rng(2)
    vectors = np.floor(1000 * rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))) + 1e7
    odd = [(900, None, ""), (901, [], ""), (902, [1.0] * 11 + [None], ""), (903, [float("nan")] * 12, ""), (904, [1.0], "")]
    rows = [(i, v, "x") for i, v in enumerate(vectors.tolist())]
    table = spark.createDataFrame(rows + odd, VECTORS).repartition(7)
    model = fit_whitening(table, components=5)
    assert (model.count, model.sums.tolist()) == (300, vectors.sum(axis=0).tolist())
    found = model.transform(table, out_col="out").collect()
    assert sorted(r["vec_id"] for r in found) == list(range(300))
    made = np.array([r["out"] for r in sorted(found, key=lambda r: r["vec_id"])])
    assert np.abs(np.cov(made.T, bias=True) - np.eye(5)).max() < 1e-9 and model.identity_error < 1e-9
    assert np.allclose(model.values, np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[:-6:-1])


def test_tables_without_usable_or_varying_vectors(spark):
    assert fit_whitening(spark.createDataFrame([(1, None, "")], VECTORS)) is None
    assert fit_whitening(spark.createDataFrame([], VECTORS)) is None
    same = spark.createDataFrame([(1, [3.0, 4.0], ""), (1, [3.0, 4.0], "")], VECTORS)
    model = fit_whitening(same)
    assert len(model.values) == 0
    assert [r["out"] for r in model.transform(same, out_col="out").collect()] == [[], []]
