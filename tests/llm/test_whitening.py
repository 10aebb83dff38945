"""Whitening against NumPy's singular value decomposition, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kindred.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_components_match_a_direct_decomposition(spark):
    draw = np.random.default_rng(1)
    # Scales over five orders of magnitude, and one dimension that depends on two others.
    made = draw.normal(size=(400, 12)) * np.logspace(3, -2, 12) + 1000
    made[:, 7] = np.floor(made[:, 0] * 64) / 64 + np.floor(made[:, 1] * 64) / 64
    made = made.astype(np.float32)
    odd = [None, [], [1.0] * 5, [math.nan] * 12, [math.inf] * 12, [None] + [1.0] * 11, [3e38] * 12]
    df = frame(spark, [*made.tolist(), *odd])
    model = whitening.fit_whitening(df, components=9)
    grid = np.floor(made.astype(float) * 64)
    covariance = np.cov(grid.T, bias=True)
    values, basis = np.linalg.eigh(covariance)
    assert model.n == 400 and model.components.shape == (12, 9)
    np.testing.assert_allclose(model.variances, values[::-1][:9], rtol=1e-6)
    np.testing.assert_allclose(np.abs((model.components * basis[:, ::-1][:, :9]).sum(0)), 1, atol=1e-9)
    np.testing.assert_allclose(model.explained, values[::-1][:9] / np.trace(covariance), rtol=1e-6)
    assert model.identity_error < 1e-6
    rows = sorted(whitening.whiten(df, model).collect())
    assert [r.vec_id for r in rows] == list(range(400))
    whitened = np.array([r.whitened for r in rows])
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(9), atol=1e-6)
    sums = [int(s) for s in grid.sum(0)]
    for row, own in zip(rows, grid.astype(int).tolist()):
        assert int(row.deviation) == sum((400 * x - s) ** 2 for x, s in zip(own, sums))


def test_dependent_dimensions_and_few_rows_have_fewer_components(spark):
    draw = np.random.default_rng(2)
    made = np.repeat(np.floor(draw.normal(size=(5, 3)) * 64) / 64, 2, axis=1)
    model = whitening.fit_whitening(frame(spark, made.tolist()))
    assert model.components.shape == (6, 3) and model.identity_error < 1e-6


@pytest.mark.parametrize("vectors", [[], [None, None], [[1.0, 2.0]], [[1.0, 2.0]] * 4])
def test_tables_without_differences_have_no_components(spark, vectors):
    df = frame(spark, vectors)
    model = whitening.fit_whitening(df)
    assert model.components.shape[1] == 0
    assert all(r.whitened == [] and r.deviation == 0 for r in whitening.whiten(df, model).collect())


def test_large_deviations_stay_exact():
    grid = np.array([[2**29, -(2**29)]])
    sums = np.array([-(2**50), 2**50])
    assert [int(x) for x in whitening._deviations(grid, 2**20, sums).to_pylist()] == [2 * (2**49 + 2**50) ** 2]
