"""Whitening of embeddings: principal components with unit variance, by shifted Cholesky QR.

Entries are rounded down to a grid of ``steps`` to the unit, so counts and sums
are exact whatever the order of the rows.  Each pass over the table solves the
centred rows against the triangular factors found so far, sums up their Gram
matrix on the executors and factors it on Spark's driver.  A small shift keeps
the factorisation possible for dimensions that depend on each other, and the
next pass corrects what the shift changed.  The product of the factors has the
singular values and right singular vectors of the whole table.

Only matrices of width x width leave the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PASSES = 3
BLOCK_ENTRIES = 1 << 20
LARGEST = 2.0**30
FLAT = 1e-10


class Whitening(NamedTuple):
    """Grid, exact sums and components of a table of vectors.

    ``components`` has one column for each component, by falling variance;
    ``explained`` is its share of the total variance.  ``identity_error`` is the
    largest absolute entry of the whitened rows' covariance minus the identity.
    """

    steps: int
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 32, steps: int = 64) -> Whitening:
    """Learn at most ``components`` components from all usable rows.

    A row is usable if its vector is not null, has the width that most vectors
    have, and holds only finite numbers below 2^30 / ``steps``.  Directions in
    which no row differs have no component; a table without usable rows, or
    with equal ones only, has none at all.
    """
    vectors = vectors.select(F.col(vector_col).alias("v"))
    widths = vectors.where(F.size("v") > 0).groupBy(F.size("v").alias("width")).count()
    common = widths.orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 0
    n, sums = _exact_sums(vectors, width, steps)
    factors: list[np.ndarray] = []
    for _ in range(PASSES if n else 0):
        gram = _gram(vectors, width, steps, lambda grid: _solve(_centred(grid, n, sums), factors))
        shift = 10 * width * np.finfo(float).eps * np.linalg.norm(gram, 2)
        if shift == 0:
            break
        factors.append(np.linalg.cholesky(gram + shift * np.eye(width)).T)
    if not factors:
        return Whitening(steps, n, sums, np.empty((width, 0)), np.empty(0), np.empty(0), 0.0)
    _, singular, right = np.linalg.svd(np.linalg.multi_dot([np.eye(width), *reversed(factors)]))
    kept = np.flatnonzero(singular > FLAT * singular[0])[:components]
    basis, variances = right[kept].T, singular[kept] ** 2 / n
    # Either sign is a component: the largest entry is made positive.
    basis = basis * np.sign(basis[np.abs(basis).argmax(0), np.arange(len(kept))])
    scaled = basis / np.sqrt(variances)
    # A column of ones gives the means, which the covariance leaves out.
    gram = _gram(vectors, width, steps, lambda grid: np.pad(_centred(grid, n, sums) @ scaled, ((0, 0), (0, 1)), constant_values=1)) / n
    covariance = gram[:-1, :-1] - np.outer(gram[-1, :-1], gram[-1, :-1])
    error = float(np.abs(covariance - np.eye(len(kept))).max())
    return Whitening(steps, n, sums, basis, variances, singular[kept] ** 2 / (singular**2).sum(), error)


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every usable row as ``id_col, whitened, deviation``; see ``fit_whitening`` for the others.

    ``deviation`` is the exact sum over all dimensions of (n * x - S)^2 in grid
    steps: n^2 times the squared distance from the mean.
    """
    n, sums, steps, width = model.n, model.sums, model.steps, len(model.sums)
    scaled = model.components / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, grid in _grids(batch, width, steps):
                whitened = _centred(grid, n, sums) @ scaled
                offsets = pa.array(np.arange(len(grid) + 1) * scaled.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.ListArray.from_arrays(offsets, pa.array(whitened.ravel())), _deviations(grid, n, sums)],
                    ["id", "whitened", "deviation"])

    read = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    schema = T.StructType([
        read.schema["id"], T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.DecimalType(38, 0))])
    return read.mapInArrow(project, schema).withColumnRenamed("id", id_col)


def _grids(batch: pa.RecordBatch, width: int, steps: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The usable rows of a batch and their entries in whole grid steps, in blocks of bounded size."""
    fitting = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column("v")), width), False))
    rows_at_once = max(1, BLOCK_ENTRIES // max(1, width))
    for at in range(0, fitting.num_rows if width else 0, rows_at_once):
        rows = fitting.slice(at, rows_at_once)
        entries = rows.column("v").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width) * steps
        usable = (np.abs(entries) < LARGEST).all(1)
        if usable.any():
            yield rows.filter(pa.array(usable)), np.floor(entries[usable]).astype(np.int64)


def _exact_sums(vectors: DataFrame, width: int, steps: int) -> tuple[int, np.ndarray]:
    """Usable rows, and their sum in each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 1, np.int64)
        for batch in batches:
            for _, grid in _grids(batch, width, steps):
                total[:-1] += grid.sum(0)
                total[-1] += len(grid)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(total)], ["place", "value"])

    total = _sum_by_place(vectors.mapInArrow(add, "place long, value long"), np.zeros(width + 1, np.int64))
    return int(total[-1]), total[:-1]


def _gram(vectors: DataFrame, width: int, steps: int, rows_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all usable rows of the products of each two entries of ``rows_of(grid)``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for _, grid in _grids(batch, width, steps):
                rows = rows_of(grid)
                total = total + rows.T @ rows
        flat = np.ravel(total)
        if len(flat) > 1 or flat[0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "value"])

    size = rows_of(np.zeros((1, width), np.int64)).shape[1]
    return _sum_by_place(vectors.mapInArrow(multiply, "place long, value double"), np.zeros(size * size)).reshape(size, size)


def _sum_by_place(parts: DataFrame, total: np.ndarray) -> np.ndarray:
    summed = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total[summed["place"].to_numpy()] = summed["value"].to_numpy()
    return total


def _centred(grid: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (grid * n - sums) / n


def _solve(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor in turn, one column after the other."""
    for factor in factors:
        solved = np.empty_like(rows)
        for j in range(len(factor)):
            solved[:, j] = (rows[:, j] - solved[:, :j] @ factor[:j, j]) / factor[j, j]
        rows = solved
    return rows


def _deviations(grid: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    apart = grid * n - sums
    if float(np.abs(apart).max()) ** 2 * apart.shape[1] >= 2.0**62:
        apart = apart.astype(object)
    return pa.array((apart * apart).sum(1).tolist(), pa.int64() if apart.dtype != object else pa.decimal128(38, 0)).cast(pa.decimal128(38, 0))
