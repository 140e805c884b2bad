"""Whitening of embeddings: their strongest directions, each scaled to unit variance.

Spark sums the covariance of all distinct vectors. The strongest eigenvectors of this one matrix, which
has as many rows as the vectors have entries, are found by contour integration. The sum of solutions of
complex shifted systems around an interval projects any start onto the eigenvectors with eigenvalues
inside, and a small eigenproblem in the space they span separates them. Counts of the eigenvalues above
a bound, from the signs in a triangular factorisation, give the interval and show that none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.sources.storage import work_dir

#: Embedding entries are compared and summed as whole multiples of one part in so many.
STEPS = 256
QUADRATURE_POINTS = 8


# ------------------------------------------------------------------ eigenvectors by contour integration


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.astype(np.float64, copy=True)
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a tridiagonal matrix lie above ``bound``: its inertia after the shift."""
    tiny = np.finfo(float).eps * max(np.abs(diagonal).max(), 1e-300)
    count, pivot = 0, 1.0
    for d, b in zip(diagonal - bound, np.concatenate([[0.0], beside**2])):
        pivot = d - b / pivot
        pivot = pivot if abs(pivot) > tiny else -tiny
        count += pivot > 0
    return count


def _bound_below(diagonal: np.ndarray, beside: np.ndarray, k: int, low: float, high: float) -> float:
    """A number between the ``k`` largest eigenvalues and the next, in the middle of their gap if there is one."""

    def split(at_least: int) -> float:
        """The eigenvalue with exactly ``at_least - 1`` above it, by halving."""
        a, b = low, high
        while b - a > 1e-13 * max(abs(low), abs(high)):
            middle = (a + b) / 2
            if middle in (a, b):
                break
            a, b = (middle, b) if count_above(diagonal, beside, middle) >= at_least else (a, middle)
        return a

    upper = split(k)
    return (upper + split(k + 1)) / 2 if k < len(diagonal) else low


def largest_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest positive eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns.

    Fewer are returned if the matrix has fewer that differ from zero. Equal eigenvalues are kept together
    while searching, and any basis of their space may be returned.
    """
    n = len(matrix)
    scale = np.abs(matrix).sum(axis=1).max(initial=0.0)  # no eigenvalue is larger
    if not scale:
        return np.zeros(0), np.zeros((n, 0))
    matrix = matrix / scale
    diagonal, beside = tridiagonal(matrix)
    zero = 8 * n * np.finfo(float).eps
    k = min(k, count_above(diagonal, beside, zero))
    low = max(_bound_below(diagonal, beside, k, -1.0, 1.0 + 1e-9), zero)
    inside = count_above(diagonal, beside, low)
    # The contour is a circle over the interval; points on its upper half suffice for a real matrix.
    high = 1.0 + 1e-9
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
    turns = np.exp(1j * np.pi / 2 * (nodes + 1))
    space = np.random.default_rng(0).standard_normal((n, min(n, 2 * inside + 4)))
    done = False
    for _ in range(60):
        projected = np.zeros_like(space)
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(n) - matrix, space)
            projected += weight / 2 * radius * (turn * solved).real
        basis = np.linalg.qr(projected)[0]
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        values, space = values[::-1], basis @ inner[:, ::-1]
        found = int((values > low).sum())
        if found == inside:
            errors = np.linalg.norm(matrix @ space[:, :found] - space[:, :found] * values[:found], axis=0)
            if done:  # one pass more than needed takes the error down to rounding
                return values[:k] * scale, space[:, :k]
            done = errors.max(initial=0.0) < 4 * n * np.finfo(float).eps
    raise ArithmeticError(f"{inside} eigenvalues lie in the interval, but {found} were found to double precision")


# ------------------------------------------------------------------ whitening tables of embeddings


@dataclass
class Whitening:
    """Eigenvalues and directions of the covariance of ``n`` distinct vectors with the given sums."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    total: float
    identity_error: float

    def apply(self, vectors: DataFrame) -> DataFrame:
        """``(vec_id, deviation, whitened)`` of every vector: one whitened entry for each component.

        ``deviation`` is the squared distance to the mean of the distinct vectors, times ``n`` squared.
        """
        scaled = self.directions / np.sqrt(self.values)
        n, sums = self.n, self.sums

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                away = n * _matrix(batch.column("steps")) - sums
                whitened = (away / n) @ scaled
                bounds = np.arange(len(away) + 1, dtype=np.int32) * scaled.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(whitened.ravel()))
                columns = [batch.column("vec_id"), pa.array((away * away).sum(axis=1)), lists]
                yield pa.record_batch(columns, ["vec_id", "deviation", "whitened"])

        kind = vectors.schema["vec_id"].dataType.simpleString()
        rows = in_steps(vectors, "vec_id")
        return rows.mapInArrow(run, f"vec_id {kind}, deviation bigint, whitened array<double>")


def in_steps(vectors: DataFrame, *columns: str) -> DataFrame:
    """Vectors without null or non-finite entries, their entries as whole numbers of steps in ``steps``."""
    entries = F.col("embedding").cast("array<double>")

    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    usable = vectors.where(F.col("embedding").isNotNull() & ~F.exists(entries, bad))
    return usable.select(*columns, F.transform(entries, lambda x: F.floor(x * STEPS)).alias("steps"))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening:
    """Learn the strongest ``components`` of the column ``embedding``; all vectors have the same length.

    Copies count once. Vectors that are null or hold null or non-finite entries are left out. Without two
    different vectors there are no components, and fewer than asked for if the vectors span fewer directions.
    The driver gets one number for each pair of dimensions, however many vectors there are.
    """
    path = work_dir(vectors.sparkSession, "distinct-vectors")
    in_steps(vectors).distinct().write.parquet(path)
    distinct = vectors.sparkSession.read.parquet(path)

    def sums_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in batches:
            if batch.num_rows:
                n, sums = n + batch.num_rows, sums + _matrix(batch.column(0)).sum(axis=0)
        if n:
            yield pa.record_batch([pa.array(np.arange(len(sums) + 1)), pa.array(np.append(sums, n))], ["i", "value"])

    found = distinct.mapInArrow(sums_of, "i bigint, value bigint").groupBy("i").agg(F.sum("value").alias("value"))
    *sums, n = [r["value"] for r in sorted(found.collect())] or [0]
    sums = np.array(sums, dtype=np.int64)

    def products_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            if batch.num_rows:
                away = (n * _matrix(batch.column(0)) - sums) / n
                total += away.T @ away
        i, j = np.triu_indices(len(sums))
        yield pa.record_batch([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    covariance = np.zeros((len(sums), len(sums)))
    products = distinct.mapInArrow(products_of, "i bigint, j bigint, value double")
    for i, j, value in products.groupBy("i", "j").agg(F.sum("value")).collect():
        covariance[i, j] = covariance[j, i] = value / n
    values, directions = largest_eigenpairs(covariance, components)
    scaled = directions / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, values, directions, float(np.trace(covariance)), float(error))
