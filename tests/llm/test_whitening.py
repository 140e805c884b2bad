"""Whitening of embeddings against numpy's eigenvectors. All vectors are made up or test tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from faresight.llm import queries, whitening


@pytest.mark.parametrize("size", [1, 2, 3, 17, 60])
def test_eigenpairs_equal_those_of_numpy(size):
    draw = np.random.default_rng(size)
    rows = draw.standard_normal((200, size)) * np.linspace(1, 3, size)
    matrix = rows.T @ rows / 200
    values, vectors = whitening.largest_eigenpairs(matrix, 4)
    want, directions = np.linalg.eigh(matrix)
    k = min(4, size)
    assert np.allclose(values, want[::-1][:k], rtol=1e-12)
    assert np.allclose(np.abs((vectors * directions[:, ::-1][:, :k]).sum(axis=0)), 1, atol=1e-12)


def test_eigenpairs_of_ties_and_of_few_directions():
    for diagonal, k in (([3.0] * 10, 4), ([5, 5, 5, 5, 5, 1], 4), ([4, 3, 0, 0, 0], 2), ([0, 0], 0), ([1e6, 1, 1e-3, 1e-5, 1e-6], 4)):
        values, vectors = whitening.largest_eigenpairs(np.diag(np.array(diagonal, dtype=float)), 4)
        assert np.allclose(values, diagonal[:k], rtol=1e-9) and vectors.shape == (len(diagonal), k)
        assert np.allclose(np.diag(diagonal) @ vectors, vectors * values, atol=1e-12 * max(diagonal))


def test_counts_of_eigenvalues():
    draw = np.random.default_rng(0)
    matrix = draw.standard_normal((30, 30))
    matrix += matrix.T
    reduced = whitening.tridiagonal(matrix)
    want = np.linalg.eigvalsh(matrix)
    for bound in (-100, -3.3, 0.0, 1.7, 100):
        assert whitening.count_above(*reduced, bound) == (want > bound).sum()


def _plain(rows):
    """The report by numpy alone."""
    kept = {i: np.array(v, dtype=float) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    steps = {i: np.floor(256 * v).astype(np.int64) for i, v in kept.items()}
    distinct = np.array(sorted({tuple(v) for v in steps.values()}))
    n, sums = len(distinct), distinct.sum(axis=0)
    away = distinct - sums / n
    values, vectors = np.linalg.eigh(away.T @ away / n)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    want = {}
    for i, x in steps.items():
        whitened = (x - sums / n) @ vectors / np.sqrt(values)
        for k in range(4):
            want[i, k + 1] = (n, int(((n * x - sums) ** 2).sum()), whitened[k], values[k] / (away**2).sum() * n)
    return want


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_report_equals_plain_numpy(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()]
    want = _plain(rows)
    got = {(r.vec_id, r.component): r for r in queries.run_embedding_whitening(spark, base).collect()}
    assert got.keys() == want.keys()
    signs = {}
    for (i, k), (n, deviation, whitened, explained) in want.items():
        r = got[i, k]
        assert (r.n, r.deviation) == (n, deviation) and r.identity_error < 1e-9
        assert np.isclose(r.explained, explained, rtol=1e-9)
        signs.setdefault(k, np.sign(r.whitened * whitened) if abs(whitened) > 0.1 else None) or signs.pop(k)
        if k in signs:
            assert np.isclose(r.whitened, signs[k] * whitened, atol=1e-8)
    assert len(signs) == 4


def test_unusable_and_repeated_vectors(spark):
    schema = "vec_id long, embedding array<float>, steps int, n int"
    good = [[1.0, 0.0, -0.5], [0.0, 2.0, 0.25], [-1.0, 0.5, 0.0], [3.0, 1.0, 1.0], [1.0, 0.0, -0.5]]
    bad = [None, [1.0, None, 2.0], [float("nan"), 0.0, 0.0], [float("-inf"), 0.0, 0.0]]
    table = spark.createDataFrame([(i, v, 0, 0) for i, v in enumerate(good + bad)] + [(None, good[1], 0, 0)], schema)
    model = whitening.fit_whitening(table)
    assert model.n == 4 and len(model.values) == 3 and model.identity_error < 1e-12
    assert sorted(r.vec_id if r.vec_id is not None else -1 for r in model.apply(table).collect()) == [-1, 0, 1, 2, 3, 4]
    for few in (table.limit(0), table.where("vec_id in (0, 4)")):
        model = whitening.fit_whitening(few)
        assert len(model.values) == 0 and model.apply(few).where("size(whitened) = 0").count() == few.count()
