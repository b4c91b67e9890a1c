"""Whitening, against NumPy's dense solvers."""

from __future__ import annotations

import numpy as np
import pytest

from skuflow.llm import queries, whitening
from skuflow.llm.bidiagonal import principal_directions
from skuflow.llm.whitening import fit_whitening, whiten

VECTORS = "vec_id long, embedding array<float>"


def usable(vector):
    return vector is not None and len(vector) and all(c is not None and np.isfinite(c) for c in vector)


def test_directions_of_hard_matrices():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(24, 24)))[0]
    twins = np.linalg.qr((turn * np.repeat([5.0, 1.0], [8, 16])) @ turn.T, "r")  # values that agree to rounding
    short = np.vstack((np.triu(rng.normal(size=(3, 9))), np.zeros((6, 9))))
    wilkinson = np.diag(np.abs(np.arange(21) - 10.0) + 2) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)
    for matrix in (np.eye(5), np.array([[3.0]]), twins, short, np.linalg.cholesky(wilkinson).T, np.diag([1e-7, 1.0, 1e-3])):
        values, vectors = principal_directions(matrix, len(matrix))
        expected = np.linalg.svd(matrix, compute_uv=False) ** 2
        assert len(values) == np.linalg.matrix_rank(matrix)
        assert np.allclose(values, expected[:len(values)], rtol=1e-12, atol=0)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
        assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values, atol=1e-13 * values[0])
    assert len(principal_directions(np.zeros((3, 3)), 2)[0]) == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_numpy(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(whitening, "TRIANGLES", 2)
    path = f"{data_root}/{folder}"
    held = {r.vec_id: r.embedding for r in queries.read_table(spark, path, "embeddings").collect() if usable(r.embedding)}
    x = {i: np.floor(256 * np.array(v, float)).astype(np.int64) for i, v in held.items()}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    rows = queries.whitened_vectors(spark, path).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in sorted(x) for c in range(1, 5)]
    signs = {}
    for r in rows:
        expected = (x[r.vec_id] - sums / n) @ vectors[:, -r.component] / np.sqrt(values[-r.component])
        signs.setdefault(r.component, np.sign(expected * r.whitened))
        assert abs(r.whitened - signs[r.component] * expected) < 1e-9
        assert r.n == n and r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum())
        assert abs(r.explained / (values[-r.component] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, [0.0, 1.0, 5.0]), (1, [0.0, 1.0, 5.0]), (None, [1.0, 1.0, 5.0]), (2, [0.5, 1.0, 5.0]), (3, None), (4, []),
            (5, [nan, 1.0, 1.0]), (6, [None, 1.0, 1.0]), (7, [float("inf"), 1.0, 1.0])]
    table = spark.createDataFrame([(*r, "a") for r in rows], VECTORS + ", x string")
    model = fit_whitening(table, 4)
    assert (model.n, len(model.variances), model.explained.tolist()) == (3, 1, [1.0])  # only one entry varies
    found = sorted((r.vec_id or 0, round(abs(r.whitened[0]), 6), int(r.deviation)) for r in whiten(table, model).collect())
    far = round(1.5 ** 0.5, 6)
    assert found == [(0, far, 384 ** 2), (1, far, 384 ** 2), (1, far, 384 ** 2), (2, 0, 0)]
    assert fit_whitening(table.limit(0), 4).n == 0 and whiten(table.limit(0), model).count() == 0
    assert len(fit_whitening(table.filter("vec_id = 1"), 4).variances) == 0
    with pytest.raises(ValueError):
        fit_whitening(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], VECTORS), 4)


def test_deviations_beyond_a_long_stay_exact(spark):
    table = spark.createDataFrame([(1, [3e7, 1.0]), (2, [-5e7, 2.0]), (3, [1e6, -3e7])], VECTORS)
    model = fit_whitening(table, 2)
    x = {r.vec_id: [int(256 * c) for c in r.embedding] for r in table.collect()}
    sums = [sum(v[k] for v in x.values()) for k in range(2)]
    assert {r.vec_id: int(r.deviation) for r in whiten(table, model).collect()} == {
        i: sum((3 * v[k] - sums[k]) ** 2 for k in range(2)) for i, v in x.items()}
