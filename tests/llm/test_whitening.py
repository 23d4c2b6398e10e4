"""Eigenpairs and whitened vectors against numpy."""

from __future__ import annotations

import numpy as np

from forecourt.llm.whitening import leading_eigenpairs, negative_pivots, whiten


def test_eigenpairs_equal_numpy_also_when_they_repeat():
    rng = np.random.default_rng(0)
    for _ in range(40):
        size = int(rng.integers(1, 24))
        q, _ = np.linalg.qr(rng.normal(size=(size, size)))
        matrix = (q * rng.choice([0, 0, 1, 1, 2, 3, 3.0000001, 50, 1e6, rng.random()], size)) @ q.T
        matrix = (matrix + matrix.T) / 2
        true = np.linalg.eigvalsh(matrix)[::-1]
        for shift in (0.5, 2.5, 3.00000005):
            assert negative_pivots(matrix - shift * np.eye(size)) == (true < shift).sum()
        values, vectors = leading_eigenpairs(matrix, 4)
        scale = max(1, true[0])
        assert np.allclose(values, true[:len(values)], rtol=1e-9, atol=1e-9 * scale)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
        assert (true[len(values):4] < 1e-8 * scale).all()


def test_whitening_equals_numpy_and_leaves_out_unusable_rows(spark):
    rng = np.random.default_rng(1)
    good = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))).tolist()
    bad = [None, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0], []]
    rows = list(enumerate([*good, *good[:40], *bad]))
    table = spark.createDataFrame(rows, "vec_id long, v array<double>").selectExpr("*", "1 as n", "'a' as x")
    got = whiten(table, "vec_id", "v").collect()
    x = np.floor(256 * np.array([*good, *good[:40]])).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = np.abs((x - sums / n) @ vectors[:, ::-1] / np.sqrt(values[::-1]))
    assert sorted((r.vec_id, r.component) for r in got) == [(i, c) for i in range(340) for c in range(1, 5)]
    signs = {r.component: np.sign(r.whitened) * np.sign(((x[0] - sums / n) @ vectors[:, ::-1])[r.component - 1]) for r in got if r.vec_id == 0}
    for r in got:
        signed = ((x[r.vec_id] - sums / n) @ vectors[:, ::-1])[r.component - 1] * signs[r.component]
        assert abs(r.whitened - np.sign(signed) * white[r.vec_id, r.component - 1]) < 1e-9
        assert (r.n, r.deviation) == (n, ((n * x[r.vec_id] - sums) ** 2).sum())
        assert abs(r.explained - values[::-1][r.component - 1] / values.sum()) < 1e-9 and r.identity_error < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, v array<double>")
    assert whiten(table, "vec_id", "v").count() == whiten(table.limit(0), "vec_id", "v").count() == 0
