from __future__ import annotations

import math

import numpy as np

from surgeline.llm import whitening

KIND = "vec_id long, embedding array<float>, n string, at string, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "y", "z") for i, v in vectors], KIND).repartition(3)


def test_components_against_numpy(spark):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(200, 10)) @ rng.normal(size=(10, 10)) + 5).astype(np.float32).tolist()
    good += good[:3]
    odd = [None, [], [None] * 10, [math.nan] + [0.0] * 9, [math.inf] * 10, [1e30] * 10, [1.0] * 9]
    found = whitening.whiten(table(spark, list(enumerate(good + odd))), 8).collect()
    found.sort(key=lambda row: (row.vec_id, row.component))
    assert [(r.vec_id, r.component) for r in found] == [(i, k) for i in range(len(good)) for k in range(1, 9)]
    x = np.floor(1024 * np.array(good)).astype(int) + 100_000
    n, total = len(x), x.sum(0)
    assert {r.n for r in found} == {n}
    assert [int(r.deviation) for r in found[::8]] == [sum(int(d) ** 2 for d in n * row - total) for row in x]
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - total / n) @ axes[:, ::-1] / np.sqrt(values[::-1]))[:, :8]
    got = np.array([r.whitened for r in found]).reshape(n, 8)
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-9)
    assert np.allclose([r.explained for r in found[:8]], values[::-1][:8] / values.sum())
    assert all(r.identity_error < 1e-9 for r in found)


def test_large_entries_stay_exact(spark):
    """Sums of squares that need more than 64 bits."""
    vectors = [[1e6, -1e6, 3.0], [-1e6, 5e5, 1.0], [7.5, 1e6, -2.0]] * 40
    fit = whitening._fit(table(spark, list(enumerate(vectors))).select("embedding"))
    x = [[math.floor(1024 * c) + 100_000 for c in v] for v in vectors]
    n, totals = len(x), [sum(column) for column in zip(*x, strict=True)]
    for i in range(3):
        for j in range(3):
            exact = sum((n * row[i] - totals[i]) * (n * row[j] - totals[j]) for row in x) / n**3
            assert math.isclose(fit.covariance[i, j], exact, rel_tol=1e-15)


def test_empty_single_and_constant_vectors(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [(1, None)])).count() == 0
    for vectors in ([(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (None, [1.0, 2.0])]):
        rows = whitening.whiten(table(spark, vectors)).collect()
        assert len(rows) == 2 * len(vectors)
        assert {(row.whitened, row.explained, int(row.deviation)) for row in rows} == {(0.0, 0.0, 0)}
