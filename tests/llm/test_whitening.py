"""Whitening against numpy's own eigenvalues. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np

from stay_analytics.llm.whitening import polar_factor, split_spectrum, whiten


def test_spectra_with_equal_small_and_evenly_spaced_values():
    rng = np.random.default_rng(0)
    for n in (1, 2, 5, 40):
        axes, _ = np.linalg.qr(rng.standard_normal((n, n)))
        for values in (np.arange(1.0, n + 1), np.ones(n), 10.0 ** -np.linspace(0, 12, n), np.repeat([3.0, 0.0], n)[:n], np.zeros(n)):
            a = axes * values @ axes.T
            a = (a + a.T) / 2
            found = split_spectrum(a, 6)
            top = np.sort(values)[::-1][:6]
            assert np.allclose(found.T @ found, np.eye(len(top)), atol=1e-13)
            assert np.allclose(a @ found, found * top, atol=1e-13 * max(1, values.max()))


def test_polar_factor_is_the_sign_of_each_eigenvalue():
    axes, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((6, 6)))
    a = axes * np.array([5, -3, 1e-9, -1e-9, 2, -7]) @ axes.T
    assert np.allclose(polar_factor((a + a.T) / 2), axes * np.array([1, -1, 1, -1, 1, -1]) @ axes.T, atol=1e-6)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 5)) @ np.diag([3, 2, 1, 0.5, 0.2]) @ rng.standard_normal((5, 5))).astype("float32").tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(0, vectors[0]), (None, vectors[1])] + [(1000 + i, vectors[2]) for i in range(50)]
    dropped = [(2000, None), (2001, []), (2002, [1.0, None, 1.0, 1.0, 1.0]), (2003, [math.nan] * 5), (2004, [math.inf] * 5), (2005, [1.0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows + dropped], "vec_id long, embedding array<float>, x int").repartition(3)
    found = whiten(frame, components=3).collect()
    assert sorted((r.vec_id is None, r.vec_id) for r in found if r.vec_id is not None) == sorted((False, i) for i, _ in rows if i is not None)
    assert len(found) == len(rows)

    steps = np.floor(np.array(vectors, dtype="float32").astype(float) * 64).astype(int) + 1_000_000
    distinct = np.unique(steps, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    order = np.argsort(-values)[:3]
    plain = (steps - sums / n) @ axes[:, order] / np.sqrt(values[order])
    signs = np.sign(np.sum([np.array(r.whitened) * plain[r.vec_id] for r in found if r.vec_id is not None and r.vec_id < 300], axis=0))
    for r in found:
        i = 1 if r.vec_id is None else 2 if r.vec_id >= 1000 else r.vec_id
        assert (r.n, r.deviation) == (n, int(((n * steps[i] - sums) ** 2).sum()))
        assert np.allclose(r.whitened, plain[i] * signs, atol=1e-8)
        assert np.allclose(r.explained, values[order] / values.sum()) and r.identity_error < 1e-9


def test_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, None)], schema)).collect() == []
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(1, 0, [])] * 2
