"""Whitening against numpy, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from plantpulse.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def reference(vectors: np.ndarray, encoding: whitening.FixedPoint):
    x = np.floor(vectors.astype(float) * encoding.scale).astype(np.int64) + encoding.zero
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    return x, centred, values[::-1], axes[:, ::-1]


@pytest.mark.parametrize("matrix", [
    np.diag([3.0, 2.0, 1.0]),  # the mean is a component's variance
    np.eye(5) * 7,
    np.diag([1.0, 1.0, 4.0, 4.0, 0.0]),
    np.zeros((3, 3)),
    np.array([[2.0]]),
    np.diag(10.0 ** -np.arange(12)),
])
def test_components_of_special_matrices(matrix):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=matrix.shape))[0]
    for a in (matrix, turn @ matrix @ turn.T):
        a = (a + a.T) / 2
        values, vectors = whitening.components(a)
        assert np.allclose(values, np.linalg.eigvalsh(a)[::-1], atol=1e-13 * max(1, np.abs(a).max()))
        assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-13)
        assert np.allclose(vectors @ np.diag(values) @ vectors.T, a, atol=1e-13 * max(1, np.abs(a).max()))


def test_components_of_random_covariance():
    x = np.random.default_rng(2).normal(size=(5000, 64))
    a = np.cov(x.T)
    values, vectors = whitening.components(a)
    expected, axes = np.linalg.eigh(a)
    assert np.allclose(values, expected[::-1], rtol=1e-13)
    assert np.allclose(np.abs(np.sum(vectors * axes[:, ::-1], axis=0)), 1, atol=1e-12)


def test_whitened_rows(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(700, 12)) @ draw.normal(size=(12, 12)) * 0.2).astype(np.float32)
    vectors[300:500] = vectors[0]  # a large group of copies
    odd = [(1000, None), (1001, []), (1002, [1.0] * 11), (1003, [float("nan")] * 12), (1004, [float("inf")] + [0.0] * 11),
           (1005, [None] + [0.0] * 11)]
    rows = [(i, v.tolist(), "clash", "clash") for i, v in enumerate(vectors)] + [(*o, None, None) for o in odd]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    encoding = whitening.FixedPoint()
    x, centred, values, axes = reference(vectors, encoding)
    deviation = [sum(d * d for d in row) for row in (len(x) * x - x.sum(axis=0)).tolist()]
    assert sorted((r["vec_id"], r["component"]) for r in found) == [(i, c) for i in range(700) for c in range(1, 9)]
    white = np.zeros((700, 8))
    for r in found:
        assert r["n"] == 700 and r["deviation"] == deviation[r["vec_id"]]
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-10)
        assert r["identity_error"] < 1e-9
        white[r["vec_id"], r["component"] - 1] = r["whitened"]
    expected = centred @ axes[:, :8] / np.sqrt(values[:8])
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-9)


def test_few_components_and_huge_entries(spark):
    """Two equal columns make one component; entries of a billion still have exact sums."""
    rows = [(i, [float(i), float(i), 1e9 * (i % 2)], None, None) for i in range(20)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["component"] for r in found} <= {1, 2} and len(found) >= 20
    assert {r["deviation"] for r in found} == {None}  # beyond 64 bits
    flat = [(i, [0.5, 2.0], None, None) for i in range(3)]
    assert whitening.whiten(spark.createDataFrame(flat, SCHEMA)).collect() == []
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).collect() == []
