"""Whitening against numpy's eigenvectors and exact whole-number arithmetic."""

import numpy as np
import pytest

from tillroll.llm import whitening

ODD = [None, [], [1.0, None, 0.0], [float("nan"), 1.0, 2.0], [float("inf"), 0.0, 0.0], [1e300, 0.0, 0.0], [0.5, 0.5]]


def table(spark, vectors):
    # A column of the result's name shows that such columns do no harm.
    return spark.createDataFrame([(i, v, 7) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, n int")


def expected(vectors, k):
    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    away = [[len(x) * int(c) - int(s) for c, s in zip(row, x.sum(axis=0))] for row in x]
    return x, (x - x.mean(axis=0)) @ axes / np.sqrt(values), values / np.cov(x.T, bias=True).trace(), [sum(a * a for a in r) for r in away]


def test_whitened_vectors_equal_the_definition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 9)) @ rng.normal(size=(9, 9))).tolist()
    vectors += vectors[:20]
    x, white, explained, deviation = expected(vectors, 6)
    rows = whitening.whiten(table(spark, vectors + ODD).repartition(5), 6).collect()
    assert len(rows) == 6 * len(vectors)
    got = np.zeros((len(vectors), 6))
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == deviation[r["vec_id"]] and r["n"] == len(vectors)
        assert r["explained"] == pytest.approx(explained[r["component"] - 1], rel=1e-9)
        assert r["identity_error"] < 1e-9
    sign = np.sign((got * white).sum(axis=0))
    assert np.abs(got * sign - white).max() < 1e-8


def test_rows_without_variance_give_nothing(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, ODD[:-1])).count() == 0
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 5)).count() == 0
    # Three rows span two dimensions, so there are two components.
    assert whitening.whiten(table(spark, [[1.0, 2.0, 3.0], [4.0, 0.0, 1.0], [0.0, 1.0, -3.0]])).count() == 6


@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_components_of_hard_matrices(size):
    rng = np.random.default_rng(size)
    turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
    spectra = [np.ones(size), np.arange(size) // 4 + 1.0, np.geomspace(1, 1e-9, size), 1 + 1e-13 * np.arange(size), rng.random(size)]
    for matrix in [(turn * s) @ turn.T for s in spectra] + [np.diag(s) for s in spectra]:
        matrix = (matrix + matrix.T) / 2
        values, vectors = whitening.leading_components(matrix, size)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], rtol=0, atol=1e-13 * size)
        assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-12
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12
