"""Whitening against numpy's own eigenvectors over the collected vectors."""

import numpy as np
import pytest

from epiframe.llm.frames import read_table
from epiframe.llm.whitening import leading_eigenvectors, polar_factor, whitened, whitened_embeddings


def _symmetric(values, seed=1):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    a = (q * values) @ q.T
    return (a + a.T) / 2


@pytest.mark.parametrize("values", [np.ones(1), np.ones(4), np.zeros(3), np.arange(1.0, 4), 0.7 ** np.arange(60),
                                    np.repeat([3.0, 1.0], 10), np.random.default_rng(2).random(40)])
def test_eigenvectors(values):
    a = _symmetric(values)
    found, vectors = leading_eigenvectors(a, 16)
    assert np.allclose(found, np.sort(values)[::-1][:16], atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    a = _symmetric(np.array([5.0, 1e-9, -1e-9, -2.0]))
    u = polar_factor(a)
    assert np.allclose(u @ u, np.eye(4), atol=1e-12) and abs(np.trace(u)) < 1e-12


def _expected(vectors, components=16):
    x = np.floor(np.array(vectors, float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    w = (n * x - sums) / n @ axes[:, :components] / np.sqrt(values[:components])
    return n, ((n * x - sums) ** 2).sum(axis=1), w, values / values.sum()


def test_embeddings(spark, sf001):
    given = read_table(spark, sf001, "embeddings").orderBy("vec_id").collect()
    n, deviation, w, share = _expected([r.embedding for r in given])
    rows = whitened_embeddings(spark, sf001).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in rows] == [(g.vec_id, c) for g in given for c in range(1, 17)]
    got = np.array([r.whitened for r in rows]).reshape(-1, 16)
    assert np.allclose(got * np.sign((got * w).sum(axis=0)), w, atol=1e-9)
    assert [r.deviation for r in rows[::16]] == deviation.tolist()
    assert np.allclose([r.explained for r in rows[:16]], share[:16], rtol=1e-9)
    assert {r.n for r in rows} == {n} and len({r.identity_error for r in rows}) == 1
    assert rows[0].identity_error < 1e-9


def test_odd_rows(spark):
    # Made-up vectors: equal ones, a constant dimension, and all that take no part.
    good = [[0.1, 2.0, 5.0], [0.1, 2.0, 5.0], [-3.0, 1.0, 5.0], [2.0, 0.5, 5.0], [4.0, 9.0, 5.0]]
    bad = [None, [], [1.0, None, 2.0], [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0], [1e300, 1.0, 1.0], [1.0, 2.0]]
    data = [(i, v, "x") for i, v in enumerate(good + bad)] + [(None, good[2], "x")]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, component string")
    rows = whitened(df).collect()
    assert sorted({r.vec_id for r in rows}, key=str) == sorted([None, *range(len(good))], key=str)
    assert {r.component for r in rows} == {1, 2} and rows[0].n == 4  # the constant dimension has no component
    assert rows[0].identity_error < 1e-9
    assert whitened(df.limit(0)).count() == 0
    assert whitened(df.where("vec_id < 2")).count() == 0
