"""Whitening against numpy's eigenvectors and exact integer arithmetic, on made-up vectors."""

import math

import numpy as np
import pytest

from platewatch.llm import whitening


def polynomial(matrix):
    """The characteristic polynomial by the Faddeev-LeVerrier recursion, in whole numbers."""
    n, found, m = len(matrix), [1], np.zeros_like(matrix)
    for k in range(1, n + 1):
        m = matrix.dot(m) + found[-1] * np.eye(n, dtype=int).astype(object)
        found.append(-int(np.trace(matrix.dot(m))) // k)
    return found[::-1]


def test_polynomial_and_roots(spark):
    rng = np.random.default_rng(4)
    for n, span in ((1, 5), (2, 9), (5, 10**6), (12, 10**9)):
        half = rng.integers(-span, span, (n, n)).astype(object)
        half[-1] = half[0]  # a root of zero, and more rows than directions
        matrix = half.dot(half.T)
        found = whitening.characteristic_polynomial(spark, matrix)
        assert found == polynomial(matrix)
        roots = [r / 2**whitening.FINE for r, times in whitening.largest_roots(found, n, whitening.FINE) for _ in range(times)]
        want = np.linalg.eigvalsh(matrix.astype(float))[::-1][:len(roots)]
        assert len(roots) == max(1, n - 1) and np.allclose(roots, want, rtol=1e-6)


def test_repeated_roots_count_as_often_as_they_occur():
    found = whitening.largest_roots(polynomial(np.diag([7, 7, 7, 2, 0]).astype(object)), 5, 20)
    assert [(round(r / 2**20), times) for r, times in found] == [(7, 3), (2, 1)]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    mixed = rng.normal(0, 1, (300, 5)) * [9, 5, 3, 1, 0.5] @ np.linalg.qr(rng.normal(0, 1, (5, 5)))[0]
    return np.column_stack([mixed, np.ones(300)])  # the last direction has no variance


def test_whitening_equals_numpy(spark, vectors):
    rows = [(i, [float(c) for c in v], 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (902, [float("nan")] * 6, 1),
           (903, [float("inf")] * 6, 1), (904, [], 1), (905, [1.0], 1)]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id int, embedding array<double>, n int").repartition(5)
    found = whitening.whiten(table, count=4).collect()
    assert len(found) == 301 * 4 and {r.n for r in found} == {301}
    x = np.floor(64 * np.vstack([vectors, vectors[:1]])).astype(int)
    centred = 301 * x - x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(1, 5):
        own = {r.vec_id: r for r in found if r.component == k}
        want = (x - x.mean(0)) @ axes[:, -k] / math.sqrt(values[-k])
        got = np.array([own[i].whitened for i in range(300)])
        assert np.allclose(got * np.sign(got @ want[:300]), want[:300], atol=1e-9)
        assert own[5].deviation == int((centred[5] ** 2).sum())
        assert own[5].explained == pytest.approx(values[-k] / values.sum(), rel=1e-9) and own[5].identity_error < 1e-9


def test_directions_without_variance_have_no_component(spark, vectors):
    table = spark.createDataFrame([(i, [float(c) for c in v]) for i, v in enumerate(vectors[:40])],
                                  "vec_id int, embedding array<double>")
    assert {r.component for r in whitening.whiten(table).collect()} == {1, 2, 3, 4, 5}
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id int, embedding array<double>")
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0


def test_large_entries_stay_exact(spark):
    values = [(1, [1e15, 3.0]), (2, [-1e15, 4.0]), (3, [0.0, 7.0]), (4, [2e9, -1.0])]
    rows = spark.createDataFrame(values, "id int, vector array<double>")
    sums, products = whitening.scatter(rows, 2, 64)
    x = np.array([[math.floor(64 * c) for c in v] for _, v in values], object)
    assert sums.tolist() == x.sum(0).tolist() and products.tolist() == x.T.dot(x).tolist()
    found = whitening.whiten(rows, "id", "vector").collect()
    assert len(found) == 8 and {r.deviation for r in found if r.id == 1} == {None}
    assert max(r.identity_error for r in found) < 1e-4
