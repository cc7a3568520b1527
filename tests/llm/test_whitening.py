"""Eigenvectors and whitening against numpy's dense solver, on small made-up vectors."""

import numpy as np
import pytest

from orrery.llm import whitening


@pytest.mark.parametrize("values", [
    np.linspace(1, 2, 300), np.r_[np.full(20, 5.0), np.linspace(0, 1, 180)], np.r_[3.0, 2.0, 1.0, np.zeros(97)],
    1 / np.arange(1, 400.0), np.zeros(20), np.ones(1), np.arange(1, 6.0)])
def test_leading_eigenvectors(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = (turn * values) @ turn.T
    found = whitening.leading_eigenvectors(lambda factor: matrix @ factor, len(values), 8)
    want = np.sort(values)[::-1][:8]
    assert np.allclose(found.values, want, rtol=0, atol=1e-12 * max(values.max(), 1))
    assert np.abs(matrix @ found.vectors - found.vectors * found.values).max() <= 1e-12 * max(values.max(), 1)
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(len(want)), atol=1e-12)


def test_minres_solves_symmetric_systems():
    matrix = np.diag(np.r_[np.arange(1, 6.0), -np.arange(1, 6.0)])
    right = np.random.default_rng(2).standard_normal((10, 3))
    assert np.allclose(matrix @ whitening.minres(lambda t: matrix @ t, right, 10), right, atol=1e-8)


def _whitened(spark, vectors, wanted=8):
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "id long, v array<long>, n string").repartition(3)
    return sorted(whitening.whiten(rows, "v", wanted).collect(), key=lambda r: r.id)


def test_whitening_matches_dense_solution(spark):
    draw = np.random.default_rng(4)
    x = np.floor(draw.standard_normal((500, 20)) * np.arange(100, 300, 10)).astype(int) + 100_000
    x[100:300] = x[0]  # a third and more of all rows are equal
    odd = [None, [], [1, None], [5] * 19, [7] * 19]
    rows = _whitened(spark, odd + x.tolist())
    assert [r.id for r in rows] == list(range(5, 505)) and {r.n for r in rows} == {500}
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 500)
    want = centred @ vectors[:, :-9:-1] / np.sqrt(values[:-9:-1])
    got = np.array([r.whitened for r in rows])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(rows[0].explained, values[:-9:-1] / values.sum(), rtol=1e-9) and rows[0].identity_error < 1e-9
    assert [int(r.deviation) for r in rows] == ((500 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_of_few_equal_and_no_vectors(spark):
    assert _whitened(spark, [None, []]) == []
    assert [(r.whitened, r.deviation, r.identity_error) for r in _whitened(spark, [[4, 5]] * 3)] == [([], 0, 0.0)] * 3
    line = _whitened(spark, [[0, 0, 9], [2, 2, 9], [4, 4, 9]])
    assert [len(r.whitened) for r in line] == [1] * 3 and line[0].explained == [pytest.approx(1)]


def test_deviation_beyond_64_bits():
    row = np.array([[2**40, 2**41], [3, 4]])
    assert [int(v) for v in whitening._squares(row).to_pylist()] == [2**80 + 2**82, 25]
