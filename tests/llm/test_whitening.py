"""Whitening against a dense solution, on made-up vectors that include odd rows."""

import math
from fractions import Fraction

import numpy as np
import pytest

from postlens.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, `a.b` int"


def _rows(count, size, seed=0):
    rng = np.random.default_rng(seed)
    mixed = rng.normal(size=(count, size)) * np.linspace(1, 0.2, size) @ np.linalg.qr(rng.normal(size=(size, size)))[0] / 8
    return mixed.astype(np.float32).tolist()


@pytest.mark.parametrize("size", [1, 3, 40])
def test_components_equal_a_dense_solution(size):
    rng = np.random.default_rng(size)
    factor = rng.normal(size=(size, size + 5))
    matrix = factor @ factor.T
    values, vectors = leading_components(lambda block: matrix @ block, size, min(3, size))
    exact, basis = np.linalg.eigh(matrix)
    assert np.allclose(values, exact[::-1][: len(values)], rtol=1e-12)
    assert np.allclose(np.abs((vectors * basis[:, ::-1][:, : len(values)]).sum(axis=0)), 1, atol=1e-12)


def test_whitened_vectors(spark):
    good = _rows(300, 36)
    good += [good[0], good[0]]
    odd = [None, [], [None] + good[1][1:], [math.nan] + good[1][1:], [math.inf] + good[1][1:], [1e30] + good[1][1:], [0.5, 0.5]]
    table = spark.createDataFrame([(i, v, None, i) for i, v in enumerate(good + odd)], SCHEMA).repartition(5)
    rows = whiten(table, components=4).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, k) for i in range(len(good)) for k in range(1, 5)]

    x = np.floor(1024 * np.array(good, dtype=np.float64)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1], basis[:, ::-1]
    expected = centred @ basis[:, :4] / np.sqrt(values[:4])
    found = np.zeros((n, 4))
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-10
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums, strict=True))
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-10)
    signs = np.sign((found * expected).sum(axis=0))
    assert np.allclose(found * signs, expected, atol=1e-9)


def test_vectors_that_do_not_vary(spark):
    """Two different vectors span one direction, equal ones none."""
    table = spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 1.0]), (3, [1.0, 1.0])], "vec_id int, embedding array<double>")
    rows = {(r.vec_id, r.component): r.whitened for r in whiten(table).collect()}
    assert abs(abs(rows[1, 1]) - math.sqrt(2)) < 1e-9 and all(rows[i, 2] is None for i in (1, 2, 3))
    same = whiten(table.where("vec_id > 1")).collect()
    assert len(same) == 4 and all(r.whitened is None and r.deviation == 0 and r.explained == 0 for r in same)
    assert Fraction(same[0].identity_error) == 0


def test_no_vectors(spark):
    nothing = whiten(spark.createDataFrame([], SCHEMA))
    assert nothing.count() == 0 and nothing.columns[:4] == ["vec_id", "component", "n", "deviation"]
