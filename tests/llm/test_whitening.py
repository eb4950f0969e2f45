"""Whitened embeddings against a dense eigensolver and exact arithmetic."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from storefront.llm.whitening import eigenvalues_above, leading_eigenpairs, whiten


def symmetric(rng, eigenvalues):
    basis = np.linalg.qr(rng.normal(size=(len(eigenvalues), len(eigenvalues))))[0]
    return basis @ np.diag(eigenvalues) @ basis.T


SPECTRA = {
    "apart": np.arange(1.0, 41),
    "close": 1 + np.arange(40) * 1e-6,
    "equal": np.r_[np.ones(30), np.full(10, 3.0)],
    "one large": np.r_[np.full(39, 1e-3), 1e6],
    "few positive": np.r_[np.zeros(38), 2.0, 5.0],
    "small": np.array([2.0, 1.0]),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs(name):
    matrix = symmetric(np.random.default_rng(3), SPECTRA[name])
    want = np.sort(SPECTRA[name])[::-1][:4]
    want = want[want > 1e-9]
    values, axes = leading_eigenpairs(matrix, 4)
    assert np.allclose(values, want, rtol=1e-12, atol=1e-12 * want[0])
    assert np.allclose(axes.T @ axes, np.eye(len(want)), atol=1e-12)
    assert np.abs(matrix @ axes - axes * values).max() < 1e-12 * want[0]


def test_eigenvalues_above_a_bound():
    rng = np.random.default_rng(5)
    for size in (1, 2, 7, 30):
        values = rng.normal(size=size)
        matrix = symmetric(rng, values)
        for bound in (-1.5, -0.2, 0.0, 0.3, 2.0):
            assert eigenvalues_above(matrix, bound) == (values > bound).sum()
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1


def plain_whitening(rows, components):
    """The same result from a dense solver, with exact sums of fractions."""
    usable = {}
    for i, vector in rows:
        if vector and None not in vector and all(map(math.isfinite, vector)):
            usable[i] = tuple(math.floor(256 * c) for c in vector)
    fit = sorted(set(usable.values()))
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    centred = np.array([[float(Fraction(n * v - s, n)) for v, s in zip(x, sums)] for x in fit])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = (centred**2).sum() / n
    result = {}
    for i, x in usable.items():
        deviation = sum((n * v - s) ** 2 for v, s in zip(x, sums))
        for c, value in enumerate(values):
            place = (np.array(x) - np.array([s / n for s in sums])) @ axes[:, c] / math.sqrt(value)
            result[i, c + 1] = (n, deviation, abs(place), value / trace)
    return result


def test_matches_a_dense_solver(spark):
    rng = np.random.default_rng(6)
    rows = [(i, (rng.normal(size=12) * np.linspace(1, 2, 12)).tolist()) for i in range(300)]
    rows += [(400 + i, rows[i % 3][1]) for i in range(50)]
    odd = [None, [None, *rows[0][1][1:]], [float("nan"), *rows[0][1][1:]], [float("inf"), *rows[0][1][1:]], [], [1.0, 2.0]]
    df = spark.createDataFrame([(i, v, "a", "b") for i, v in rows + [(500 + i, v) for i, v in enumerate(odd)]],
                               "vec_id long, embedding array<double>, x string, dim string")
    got = {(r.vec_id, r.component): r for r in whiten(df.repartition(4)).collect()}
    want = plain_whitening(rows, 4)
    assert got.keys() == want.keys()
    for key, (n, deviation, place, explained) in want.items():
        row = got[key]
        assert (row.n, int(row.deviation)) == (n, deviation)
        assert abs(abs(row.whitened) - place) < 1e-9 and abs(row.explained - explained) < 1e-9
        assert row.identity_error < 1e-9


def test_large_entries_stay_exact(spark):
    rows = [(1, [2.0**40, 1.0]), (2, [0.0, -3.0]), (3, [-(2.0**41), 7.5]), (None, [0.0, -3.0])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    want = plain_whitening(rows[:3], 1)
    assert {int(r.deviation) for r in got} == {v[1] for v in want.values()}
    assert sum(r.vec_id is None for r in got) * 3 == sum(r.vec_id is not None for r in got)


def test_tables_without_variance_give_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, None), (2, [])], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
