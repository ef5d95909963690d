"""Whitening against NumPy's eigenvectors, and the singular values of matrices that are hard to solve.

All vectors are made up for the tests.
"""

import numpy as np
import pytest

from loomstat.llm.whitening import singular_directions, whiten


def hard_matrices():
    rng = np.random.default_rng(4)
    left, right = (np.linalg.qr(rng.normal(size=(40, 40)))[0] for _ in range(2))
    close = np.r_[[3.0] * 4, 2.9999999, [1.0] * 35]
    return {"plain": rng.normal(size=(40, 40)), "graded": rng.normal(size=(40, 40)) * np.logspace(0, -9, 40),
            "equal": np.eye(40), "close": left * close @ right, "thin": rng.normal(size=(40, 3)) @ rng.normal(size=(3, 40)),
            "single": np.array([[2.0]]), "zero": np.zeros((5, 5))}


@pytest.mark.parametrize("name", hard_matrices())
def test_singular_directions(name):
    a = hard_matrices()[name]
    squares, directions = singular_directions(np.linalg.qr(a, mode="r"), 8)
    want = np.linalg.svd(a, compute_uv=False)**2
    assert np.allclose(squares, want, rtol=1e-12, atol=1e-14 * want[0])
    assert len(directions) == min(8, np.linalg.matrix_rank(a))
    assert np.allclose(directions @ directions.T, np.eye(len(directions)), atol=1e-11)
    assert np.allclose(directions @ a.T @ a, squares[:len(directions), None] * directions, atol=1e-12 * max(want[0], 1))


def test_whitening_matches_eigenvectors(spark):
    rng = np.random.default_rng(8)
    good = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))
    good[7] = good[8]
    odd = [None, [], [1.0] * 11, [float("nan")] + [0.0] * 11, [float("-inf")] + [0.0] * 11, [None] + [0.0] * 11]
    rows = [(i, v.tolist(), i) for i, v in enumerate(good)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n long")
    got = whiten(table.repartition(5)).toPandas().sort_values(["component", "vec_id"])
    x = np.floor(1024 * good).astype(np.int64) + 100_000
    moved = len(x) * x - x.sum(0)
    values, vectors = np.linalg.eigh((moved / len(x)).T @ (moved / len(x)) / len(x))
    assert len(got) == 8 * len(x) and (got["n"] == len(x)).all() and got["identity_error"].max() < 1e-9
    for c, part in got.groupby("component"):
        want = moved / len(x) @ vectors[:, -c] / np.sqrt(values[-c])
        assert part["vec_id"].tolist() == list(range(len(x)))
        assert min(np.abs(part["whitened"] - s * want).max() for s in (1, -1)) < 1e-8
        assert np.allclose(part["explained"], values[-c] / values.sum(), rtol=1e-10)
        assert part["deviation"].tolist() == (moved**2).sum(1).tolist()


def test_vectors_without_spread_give_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<double>")
    for rows in (table, table.limit(0)):
        assert whiten(rows).columns[:3] == ["vec_id", "component", "n"] and whiten(rows).count() == 0
