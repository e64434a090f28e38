"""Whitened vectors against a dense eigenvalue solver, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import whitening

VECTORS = "vec_id long, embedding array<double>, n string, x long, whitened int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1, 1) for i, v in vectors], VECTORS)


@pytest.mark.parametrize("kind", ["random", "graded", "equal values", "low rank", "diagonal"])
def test_directions_same_as_dense_solver(kind):
    rng = np.random.default_rng(5)
    a = rng.normal(size=(90, 24))
    if kind == "graded":
        a = a * 10.0 ** -np.arange(24)
    elif kind == "equal values":
        a = np.linalg.qr(a)[0]
    elif kind == "low rank":
        a = a[:, :3] @ rng.normal(size=(3, 24))
    elif kind == "diagonal":
        a = np.diag(np.arange(24.0))
    squares, directions = whitening.principal_directions(np.linalg.qr(a, mode="r"), 8)
    true = np.linalg.svd(a, compute_uv=False) ** 2
    assert len(squares) == (3 if kind == "low rank" else 8)
    np.testing.assert_allclose(squares, true[:len(squares)], rtol=1e-12)
    np.testing.assert_allclose(directions.T @ directions, np.eye(len(squares)), atol=1e-12)
    np.testing.assert_allclose(a.T @ (a @ directions), directions * squares, atol=1e-11 * true[0])


def test_same_as_covariance(spark):
    rng = np.random.default_rng(1)
    given = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))
    odd = [(900, None), (901, [1.0, None] * 6), (902, [float("nan")] * 12), (903, [float("-inf")] * 12)]
    rows = [*enumerate(given.tolist()), (7, given[7].tolist()), (None, given[0].tolist())]
    found = whitening.whiten(table(spark, rows + odd).repartition(7), 5, offset=1000)
    got = {r.vec_id: r for r in found.collect()}
    x = np.array([np.floor(1024 * np.array(v)) + 1000 for _, v in rows])
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert set(got) == {i for i, _ in rows}
    for (i, _), row in zip(rows, x):
        expected = (row - x.mean(0)) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
        np.testing.assert_allclose(np.abs(got[i].whitened), np.abs(expected), atol=1e-8)
        assert got[i].deviation == sum((len(x) * int(a) - int(b)) ** 2 for a, b in zip(row, x.sum(0)))
        np.testing.assert_allclose(got[i].explained, (values / values.sum())[::-1][:5], rtol=1e-9)
    assert whitening.identity_error(found, 5) < 1e-9


def test_nothing_varies(spark):
    assert whitening.whiten(table(spark, []), 3).collect() == []
    alike = whitening.whiten(table(spark, [(1, [0.5, 2.0]), (2, [0.5, 2.0])]), 3)
    assert [(r.n, r.deviation, r.whitened) for r in alike.collect()] == [(2, 0, [])] * 2
    assert whitening.identity_error(alike, 3) == 0
    assert [r.whitened for r in whitening.whiten(table(spark, [(1, [])]), 3).collect()] == [[]]


def test_long_and_uneven_vectors(spark):
    long = [(i, [float(i * j % 7) for j in range(400)]) for i in range(9)]
    assert {len(r.whitened) for r in whitening.whiten(table(spark, long), 3).collect()} == {3}
    with pytest.raises(Exception, match="same number of dimensions"):
        whitening.whiten(table(spark, [(1, [1.0]), (2, [1.0, 2.0])]).coalesce(1), 3)
