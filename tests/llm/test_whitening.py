"""Whitening against a dense eigenvalue solver, on made-up vectors with repeated, missing and odd ones among them."""

from __future__ import annotations

import numpy as np
import pytest

from turnaround.llm import whitening


@pytest.mark.parametrize("width", [1, 2, 7, 40, 130])
def test_components_equal_a_dense_solver(width):
    rng = np.random.default_rng(width)
    sample = rng.normal(size=(3 * width, width)) * np.exp(rng.normal(size=width))
    values, vectors = whitening.components(sample.T @ sample, 16)
    expected, axes = np.linalg.eigh(sample.T @ sample)
    assert np.allclose(values, expected[::-1][:16], rtol=1e-12)
    assert np.allclose(np.abs((vectors * axes[:, ::-1][:, :16]).sum(axis=0)), 1, atol=1e-12)


@pytest.mark.parametrize("matrix", [np.eye(5), np.zeros((4, 4)), np.diag([1.0, 1, 2, 2, 3]), np.ones((6, 6)), np.diag([1e-12, 1, 1e9])])
def test_components_of_repeated_and_vanishing_eigenvalues(matrix):
    values, vectors = whitening.components(matrix, 16)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-14 * np.abs(matrix).max())
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-14 * max(1, np.abs(matrix).max()))
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)))


def made_up_points() -> np.ndarray:
    points = np.random.default_rng(1).integers(-40, 40, (200, 20)) @ np.random.default_rng(2).integers(-3, 4, (20, 20)) + 10**9
    points[50:120] = points[0]
    return points


def test_whitened_points(spark):
    points = made_up_points()
    rows = [(i, p.tolist(), "x", 1.0) for i, p in enumerate(points)] + [(None, points[3].tolist(), None, None), (900, None, "", 0.0), (901, [], "", 0.0), (902, [1], "", 0.0)]
    whitened, fit = whitening.whiten(spark.createDataFrame(rows, "vec_id long, point array<long>, n string, whitened double"))
    found = {r["vec_id"]: r["whitened"] for r in whitened.collect()}
    distinct = np.unique(points, axis=0)
    assert (fit["n"], fit["sums"]) == (len(distinct), distinct.sum(axis=0).tolist())
    centred = distinct - distinct.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    expected = (points - distinct.mean(axis=0)) @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    assert set(found) == {None, *range(len(points))} and found[None] == found[3]
    assert np.allclose(np.abs([found[i] for i in range(len(points))]), np.abs(expected), atol=1e-7)
    assert np.allclose(fit["explained"], values[::-1][:16] / values.sum()) and fit["identity_error"] < 1e-9


def test_points_without_variance(spark):
    frame = spark.createDataFrame([(i, [i, 7, 2 * i]) for i in range(5)], "vec_id long, point array<long>")
    whitened, fit = whitening.whiten(frame)
    assert len(fit["variances"]) == 1 and [len(r["whitened"]) for r in whitened.collect()] == [1] * 5
    for few in (frame.limit(0), frame.limit(1), frame.limit(1).union(frame.limit(1))):
        whitened, fit = whitening.whiten(few)
        assert whitened.count() == 0 and fit["explained"] == []


def test_products_are_exact():
    x = np.array([[2**40, 3], [1 - 2**40, 2**35]])
    assert whitening._products(x).tolist() == (x.astype(object).T @ x.astype(object)).tolist()


def test_lattice_points_skip_what_is_not_finite(spark):
    rows = [([0.5, -0.01],), ([float("nan")],), ([None],), ([float("inf")],), (None,)]
    points = spark.createDataFrame(rows, "embedding array<float>").select(whitening.lattice_point("embedding").alias("p"))
    assert [r["p"] for r in points.collect()] == [[1_000_032, 999_999], None, None, None, None]
