"""Whitening of embeddings: components of their covariance by spectral divide-and-conquer."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.scratch import written

COMPONENTS = 16
ROUNDING = np.finfo(float).eps
# Rows of a block whose products are added at once.
BLOCK = 4096


def lattice_point(embedding: str, steps: int = 64, origin: int = 1_000_000) -> Column:
    """Components as whole numbers, in steps of 1/steps from ``origin``; null where one is null or not finite."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * steps) + F.lit(origin).cast("long")))


# ------------------------------------------------- spectral divide-and-conquer
def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix's polar decomposition, which is its matrix sign.

    Dynamically weighted Halley steps, each by a QR decomposition: ``low`` bounds
    the least singular value from below and sets the weights, so that about six
    steps suffice however near to singular the matrix is.
    """
    n = len(a)
    x, low = a / np.linalg.norm(a), ROUNDING
    for _ in range(30):
        s = np.cbrt(4 * (1 - low**2) / low**4)
        p = np.sqrt(1 + s) + np.sqrt(max(0.0, 8 - 4 * s + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + s)))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))
        before, x = x, q / r * x + (p - q / r) / np.sqrt(r) * both[:n] @ both[n:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        if np.linalg.norm(x - before) < 1e-8 and 1 - low < 1e-8:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift, or None if all eigenvalues agree."""
    n = len(a)
    spread = np.linalg.norm(a - np.trace(a) / n * np.eye(n))
    if spread <= n * ROUNDING * np.linalg.norm(a):
        return None
    diagonal = np.sort(np.diag(a))
    # The mean always has eigenvalues on both sides; the median splits more evenly.  A shift may hit an eigenvalue.
    for shift in (np.median(diagonal), np.trace(a) / n, np.trace(a) / n + spread / (8 * n), np.trace(a) / n - spread / (8 * n)):
        shifted = a - shift * np.eye(n)
        if not shifted.any():
            continue
        projector = (polar_factor(shifted) + np.eye(n)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < n and np.linalg.norm(projector @ projector - projector) < 1e-10 * n:
            # Random columns span the projector's range; a second pass cleans them.
            start = np.linalg.qr(projector @ np.random.default_rng(n).normal(size=(n, rank)))[0]
            basis, _ = np.linalg.qr(np.hstack([projector @ start, np.random.default_rng(rank).normal(size=(n, n - rank))]))
            return basis[:, :rank], basis[:, rank:]
    return None


def components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    The projector on the subspace of the eigenvalues above a shift splits the
    matrix into two smaller ones; only parts that hold wanted components are
    split further.  Signs make each vector's largest entry positive.
    """
    found: list[tuple[float, np.ndarray]] = []
    parts = [np.eye(len(covariance))]
    while parts and len(found) < count:
        basis = parts.pop()
        part = basis.T @ covariance @ basis
        part = (part + part.T) / 2
        halves = _split(part) if len(part) > 1 else None
        if halves is None:
            found += [(part[i, i], basis[:, i]) for i in range(len(part))]
        else:
            parts += [basis @ halves[1], basis @ halves[0]]
    found = sorted(found, key=lambda pair: -pair[0])[:count]
    vectors = np.array([vector for _, vector in found]).reshape(len(found), len(covariance)).T
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), range(vectors.shape[1])])
    return np.array([value for value, _ in found]), vectors * signs


# ------------------------------------------------------------ sums over Spark
def _products(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of whole-numbered columns."""
    largest = float(np.abs(x).max(initial=0)) ** 2
    if largest * BLOCK < 2**53:
        return sum((block.T @ block for block in np.split(x.astype(float), range(BLOCK, len(x), BLOCK))), np.zeros(x.shape[1:] * 2))
    return x.astype(object).T @ x.astype(object)


def _sums(fit: DataFrame, origin: list[int]) -> tuple[list[int], list[list[int]]]:
    """Per column and pair of columns, exact sums of values and of products, both counted from ``origin``."""
    width = len(origin)
    upper = np.triu_indices(width)

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, products = np.zeros(width, object), np.zeros((width, width), object)
        for frame in frames:
            x = np.stack(frame["point"]) - np.array(origin)
            total, products = total + x.sum(axis=0), products + _products(x)
        yield pd.DataFrame({"a": -1, "b": range(width), "total": [str(int(t)) for t in total]})
        yield pd.DataFrame({"a": upper[0], "b": upper[1], "total": [str(int(t)) for t in products[upper]]})

    # As many rows as pairs of columns reach the driver, however many vectors there are.
    parts = fit.mapInPandas(add, "a int, b int, total string").groupBy("a", "b")
    sums, products = [0] * width, [[0] * width for _ in range(width)]
    for a, b, total in parts.agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        if a < 0:
            sums[b] = int(total)
        else:
            products[a][b] = products[b][a] = int(total)
    return sums, products


def _project(frames: Iterator[pd.DataFrame], n: int, sums: list[int], axes: np.ndarray, columns: list[str]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        x = np.stack(frame["point"]) - np.array([s // n for s in sums]) - np.array([s % n / n for s in sums])
        yield frame[columns].assign(whitened=list(x @ axes))


def whiten(points: DataFrame, count: int = COMPONENTS) -> tuple[DataFrame, dict]:
    """Project each row's point on the first ``count`` components of all distinct points, scaled to variance 1.

    ``points`` has the column point, an array of whole numbers; all columns stay
    (but for one named whitened).  Rows whose point is null or empty, or shorter
    than the longest, take no part and are left out; repeated rows stay.
    Every distinct point counts once for the mean and the covariance, whose sums
    are exact, so they depend neither on the rows' order nor on the origin.
    Components without variance are left out; fewer than two distinct points
    have none and give no rows.  Returns the rows with ``whitened`` added, and a
    dictionary: n (distinct points), sums (of each
    column), variances (of the components), explained (shares of all variance)
    and identity_error, the largest difference between the whitened points'
    covariance and the identity.
    """
    points = written(points.where("size(point) > 0").drop("whitened"), "points")
    width = points.agg(F.max(F.size("point"))).first()[0] or 0
    points = points.where(F.size("point") == width)
    schema = points.select("*", F.lit(None).cast("array<double>").alias("whitened")).schema
    fit = written(points.select("point").distinct(), "distinct-points")
    n = fit.count()
    if n < 2:
        return points.sparkSession.createDataFrame([], schema), {"n": n, "sums": [], "variances": [], "explained": [], "identity_error": 0.0}
    origin = list(fit.first()["point"])
    sums, products = _sums(fit, origin)
    # Whole numbers of any size until the last division.
    covariance = np.array([[(n * p - sums[a] * sums[b]) / n**2 for b, p in enumerate(row)] for a, row in enumerate(products)])
    values, vectors = components(covariance, count)
    real = values > width * ROUNDING * max(np.trace(covariance), 1e-300)
    values, vectors = values[real], vectors[:, real]
    sums = [n * o + s for o, s in zip(origin, sums, strict=True)]
    project = partial(_project, n=n, sums=sums, axes=vectors / np.sqrt(values))
    return points.mapInPandas(partial(project, columns=points.columns), schema), {
        "n": n,
        "sums": sums,
        "variances": values.tolist(),
        "explained": (values / np.trace(covariance)).tolist() if len(values) else [],
        "identity_error": _identity_error(fit, partial(project, columns=[]), len(values), n),
    }


def _identity_error(fit: DataFrame, project, width: int, n: int) -> float:
    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, products = np.zeros(width), np.zeros((width, width))
        for frame in project(frames):
            y = np.stack(frame["whitened"])
            total, products = total + y.sum(axis=0), products + y.T @ y
        yield pd.DataFrame({"place": range(width + width**2), "total": [*total, *products.ravel()]})

    rows = fit.mapInPandas(add, "place int, total double").groupBy("place").agg(F.sum("total")).orderBy("place").collect()
    found = np.array([row[1] for row in rows]) / n
    mean, products = found[:width], found[width:].reshape(width, width)
    return float(np.abs(products - np.outer(mean, mean) - np.eye(width)).max(initial=0))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 16 whitened components of every embedding, with its exact distance from the mean."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    points = rows.select("vec_id", lattice_point("embedding").alias("point"))
    whitened, fit = whiten(points)
    n = F.lit(fit["n"]).cast("long")
    # Null where no long can hold it.
    away = F.zip_with("point", F.array(*map(F.lit, fit["sums"])), lambda x, total: F.try_subtract(F.try_multiply(n, x), total.cast("long")))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    parts = whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, fit["explained"])).cast("array<double>")
    return parts.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(fit["identity_error"]).alias("identity_error"),
    )
