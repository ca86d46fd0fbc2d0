"""Exact top-k search by inner product: a join of queries and vectors by Voronoi cells."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnaround.scratch import written

# Queries and vectors that meet in one task.
QUERY_BLOCK = 2048
VECTOR_BLOCK = 50_000
MAX_PIVOTS = 256


def whole_steps(embedding: str, steps: int = 256) -> Column:
    """Components as whole multiples of 1/steps; null for a vector with a null or non-finite component."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * steps).cast("double")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _distances(x: np.ndarray, last: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances of rows, each with one more component, to the pivots."""
    squares = (x**2).sum(axis=1) + last**2
    cross = x @ pivots[:, :-1].T + np.outer(last, pivots[:, -1])
    return np.sqrt(np.maximum(0, squares[:, None] - 2 * cross + (pivots**2).sum(axis=1)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query row, the query's own row excepted.

    ``vectors`` has vec_id and vector (whole numbers as doubles); rows without
    a vector take no part and a shorter vector ends in zeros.  One more
    component gives all vectors the same length, so the highest product is the
    least distance.  Pivots divide queries and vectors into cells.  From each
    cell's radius and its vectors nearest the pivot follows how far a query's
    k-th neighbour can be at most; a vector goes only to query cells that it
    could be that near to.  Each block there is solved exactly and the blocks'
    best are merged.  Returns query_id, rank (from 1), vec_id and score, ties to
    the smaller vec_id; fewer than k if there are no more vectors.
    """
    spark = vectors.sparkSession
    rows = written(vectors.where("vector is not null").select(F.col("vec_id").cast("long"), "vector", is_query.alias("asks")), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, queries, width, longest = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector")), F.max(square)).first()
    empty = "query_id long, rank int, vec_id long, score long"
    if not queries or n < 2:
        return spark.createDataFrame([], empty)
    exact = longest < 2**53
    # At most MAX_PIVOTS vectors and k + 1 distances of each of their cells reach the driver.
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(MAX_PIVOTS, ceil(sqrt(queries) / 4))).toPandas()
    pivots = _matrix(chosen["vector"], width)
    pivots = np.hstack([pivots, np.sqrt(np.maximum(0, longest - (pivots**2).sum(axis=1)))[:, None]])

    def summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        radius, asked, near = np.zeros(len(pivots)), np.zeros(len(pivots), int), [[] for _ in pivots]
        for frame in frames:
            x, asks = _matrix(frame["vector"], width), frame["asks"].to_numpy(bool)
            own = _distances(x[asks], np.zeros(asks.sum()), pivots)
            np.maximum.at(radius, own.argmin(axis=1), own.min(axis=1))
            np.add.at(asked, own.argmin(axis=1), 1)
            far = _distances(x, np.sqrt(np.maximum(0, longest - (x**2).sum(axis=1))), pivots)
            for cell, distance in zip(far.argmin(axis=1), far.min(axis=1), strict=True):
                if len(near[cell]) <= k:
                    heapq.heappush(near[cell], -distance)
                else:
                    heapq.heappushpop(near[cell], -distance)
        yield pd.DataFrame({"cell": range(len(pivots)), "radius": radius, "asked": asked, "near": [[-d for d in c] for c in near]})

    summary = rows.mapInPandas(summarise, "cell int, radius double, asked long, near array<double>").groupBy("cell")
    nearest = F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k + 1).alias("near")
    cells = summary.agg(F.max("radius").alias("radius"), F.sum("asked").alias("asked"), nearest).orderBy("cell").collect()
    radius = np.array([cell["radius"] for cell in cells])
    between = np.sqrt(np.maximum(0, ((pivots[:, None] - pivots[None]) ** 2).sum(axis=2)))
    bounds = [sorted(between[i, j] + d for j, cell in enumerate(cells) for d in cell["near"])[: k + 1] for i in range(len(cells))]
    # A query's k-th neighbour is at most this far, its own row counted; a little more for rounding.
    reach = np.array([b[k] if len(b) > k else np.inf for b in bounds]) + 2 * radius + 1e-6 * sqrt(longest + 1)
    reach[[cell["asked"] == 0 for cell in cells]] = -1

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = _matrix(frame["vector"], width)
            far = _distances(x, np.sqrt(np.maximum(0, longest - (x**2).sum(axis=1))), pivots)
            for cell in range(len(pivots)):
                yield frame.loc[far[:, cell] <= reach[cell], ["vec_id", "vector"]].assign(cell=cell)

    @F.pandas_udf("int")
    def cell_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(_distances(_matrix(vectors, width), np.zeros(len(vectors)), pivots).argmin(axis=1))

    blocks = max(1, ceil(n / VECTOR_BLOCK))
    parts = F.array(*[F.lit(ceil(cell["asked"] / QUERY_BLOCK)) for cell in cells])
    asking = rows.where("asks").select("vec_id", "vector", cell_of("vector").alias("cell"))
    asking = asking.withColumn("part", F.pmod(F.hash("vec_id"), parts[F.col("cell")])).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    sent = rows.mapInPandas(route, "vec_id long, vector array<double>, cell int")
    sent = sent.withColumn("part", F.explode(F.sequence(F.lit(0), parts[F.col("cell")] - 1)))
    sent = sent.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    def solve(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        ids, best = found["vec_id"].to_numpy(), []
        kind = float if exact else object
        q, x = (_matrix(side["vector"], width).astype(kind) for side in (asked, found))
        if not exact:
            q, x = np.vectorize(int, otypes=[object])(q), np.vectorize(int, otypes=[object])(x)
        for query, scores in zip(asked["vec_id"], q @ x.T if len(x) else [[]] * len(q), strict=True):
            at = np.flatnonzero(ids != query)
            if len(at) > k:
                at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
            best += [(query, ids[i], int(scores[i])) for i in sorted(at, key=lambda i: (-scores[i], ids[i]))[:k]]
        return pd.DataFrame(best, columns=["query_id", "vec_id", "score"])

    keys = ("cell", "part", "block")
    best = asking.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding among all others, in steps of 1/256."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_k(rows.select("vec_id", whole_steps("embedding").alias("vector")), F.col("vec_id") % 50 == 0)
