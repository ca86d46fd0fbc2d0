"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnaround.scratch import written


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link: (node, component).

    ``links`` has columns a and b (longs).  Each step hangs a node's larger
    neighbours, then its smaller ones, on its smallest neighbour, until every
    component is a star around its smallest node; this takes about log(size)
    steps.  Self-links and repeated links do no harm.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (state := tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        hung = edges.join(least, "a")
        edges = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").unionByName(
            least.select("a", F.col("least").alias("b"))
        )
        edges = written(edges.distinct(), "links")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
