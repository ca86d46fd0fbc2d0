"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnaround.scratch import small_side, written

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
# A source's shuffled documents are summed in this many groups.
GROUPS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_budget(sizes: list[int], weights: list[float], budget: float, max_copies: int) -> list[float]:
    """Split a budget by weight; what exceeds ``max_copies`` times a size goes to the others."""
    targets = [0.0] * len(sizes)
    open_ones = [i for i, size in enumerate(sizes) if size > 0]
    while open_ones:
        unit = budget / sum(weights[i] for i in open_ones)
        full = [i for i in open_ones if weights[i] * unit > max_copies * sizes[i]]
        for i in full or open_ones:
            targets[i] = float(max_copies * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        budget -= sum(targets[i] for i in full)
        open_ones = [i for i in open_ones if i not in set(full)]
    return targets


def mix_schedule(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """Decide how often each document enters a mix as large as all documents together.

    ``docs`` has doc_id, source and size (a long); other columns stay.  Sources in code point order,
    null last, take the weights in turn.  Each source's documents queue in
    shuffled order, again from the start after the last; a document's virtual
    finish time is its source's tokens so far over the source's target.  All
    queues merge by finish time and the mix ends where the budget does.
    Returns the input rows with source_size, target and ``finish``, the finish
    times of the copies taken (an empty list: left out; documents of size 0 are
    taken once if their source is).  The order depends on doc_id and seed alone,
    so reruns agree.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = written(docs, "document-sizes")
    # One row per source reaches the driver.
    sources = docs.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [row["size"] for row in sources]
    budget = sum(sizes)
    targets = share_budget(sizes, [weights[i % len(weights)] for i in range(len(sizes))], budget, max_copies)
    goals = spark.createDataFrame(
        [(row["source"], i, size, target) for i, (row, size, target) in enumerate(zip(sources, sizes, targets, strict=True))],
        "goal_source string, queue int, source_size long, target double",
    )
    queued = (
        docs.join(small_side(goals, len(sizes)), F.col("source").eqNullSafe(F.col("goal_source")))
        .withColumn("place", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("group", F.pmod(F.shiftright("place", 40), F.lit(GROUPS)).cast("int"))
    )
    # Two-level running total: a source's groups first, then the documents inside each group.
    groups = queued.groupBy("queue", "group").agg(F.sum("size").alias("in_group"))
    earlier = Window.partitionBy("queue").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("queue", "group", F.coalesce(F.sum("in_group").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("queue", "group").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = queued.join(groups, ["queue", "group"]).withColumn("total", F.col("before") + F.sum("size").over(inside))
    finish = F.transform(
        F.sequence(F.lit(0), F.lit(max_copies - 1)),
        lambda copy: (copy * F.col("source_size") + F.col("total")) / F.col("target"),
    )
    queued = written(
        queued.select(
            *docs.columns, "source_size", "target",
            F.when(F.col("target") > 0, finish).otherwise(F.array().cast("array<double>")).alias("finish"),
        ),
        "mix-queues",
    )
    end = _end_of_mix(queued, budget)
    return queued.withColumn("finish", F.filter("finish", lambda at: at <= end))


def _end_of_mix(queued: DataFrame, budget: int) -> float:
    """The finish time up to which all copies, sorted over the whole cluster, fit the budget."""
    copies = queued.select("size", F.explode("finish").alias("finish")).orderBy("finish")
    copies = written(copies.withColumn("part", F.spark_partition_id()), "mix-order")
    left, last = budget, 0.0
    # One row per partition reaches the driver.
    for part in copies.groupBy("part").agg(F.sum("size").alias("size"), F.max("finish").alias("last")).orderBy("part").collect():
        if part["size"] > left:
            so_far = Window.partitionBy("part").orderBy("finish")
            inside = copies.where(F.col("part") == part["part"]).withColumn("so_far", F.sum("size").over(so_far))
            return inside.where(F.col("so_far") <= left).agg(F.max("finish")).first()[0] or last
        left, last = left - part["size"], part["last"]
    return last


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix in its order, each as often as it was taken; columns as given."""
    docs = written(docs.withColumn("_row", F.monotonically_increasing_id()), "mix-documents")
    sized = docs.select("_row", "doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = written(mix_schedule(sized, **options).select("_row", F.explode("finish").alias("_finish")), "mix")
    return docs.join(small_side(taken, taken.count()), "_row").orderBy("_finish", "doc_id").drop("_row", "_finish")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 5, 2, 1 takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schedule = mix_schedule(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return schedule.withColumn("taken", F.col("size") * F.size("finish")).drop("source", "finish")
