"""Intermediate tables in the shared checkpoint folder, removed when the application ends."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.session import checkpoint_base

# Rows of at most a few dozen bytes each; larger sides are shuffled instead.
BROADCAST_ROWS = 1_000_000


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the checkpoint folder, deleted when the driver's JVM ends."""
    path = f"{checkpoint_base(spark)}/turnaround-{uuid.uuid4().hex}/{name}"
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path).getParent()
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(folder)
    fs.deleteOnExit(folder)
    return path


def written(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` once and return a scan of it: later plans start there, and so does recovery."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """Mark a join side for broadcast when its counted rows are few; otherwise Spark shuffles it."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df
