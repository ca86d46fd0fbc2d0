"""Spark session helpers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day arithmetic and adaptive execution,
# which coalesces small shuffle partitions and splits skewed join partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

PARTITION_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SPARK_PARTITION_BYTES = "67108864b"
PARTITION_BYTES = "16777216b"


def bound_partitions(spark: SparkSession) -> None:
    """Let adaptive execution merge shuffle partitions up to 16 MB instead of Spark's 64, unless the session has its own size.

    Register rows repeat much and shrink some fifteen times when they are shuffled. Where 64 MB of them are
    sorted or grouped in one task, they outgrow its memory and are spilled.
    """
    if spark.conf.get(PARTITION_SETTING) == SPARK_PARTITION_BYTES:
        spark.conf.set(PARTITION_SETTING, PARTITION_BYTES)


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "turnaround") -> SparkSession:
    """A local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", os.environ.get("TURNAROUND_DRIVER_MEMORY", "8g"))
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    is; a private temporary folder is only chosen for local sessions that have
    no setting.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="turnaround-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def checkpoint_base(spark: SparkSession) -> str:
    """The configured shared checkpoint folder itself (stable across sessions).

    Spark's own checkpoint directory adds a new subfolder per application;
    state that must survive a restart (stream progress) lives directly under
    the configured folder instead.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")
