"""The versioned day-offset rule table.

Each row of the history is one version of one rule.  The active version of a
rule is, among its rows whose ``is_active`` is true or NULL, the one with the
latest ``effective_from``, then the latest ``updated_at`` (NULLs last in
both), then the larger offset.  A future ``effective_from`` still wins now.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnaround.sources.tables import VersionedTable, make_dirs

RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule_name", T.StringType(), True),
        T.StructField("offset_days", T.LongType(), True),
        T.StructField("is_active", T.BooleanType(), True),
        T.StructField("effective_from", T.DateType(), True),
        T.StructField("comment", T.StringType(), True),
        T.StructField("updated_by", T.StringType(), True),
        T.StructField("updated_at", T.TimestampNTZType(), True),
    ]
)
RULE_COLUMNS = [f.name for f in RULE_SCHEMA.fields]

# The eight rules and their default day offsets.
DEFAULT_OFFSETS = {
    "tenancy_end_to_vacancy_start": 1,
    "next_tenancy_start_to_vacancy_end": -1,
    "property_end_to_vacancy_end": 1,
    "property_start_to_vacancy_start": 0,
    "property_source_date_offset": 0,
    "tenancy_source_date_offset": 0,
    "void_source_date_offset": 0,
    "keys_source_date_offset": 0,
}

_SEED_NOTES = {
    "tenancy_end_to_vacancy_start": "A vacancy starts the day after the tenancy ends.",
    "next_tenancy_start_to_vacancy_end": "A vacancy's last day is the day before the next tenancy starts.",
    "property_end_to_vacancy_end": "A vacancy stops with the property end day (exclusive boundary is one day later).",
    "property_start_to_vacancy_start": "An initial vacancy starts on the property start day.",
    "property_source_date_offset": "Days added to every property source date.",
    "tenancy_source_date_offset": "Days added to every tenancy source date.",
    "void_source_date_offset": "Days added to every void source date.",
    "keys_source_date_offset": "Days added to every key-register milestone date.",
}

RULE_TABLE = "cfg_vacancy_rule_parameters"


@dataclass(frozen=True)
class RuleOffsets:
    """The eight resolved day offsets used by one run."""

    tenancy_end_to_vacancy_start: int = 1
    next_tenancy_start_to_vacancy_end: int = -1
    property_end_to_vacancy_end: int = 1
    property_start_to_vacancy_start: int = 0
    property_source_date_offset: int = 0
    tenancy_source_date_offset: int = 0
    void_source_date_offset: int = 0
    keys_source_date_offset: int = 0

    @classmethod
    def from_rows(cls, rows) -> "RuleOffsets":
        values = {r["rule_name"]: int(r["offset_days"]) for r in rows}
        return cls(**{name: values.get(name, default) for name, default in DEFAULT_OFFSETS.items()})


def normalize_history(history: DataFrame) -> DataFrame:
    """Rule history with its declared column types."""
    return history.select(
        F.col("rule_name").cast("string").alias("rule_name"),
        F.col("offset_days").cast("bigint").alias("offset_days"),
        F.col("is_active").cast("boolean").alias("is_active"),
        F.col("effective_from").cast("date").alias("effective_from"),
        F.col("comment").cast("string").alias("comment"),
        F.col("updated_by").cast("string").alias("updated_by"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
    )


def active_rules(history: DataFrame) -> DataFrame:
    """One active row per rule name (exact text), all columns as stored.

    A grouped ``max`` over a struct whose leading fields encode the version
    order; the table is tiny but the plan needs no window or sort.
    """
    order = F.struct(
        F.col("effective_from").isNotNull().alias("_ef_known"),
        F.col("effective_from").alias("_ef"),
        F.col("updated_at").isNotNull().alias("_ua_known"),
        F.col("updated_at").alias("_ua"),
        F.col("offset_days").alias("_off"),
        *[F.col(c).alias(c) for c in RULE_COLUMNS if c != "rule_name"],
    )
    return (
        history.where(F.coalesce(F.col("is_active"), F.lit(True)))
        .groupBy("rule_name")
        .agg(F.max(order).alias("best"))
        .select("rule_name", *[F.col(f"best.{c}").alias(c) for c in RULE_COLUMNS if c != "rule_name"])
    )


def defaults_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(name, value) for name, value in DEFAULT_OFFSETS.items()],
        T.StructType([T.StructField("rule_name", T.StringType()), T.StructField("default_offset", T.LongType())]),
    )


def resolved_offsets(spark: SparkSession, history: DataFrame) -> DataFrame:
    """The eight offsets a refresh uses; defaults fill rules without an active row.

    A known rule whose active row has a NULL offset fails the job.
    """
    active = active_rules(history).select("rule_name", F.col("offset_days").alias("active_offset"), F.lit(True).alias("_found"))
    joined = defaults_frame(spark).join(F.broadcast(active), "rule_name", "left")
    offset = F.when(
        F.col("_found") & F.col("active_offset").isNull(),
        F.raise_error(F.concat(F.lit("active rule has no offset: "), F.col("rule_name"))).cast("bigint"),
    ).otherwise(F.coalesce(F.col("active_offset"), F.col("default_offset")))
    return joined.select(
        "rule_name",
        offset.alias("offset_days"),
        F.col("_found").isNull().alias("from_default"),
    )


def resolve_offsets(spark: SparkSession, history: DataFrame) -> RuleOffsets:
    """Collect the eight resolved offsets (always eight rows) as plan constants."""
    return RuleOffsets.from_rows(resolved_offsets(spark, history).collect())


def seed_rules(spark: SparkSession) -> DataFrame:
    """The eight default rules, active since 1900-01-01."""
    rows = [
        (
            name,
            value,
            True,
            dt.date(1900, 1, 1),
            _SEED_NOTES[name],
            "bootstrap",
            dt.datetime(1900, 1, 1, 0, 0, 0),
        )
        for name, value in DEFAULT_OFFSETS.items()
    ]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def bootstrap_rules(spark: SparkSession, database_root: str, table_root: str | None = None) -> DataFrame:
    """Create the output database folder and seed the rule table only when it is absent.

    Returns the rule table's rows after the job.  An existing table is left
    untouched, so running the job again changes nothing.
    """
    make_dirs(spark, database_root)
    table = VersionedTable(spark, table_root or f"{database_root.rstrip('/')}/{RULE_TABLE}")
    if not table.exists():
        table.write(seed_rules(spark))
    return normalize_history(table.read())


class RuleUpdateRejected(ValueError):
    """A rule batch that must not be applied."""


def validate_updates(updates: DataFrame) -> None:
    """Reject an empty batch, repeated or unknown names, or NULL offsets."""
    known = list(DEFAULT_OFFSETS)
    stats = updates.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("rule_name").alias("names"),
        F.sum(F.when(F.col("rule_name").isNull() | ~F.col("rule_name").isin(known), 1).otherwise(0)).alias("unknown"),
        F.sum(F.when(F.col("offset_days").isNull(), 1).otherwise(0)).alias("null_offsets"),
    ).first()
    if stats["rows"] == 0:
        raise RuleUpdateRejected("the rule batch is empty")
    if stats["unknown"]:
        raise RuleUpdateRejected("the rule batch names a rule outside the eight known rules")
    if stats["names"] != stats["rows"]:
        raise RuleUpdateRejected("the rule batch repeats a rule name")
    if stats["null_offsets"]:
        raise RuleUpdateRejected("the rule batch has a NULL offset")


def updated_history(history: DataFrame, updates: DataFrame, run_time: dt.datetime) -> DataFrame:
    """The history after a batch: earlier rows of named rules become inactive, batch rows are appended active.

    The batch is validated first; it holds at most one row per known rule, so
    broadcasting its names is bounded.
    """
    validate_updates(updates)
    history = normalize_history(history)
    names = F.broadcast(updates.select("rule_name").distinct())
    untouched = history.join(names, "rule_name", "left_anti")
    deactivated = history.join(names, "rule_name", "left_semi").withColumn("is_active", F.lit(False))
    appended = updates.select(
        F.col("rule_name").cast("string"),
        F.col("offset_days").cast("bigint"),
        F.lit(True).alias("is_active"),
        F.col("effective_from").cast("date"),
        F.col("comment").cast("string"),
        F.col("updated_by").cast("string"),
        F.lit(run_time.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz").alias("updated_at"),
    )
    return untouched.select(*RULE_COLUMNS).unionByName(deactivated.select(*RULE_COLUMNS)).unionByName(appended)


def apply_rule_updates(
    spark: SparkSession,
    table_root: str,
    updates: DataFrame,
    run_time: dt.datetime,
    execute: bool = False,
    show=None,
) -> DataFrame:
    """Apply a batch to the rule table at ``table_root``.

    Refuses a missing table.  Without ``execute`` nothing is written and the
    planned history is returned.  With it, the new history is written as a
    complete new version and read back.  ``show`` (for example ``print``)
    receives the active rules before and after.
    """
    table = VersionedTable(spark, table_root)
    if not table.exists():
        raise RuleUpdateRejected(f"no rule table at {table_root}; bootstrap it first")
    history = normalize_history(table.read())
    if show is not None:
        show(active_rules(history).orderBy("rule_name"))
    planned = updated_history(history, updates, run_time)
    if not execute:
        return planned
    table.write(planned)
    after = normalize_history(table.read())
    if show is not None:
        show(active_rules(after).orderBy("rule_name"))
    return after
