"""Declared schemas of the four source registers and their staging.

Each register is described once, as a list of source columns with the staged
name and kind of each.  Staging reads only the declared columns (so the scan
is pruned to them), turns IDs into decimal text, keeps the calendar day of
every date, stores a ``raw_`` copy of each date before the rule offset is
added, and shifts the date by the offset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnaround.functions.dates import calendar_day, parse_text_date, shift_days

ID = "id"  # 64-bit integer ID, staged as decimal text
DATE = "date"  # timestamp, staged as its calendar day
TEXT_DATE = "text_date"  # free text holding a date, staged as a date or NULL
TEXT = "text"  # passes unchanged

_SOURCE_TYPES = {
    ID: T.LongType(),
    DATE: T.TimestampNTZType(),
    TEXT_DATE: T.StringType(),
    TEXT: T.StringType(),
}


@dataclass(frozen=True)
class SourceColumn:
    source: str
    staged: str
    kind: str = TEXT


@dataclass(frozen=True)
class Register:
    name: str
    columns: tuple[SourceColumn, ...]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.source, _SOURCE_TYPES[c.kind], True) for c in self.columns])

    @property
    def date_columns(self) -> list[str]:
        return [c.staged for c in self.columns if c.kind in (DATE, TEXT_DATE)]

    def staged_columns(self) -> list[Column]:
        """Source columns renamed to staged names, IDs as text and dates as days."""
        out = []
        for c in self.columns:
            src = F.col(f"`{c.source}`")
            if c.kind == ID:
                out.append(src.cast("string").alias(c.staged))
            elif c.kind == DATE:
                out.append(calendar_day(src).alias(c.staged))
            elif c.kind == TEXT_DATE:
                out.append(parse_text_date(src).alias(c.staged))
            else:
                out.append(src.alias(c.staged))
        return out


# Source field names of each register (lower case) and the staged names they map to.
PROPERTY = Register(
    "property_register",
    (
        SourceColumn("propertyid", "property_id", ID),
        SourceColumn("propertynumber", "property_number"),
        SourceColumn("propertyshortaddress", "property_short_address"),
        SourceColumn("suburb", "suburb"),
        SourceColumn("state", "state"),
        SourceColumn("postcode", "postcode"),
        SourceColumn("entity", "entity_code"),
        SourceColumn("entityd", "entity"),
        SourceColumn("ownership", "ownership_code"),
        SourceColumn("ownershipd", "ownership"),
        SourceColumn("housingprogram", "housing_program_code"),
        SourceColumn("housingprogramd", "housing_program"),
        SourceColumn("propertytype", "property_type_code"),
        SourceColumn("propertytyped", "property_type"),
        SourceColumn("propertyprogram", "property_program_code"),
        SourceColumn("propertyprogramd", "property_program"),
        SourceColumn("propertystartdate", "property_start_date", DATE),
        SourceColumn("startdate", "record_start_date", DATE),
        SourceColumn("terminationdate", "property_end_date", DATE),
        SourceColumn("inactivedate", "inactive_date", DATE),
        SourceColumn("currentstage", "current_stage"),
        SourceColumn("currentstagecode", "current_stage_code"),
        SourceColumn("activecode", "active_code"),
    ),
)

TENANCY = Register(
    "tenancy_register",
    (
        SourceColumn("tenancyid", "tenancy_id", ID),
        SourceColumn("tenancyreference", "tenancy_reference"),
        SourceColumn("propid", "property_id", ID),
        SourceColumn("tenancystartdate", "tenancy_start_date", DATE),
        SourceColumn("tenancyenddate", "tenancy_end_date", DATE),
        SourceColumn("endoftenancyreason", "tenancy_end_reason_code"),
        SourceColumn("endoftenancyreasondes", "tenancy_end_reason"),
        SourceColumn("currentstage", "current_stage"),
        SourceColumn("currentstagecode", "current_stage_code"),
        SourceColumn("activecode", "active_code"),
        SourceColumn("inactivedate", "inactive_date", DATE),
    ),
)

VOID = Register(
    "void_register",
    (
        SourceColumn("void_id", "void_id", ID),
        SourceColumn("prop_id", "property_id", ID),
        SourceColumn("void_reference", "void_reference"),
        SourceColumn("void_from_date", "void_start_date", DATE),
        SourceColumn("void_to_date", "void_end_date", DATE),
        SourceColumn("void_reason", "void_reason_code"),
        SourceColumn("void_reason_d", "void_reason"),
        SourceColumn("property_condition", "property_condition_code"),
        SourceColumn("property_condition_d", "property_condition"),
        SourceColumn("key_register_eng_id", "key_register_engagement_id", ID),
    ),
)

KEYS = Register(
    "key_register",
    (
        SourceColumn("key_id", "key_id", ID),
        SourceColumn("parent_engagement_id", "parent_engagement_id", ID),
        SourceColumn("key_reference", "key_reference"),
        SourceColumn("date_received_from_tenant", "date_received_from_tenant", TEXT_DATE),
        SourceColumn("outgoing_inspection_date", "outgoing_inspection_date", TEXT_DATE),
        SourceColumn("contractor_notified_date", "contractor_notified_date", TEXT_DATE),
        SourceColumn("to_lockbox_onsite", "to_lockbox_onsite"),
        SourceColumn("contractor_collect_k_date", "contractor_collect_key_date", TEXT_DATE),
        SourceColumn("contractor_name_comments", "contractor_name_comments"),
        SourceColumn("contractor_return_k_date", "contractor_return_key_date", TEXT_DATE),
        SourceColumn("new_activated_property", "new_activated_property"),
        SourceColumn("vacancy_exemptions_c", "vacancy_exemptions_code"),
        SourceColumn("vacancy_exemptions_desc", "vacancy_exemptions_desc"),
        SourceColumn("property_condition", "property_condition_code"),
        SourceColumn("property_condition_d", "property_condition"),
    ),
)

REGISTERS = {r.name: r for r in (PROPERTY, TENANCY, VOID, KEYS)}

# Key milestones in the order that picks the anchor date (first present wins).
KEY_MILESTONES = (
    "date_received_from_tenant",
    "outgoing_inspection_date",
    "contractor_notified_date",
    "contractor_collect_key_date",
    "contractor_return_key_date",
)


def read_register(spark: SparkSession, path: str, register: Register) -> DataFrame:
    """Read a register with its declared source schema."""
    return spark.read.schema(register.schema).parquet(path)


def _shifted(df: DataFrame, columns: list[str], offset_days: int) -> DataFrame:
    """Keep ``raw_<c>`` copies of the date columns, then shift the columns."""
    return df.withColumns({f"raw_{c}": F.col(c) for c in columns}).withColumns(
        {c: shift_days(F.col(c), offset_days) for c in columns}
    )


STAGED_PROPERTY_COLUMNS = [c.staged for c in PROPERTY.columns] + [
    "raw_property_start_date",
    "raw_record_start_date",
    "raw_property_end_date",
    "raw_inactive_date",
    "raw_effective_property_start_date",
]


def stage_property_records(source: DataFrame, offset_days: int, state: str) -> DataFrame:
    """In-state property records, dates staged, before the one-row-per-property reduction."""
    staged = _shifted(source.select(*PROPERTY.staged_columns()), PROPERTY.date_columns, offset_days)
    return (
        staged.withColumns(
            {
                "property_start_date": F.coalesce("property_start_date", "record_start_date"),
                "raw_effective_property_start_date": F.coalesce("raw_property_start_date", "raw_record_start_date"),
            }
        )
        .where(F.upper(F.col("state")) == F.lit(state))
        .select(*STAGED_PROPERTY_COLUMNS)
    )


def one_record_per_property(records: DataFrame) -> DataFrame:
    """Reduce property records to one per ``property_id``.

    The record with the latest record start wins (NULL lowest); remaining ties
    go to the record whose columns, compared as text in output order with NULL
    last, are smallest.  Written as one grouped ``min`` over a struct whose
    leading fields encode that order.  Records are dealt out before that struct is
    made, as it is several times as large as they are.
    """
    payload = [c for c in STAGED_PROPERTY_COLUMNS if c != "property_id"]
    order_fields = [
        F.col("record_start_date").isNull().alias("_o_start_missing"),
        (-F.datediff(F.col("record_start_date"), F.lit("1970-01-01").cast("date"))).alias("_o_start_desc"),
    ]
    for i, c in enumerate(STAGED_PROPERTY_COLUMNS):
        order_fields.append(F.col(c).isNull().alias(f"_o{i}_null"))
        order_fields.append(F.col(c).cast("string").alias(f"_o{i}_text"))
    best = F.min(F.struct(*order_fields, *[F.col(c).alias(c) for c in payload])).alias("best")
    return records.repartition("property_id").groupBy("property_id").agg(best).select(
        "property_id", *[F.col(f"best.{c}").alias(c) for c in payload]
    )


def stage_properties(source: DataFrame, offset_days: int, state: str) -> DataFrame:
    """Staged in-state properties, one row per property."""
    return one_record_per_property(stage_property_records(source, offset_days, state))


STAGED_TENANCY_COLUMNS = [c.staged for c in TENANCY.columns] + [
    "raw_tenancy_start_date",
    "raw_tenancy_end_date",
    "raw_inactive_date",
]


def stage_tenancies(source: DataFrame, offset_days: int, kept: tuple[str, ...] = ()) -> DataFrame:
    """Staged tenancy rows of every state, with the source's columns ``kept``; rows without a property are dropped, repeats stay."""
    staged = _shifted(source.select(*TENANCY.staged_columns(), *kept), TENANCY.date_columns, offset_days)
    return staged.where(F.col("property_id").isNotNull()).select(*STAGED_TENANCY_COLUMNS, *kept)


STAGED_VOID_COLUMNS = [c.staged for c in VOID.columns] + ["raw_void_start_date", "raw_void_end_date"]


def stage_voids(source: DataFrame, offset_days: int) -> DataFrame:
    """Staged void rows of every state; rows without a property are dropped, repeats stay."""
    staged = _shifted(source.select(*VOID.staged_columns()), VOID.date_columns, offset_days)
    return staged.where(F.col("property_id").isNotNull()).select(*STAGED_VOID_COLUMNS)


STAGED_KEYS_COLUMNS = [
    "key_id",
    "parent_engagement_id",
    "property_id",
    "key_reference",
    *KEY_MILESTONES,
    *[f"raw_{m}" for m in KEY_MILESTONES],
    "key_anchor_date",
    "raw_key_anchor_date",
    "to_lockbox_onsite",
    "contractor_name_comments",
    "new_activated_property",
    "vacancy_exemptions_code",
    "vacancy_exemptions_desc",
    "property_condition_code",
    "property_condition",
]


def stage_keys(source: DataFrame, offset_days: int) -> DataFrame:
    """Staged key-register rows with parsed milestones and the anchor date used for matching."""
    staged = _shifted(source.select(*KEYS.staged_columns()), list(KEY_MILESTONES), offset_days)
    return (
        staged.where(F.col("parent_engagement_id").isNotNull())
        .withColumns(
            {
                "property_id": F.col("parent_engagement_id"),
                "key_anchor_date": F.coalesce(*[F.col(m) for m in KEY_MILESTONES]),
                "raw_key_anchor_date": F.coalesce(*[F.col(f"raw_{m}") for m in KEY_MILESTONES]),
            }
        )
        .select(*STAGED_KEYS_COLUMNS)
    )
