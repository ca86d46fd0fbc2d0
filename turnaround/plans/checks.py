"""Data-quality checks: each returns the offending rows, so a correct refresh returns none.

Also the source-level quality reports (repeated property records, orphan
rows, unreadable key dates).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnaround.functions.dates import lit_date, parse_text_date
from turnaround.operators.intervals import bucket_of, expand_days, first_in_order
from turnaround.plans.model import VacancyModel
from turnaround.plans.parts import model_of
from turnaround.sources import registers as reg


def segments_sharing_days(model: VacancyModel) -> DataFrame:
    """Runs of days under a void that have a day in common with another run of the same vacancy."""
    covered = model.day_segments.where(F.col("is_void")).select("vacancy_id", "seg_start", "seg_end")
    # No run goes beyond its date bucket, so those that share a day are in one bucket.
    in_order = Window.partitionBy("vacancy_id", bucket_of(F.col("seg_start"), model.width)).orderBy("seg_start", "seg_end")
    earlier_end = F.max("seg_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = covered.withColumns({"_earlier_end": earlier_end, "_next_start": F.lead("seg_start").over(in_order)})
    return runs.where("seg_start < _earlier_end or _next_start < seg_end").select(*covered.columns)


def check_day_grain(model: VacancyModel) -> DataFrame:
    """Vacancy days that appear on more than one day row, with the number of rows.

    These are the days under two or more voids, so only runs of days that share one are expanded.
    """
    days = segments_sharing_days(model).select("vacancy_id", F.explode(expand_days(F.col("seg_start"), F.col("seg_end"))).alias("vacancy_date"))
    return (
        days.groupBy("vacancy_id", "vacancy_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_day_balance(model: VacancyModel) -> DataFrame:
    f = model.vacancy_interval_fact
    bad = (f["full_tenantable_days"] + f["full_untenantable_days"] + f["full_other_days"] != f["full_vacancy_days"]) | (
        f["full_other_days"] != 0
    )
    return f.where(bad).select(
        "vacancy_id", "full_vacancy_days", "full_tenantable_days", "full_untenantable_days", "full_other_days"
    )


def check_initial_vacancies(model: VacancyModel) -> DataFrame:
    """Explain each in-state property that has no initial vacancy before its first tenancy."""
    o = model.offsets
    s = model.snapshot_end
    initial = model.vacancies.where(F.col("vacancy_origin") == "property_start").select("property_id")
    tenancies = model.tenancies.join(model.properties.select("property_id"), "property_id", "left_semi")
    order = [F.col("tenancy_start_date").isNull(), F.col("tenancy_start_date"), F.col("tenancy_id")]
    first = first_in_order(tenancies, ["property_id"], order, ["tenancy_start_date"], prefix="first_")
    missing = model.properties.join(initial, "property_id", "left_anti").join(first, "property_id", "left")
    start = F.date_add("property_start_date", o.property_start_to_vacancy_start)
    uncapped = F.when(
        F.col("first_tenancy_start_date").isNotNull(),
        F.date_add("first_tenancy_start_date", o.next_tenancy_start_to_vacancy_end + 1),
    ).otherwise(s)
    cap = F.date_add("property_end_date", o.property_end_to_vacancy_end)
    reason = (
        F.when(F.col("property_start_date").isNull(), F.lit("NO_START_DATE"))
        .when(uncapped <= start, F.lit("LET_FROM_START"))
        .when(F.col("property_end_date").isNotNull() & (cap <= start), F.lit("ENDED_BEFORE_START"))
        .otherwise(F.lit("MISSING"))
    )
    return missing.select("property_id", reason.alias("reason"), "property_start_date", "first_tenancy_start_date")


def check_open_vacancies(model: VacancyModel) -> DataFrame:
    """Vacancies without a dated closing tenancy must stop at the property end cap or at the snapshot boundary."""
    s = model.snapshot_end
    c = model.offsets.property_end_to_vacancy_end
    v = model.vacancies.where(F.col("vacancy_end_tenancy_id").isNull() | F.col("vacancy_end_tenancy_start_date").isNull())
    joined = v.join(model.properties.select("property_id", "property_end_date"), "property_id", "left")
    cap = F.date_add("property_end_date", c)
    kind = (
        F.when(F.col("vacancy_end_exclusive") == s, F.lit("AS_AT"))
        .when(F.col("property_end_date").isNotNull() & (F.col("vacancy_end_exclusive") == cap) & (cap < s), F.lit("PROPERTY_END"))
        .otherwise(F.lit("WRONG"))
    )
    return joined.select("vacancy_id", kind.alias("end_kind"), "vacancy_end_exclusive", "property_end_date")


def _date_pairs(audit: DataFrame, table: str, id_column: str, pairs: list[tuple[str, str]]) -> DataFrame:
    offset = F.col("source_date_offset_days")
    entries = F.array(
        *[
            F.struct(F.lit(value).alias("column_name"), F.col(raw).alias("raw_value"), F.col(value).alias("value"))
            for value, raw in pairs
        ]
    )
    exploded = audit.select(F.col(id_column).alias("record_id"), offset.alias("_off"), F.explode(entries).alias("_p"))
    raw, value = F.col("_p.raw_value"), F.col("_p.value")
    ok = (raw.isNull() & value.isNull()) | (value == F.date_add(raw, F.col("_off")))
    return exploded.where(~F.coalesce(ok, F.lit(False))).select(
        F.lit(table).alias("audit_table"), "record_id", F.col("_p.column_name").alias("column_name"),
        raw.alias("raw_value"), value.alias("value")
    )


def check_audit_dates(model: VacancyModel) -> DataFrame:
    """Audit rows whose corrected date differs from raw plus the reported offset."""
    s = model.state.lower()
    parts = [
        _date_pairs(
            model.audit_property,
            f"audit_property_{s}",
            "property_id",
            [
                ("property_start_date", "raw_effective_property_start_date"),
                ("property_end_date", "raw_property_end_date"),
                ("inactive_date", "raw_inactive_date"),
            ],
        ),
        _date_pairs(
            model.audit_tenancy,
            f"audit_tenancy_{s}",
            "tenancy_id",
            [(c, f"raw_{c}") for c in ("tenancy_start_date", "tenancy_end_date", "inactive_date")],
        ),
        _date_pairs(
            model.audit_void,
            f"audit_void_{s}",
            "void_id",
            [(c, f"raw_{c}") for c in ("void_start_date", "void_end_date")],
        ),
        _date_pairs(
            model.audit_keys,
            f"audit_keys_{s}",
            "key_id",
            [(c, f"raw_{c}") for c in (*reg.KEY_MILESTONES, "key_anchor_date")],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_property_attributes(model: VacancyModel) -> DataFrame:
    """Rows whose property type, program or stage differ from the dimension's values."""
    s = model.state.lower()
    dim = model.property_dimension.select(
        "property_id",
        F.col("property_type").alias("_d_property_type"),
        F.col("property_program").alias("_d_property_program"),
        F.col("current_stage").alias("_d_current_stage"),
    )
    sources = [
        (f"audit_tenancy_{s}", model.audit_tenancy, "tenancy_id", "property_current_stage"),
        (f"audit_void_{s}", model.audit_void, "void_id", "property_current_stage"),
        (f"audit_keys_{s}", model.audit_keys, "key_id", "property_current_stage"),
        (f"fact_vacancy_interval_{s}", model.vacancy_interval_fact, "vacancy_id", "current_stage"),
    ]
    out = None
    for table, df, id_col, stage_col in sources:
        rows = df.select(
            F.col(id_col).alias("record_id"),
            "property_id",
            F.col("property_type").alias("_t_property_type"),
            F.col("property_program").alias("_t_property_program"),
            F.col(stage_col).alias("_t_current_stage"),
        ).join(dim, "property_id", "inner")
        entries = F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"_d_{name}").alias("dimension_value"),
                    F.col(f"_t_{name}").alias("table_value"),
                )
                for name in ("property_type", "property_program", "current_stage")
            ]
        )
        diffs = (
            rows.select("record_id", "property_id", F.explode(entries).alias("_e"))
            .where(~F.col("_e.dimension_value").eqNullSafe(F.col("_e.table_value")))
            .select(
                F.lit(table).alias("table_name"),
                "record_id",
                "property_id",
                F.col("_e.column_name").alias("column_name"),
                F.col("_e.dimension_value").alias("dimension_value"),
                F.col("_e.table_value").alias("table_value"),
            )
        )
        out = diffs if out is None else out.unionByName(diffs)
    return out


def keys_match_agreement(model: VacancyModel) -> DataFrame:
    """Compare the key record matched to a vacancy by date with those that its voids name.

    Only vacancies with a void that names a key record are judged: ``same`` when
    the match is a named one, ``other`` when a named one was there to be chosen,
    ``unusable`` when none of them is a record of the vacancy's property.
    """
    named = model.vacancy_void_pairs.where(F.col("key_register_engagement_id").isNotNull())
    named = named.select("vacancy_id", "property_id", F.col("key_register_engagement_id").alias("key_id")).distinct()
    usable = model.keys.select("property_id", "key_id", F.lit(True).alias("usable")).distinct()
    judged_vacancies = model.vacancies.join(named.select("vacancy_id").distinct(), "vacancy_id", "left_semi")
    matched = model_of(model, judged_vacancies).vacancy_keys_match.select("vacancy_id", F.col("key_id").alias("matched_key_id"))
    judged = named.join(usable, ["property_id", "key_id"], "left").join(matched, "vacancy_id", "left")
    agreement = (
        F.when(F.bool_or(F.col("key_id") == F.col("matched_key_id")), "same")
        .when(F.bool_or("usable"), "other")
        .otherwise("unusable")
    )
    return judged.groupBy("vacancy_id", "property_id", "matched_key_id").agg(
        F.count("*").alias("named_key_count"), agreement.alias("agreement")
    )


def check_published_rules(published: DataFrame, updates: DataFrame) -> DataFrame:
    """Batch rows compared with the published active rule of the same name after the update."""
    pub = published.select(
        "rule_name",
        F.col("offset_days").alias("published_offset_days"),
        F.col("effective_from").alias("published_effective_from"),
    )
    batch = updates.select(
        "rule_name",
        F.col("offset_days").cast("bigint").alias("intended_offset_days"),
        F.col("effective_from").cast("date").alias("intended_effective_from"),
    )
    matches = (
        (F.col("intended_offset_days") == F.col("published_offset_days"))
        & (F.col("intended_effective_from") == F.col("published_effective_from"))
    )
    return batch.join(pub, "rule_name", "left").select(
        "rule_name",
        "intended_offset_days",
        "intended_effective_from",
        "published_offset_days",
        "published_effective_from",
        F.coalesce(matches, F.lit(False)).alias("matches"),
    )


def repeated_tenancy_rows(tenancy_source: DataFrame) -> DataFrame:
    """Tenancy IDs on more than one row; one distinct record means plain copies, more mean a conflict."""
    rows = tenancy_source.select(*[F.col(f"`{c.source}`") for c in reg.TENANCY.columns])
    per_record = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_record.groupBy(F.col("tenancyid").cast("string").alias("tenancy_id"))
        .agg(F.sum("copies").alias("record_count"), F.count(F.lit(1)).alias("distinct_record_count"))
        .where("record_count > 1")
    )


def duplicate_property_records(property_source: DataFrame, state: str = "VIC") -> DataFrame:
    """Property IDs with more than one source record, all states, with the count of in-state records."""
    cols = [f"`{c.source}`" for c in reg.PROPERTY.columns]
    rows = property_source.select(*[F.col(c) for c in cols])
    per_row = rows.groupBy(*[F.col(c) for c in cols]).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(F.col("propertyid").cast("string").alias("property_id"))
        .agg(
            F.sum("_copies").cast("bigint").alias("record_count"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_record_count"),
            F.sum(F.when(F.upper(F.col("state")) == state, F.col("_copies")).otherwise(0)).cast("bigint").alias("in_state_record_count"),
        )
        .where(F.col("record_count") > 1)
    )


def orphan_source_rows(sources) -> DataFrame:
    """Tenancy, void and key rows whose property reference is NULL or names no property record."""
    known = sources.property.select(F.col("propertyid").alias("_ref")).where(F.col("_ref").isNotNull()).distinct()

    def orphans(df: DataFrame, label: str, id_col: str, ref_col: str) -> DataFrame:
        rows = df.select(F.col(id_col).alias("_id"), F.col(ref_col).alias("_ref"))
        return rows.join(known, "_ref", "left_anti").select(
            F.lit(label).alias("source"),
            F.col("_id").cast("string").alias("record_id"),
            F.col("_ref").cast("string").alias("property_id"),
        )

    return (
        orphans(sources.tenancy, "tenancy", "tenancyid", "propid")
        .unionByName(orphans(sources.void, "void", "void_id", "prop_id"))
        .unionByName(orphans(sources.keys, "keys", "key_id", "parent_engagement_id"))
    )


def key_date_parse_failures(key_source: DataFrame) -> DataFrame:
    """Key milestone texts that are present but give no date."""
    milestones = [(c.source, c.staged) for c in reg.KEYS.columns if c.kind == reg.TEXT_DATE]
    entries = F.array(*[F.struct(F.lit(staged).alias("column_name"), F.col(src).alias("raw_text")) for src, staged in milestones])
    exploded = key_source.select(
        F.col("key_id").cast("string").alias("key_id"),
        F.col("parent_engagement_id").cast("string").alias("property_id"),
        F.explode(entries).alias("_m"),
    )
    text = F.col("_m.raw_text")
    return exploded.where(text.isNotNull() & parse_text_date(text).isNull()).select(
        "key_id", "property_id", F.col("_m.column_name").alias("column_name"), text.alias("raw_text")
    )
