"""Report queries: headline figures, groupings, detail listings, drill-throughs and traces."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnaround.functions.dates import lit_date
from turnaround.operators.intervals import expand_days
from turnaround.plans import measures as M
from turnaround.plans.model import VacancyModel
from turnaround.plans.parts import model_of
from turnaround.settings import ReportWindow


def summary_kpis(model: VacancyModel, window: ReportWindow, selection: M.Selection | None = None) -> DataFrame:
    per_vacancy = M.vacancy_window_totals(model, window, selection=selection)
    return M.measures(per_vacancy, [], model.settings.targets)


def turnaround_by_entity(model: VacancyModel, window: ReportWindow) -> DataFrame:
    per_vacancy = M.vacancy_window_totals(model, window)
    return (
        M.measures(per_vacancy, ["entity"], model.settings.targets)
        .select("entity", "average_vacancy_days", "vacancy_count", "vacancy_days")
        .orderBy(F.col("average_vacancy_days").desc(), F.col("entity").asc_nulls_first())
    )


def day_split_by_program(model: VacancyModel, window: ReportWindow) -> DataFrame:
    per_vacancy = M.vacancy_window_totals(model, window)
    return M.measures(per_vacancy, ["housing_program"], model.settings.targets).select(
        "housing_program", "tenantable_days", "untenantable_days", "vacancy_days", "vacancy_count"
    )


def summary_matrix(model: VacancyModel, window: ReportWindow) -> DataFrame:
    per_vacancy = M.vacancy_window_totals(model, window)
    return M.measures(per_vacancy, ["ownership", "property_source"], model.settings.targets).select(
        "ownership", "property_source", "vacancy_count", "vacancy_days", "average_vacancy_days", "pct_le_21", "pct_le_48"
    )


def benchmark_counts_by_entity(model: VacancyModel, window: ReportWindow) -> DataFrame:
    per_vacancy = M.vacancy_window_totals(model, window)
    return M.measures(per_vacancy, ["entity"], model.settings.targets).select(
        "entity", "vacancy_count", "le_21_count", "gt_21_count", "le_48_count", "gt_48_count", "pct_le_21", "pct_le_48"
    )


def distinct_days_measures(model: VacancyModel, window: ReportWindow) -> DataFrame:
    per_vacancy = M.vacancy_window_totals(model, window, distinct_days=True)
    return M.measures(per_vacancy, ["entity"], model.settings.targets).select(
        "entity",
        "vacancy_count",
        "vacancy_days",
        "tenantable_days",
        "untenantable_days",
        "average_vacancy_days",
        "le_21_count",
        "le_48_count",
        "pct_le_21",
        "pct_le_48",
    )


def turnaround_trend(model: VacancyModel, window: ReportWindow, period: str = "month") -> DataFrame:
    """Measures per month or quarter, each vacancy tested against the targets by its days in that period alone."""
    totals = M.period_totals(model, window, period)
    return M.measures(totals, [period], model.settings.targets).select(
        period,
        "vacancy_count",
        "vacancy_days",
        "tenantable_days",
        "untenantable_days",
        "average_vacancy_days",
        "le_21_count",
        "le_48_count",
        "pct_le_21",
        "pct_le_48",
    ).orderBy(period)


def annual_return(model: VacancyModel, window: ReportWindow) -> DataFrame:
    """Measures per calendar year for each entity, and for all together in rows with is_total."""
    totals = M.period_totals(model, window, "year", attributes=("entity",))
    rows = totals.groupingSets([["year", "entity"], ["year"]], "year", "entity").agg(
        (F.grouping("entity") == 1).alias("is_total"), *M.measure_columns(model.settings.targets)
    )
    return M.with_ratios(rows).select(
        F.year("year").alias("year"),
        "is_total",
        "entity",
        "vacancy_count",
        "vacancy_days",
        "tenantable_days",
        "untenantable_days",
        "average_vacancy_days",
        "le_21_count",
        "le_48_count",
        "pct_le_21",
        "pct_le_48",
    )


HANDOVER_STAGES = {
    "received_to_inspection": ("date_received_from_tenant", "outgoing_inspection_date"),
    "inspection_to_notified": ("outgoing_inspection_date", "contractor_notified_date"),
    "notified_to_collected": ("contractor_notified_date", "contractor_collect_key_date"),
    "collected_to_returned": ("contractor_collect_key_date", "contractor_return_key_date"),
}


def key_handover_stages(model: VacancyModel) -> DataFrame:
    """Days between successive key milestones per entity; each key counts once, repeated rows are copies.

    Lengths are counted first, and the exact median is read from the running
    count of each length, so no entity's records are sorted in one task.
    """
    lengths = F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.datediff(end, start).alias("days")) for stage, (start, end) in HANDOVER_STAGES.items()
    ])
    keys = model.keys.groupBy("property_id", "key_id").agg(F.first(lengths).alias("lengths"))
    keys = keys.join(model.property_dimension.select("property_id", "entity"), "property_id")
    counts = keys.select("entity", F.explode("lengths").alias("l")).select("entity", "l.*").where("days is not null")
    counts = counts.groupBy("entity", "stage", "days").agg(F.count("*").alias("n"))
    group = Window.partitionBy("entity", "stage")
    ranked = counts.withColumns({"up_to": F.sum("n").over(group.orderBy("days")), "total": F.sum("n").over(group)})
    # The middle places, counted from 1, are one place for an odd number of records.
    holds = lambda place: (F.col("up_to") - F.col("n") < place) & (place <= F.col("up_to"))
    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    return ranked.groupBy("entity", "stage").agg(
        F.sum("n").alias("record_count"),
        (F.sum(F.col("n") * F.col("days")) / F.sum("n")).alias("average_days"),
        ((F.max(F.when(holds(lower), F.col("days"))) + F.max(F.when(holds(upper), F.col("days")))) / 2).alias("median_days"),
        F.sum(F.when(F.col("days") < 0, F.col("n")).otherwise(0)).alias("out_of_order_count"),
    )


def segment_measures(model: VacancyModel, window: ReportWindow, selection: M.Selection) -> DataFrame:
    return summary_kpis(model, window, selection)


def property_overlap_counts(model: VacancyModel, window: ReportWindow) -> DataFrame:
    dim = model.property_dimension.select("property_id", "entity", "property_start_date", "property_end_date")
    with_days = M.vacancy_window_totals(model, window).select("property_id").distinct().withColumn("_has_vacancy", F.lit(True))
    flagged = dim.withColumn("_in_period", M.property_overlaps_period(window)).join(with_days, "property_id", "left")
    return flagged.groupBy("entity").agg(
        F.count_if(F.col("_in_period")).alias("properties_in_period"),
        F.count_if(F.col("_in_period") & F.col("_has_vacancy").isNotNull()).alias("properties_with_vacancy"),
        F.count(F.lit(1)).alias("properties_total"),
    )


def exception_counts_by_entity(model: VacancyModel, window: ReportWindow) -> DataFrame:
    """Per entity: exception rows of its properties (all time), and whether its window vacancies carry exceptions."""
    dim = model.property_dimension.select("property_id", "entity")
    exceptions = (
        model.exception_row_counts.join(dim, "property_id", "inner")
        .groupBy(F.col("entity").alias("_e_entity"))
        .agg(F.sum("exception_rows").alias("_exceptions"))
    )
    in_window = M.vacancy_window_totals(model, window, attributes=()).select("vacancy_id")
    property_flags = model.property_exception_rollup.select("property_id", "property_has_exception_flag")
    flags = (
        model.vacancies.select("vacancy_id", "property_id", "entity")
        .join(in_window, "vacancy_id", "left_semi")
        .join(model.vacancy_exception_rollup.select("vacancy_id", "has_exception_flag"), "vacancy_id", "left")
        .join(property_flags, "property_id", "left")
        .withColumn("property_has_exception_flag", F.coalesce("property_has_exception_flag", F.lit(0)))
        .groupBy(F.col("entity").alias("_f_entity"))
        .agg(
            F.max("has_exception_flag").alias("vacancy_has_exception"),
            F.max("property_has_exception_flag").alias("property_has_any_exception"),
        )
    )
    entities = dim.select("entity").distinct()
    return (
        entities.join(exceptions, F.col("entity").eqNullSafe(F.col("_e_entity")), "left")
        .join(flags, F.col("entity").eqNullSafe(F.col("_f_entity")), "left")
        .select(
            "entity",
            F.coalesce(F.col("_exceptions"), F.lit(0)).cast("bigint").alias("exception_count"),
            F.col("vacancy_has_exception").cast("int"),
            F.col("property_has_any_exception").cast("int"),
        )
    )


VACANCY_DETAIL_COLUMNS = [
    "vacancy_id",
    "property_id",
    "property_number",
    "property_short_address",
    "entity",
    "ownership",
    "housing_program",
    "property_type",
    "property_program",
    "current_stage",
    "property_source",
    "vacancy_origin",
    "vacancy_reason",
    "property_has_exception_flag",
    "has_exception_flag",
    "property_start_date",
    "property_end_date",
    "vacancy_start_tenancy_id",
    "vacancy_start_tenancy_end_date",
    "vacancy_start_date",
    "vacancy_end_exclusive",
    "vacancy_end_tenancy_id",
    "vacancy_end_tenancy_start_date",
    "void_id",
    "void_reference",
    "void_start_date",
    "void_end_date",
    "void_reason",
    "overlap_void_start_date",
    "overlap_void_end_date",
    "exception_count",
    "exception_types",
    "vacancy_days",
    "tenantable_days",
    "untenantable_days",
    "other_days",
    "key_id",
    "key_reference",
    "key_vacancy_exemptions_code",
    "key_vacancy_exemptions_desc",
    "key_property_condition_code",
    "key_property_condition",
    "key_contractor_notified_date",
    "key_to_lockbox_onsite",
    "key_contractor_collect_key_date",
    "key_contractor_name_comments",
    "key_contractor_return_key_date",
]


def vacancy_detail(model: VacancyModel, window: ReportWindow) -> DataFrame:
    """Every vacancy touching the window with its context and in-window day totals, newest first."""
    listed = model_of(model, model.vacancies.where(M.vacancy_overlaps_period(window)))
    fact = listed.vacancy_interval_fact
    totals = M.vacancy_window_totals(listed, window, attributes=()).select(
        "vacancy_id", "vacancy_days", "tenantable_days", "untenantable_days", "other_days"
    )
    dates = model.property_dimension.select("property_id", "property_start_date", "property_end_date")
    joined = fact.join(totals, "vacancy_id", "left").join(dates, "property_id", "left")
    filled = joined.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in ("vacancy_days", "tenantable_days", "untenantable_days", "other_days")}
    )
    return filled.select(*VACANCY_DETAIL_COLUMNS).orderBy(F.col("vacancy_start_date").desc(), F.col("vacancy_id"))


def busiest_vacancy(model: VacancyModel, window: ReportWindow) -> DataFrame:
    """The drill-through selection: the vacancy with the most day rows in the window, ties to the smallest ID.

    A single-row DataFrame (``vacancy_id``), found with a global aggregate.
    """
    totals = M.vacancy_window_totals(model, window, attributes=())
    best = totals.agg(F.min(F.struct((-F.col("vacancy_days")).alias("_n"), F.col("vacancy_id").alias("vacancy_id"))).alias("_b"))
    return best.select(F.col("_b.vacancy_id").alias("vacancy_id")).where(F.col("vacancy_id").isNotNull())


def day_audit(model: VacancyModel, window: ReportWindow, selected: DataFrame) -> DataFrame:
    """Day rows of the selected vacancy inside the window, by date then void."""
    audited = model_of(model, model.vacancies.join(F.broadcast(selected), "vacancy_id", "left_semi"))
    clipped = audited.day_segments.where(
        (F.col("seg_start") < lit_date(window.end_exclusive)) & (F.col("seg_end") > lit_date(window.first))
    ).withColumn(
        "vacancy_date",
        F.explode(
            expand_days(F.greatest("seg_start", lit_date(window.first)), F.least("seg_end", lit_date(window.end_exclusive)))
        ),
    )
    void = F.col("is_void")
    return clipped.select(
        "vacancy_id",
        "vacancy_date",
        F.when(void, F.lit("Untenantable")).otherwise(F.lit("Tenantable")).alias("day_type"),
        F.lit(1).alias("vacancy_day_count"),
        F.when(void, 0).otherwise(1).alias("tenantable_day_count"),
        F.when(void, 1).otherwise(0).alias("untenantable_day_count"),
        F.lit(0).alias("other_day_count"),
        "void_id",
        "void_reference",
        "void_reason",
    ).orderBy("vacancy_date", F.col("void_id").asc_nulls_first())


def void_audit(model: VacancyModel, selected: DataFrame) -> DataFrame:
    """Void interval rows (repeats kept) overlapping the selected vacancy, by start."""
    v = model.vacancies.join(F.broadcast(selected), "vacancy_id", "left_semi").select(
        "property_id", F.col("vacancy_start_date").alias("_vs"), F.col("vacancy_end_exclusive").alias("_ve")
    )
    d = model.void_intervals
    joined = d.join(F.broadcast(v), "property_id", "inner").where(
        (F.col("void_start_date") < F.col("_ve")) & (F.col("void_end_exclusive") > F.col("_vs"))
    )
    return joined.select(
        "void_id",
        "void_reference",
        "void_start_date",
        "void_end_date",
        "void_end_exclusive",
        "void_reason",
        "property_condition",
    ).orderBy("void_start_date", "void_id")


def keys_audit(model: VacancyModel, selected: DataFrame) -> DataFrame:
    from turnaround.plans.model import KEYS_MATCH_COLUMNS

    audited = model_of(model, model.vacancies.join(F.broadcast(selected), "vacancy_id", "left_semi"))
    return audited.vacancy_keys_match.select(*KEYS_MATCH_COLUMNS)


def trace_property_snapshot(model: VacancyModel, property_id: str) -> DataFrame:
    return model.audit_property.where(F.col("property_id") == property_id).select(
        "property_id",
        "property_number",
        "entity",
        "ownership",
        "housing_program",
        "property_type",
        "property_program",
        "current_stage",
        "raw_effective_property_start_date",
        "property_start_date",
        "raw_property_end_date",
        "property_end_date",
        "source_date_offset_days",
    )


def trace_property_tenancies(model: VacancyModel, property_id: str) -> DataFrame:
    """Tenancy rows of one property in start order; the stage is the tenancy's own."""
    return (
        model.tenancies.where(F.col("property_id") == property_id)
        .select(
            "tenancy_id",
            "tenancy_reference",
            "raw_tenancy_start_date",
            "tenancy_start_date",
            "raw_tenancy_end_date",
            "tenancy_end_date",
            "tenancy_end_reason",
            "current_stage",
        )
        .orderBy(F.col("tenancy_start_date").asc_nulls_last(), "tenancy_id")
    )


def trace_property_voids(model: VacancyModel, property_id: str) -> DataFrame:
    return (
        model.audit_void.where(F.col("property_id") == property_id)
        .select(
            "void_id",
            "void_reference",
            "raw_void_start_date",
            "void_start_date",
            "raw_void_end_date",
            "void_end_date",
            "void_reason",
            "property_condition",
        )
        .orderBy(F.col("void_start_date").asc_nulls_last(), "void_id")
    )


def trace_property_keys(model: VacancyModel, property_id: str) -> DataFrame:
    return (
        model.audit_keys.where(F.col("property_id") == property_id)
        .select(
            "key_id",
            "key_reference",
            "raw_key_anchor_date",
            "key_anchor_date",
            "date_received_from_tenant",
            "outgoing_inspection_date",
            "contractor_notified_date",
            "contractor_collect_key_date",
            "contractor_return_key_date",
            "to_lockbox_onsite",
            "contractor_name_comments",
        )
        .orderBy(F.col("key_anchor_date").desc_nulls_last(), "key_id")
    )


def trace_property_vacancies(model: VacancyModel, property_id: str) -> DataFrame:
    traced = model_of(model, model.vacancies.where(F.col("property_id") == property_id))
    return (
        traced.vacancy_interval_fact
        .select(
            "vacancy_id",
            "vacancy_origin",
            "vacancy_start_date",
            "vacancy_end_exclusive",
            "vacancy_start_tenancy_id",
            "vacancy_end_tenancy_id",
            "full_vacancy_days",
            "full_tenantable_days",
            "full_untenantable_days",
            "meets_21_day_benchmark",
            "meets_48_day_benchmark",
        )
        .orderBy("vacancy_start_date", "vacancy_id")
    )


def trace_property_days(model: VacancyModel, property_id: str) -> DataFrame:
    traced = model_of(model, model.vacancies.where(F.col("property_id") == property_id))
    return (
        traced.day_segments.withColumn("vacancy_date", F.explode(expand_days(F.col("seg_start"), F.col("seg_end"))))
        .select(
            "vacancy_id",
            "vacancy_date",
            F.when(F.col("is_void"), F.lit("Untenantable")).otherwise(F.lit("Tenantable")).alias("day_type"),
            "void_id",
        )
        .orderBy("vacancy_date", "vacancy_id", F.col("void_id").asc_nulls_first())
    )


EXCEPTION_MONITOR_COLUMNS = [
    "exception_id",
    "property_id",
    "entity",
    "ownership",
    "tenancy_id",
    "void_id",
    "overlap_start_date",
    "overlap_end_date",
    "overlap_days",
    "exception_summary",
]


def exception_monitor(
    model: VacancyModel,
    selection: M.Selection | None = None,
    exception_types: tuple[str, ...] | None = None,
    severities: tuple[str, ...] | None = None,
) -> DataFrame:
    """Exceptions filtered by property attributes, type and severity; longest overlap first. No date window."""
    e = model.overlap_exceptions
    if selection is not None:
        e = e.where(selection.predicate())
    if exception_types is not None:
        e = e.where(F.col("exception_type").isin(list(exception_types)))
    if severities is not None:
        e = e.where(F.col("exception_severity").isin(list(severities)))
    return e.select(*EXCEPTION_MONITOR_COLUMNS).orderBy(F.col("overlap_days").desc(), "exception_id")


def open_vacancies_as_at(model: VacancyModel, as_at: dt.date) -> DataFrame:
    """Vacancies open on the as-at date, how long each has been vacant and whether a void blocks it now."""
    a = lit_date(as_at)
    open_now = model.vacancies.where((F.col("vacancy_start_date") <= a) & (F.col("vacancy_end_exclusive") > a))
    listed = model_of(model, open_now)
    fact = listed.vacancies.join(listed.vacancy_keys_match.select("vacancy_id", "key_id"), "vacancy_id", "left")
    blocked = (
        model.void_intervals.where((F.col("void_start_date") <= a) & (F.col("void_end_exclusive") > a))
        .select("property_id")
        .distinct()
        .withColumn("_blocked", F.lit(True))
    )
    return (
        fact.join(blocked, "property_id", "left")
        .select(
            "vacancy_id",
            "property_id",
            "entity",
            "housing_program",
            "vacancy_start_date",
            (F.datediff(a, F.col("vacancy_start_date")) + 1).cast("int").alias("days_vacant"),
            F.when(F.col("_blocked").isNotNull(), F.lit("Untenantable")).otherwise(F.lit("Tenantable")).alias("blocked_on_as_at"),
            "vacancy_end_tenancy_id",
            "key_id",
        )
        .orderBy(F.col("days_vacant").desc(), "vacancy_id")
    )


def entity_turnaround_by_origin(model: VacancyModel, window: ReportWindow) -> DataFrame:
    """Turnaround per entity, apart for new properties and for those a tenant left."""
    by = ["entity", "vacancy_origin"]
    per_vacancy = M.vacancy_window_totals(model, window, attributes=tuple(by))
    left_out = ("other_days", "gt_21_count", "gt_48_count")
    return M.measures(per_vacancy, by, model.settings.targets).drop(*left_out)


def void_reason_breakdown(model: VacancyModel, window: ReportWindow) -> DataFrame:
    """What keeps properties unlettable: untenantable days by void reason and property condition.

    A day under two voids counts for each of them.  Codes make the groups;
    their descriptions vary in spelling, and the greatest one is shown.
    """
    codes = ["void_reason_code", "void_property_condition_code"]
    texts = [F.max(name).alias(name) for name in ("void_reason", "void_property_condition")]
    days = M.clipped_length(F.col("seg_start"), F.col("seg_end"), window.first, window.end_exclusive)
    blocked = model.day_segments.where("is_void").withColumn("days", days).where("days > 0")
    # First by vacancy, so that counting vacancies needs no distinct over a whole group.
    per_vacancy = blocked.groupBy(*codes, "vacancy_id").agg(F.sum("days").alias("days"), *texts)
    groups = per_vacancy.groupBy(*codes).agg(
        *texts, F.sum("days").alias("untenantable_days"), F.count("*").alias("vacancy_count")
    )
    # One row for each pair of codes is left, few enough for one window.
    share = F.col("untenantable_days") / F.sum("untenantable_days").over(Window.partitionBy(F.lit(1)))
    return groups.withColumn("untenantable_share", share)


def relet_time_curve(model: VacancyModel) -> DataFrame:
    """Per entity, the share of vacancies still unlet after each number of days (Kaplan-Meier estimate).

    A vacancy that is open, or ended with its property, was at risk of being
    relet for as long as it lasted and never counts as relet.  The windows run
    over one row for each length that occurs, not over vacancies.
    """
    relet = F.col("vacancy_end_exclusive") == F.col("vacancy_end_tenancy_start_date")
    lengths = model.vacancies.groupBy("entity", F.col("full_vacancy_days").alias("days")).agg(
        F.count("*").alias("lasted"), F.count_if(relet).alias("relet_count")
    )
    entity = Window.partitionBy("entity")
    by_length = entity.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = F.sum("lasted").over(entity) - F.sum("lasted").over(by_length) + F.col("lasted")
    still_unlet = F.product(1 - F.col("relet_count") / F.col("at_risk_count")).over(by_length)
    curve = lengths.withColumn("at_risk_count", at_risk).withColumn("share_unlet", still_unlet)
    return curve.where("relet_count > 0").select("entity", "days", "at_risk_count", "relet_count", "share_unlet")


def date_dimension(model: VacancyModel) -> DataFrame:
    """Calendar of every day from the first vacancy day to the last, with year, quarter and month.

    The span is read from the vacancies (one aggregate row), so the calendar
    covers exactly the days that day rows can carry; its size is bounded by
    the date span, not by the data volume.
    """
    span = model.vacancies.agg(
        F.min("vacancy_start_date").alias("_first"),
        F.max("vacancy_end_exclusive").alias("_end"),
    )
    days = span.select(F.explode(expand_days(F.col("_first"), F.col("_end"))).alias("date"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.trunc("date", "month").alias("month_start"),
    )
