"""Ready-made jobs over a folder of register tables.

Each job takes a Spark session and a folder holding ``property_register``,
``tenancy_register``, ``void_register``, ``key_register``, ``rule_history``
and ``rule_updates`` (one Parquet data set each) and returns a DataFrame.
They run with :data:`STANDARD_REPORT`: target state VIC, as-at date
2026-06-30, the financial-year window 2025-07-01 to 2026-06-30, and the
report page selections below.  Jobs that publish or export write under the
session's warehouse folder (``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnaround.plans import checks, occupancy, reports, windows
from turnaround.plans.measures import Selection
from turnaround.plans.model import EXCEPTION_COLUMNS, Sources, VacancyModel, published_names
from turnaround.plans.refresh import refresh
from turnaround.scratch import scratch_path
from turnaround.session import checkpoint_base
from turnaround.settings import ModelSettings, ReportWindow
from turnaround.sources import export
from turnaround.sources.catalog import PublishedDatabase
from turnaround.sources.rules import (
    active_rules,
    apply_rule_updates,
    bootstrap_rules,
    normalize_history,
    resolve_offsets,
    resolved_offsets,
    updated_history,
)
from turnaround.sources.tables import VersionedTable, data_version
from turnaround.streaming.exceptions import run_exception_stream, tenancy_stream


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of one standard reporting run."""

    settings: ModelSettings = ModelSettings(
        state="VIC", as_at=dt.date(2026, 6, 30), run_time=dt.datetime(2026, 7, 15, 6, 0, 0)
    )
    window: ReportWindow = ReportWindow(dt.date(2025, 7, 1), dt.date(2026, 6, 30))
    trace_property: str = "99999"
    segment: Selection = Selection(
        entity=("Metro North Housing", "Regional East Housing"),
        ownership=("Owned",),
        housing_program=("Public Housing",),
    )
    monitor: Selection = Selection(ownership=("Owned", "Leased"))
    monitor_types: tuple[str, ...] = ("TENANCY_OVERLAPS_VOID",)
    monitor_severities: tuple[str, ...] = ("Error",)
    compared_states: tuple[str, ...] = ("VIC", "NSW", "QLD", "TAS", "SA")
    database: str = "vacancy_reporting"

    @property
    def rule_run_time(self) -> dt.datetime:
        return self.settings.run_time


STANDARD_REPORT = ReportConfig()
HISTORY = ReportWindow(dt.date.min, STANDARD_REPORT.window.last)


def _model(spark: SparkSession, folder: str, config: ReportConfig = STANDARD_REPORT, **kwargs) -> VacancyModel:
    return VacancyModel(spark, Sources.from_folder(spark, folder), kwargs.pop("settings", config.settings), **kwargs)


def _rules(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_history(spark.read.parquet(f"{folder.rstrip('/')}/rule_history.parquet"))


def _updates(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/rule_updates.parquet")


def database_root(spark: SparkSession, config: ReportConfig = STANDARD_REPORT) -> str:
    """The output database folder under the session's warehouse."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{config.database}"


def _run_folder(spark: SparkSession, kind: str) -> str:
    stamp = dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{database_root(spark)}/{kind}/run={stamp}-{uuid.uuid4().hex[:8]}"


# ------------------------------------------------------------------ staging
def stage_properties(spark, folder):
    return _model(spark, folder).properties


def stage_tenancies(spark, folder):
    return _model(spark, folder).tenancies


def stage_voids(spark, folder):
    return _model(spark, folder).voids


def stage_keys(spark, folder):
    return _model(spark, folder).keys


def property_dimension(spark, folder):
    return _model(spark, folder).property_dimension


def audit_property(spark, folder):
    return _model(spark, folder).audit_property


def audit_tenancy(spark, folder):
    return _model(spark, folder).audit_tenancy


def audit_void(spark, folder):
    return _model(spark, folder).audit_void


def audit_keys(spark, folder):
    return _model(spark, folder).audit_keys


def keys_extract(spark, folder):
    return _model(spark, folder).keys_extract


# -------------------------------------------------------------------- rules
def active_rule_parameters(spark, folder):
    return active_rules(_rules(spark, folder))


def resolve_rule_offsets(spark, folder):
    return resolved_offsets(spark, _rules(spark, folder))


def rule_table_bootstrap(spark, folder):
    """Bootstrap against the folder's rule table: it exists, so it is returned untouched."""
    return bootstrap_rules(spark, database_root(spark), f"{folder.rstrip('/')}/rule_history.parquet")


def _updated_rules(spark, folder):
    """Apply the folder's rule batch to a copy of its rule table and read the written history back."""
    table = VersionedTable(spark, scratch_path(spark, "rules"))
    table.write(_rules(spark, folder))
    return apply_rule_updates(spark, table.root, _updates(spark, folder), STANDARD_REPORT.rule_run_time, execute=True)


def rule_update_apply(spark, folder):
    """The full rule history after the folder's batch, as written; the folder's own table stays as it is."""
    return _updated_rules(spark, folder)


def rule_update_listings(spark, folder):
    """Active rules by name before the folder's batch, then after it."""
    before, after = (
        active_rules(history).select(F.lit(name).alias("listing"), "*")
        for name, history in (("before", _rules(spark, folder)), ("after", _updated_rules(spark, folder)))
    )
    return before.unionByName(after).orderBy(F.desc("listing"), "rule_name")


def check_published_rules(spark, folder):
    return checks.check_published_rules(active_rules(_updated_rules(spark, folder)), _updates(spark, folder))


# ---------------------------------------------------------------- vacancies
def vacancy_gaps(spark, folder):
    return _model(spark, folder).vacancy_gaps


def vacancy_intervals(spark, folder):
    return _model(spark, folder).vacancies


def void_intervals(spark, folder):
    return _model(spark, folder).void_intervals


def overlap_exceptions(spark, folder):
    return _model(spark, folder).overlap_exceptions


def vacancy_day_fact(spark, folder):
    return _model(spark, folder).vacancy_day_fact


def vacancy_day_fact_distinct(spark, folder):
    return _model(spark, folder).vacancy_day_fact_distinct


def vacancy_void_envelope(spark, folder):
    return _model(spark, folder).vacancy_void_envelope


def representative_void(spark, folder):
    return _model(spark, folder).representative_void


def vacancy_keys_match(spark, folder):
    from turnaround.plans.model import KEYS_MATCH_COLUMNS

    return _model(spark, folder).vacancy_keys_match.select(*KEYS_MATCH_COLUMNS)


def vacancy_exception_rollup(spark, folder):
    return _model(spark, folder).vacancy_exception_rollup


def property_exception_rollup(spark, folder):
    return _model(spark, folder).property_exception_rollup


def lifetime_day_totals(spark, folder):
    return _model(spark, folder).lifetime_day_totals


def vacancy_interval_fact(spark, folder):
    return _model(spark, folder).vacancy_interval_fact


# ----------------------------------------------------------------- measures
def summary_kpis(spark, folder):
    return reports.summary_kpis(_model(spark, folder), STANDARD_REPORT.window)


def turnaround_by_entity(spark, folder):
    return reports.turnaround_by_entity(_model(spark, folder), STANDARD_REPORT.window)


def day_split_by_program(spark, folder):
    return reports.day_split_by_program(_model(spark, folder), STANDARD_REPORT.window)


def summary_matrix(spark, folder):
    return reports.summary_matrix(_model(spark, folder), STANDARD_REPORT.window)


def benchmark_counts_by_entity(spark, folder):
    return reports.benchmark_counts_by_entity(_model(spark, folder), STANDARD_REPORT.window)


def monthly_turnaround_trend(spark, folder):
    return reports.turnaround_trend(_model(spark, folder), STANDARD_REPORT.window)


def quarterly_turnaround_trend(spark, folder):
    """Every quarter from the first vacancy day to the end of the report window."""
    return reports.turnaround_trend(_model(spark, folder), HISTORY, "quarter")


def annual_regulatory_return(spark, folder):
    """Every year from the first vacancy day, for each entity and for all of them; the last year ends with the report window."""
    return reports.annual_return(_model(spark, folder), HISTORY)


def turnaround_any_window(spark, folder):
    return windows.quarter_windows(_model(spark, folder), STANDARD_REPORT.window.last)


def occupancy_history(spark, folder):
    """Month ends since January 2000."""
    return occupancy.occupancy_history(_model(spark, folder), dt.date(2000, 1, 1), STANDARD_REPORT.window.last)


def vacancies_while_let(spark, folder):
    return occupancy.vacancies_while_let(_model(spark, folder))


def key_handover_stages(spark, folder):
    return reports.key_handover_stages(_model(spark, folder))


def entity_turnaround_by_origin(spark, folder):
    return reports.entity_turnaround_by_origin(_model(spark, folder), STANDARD_REPORT.window)


def void_reason_breakdown(spark, folder):
    return reports.void_reason_breakdown(_model(spark, folder), STANDARD_REPORT.window)


def relet_time_curve(spark, folder):
    return reports.relet_time_curve(_model(spark, folder))


def segment_measures(spark, folder):
    return reports.segment_measures(_model(spark, folder), STANDARD_REPORT.window, STANDARD_REPORT.segment)


def distinct_days_measures(spark, folder):
    return reports.distinct_days_measures(_model(spark, folder), STANDARD_REPORT.window)


def property_overlap_counts(spark, folder):
    return reports.property_overlap_counts(_model(spark, folder), STANDARD_REPORT.window)


def exception_counts_by_entity(spark, folder):
    return reports.exception_counts_by_entity(_model(spark, folder), STANDARD_REPORT.window)


def state_turnaround_summary(spark, folder):
    """Headline figures for each compared state, each from its own run of the model."""
    sources = Sources.from_folder(spark, folder)
    offsets = resolve_offsets(spark, normalize_history(sources.rules))
    out = None
    for state in STANDARD_REPORT.compared_states:
        model = VacancyModel(spark, sources, STANDARD_REPORT.settings.with_state(state), offsets)
        kpis = reports.summary_kpis(model, STANDARD_REPORT.window).where(F.col("vacancy_count") > 0)
        kpis = kpis.select(F.lit(state).alias("state"), *kpis.columns)
        out = kpis if out is None else out.unionByName(kpis)
    return out


def rule_change_impact(spark, folder):
    """Per entity, window vacancy count and days before and after the folder's pending rule batch."""
    sources = Sources.from_folder(spark, folder)
    history = normalize_history(sources.rules)
    after_history = updated_history(history, _updates(spark, folder), STANDARD_REPORT.rule_run_time)
    sides = []
    for label, hist in (("before", history), ("after", after_history)):
        model = VacancyModel(spark, sources, STANDARD_REPORT.settings, resolve_offsets(spark, hist))
        m = reports.turnaround_by_entity(model, STANDARD_REPORT.window)
        sides.append(
            m.select(
                "entity",
                F.col("vacancy_count").alias(f"vacancy_count_{label}"),
                F.col("vacancy_days").alias(f"vacancy_days_{label}"),
            )
        )
    before, after = sides
    joined = before.join(after, before["entity"].eqNullSafe(after["entity"]), "full_outer")
    return joined.select(
        F.coalesce(before["entity"], after["entity"]).alias("entity"),
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("vacancy_count_before", "vacancy_days_before", "vacancy_count_after", "vacancy_days_after")
        ],
    )


# ------------------------------------------------------------------ reports
def vacancy_detail(spark, folder):
    return reports.vacancy_detail(_model(spark, folder), STANDARD_REPORT.window)


def export_vacancy_detail(spark, folder):
    """Write the vacancy detail as a labelled CSV data set and return its rows."""
    detail = vacancy_detail(spark, folder)
    path = export.write_extract(detail, export.VACANCY_DETAIL_LABELS, _run_folder(spark, "exports/vacancy_detail"))
    return export.read_extract(spark, path, detail.schema, export.VACANCY_DETAIL_LABELS)


def exception_monitor(spark, folder):
    c = STANDARD_REPORT
    return reports.exception_monitor(_model(spark, folder), c.monitor, c.monitor_types, c.monitor_severities)


def export_exceptions(spark, folder):
    """Write the exception monitor rows as a labelled CSV data set and return them."""
    rows = exception_monitor(spark, folder)
    path = export.write_extract(rows, export.EXCEPTION_LABELS, _run_folder(spark, "exports/exceptions"))
    return export.read_extract(spark, path, rows.schema, export.EXCEPTION_LABELS)


def open_vacancies_as_at(spark, folder):
    return reports.open_vacancies_as_at(_model(spark, folder), STANDARD_REPORT.settings.as_at)


def _drill(spark, folder):
    model = _model(spark, folder)
    return model, reports.busiest_vacancy(model, STANDARD_REPORT.window)


def day_audit(spark, folder):
    model, selected = _drill(spark, folder)
    return reports.day_audit(model, STANDARD_REPORT.window, selected)


def void_audit(spark, folder):
    model, selected = _drill(spark, folder)
    return reports.void_audit(model, selected)


def keys_audit(spark, folder):
    model, selected = _drill(spark, folder)
    return reports.keys_audit(model, selected)


def date_dimension(spark, folder):
    return reports.date_dimension(_model(spark, folder))


def trace_property_snapshot(spark, folder):
    return reports.trace_property_snapshot(_model(spark, folder), STANDARD_REPORT.trace_property)


def trace_property_tenancies(spark, folder):
    return reports.trace_property_tenancies(_model(spark, folder), STANDARD_REPORT.trace_property)


def trace_property_voids(spark, folder):
    return reports.trace_property_voids(_model(spark, folder), STANDARD_REPORT.trace_property)


def trace_property_keys(spark, folder):
    return reports.trace_property_keys(_model(spark, folder), STANDARD_REPORT.trace_property)


def trace_property_vacancies(spark, folder):
    return reports.trace_property_vacancies(_model(spark, folder), STANDARD_REPORT.trace_property)


def trace_property_days(spark, folder):
    return reports.trace_property_days(_model(spark, folder), STANDARD_REPORT.trace_property)


# ------------------------------------------------------------------- checks
def check_day_grain(spark, folder):
    return checks.check_day_grain(_model(spark, folder))


def check_day_balance(spark, folder):
    return checks.check_day_balance(_model(spark, folder))


def check_initial_vacancies(spark, folder):
    return checks.check_initial_vacancies(_model(spark, folder))


def check_open_vacancies(spark, folder):
    return checks.check_open_vacancies(_model(spark, folder))


def check_audit_dates(spark, folder):
    return checks.check_audit_dates(_model(spark, folder))


def check_property_attributes(spark, folder):
    return checks.check_property_attributes(_model(spark, folder))


def keys_match_agreement(spark, folder):
    return checks.keys_match_agreement(_model(spark, folder))


def duplicate_property_records(spark, folder):
    return checks.duplicate_property_records(Sources.from_folder(spark, folder).property)


def repeated_tenancy_rows(spark, folder):
    return checks.repeated_tenancy_rows(Sources.from_folder(spark, folder).tenancy)


def orphan_source_rows(spark, folder):
    return checks.orphan_source_rows(Sources.from_folder(spark, folder))


def key_date_parse_failures(spark, folder):
    """Quarantine unreadable key dates as their own table and return them."""
    failures = checks.key_date_parse_failures(Sources.from_folder(spark, folder).keys)
    return spark.read.parquet(VersionedTable(spark, f"{database_root(spark)}/quarantine_key_dates").write(failures))


# ------------------------------------------------------------ refresh, stream
def _publish(spark, folder, settings=STANDARD_REPORT.settings):
    """Publish the folder's registers to the warehouse's output database."""
    database = PublishedDatabase(spark, STANDARD_REPORT.database, database_root(spark))
    rules = f"{folder.rstrip('/')}/rule_history.parquet"
    return database, refresh(spark, Sources.from_folder(spark, folder), database, settings, rules)


def vacancy_model_refresh(spark, folder):
    """The full refresh; returns the row count of each published table."""
    return _publish(spark, folder)[1]


def published_tables_by_name(spark, folder):
    """Publish as at the end of the month before, then as at the report date; return what each name reads."""
    earlier = STANDARD_REPORT.settings.as_at.replace(day=1) - dt.timedelta(days=1)
    _publish(spark, folder, replace(STANDARD_REPORT.settings, as_at=earlier))
    database, _ = _publish(spark, folder)
    tables = {name: database.read(name) for name in published_names(STANDARD_REPORT.settings.state)}
    rows = [(name, len(table.columns), table.count()) for name, table in tables.items()]
    return spark.createDataFrame(rows, "table_name string, column_count int, row_count bigint")


def _stream_folder(spark, base, register):
    """Where the stream keeps its table and progress: a new folder once a file that it has read changed or went."""
    files = set(data_version(spark, register).split(";"))
    seen = VersionedTable(spark, f"{base}/seen")
    known = seen.read().collect() if seen.exists() else []
    run = max((row["run"] for row in known), default=0)
    if not {row["file"] for row in known} <= files:
        run += 1
    seen.write(spark.createDataFrame([(run, file) for file in sorted(files)], "run int, file string"))
    return f"{base}/run-{run}"


def overlap_exceptions_stream(spark, folder):
    """Stream the folder's tenancy register through the exception job and return the accumulated table.

    Progress is kept under the configured checkpoint folder, for one state of
    the properties, voids, rules and settings.  A later run goes on with tenancy
    files that were added; it starts over when one that it has read was
    replaced or removed, or when any of the others changed.
    """
    model = _model(spark, folder)
    folder = folder.rstrip("/")
    static = [data_version(spark, f"{folder}/{name}.parquet") for name in ("property_register", "void_register", "rule_history")]
    key = hashlib.sha256("|".join([folder, *static, repr(model.settings), *EXCEPTION_COLUMNS]).encode()).hexdigest()[:16]
    register = f"{folder}/tenancy_register.parquet"
    base = _stream_folder(spark, f"{checkpoint_base(spark)}/overlap_exceptions_stream/{key}", register)
    return run_exception_stream(model, tenancy_stream(spark, register), f"{base}/table", f"{base}/progress")
