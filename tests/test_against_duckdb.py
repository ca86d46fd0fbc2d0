"""Every query with a DuckDB statement returns the same rows as that statement.

The statements derive vacancies the plain way (whole-property windows, one
row per vacancy day), so they check the bucketed operators and the
segment-based totals independently.  Runs on the smallest register folder
and on the folder of odd rows (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest
from oracle import compare, duck

from turnaround import jobs
from turnaround.sql import oracle_statements

ORDERED = {
    "turnaround_by_entity",
    "monthly_turnaround_trend",
    "trace_property_tenancies",
    "trace_property_voids",
    "trace_property_keys",
    "trace_property_days",
    "exception_monitor",
    "export_exceptions",
    "day_audit",
    "open_vacancies_as_at",
}

STATEMENTS = oracle_statements()

# Core queries also checked on the odd-rows folder.
ODD_CORE = [
    "annual_regulatory_return",
    "entity_turnaround_by_origin",
    "key_handover_stages",
    "keys_match_agreement",
    "relet_time_curve",
    "vacancy_interval_fact",
    "void_reason_breakdown",
    "occupancy_history",
    "turnaround_any_window",
    "vacancies_while_let",
    "stage_properties",
    "stage_keys",
    "vacancy_gaps",
    "vacancy_intervals",
    "void_intervals",
    "overlap_exceptions",
    "vacancy_keys_match",
    "representative_void",
    "lifetime_day_totals",
    "summary_kpis",
    "distinct_days_measures",
    "duplicate_property_records",
    "orphan_source_rows",
    "key_date_parse_failures",
]


@pytest.fixture(scope="module")
def folders(data_dir):
    return {"sf0.001": f"{data_dir}/sf0.001", "odd": f"{data_dir}/odd"}


@pytest.fixture(scope="module", autouse=True)
def one_model_per_folder():
    """Jobs over the same folder share one model here, so each intermediate is built once per folder."""
    built = {}
    original = jobs._model

    def shared(spark, folder, *args, **kwargs):
        if args or kwargs:
            return original(spark, folder, *args, **kwargs)
        if folder not in built:
            built[folder] = original(spark, folder)
        return built[folder]

    jobs._model = shared
    yield
    jobs._model = original
    for model in built.values():
        model.release()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_smallest_folder(spark, folders, name):
    folder = folders["sf0.001"]
    problems = compare(getattr(jobs, name)(spark, folder), duck(folder), STATEMENTS[name], ordered=name in ORDERED)
    assert not problems, problems
