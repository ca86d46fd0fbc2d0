"""Rule history: active rows, resolved offsets, bootstrap and versioned updates."""

from __future__ import annotations

import datetime as dt

import pytest

from turnaround.sources.rules import (
    DEFAULT_OFFSETS,
    RULE_SCHEMA,
    RuleUpdateRejected,
    active_rules,
    apply_rule_updates,
    bootstrap_rules,
    resolve_offsets,
    resolved_offsets,
    seed_rules,
)

T0 = dt.datetime(1900, 1, 1)
D = dt.date


def history(spark, rows):
    return spark.createDataFrame(rows, RULE_SCHEMA)


def row(name, offset, active=True, eff=D(1900, 1, 1), at=T0):
    return (name, offset, active, eff, "note", "tester", at)


def updates(spark, rows):
    return spark.createDataFrame(rows, "rule_name string, offset_days bigint, effective_from date, comment string, updated_by string")


def test_active_row_order(spark):
    h = history(
        spark,
        [
            row("tenancy_end_to_vacancy_start", 1),
            row("tenancy_end_to_vacancy_start", 5, active=None, eff=D(2020, 1, 1), at=None),
            row("property_end_to_vacancy_end", 1),
            row("property_end_to_vacancy_end", 7, eff=D(2099, 1, 1)),
            row("void_source_date_offset", 2, eff=D(2021, 1, 1), at=dt.datetime(2021, 1, 2)),
            row("void_source_date_offset", 3, eff=D(2021, 1, 1), at=dt.datetime(2021, 1, 3)),
            row("keys_source_date_offset", 4, active=False, eff=D(2022, 1, 1)),
            row("same_day ", 1, eff=D(2021, 1, 1), at=dt.datetime(2021, 1, 1)),
            row("same_day ", 9, eff=D(2021, 1, 1), at=dt.datetime(2021, 1, 1)),
        ],
    )
    got = {r["rule_name"]: r["offset_days"] for r in active_rules(h).collect()}
    assert got == {
        "tenancy_end_to_vacancy_start": 5,
        "property_end_to_vacancy_end": 7,
        "void_source_date_offset": 3,
        "same_day ": 9,
    }
    offsets = resolve_offsets(spark, h)
    assert offsets.tenancy_end_to_vacancy_start == 5
    assert offsets.keys_source_date_offset == 0
    resolved = {r["rule_name"]: r["from_default"] for r in resolved_offsets(spark, h).collect()}
    assert resolved["keys_source_date_offset"] is True and resolved["void_source_date_offset"] is False
    assert set(resolved) == set(DEFAULT_OFFSETS)


def test_null_active_offset_fails(spark):
    h = history(spark, [row("tenancy_end_to_vacancy_start", None)])
    with pytest.raises(Exception):
        resolve_offsets(spark, h)


def test_bootstrap_seeds_once(spark, scratch_dir):
    root = f"{scratch_dir}/db"
    first = bootstrap_rules(spark, root)
    assert first.count() == 8
    assert {r["rule_name"]: r["offset_days"] for r in first.collect()} == DEFAULT_OFFSETS
    again = bootstrap_rules(spark, root)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, first.collect()))


def test_existing_table_is_left_alone(spark, scratch_dir, data_dir):
    existing = f"{data_dir}/sf0.001/rule_history.parquet"
    out = bootstrap_rules(spark, f"{scratch_dir}/db", existing)
    assert sorted(map(repr, out.collect())) == sorted(map(repr, spark.read.parquet(existing).collect()))


def test_updates_keep_history_and_write_a_new_version(spark, scratch_dir):
    root = f"{scratch_dir}/db"
    bootstrap_rules(spark, root)
    table = f"{root}/cfg_vacancy_rule_parameters"
    batch = updates(spark, [("tenancy_end_to_vacancy_start", 0, D(2026, 7, 1), "hand-back day counts", "tester")])
    at = dt.datetime(2026, 7, 15, 6, 0)
    planned = apply_rule_updates(spark, table, batch, at, execute=False)
    assert planned.count() == 9
    assert bootstrap_rules(spark, root).count() == 8  # nothing written without confirmation
    written = apply_rule_updates(spark, table, batch, at, execute=True)
    assert written.count() == 9
    assert written.where("is_active").count() == 8
    new_row = written.where("rule_name = 'tenancy_end_to_vacancy_start' AND is_active").first()
    assert new_row["offset_days"] == 0 and new_row["updated_at"] == at
    assert resolve_offsets(spark, written).tenancy_end_to_vacancy_start == 0


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("tenancy_end_to_vacancy_start", 0, D(2026, 1, 1), "c", "u"), ("tenancy_end_to_vacancy_start", 2, D(2026, 1, 1), "c", "u")],
        [("not_a_rule", 0, D(2026, 1, 1), "c", "u")],
        [("tenancy_end_to_vacancy_start", None, D(2026, 1, 1), "c", "u")],
    ],
)
def test_bad_batches_are_rejected(spark, scratch_dir, rows):
    root = f"{scratch_dir}/db"
    bootstrap_rules(spark, root)
    with pytest.raises(RuleUpdateRejected):
        apply_rule_updates(spark, f"{root}/cfg_vacancy_rule_parameters", updates(spark, rows), dt.datetime(2026, 1, 1), execute=True)
    assert bootstrap_rules(spark, root).count() == 8


def test_missing_table_is_rejected(spark, scratch_dir):
    batch = updates(spark, [("tenancy_end_to_vacancy_start", 0, D(2026, 1, 1), "c", "u")])
    with pytest.raises(RuleUpdateRejected):
        apply_rule_updates(spark, f"{scratch_dir}/nothing", batch, dt.datetime(2026, 1, 1), execute=True)


def test_seed_rules_shape(spark):
    seeded = seed_rules(spark)
    assert seeded.schema == RULE_SCHEMA
    assert seeded.where("is_active").count() == 8
