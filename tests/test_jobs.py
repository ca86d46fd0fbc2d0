"""Jobs as they are called on a folder of registers whose data changes between calls."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from turnaround import jobs
from turnaround.plans.checks import check_published_rules, repeated_tenancy_rows
from turnaround.sources.export import read_extract, write_extract

REGISTERS = ("property_register", "tenancy_register", "void_register", "key_register", "rule_history", "rule_updates")


@pytest.fixture()
def folder(spark, data_dir, scratch_dir):
    for name in REGISTERS:
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        rows.repartition(2).write.parquet(f"{scratch_dir}/registers/{name}.parquet")
    return f"{scratch_dir}/registers"


def replace(spark, folder, name, condition):
    rows = spark.read.parquet(f"{folder}/{name}.parquet")
    kept = spark.createDataFrame(rows.where(condition).toArrow(), rows.schema)
    kept.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_jobs_follow_replaced_registers(spark, folder):
    ids = lambda df: sorted(row["exception_id"] for row in df.collect())
    assert ids(jobs.overlap_exceptions_stream(spark, folder)) == ids(jobs.overlap_exceptions(spark, folder)) != []
    properties = jobs.property_dimension(spark, folder).count()
    replace(spark, folder, "void_register", "void_id % 2 = 0")
    replace(spark, folder, "property_register", "propertyid % 2 = 1")
    assert 0 < jobs.property_dimension(spark, folder).count() < properties
    assert ids(jobs.overlap_exceptions_stream(spark, folder)) == ids(jobs.overlap_exceptions(spark, folder))
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    # Tenancies replaced and removed, then added in a file of their own.
    added = spark.read.parquet(f"{folder}/tenancy_register.parquet").where("tenancyid % 3 = 0")
    added = spark.createDataFrame(added.toArrow(), added.schema)
    replace(spark, folder, "tenancy_register", "tenancyid % 3 != 0")
    fewer = ids(jobs.overlap_exceptions_stream(spark, folder))
    assert fewer == ids(jobs.overlap_exceptions(spark, folder)) != []
    added.coalesce(1).write.mode("append").parquet(f"{folder}/tenancy_register.parquet")
    more = ids(jobs.overlap_exceptions_stream(spark, folder))
    assert more == ids(jobs.overlap_exceptions(spark, folder)) and len(more) > len(fewer)


def test_rule_listings_and_published_rules(spark, folder):
    listed = jobs.rule_update_listings(spark, folder).collect()
    assert [(r["listing"] != "before", r["rule_name"]) for r in listed] == sorted((r["listing"] != "before", r["rule_name"]) for r in listed)
    assert jobs.check_published_rules(spark, folder).where("not matches").count() == 0
    updates = spark.read.parquet(f"{folder}/rule_updates.parquet")
    published = jobs.active_rule_parameters(spark, folder).withColumn("offset_days", F.lit(99).cast("bigint"))
    assert check_published_rules(published, updates).where("matches").count() == 0


def test_extract_keeps_blanks(spark, scratch_dir):
    rows = spark.createDataFrame([(" Metro ", dt.date(2026, 1, 1)), ("", None), (None, None)], "entity string, day date")
    path = write_extract(rows, {"entity": "Entity"}, f"{scratch_dir}/extract")
    assert set(read_extract(spark, path, rows.schema, {"entity": "Entity"}).collect()) == set(rows.collect())


def test_repeated_tenancy_rows(spark, folder):
    rows = spark.read.parquet(f"{folder}/tenancy_register.parquet").limit(3)
    ids = [row["tenancyid"] for row in rows.select("tenancyid").distinct().limit(2).collect()]
    one, other = (rows.where(F.col("tenancyid") == i).limit(1) for i in ids)
    found = repeated_tenancy_rows(one.union(one).union(other).union(other.withColumn("propid", F.lit(-1).cast("bigint"))))
    assert {tuple(r) for r in found.collect()} == {(str(ids[0]), 2, 1), (str(ids[1]), 2, 2)}
