"""Round trips: publishing the eleven tables, labelled CSV extracts and the exception stream."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from dataclasses import replace

from builders import register_frame
from turnaround.sources import export
from turnaround.sources import registers as reg

AS_AT = dt.date(2026, 6, 30)


def test_half_written_version_is_not_read(spark, data_dir, scratch_dir):
    from turnaround.sources.tables import VersionedTable

    table = VersionedTable(spark, f"{scratch_dir}/t")
    table.write(spark.range(3))
    os.makedirs(f"{scratch_dir}/t/v=2")
    shutil.copy(
        next(p for p in (f"{scratch_dir}/t/v=1/{n}" for n in os.listdir(f"{scratch_dir}/t/v=1")) if p.endswith(".parquet")),
        f"{scratch_dir}/t/v=2/part-0.parquet",
    )
    assert table.current_path().endswith("v=1")
    assert table.read().count() == 3
    assert table.write(spark.range(5)).endswith("v=3")
    assert table.read().count() == 5


def test_csv_extract_round_trip(spark, scratch_dir):
    # Made-up rows with awkward text: delimiters, quotes, line breaks, non-ASCII and empty text.
    rows = [
        ("EXC-1", "1", 'North, "Metro"', "Owned", "11", "21", dt.date(2026, 1, 1), dt.date(2026, 1, 3), 3, "line one\nline two"),
        ("EXC-2", "2", "Ōtautahi Housing", None, "12", "22", dt.date(2026, 2, 1), dt.date(2026, 2, 1), 1, ""),
    ]
    schema = (
        "exception_id string, property_id string, entity string, ownership string, tenancy_id string, void_id string, "
        "overlap_start_date date, overlap_end_date date, overlap_days int, exception_summary string"
    )
    df = spark.createDataFrame(rows, schema)
    path = export.write_extract(df, export.EXCEPTION_LABELS, f"{scratch_dir}/extract")
    header = spark.read.text(path).first()[0]
    assert header.startswith("Exception ID,Property ID,Entity") and header.endswith("Overlap Days,Summary")
    back = export.read_extract(spark, path, df.schema, export.EXCEPTION_LABELS)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_key_dates_parse_rule(spark):
    # Made-up milestone texts covering the accepted and rejected forms.
    texts = [
        ("2023-02-01", dt.date(2023, 2, 1)),
        (" 2023-02-01 ", dt.date(2023, 2, 1)),
        ("2023-02-01 00:00:00", dt.date(2023, 2, 1)),
        ("2023-02-01T10:11:12", dt.date(2023, 2, 1)),
        ("2023-02-30", None),
        ("01/02/2023", None),
        ("", None),
        ("TBC", None),
        ("n/a", None),
        (None, None),
    ]
    keys = register_frame(
        spark, reg.KEYS, [{"key_id": i, "parent_engagement_id": 1, "date_received_from_tenant": t} for i, (t, _) in enumerate(texts)]
    )
    staged = {r["key_id"]: r["date_received_from_tenant"] for r in reg.stage_keys(keys, 0).collect()}
    assert staged == {str(i): want for i, (_, want) in enumerate(texts)}
