"""Build small register tables in the source layout for tests; the rows are made up by each test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from turnaround.sources import registers as reg


def d(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def register_frame(spark: SparkSession, register: reg.Register, rows: list[dict]) -> DataFrame:
    """Rows keyed by staged column names, laid out with the register's source names and types."""
    by_staged = {c.staged: c for c in register.columns}
    records = []
    for row in rows:
        unknown = set(row) - set(by_staged)
        if unknown:
            raise KeyError(f"unknown columns {unknown}")
        record = []
        for c in register.columns:
            value = row.get(c.staged)
            if c.kind == reg.DATE and isinstance(value, str):
                value = d(value)
            record.append(value)
        records.append(tuple(record))
    return spark.createDataFrame(records, register.schema)
