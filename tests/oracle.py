"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("property_register", "tenancy_register", "void_register", "key_register", "rule_history", "rule_updates")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def compare(spark_df, con, sql: str, ordered: bool = False, limit_report: int = 5):
    """Return a list of differences (empty when equal)."""
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    spark_cols = spark_df.columns
    spark_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    problems = []
    if duck_cols != spark_cols:
        problems.append(f"columns differ: spark={spark_cols} duck={duck_cols}")
        return problems
    if not ordered:
        duck_rows = sorted(duck_rows, key=_sort_key)
        spark_rows = sorted(spark_rows, key=_sort_key)
    if len(duck_rows) != len(spark_rows):
        problems.append(f"row counts differ: spark={len(spark_rows)} duck={len(duck_rows)}")
    for i, (a, b) in enumerate(zip(spark_rows, duck_rows)):
        if a != b:
            diff = {c: (x, y) for c, x, y in zip(spark_cols, a, b) if x != y}
            problems.append(f"row {i}: {diff}")
            if len(problems) >= limit_report:
                break
    return problems
