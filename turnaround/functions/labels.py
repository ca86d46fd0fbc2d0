"""Identifiers and text labels of published rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vacancy_id(prefix: str, property_id: Column, start: Column, sequence: Column) -> Column:
    """``<prefix>-<property>-<yyyyMMdd of start>-<sequence padded to at least 4 digits>``.

    The sequence is padded but never truncated.
    """
    return F.concat_ws(
        "-",
        F.lit(prefix),
        property_id,
        F.date_format(start, "yyyyMMdd"),
        F.format_string("%04d", sequence),
    )


def exception_id(property_id: Column, tenancy_id: Column, void_id: Column, overlap_start: Column) -> Column:
    """``EXC-<property>-<tenancy>-<void>-<yyyyMMdd of overlap start>``; NULL parts are skipped."""
    return F.concat_ws(
        "-",
        F.lit("EXC"),
        property_id,
        tenancy_id,
        void_id,
        F.date_format(overlap_start, "yyyyMMdd"),
    )


def exception_summary(tenancy_id: Column, void_id: Column, overlap_days: Column) -> Column:
    """``Tenancy <t> overlaps void <v> for <n> day(s).``"""
    return F.format_string("Tenancy %s overlaps void %s for %d day(s).", tenancy_id, void_id, overlap_days)


def label_list(labels: Column) -> Column:
    """Distinct labels of an array, sorted and joined by ', ' (an empty array gives '')."""
    return F.concat_ws(", ", F.sort_array(F.array_distinct(labels)))
