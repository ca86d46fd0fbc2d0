"""Report measures for any date window, selection and grouping.

A vacancy's *window days* are its day rows dated inside the window.  They are
counted from the voids that start and end in it, so no day rows are made.
Measures are recomputed for every grouping (counts, averages and target
shares are not additive): first per vacancy, then per group.

* vacancy_count -- vacancies with at least one window day;
* vacancy_days, tenantable_days, untenantable_days, other_days -- window sums;
* average_vacancy_days -- days divided by count;
* le/gt counts -- vacancies whose window days are at most / more than a target;
* pct shares -- le counts divided by the count (NULL over a zero count).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnaround.functions.dates import lit_date
from turnaround.plans.model import VacancyModel
from turnaround.settings import ReportWindow


@dataclass(frozen=True)
class Selection:
    """Slicer selections on property attributes; ``None`` leaves a field unrestricted.

    Matching is exact on the stored text; NULL never matches a selection.
    """

    entity: tuple[str, ...] | None = None
    ownership: tuple[str, ...] | None = None
    housing_program: tuple[str, ...] | None = None
    property_source: tuple[str, ...] | None = None
    property_id: tuple[str, ...] | None = None

    def predicate(self) -> Column:
        cond = F.lit(True)
        for name in ("entity", "ownership", "housing_program", "property_source", "property_id"):
            values = getattr(self, name)
            if values is not None:
                cond = cond & F.col(name).isin(list(values)) & F.col(name).isNotNull()
        return cond


def clipped_length(start: Column, end: Column, first: dt.date, end_exclusive: dt.date) -> Column:
    """Days of ``[start, end)`` inside ``[first, end_exclusive)``."""
    return F.greatest(
        F.datediff(F.least(end, lit_date(end_exclusive)), F.greatest(start, lit_date(first))),
        F.lit(0),
    )


DAY_SUMS = ("vacancy_days", "tenantable_days", "untenantable_days", "other_days")


def _clipped(window: ReportWindow) -> list[Column]:
    """The part of a vacancy inside the window, as a half-open span."""
    return [
        F.greatest("vacancy_start_date", lit_date(window.first)).alias("_from"),
        F.least("vacancy_end_exclusive", lit_date(window.end_exclusive)).alias("_until"),
    ]


def vacancy_window_totals(
    model: VacancyModel,
    window: ReportWindow,
    distinct_days: bool = False,
    selection: Selection | None = None,
    attributes: tuple[str, ...] = ("entity", "ownership", "housing_program", "property_source", "property_id"),
) -> DataFrame:
    """One row per vacancy with window days, its window sums and property attributes."""
    vacancies = model.vacancies.where(vacancy_overlaps_period(window))
    if selection is not None:
        vacancies = vacancies.where(selection.predicate())
    inside = vacancies.select("vacancy_id", *{"property_id": None} | dict.fromkeys(attributes), *_clipped(window))
    return model.days_by_class(inside, "vacancy_id", ("_from", "_until"), distinct_days).select("vacancy_id", *DAY_SUMS, *attributes)


def measure_columns(targets: tuple[int, int] = (21, 48)) -> list[Column]:
    lo, hi = targets
    days = F.col("vacancy_days")
    return [
        F.count(F.lit(1)).alias("vacancy_count"),
        F.coalesce(F.sum("vacancy_days"), F.lit(0)).cast("bigint").alias("vacancy_days"),
        F.coalesce(F.sum("tenantable_days"), F.lit(0)).cast("bigint").alias("tenantable_days"),
        F.coalesce(F.sum("untenantable_days"), F.lit(0)).cast("bigint").alias("untenantable_days"),
        F.coalesce(F.sum("other_days"), F.lit(0)).cast("bigint").alias("other_days"),
        F.count_if(days <= lo).alias("le_21_count"),
        F.count_if(days > lo).alias("gt_21_count"),
        F.count_if(days <= hi).alias("le_48_count"),
        F.count_if(days > hi).alias("gt_48_count"),
    ]


def with_ratios(df: DataFrame) -> DataFrame:
    count = F.col("vacancy_count").cast("double")
    return df.withColumns(
        {
            "average_vacancy_days": F.try_divide(F.col("vacancy_days").cast("double"), count),
            "pct_le_21": F.try_divide(F.col("le_21_count").cast("double"), count),
            "pct_le_48": F.try_divide(F.col("le_48_count").cast("double"), count),
        }
    )


KPI_COLUMNS = [
    "vacancy_count",
    "vacancy_days",
    "tenantable_days",
    "untenantable_days",
    "other_days",
    "average_vacancy_days",
    "le_21_count",
    "gt_21_count",
    "le_48_count",
    "gt_48_count",
    "pct_le_21",
    "pct_le_48",
]


def measures(per_vacancy: DataFrame, by: list[str] | None = None, targets: tuple[int, int] = (21, 48)) -> DataFrame:
    """Measures per group of ``by`` (one total row when empty), recomputed from per-vacancy totals."""
    by = by or []
    grouped = per_vacancy.groupBy(*by).agg(*measure_columns(targets))
    return with_ratios(grouped).select(*by, *KPI_COLUMNS)


def period_totals(
    model: VacancyModel, window: ReportWindow, period: str = "month", distinct_days: bool = False, attributes: tuple[str, ...] = ()
) -> DataFrame:
    """Per vacancy and calendar month, quarter or year of the window, the sums of that period only."""
    months = {"month": 1, "quarter": 3, "year": 12}[period]
    inside = model.vacancies.where(vacancy_overlaps_period(window)).select("vacancy_id", "property_id", *attributes, *_clipped(window))
    first_days = F.sequence(F.trunc("_from", period), F.trunc(F.date_sub("_until", 1), period), F.make_ym_interval(F.lit(0), F.lit(months)))
    parts = inside.withColumn(period, F.explode(first_days)).select(
        "property_id",
        F.struct("vacancy_id", period).alias("_part"),
        *attributes,
        F.greatest("_from", period).alias("_from"),
        F.least("_until", F.add_months(period, months)).alias("_until"),
    )
    sums = model.days_by_class(parts, "_part", ("_from", "_until"), distinct_days)
    return sums.select("_part.*", *attributes, *DAY_SUMS)


def property_overlaps_period(window: ReportWindow) -> Column:
    """A property is in service during the window: start NULL or <= last, end NULL or >= first."""
    start, end = F.col("property_start_date"), F.col("property_end_date")
    return (start.isNull() | (start <= lit_date(window.last))) & (end.isNull() | (end >= lit_date(window.first)))


def vacancy_overlaps_period(window: ReportWindow) -> Column:
    """A vacancy has days in the window: start <= last and its last day >= first."""
    return (F.col("vacancy_start_date") <= lit_date(window.last)) & (
        F.date_sub(F.col("vacancy_end_exclusive"), 1) >= lit_date(window.first)
    )
