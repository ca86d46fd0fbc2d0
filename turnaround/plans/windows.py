"""Turnaround for windows that are chosen later: sums prepared once, then read for any From and To date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnaround.functions.dates import lit_date
from turnaround.operators.intervals import running_balance
from turnaround.plans import measures as M
from turnaround.plans.model import VacancyModel
from turnaround.scratch import written
from turnaround.settings import ReportWindow

DAYS = ("vacancy_days", "tenantable_days", "untenantable_days")
SUMS = ("vacancy_count", *DAYS, "le_21_count", "le_48_count")


def _quarter(date: Column) -> Column:
    return (F.year(date) * 4 + F.quarter(date) - 1).cast("int")


def _first_day(quarter: Column) -> Column:
    return F.make_date(F.floor(quarter / 4).cast("int"), F.pmod(quarter, F.lit(4)) * 3 + 1, F.lit(1))


def quarter_windows(model: VacancyModel, last: dt.date) -> DataFrame:
    """The measures of every window from the first day of a quarter to the last day of the same or a later one.

    What a vacancy adds to windows (i, j) of a first and a last quarter is the same for
    whole ranges of i and j: its days in quarter q count where i <= q <= j, and
    it is within a target where its days between i and j are few.  As a whole
    quarter is longer than any target, only stretches of one or two quarters can
    be.  So each vacancy adds a few rectangles of windows, kept as changes at
    their corners; running sums along i and j then give all windows at once,
    from one row per entity and pair of quarters.
    """
    low, high = model.settings.targets
    if high >= 90:
        raise ValueError("targets must be shorter than a quarter")
    # The first quarter's windows are open to the left and the last one's to the right.
    newest = last.year * 4 + (last.month - 1) // 3
    totals = M.period_totals(model, ReportWindow(dt.date.min, last), "quarter", attributes=("entity",))
    life = Window.partitionBy("vacancy_id")
    quarters = totals.select(
        "vacancy_id", "entity", *DAYS, _quarter(F.col("quarter")).alias("q")
    ).withColumns({
        "q_first": F.min("q").over(life),
        "q_last": F.max("q").over(life),
        "two_quarters": F.col("vacancy_days") + F.lead("vacancy_days").over(life.orderBy("q")),
    })
    start, end, q = F.lit(None).cast("int"), F.lit(newest), F.col("q")
    from_any = lambda quarter: F.when(quarter == F.col("q_first"), start).otherwise(quarter)
    to_any = lambda quarter: F.when(quarter == F.col("q_last"), end).otherwise(quarter)

    def windows(first_from: Column, first_to: Column, last_from: Column, last_to: Column, when: Column | None = None, **amounts) -> Column:
        row = F.struct(
            first_from.alias("i_from"), first_to.alias("i_to"), last_from.alias("j_from"), last_to.alias("j_to"),
            *[amounts.get(name, F.lit(0)).cast("long").alias(name) for name in SUMS],
        )
        return row if when is None else F.when(when, row)

    within = lambda days: {"le_21_count": (days <= low).cast("int"), "le_48_count": (days <= high).cast("int")}
    rectangles = F.array(
        windows(start, q, q, end, **{name: F.col(name) for name in DAYS}),
        windows(start, F.col("q_last"), q, end, q == F.col("q_first"), vacancy_count=F.lit(1)),
        windows(from_any(q), q, q, to_any(q), F.col("vacancy_days") <= high, **within(F.col("vacancy_days"))),
        windows(from_any(q), q, q + 1, to_any(q + 1), F.col("two_quarters") <= high, **within(F.col("two_quarters"))),
    )
    parts = quarters.select("entity", F.explode(F.array_compact(rectangles)).alias("r")).select("entity", "r.*")
    # Sums of equal rectangles first; then a change at each corner.  An open left side begins with the first quarter of all.
    parts = parts.groupBy("entity", "i_from", "i_to", "j_from", "j_to").agg(*[F.sum(name).alias(name) for name in SUMS])
    parts = written(parts, "window-rectangles")
    oldest = parts.agg(F.min("i_to")).first()[0]
    if oldest is None:
        oldest = newest + 1
    corner = lambda i, j, sign: F.struct(i.alias("i"), j.alias("j"), *[(sign * F.col(name)).alias(name) for name in SUMS])
    i_from, i_end, j_end = F.coalesce("i_from", F.lit(oldest)), F.col("i_to") + 1, F.col("j_to") + 1
    corners = F.array(corner(i_from, F.col("j_from"), 1), corner(i_end, F.col("j_from"), -1), corner(i_from, j_end, -1), corner(i_end, j_end, 1))
    changes = parts.select("entity", F.explode(corners).alias("c")).select("entity", "c.*")
    span = F.sequence(F.lit(oldest), F.lit(newest)) if oldest <= newest else F.array().cast("array<int>")
    along_i = running_balance(changes, ["entity", "j"], "i", SUMS, span)
    both = running_balance(along_i, ["entity", "i"], "j", SUMS, span)
    rows = both.where("i <= j and vacancy_count > 0").select(
        _first_day(F.col("i")).alias("window_start"), F.date_sub(_first_day(F.col("j") + 1), 1).alias("window_end"), "entity", *SUMS
    )
    return M.with_ratios(rows).select(
        "window_start", "window_end", "entity", "vacancy_count", *DAYS,
        "average_vacancy_days", "le_21_count", "le_48_count", "pct_le_21", "pct_le_48",
    )


def running_totals(model: VacancyModel) -> DataFrame:
    """Per entity and date of a change: vacancies begun and ended by then, and day rows before it.

    From this date on, ``daily`` day rows are added each day.  With this table
    kept, :func:`days_between` answers any window without reading vacancies.
    """
    entity = model.vacancies.select("vacancy_id", "entity")
    spans = model.vacancies.select("entity", F.explode(F.array(
        F.struct(F.col("vacancy_start_date").alias("day"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
        F.struct(F.col("vacancy_end_exclusive").alias("day"), F.lit(0).alias("begun"), F.lit(1).alias("ended")),
    )).alias("e")).select("entity", "e.*")
    days = model.day_segments.join(entity, "vacancy_id").select("entity", F.explode(F.array(
        F.struct(F.col("seg_start").alias("day"), F.lit(1).alias("daily")), F.struct(F.col("seg_end").alias("day"), F.lit(-1).alias("daily")),
    )).alias("e")).select("entity", "e.*")
    changes = spans.unionByName(days, allowMissingColumns=True).groupBy("entity", "day").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("begun", "ended", "daily")]
    )
    order = Window.partitionBy("entity").orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = changes.select("entity", "day", *[F.sum(name).over(so_far).alias(name) for name in ("begun", "ended", "daily")])
    lasted = F.lag("daily", 1, 0).over(order) * F.coalesce(F.datediff("day", F.lag("day").over(order)), F.lit(0))
    return rows.withColumn("added", lasted).select("entity", "day", "begun", "ended", "daily", F.sum("added").over(so_far).alias("day_rows"))


def days_between(totals: DataFrame, window: ReportWindow) -> DataFrame:
    """Vacancy count and days of any window per entity, from the latest running totals at its start and at its end."""
    latest = lambda day: F.max_by(F.struct("day", "begun", "ended", "daily", "day_rows"), F.when(F.col("day") <= lit_date(day), F.col("day")))
    rows = totals.groupBy("entity").agg(latest(window.first).alias("start"), latest(window.last).alias("end"))
    until = lambda name, day: F.coalesce(F.col(f"{name}.day_rows") + F.col(f"{name}.daily") * F.datediff(lit_date(day), F.col(f"{name}.day")), F.lit(0))
    return rows.select(
        "entity",
        (F.coalesce("end.begun", F.lit(0)) - F.coalesce("start.ended", F.lit(0))).alias("vacancy_count"),
        (until("end", window.end_exclusive) - until("start", window.first)).alias("vacancy_days"),
    ).where("vacancy_count > 0")
