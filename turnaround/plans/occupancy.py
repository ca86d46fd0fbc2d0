"""What properties were let, blocked or empty, from tenancies and voids rather than from vacancies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnaround.functions.dates import lit_date
from turnaround.operators.intervals import disjoint_pieces, running_balance, summarize_covers
from turnaround.plans.model import VacancyModel


def let_spans(model: VacancyModel, open_end: dt.date) -> DataFrame:
    """Half-open spans in which a tenancy lets its property; copies count once.

    A tenancy lets from its start to its end, both included, or to ``open_end``.
    One without a start, or that ends before it starts, lets no day.
    """
    last = F.coalesce("tenancy_end_date", lit_date(open_end))
    spans = model.tenancies.select("property_id", "tenancy_id", F.col("tenancy_start_date").alias("let_from"), F.date_add(last, 1).alias("let_until"))
    return spans.where("let_from < let_until").distinct()


def occupancy_history(model: VacancyModel, first: dt.date, last: dt.date) -> DataFrame:
    """Per month end and entity, how many properties in service were let, blocked by a void, or ready to let.

    A property in service is let if a tenancy covers the day, else blocked if a
    void does, else ready.  Each property's spans are cut so that none overlap;
    a span then counts one more property from the first month end in it and one
    less from the first month end after it.  Summed per entity and month, these
    changes are few, and no property is repeated for every month.
    """
    opening, closing = lit_date(first), lit_date(last + dt.timedelta(days=1))
    service = model.property_dimension.select(
        "property_id",
        "entity",
        F.greatest(F.coalesce("property_start_date", opening), opening).alias("in_from"),
        F.least(F.coalesce(F.date_add("property_end_date", 1), closing), closing).alias("in_until"),
    ).where("in_from < in_until")
    let = let_spans(model, last).select("property_id", F.col("let_from").alias("start"), F.col("let_until").alias("end"))
    blocked = model.void_intervals.select("property_id", F.col("void_start_date").alias("start"), F.col("void_end_exclusive").alias("end"))

    def in_service(spans: DataFrame) -> DataFrame:
        inside = spans.join(service, "property_id").withColumns({"start": F.greatest("start", "in_from"), "end": F.least("end", "in_until")})
        return disjoint_pieces(inside.select("property_id", "entity", "start", "end"), ["property_id"], ("start", "end"), model.width)

    states = {
        "in_service_count": service.withColumnsRenamed({"in_from": "start", "in_until": "end"}),
        "let_count": in_service(let),
        "taken_count": in_service(let.unionByName(blocked)),
    }
    changes = None
    for name, spans in states.items():
        dated = spans.select("entity", F.explode(F.array(
            F.struct(F.last_day("start").alias("month_end"), F.lit(1).alias(name)),
            F.struct(F.last_day("end").alias("month_end"), F.lit(-1).alias(name)),
        )).alias("change")).select("entity", "change.*")
        changes = dated if changes is None else changes.unionByName(dated, allowMissingColumns=True)
    months = F.transform(F.sequence(F.trunc(opening, "month"), lit_date(last), F.expr("INTERVAL 1 MONTH")), F.last_day)
    months = F.filter(months, lambda day: day <= lit_date(last))
    history = running_balance(changes, ["entity"], "month_end", list(states), months)
    return history.where("in_service_count > 0").select(
        "month_end",
        "entity",
        "in_service_count",
        "let_count",
        (F.col("taken_count") - F.col("let_count")).alias("blocked_count"),
        (F.col("in_service_count") - F.col("taken_count")).alias("ready_count"),
        (F.col("let_count") / F.col("in_service_count")).alias("occupancy_rate"),
    )


def vacancies_while_let(model: VacancyModel) -> DataFrame:
    """Vacancies with days on which a tenancy let the property after all; each such day counts once."""
    let = let_spans(model, model.settings.as_at)
    columns = ["vacancy_id", "property_id", "vacancy_start_date", "vacancy_end_exclusive", "full_vacancy_days"]
    span = ("vacancy_start_date", "vacancy_end_exclusive")
    found = summarize_covers(model.vacancies.select(*columns), let, ["property_id"], "vacancy_id", span, ("let_from", "let_until"))
    return found.where("cover_count > 0").select(
        *columns,
        F.col("covered_days").alias("let_days"),
        (F.col("full_vacancy_days") - F.col("covered_days")).alias("empty_days"),
        F.col("cover_count").alias("tenancy_count"),
    )
