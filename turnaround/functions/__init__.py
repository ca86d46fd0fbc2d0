"""Column expressions shared by the jobs; all are built-in Spark functions."""

from turnaround.functions.dates import (
    calendar_day,
    day_number,
    lit_date,
    parse_text_date,
    shift_days,
)
from turnaround.functions.labels import (
    exception_id,
    exception_summary,
    label_list,
    vacancy_id,
)

__all__ = [
    "calendar_day",
    "day_number",
    "exception_id",
    "exception_summary",
    "label_list",
    "lit_date",
    "parse_text_date",
    "shift_days",
    "vacancy_id",
]
