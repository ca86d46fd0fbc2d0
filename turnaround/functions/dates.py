"""Date expressions.

Business dates are calendar days: a timestamp keeps only its day.  Day
offsets from the rule table shift a date and leave NULL as NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.date(1970, 1, 1)

# A milestone text is a date when, after trimming blanks, it is yyyy-MM-dd
# alone or followed by a space or 'T' and a time of day.
TEXT_DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2})([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$"


def calendar_day(column: Column | str) -> Column:
    """The calendar day of a date or timestamp column (NULL stays NULL)."""
    return F.to_date(column if isinstance(column, Column) else F.col(column))


def shift_days(column: Column | str, offset_days: int) -> Column:
    """Add ``offset_days`` to a date; NULL stays NULL."""
    col = column if isinstance(column, Column) else F.col(column)
    if offset_days == 0:
        return col
    return F.date_add(col, F.lit(int(offset_days)))


def parse_text_date(column: Column | str) -> Column:
    """Parse a free-text milestone date; anything that is not a valid date is NULL."""
    col = column if isinstance(column, Column) else F.col(column)
    text = F.trim(col)
    day_text = F.regexp_extract(text, TEXT_DATE_PATTERN, 1)
    return F.when(day_text != "", F.try_to_date(day_text, "yyyy-MM-dd"))


def lit_date(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def day_number(column: Column | str) -> Column:
    """Days since 1970-01-01, as an integer ordinal of a date."""
    col = column if isinstance(column, Column) else F.col(column)
    return F.datediff(col, lit_date(EPOCH))
