"""Column helpers shared by the jobs; all are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
OPEN_END = "9999-12-31 00:00:00"
WATERMARK_FLOOR = "1900-01-01 00:00:00"


def ts(value: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.lit(value).cast("timestamp_ntz")


def day_start(day: Column) -> Column:
    """Midnight at the start of a date, as ``timestamp_ntz``."""
    return day.cast("timestamp_ntz")


def next_midnight(t: Column) -> Column:
    """Midnight after the calendar day of a timestamp."""
    return F.date_add(F.to_date(t), 1).cast("timestamp_ntz")


def month_start(t: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(t), "month")


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours, as a double, microsecond exact."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3_600_000_000.0)


def strip_lower(c: Column) -> Column:
    """Remove surrounding white space and lower-case; NULL stays NULL."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def money_sum(c: Column) -> Column:
    """Exact decimal sum, NULLs ignored, 0 when there is nothing to add."""
    return F.coalesce(F.sum(c).cast(MONEY), F.lit(0).cast(MONEY))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; NULL when either side is NULL or ``den`` is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
