"""Calendar fields of the order staging.

Days are numbered from Monday (1) to Sunday (7), yet weeks start on Sunday; both
conventions come from the order model and are kept as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_day_of_week(d: Column) -> Column:
    """Monday 1 ... Sunday 7 (Spark's ``dayofweek`` starts at Sunday = 1)."""
    return (F.weekday(d) + 1).cast("int")


def week_start_sunday(d: Column) -> Column:
    """The Sunday on or before the date."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_start(d: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(d, "month")


def year_month(d: Column) -> Column:
    """Partition key year * 100 + month, such as 202401."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def wall_clock(value: dt.datetime) -> Column:
    """A timestamp_ntz literal. Built from text, so it never passes through a time zone
    (a Python datetime literal is a zoned timestamp and would shift with the session's
    zone when cast)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
