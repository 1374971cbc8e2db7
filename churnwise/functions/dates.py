"""Date and time expressions.

A day difference counts complete 24-hour periods from the first time to the
second, truncated toward zero: 23:00 to 01:00 the next day is 0 days, and a
negative difference stays negative. Spark's `timestampdiff(DAY, a, b)` has
exactly this meaning; `datediff` (calendar dates) does not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAILING_WEEKS = 12


def as_timestamp(value) -> Column:
    """A timestamp_ntz literal for a datetime, date or ISO string."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    # Built from text so that neither the session nor the Python time zone shifts it.
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def to_date_value(value) -> dt.date:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def day_diff(start: Column, end: Column) -> Column:
    """Complete days from `start` to `end` as bigint; NULL when either is NULL."""
    return F.timestamp_diff("DAY", start, end).cast("bigint")


def window_start(as_of, weeks: int = TRAILING_WEEKS) -> dt.date:
    """First week-end date inside the trailing window: the as_of date minus 7*weeks days.

    Computed on the driver so the filter is a literal that Parquet can push down.
    """
    return to_date_value(as_of) - dt.timedelta(days=7 * weeks)
