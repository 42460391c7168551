"""Extract UTC date and time fields from epoch milliseconds.

Integer arithmetic is cheaper than Spark's datetime functions and does not depend on the
session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, lit, pmod, timestamp_millis, when

from lapsewatch.functions.numeric import floor_div

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# 1970-01-01 was a Thursday, which is weekday 3 when Monday is 0.
_EPOCH_WEEKDAY = 3
_SATURDAY = 5

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_CALENDAR_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)


def to_utc_timestamp_or_null(ts: Column) -> Column:
    """Convert ``ts`` to a timestamp, or null if it is outside the years 1 to 9999."""
    return when(ts.between(*_CALENDAR_RANGE_MS), timestamp_millis(ts))


def utc_date(ts: Column) -> Column:
    """Convert ``ts`` to a UTC date, or null if it is outside the years 1 to 9999."""
    epoch_day = floor_div(ts, DAY_MS).cast("int")
    return when(ts.between(*_CALENDAR_RANGE_MS), date_from_unix_date(epoch_day))


def utc_hour(ts: Column) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (pmod(ts, lit(DAY_MS)) / HOUR_MS).cast("int")


def is_weekend(ts: Column) -> Column:
    """Return whether ``ts`` falls on a Saturday or Sunday in UTC."""
    ms_since_monday = (pmod(ts, lit(WEEK_MS)) + _EPOCH_WEEKDAY * DAY_MS) % WEEK_MS
    return ms_since_monday >= _SATURDAY * DAY_MS


def week_number(ts: Column) -> Column:
    """Return the week index since the epoch, with weeks starting on Monday at 00:00 UTC."""
    return floor_div(floor_div(ts, DAY_MS) + _EPOCH_WEEKDAY, 7)


def week_start_date(week: Column) -> Column:
    """Return the start date (Monday) of a :func:`week_number`."""
    return date_from_unix_date((week * 7 - _EPOCH_WEEKDAY).try_cast("int"))
