"""Date and time arithmetic on wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    dayofweek,
    lit,
    to_date,
    trunc,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)

_EPOCH = datetime(1970, 1, 1)
_SUNDAY, _SATURDAY = 0, 6


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal; `F.lit` alone would apply the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole units from `start` to `end`, truncated toward zero.

    `timestamp_diff` uses the session time zone and is off by an hour in a daylight-saving gap.
    """
    return call_function("div", end - start, lit(unit))


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    return elapsed(timestamp_ntz_literal(_EPOCH), timestamp, MICROSECOND)


def duration_minutes(start: Column, end: Column) -> Column:
    """Return whole minutes from `start` to `end`, or null on integer overflow."""
    return elapsed(start, end, MINUTE).try_cast("int")


def duration_hours(minutes: Column, fractional: bool = False) -> Column:
    """Convert minutes to hours: 90 gives 1.0, or 1.5 if `fractional`."""
    hours = minutes / 60 if fractional else call_function("div", minutes, lit(60))
    return hours.cast("double")


def day_of_week(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_col) - 1


def is_weekend(date_col: Column | str) -> Column:
    """Return true for Saturday and Sunday, and false for other days and null dates."""
    return coalesce(day_of_week(date_col).isin(_SUNDAY, _SATURDAY), lit(False))


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")
