"""Date key expressions for the standard calendar. Keys are 1-based day indexes, so lookups need no join.

All conversions use integer arithmetic on UTC days: they are independent of the session time zone, and no input
can cause an overflow.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date range of the calendar dimension.
CALENDAR_START = date(2009, 1, 1)
CALENDAR_DAYS = 10_950

SECONDS_PER_DAY = 86_400
EPOCH_DAY = date(1970, 1, 1)


def to_epoch_seconds(day: date) -> int:
    """Return the epoch seconds at the start of a UTC day."""
    return (day - EPOCH_DAY).days * SECONDS_PER_DAY


CALENDAR_START_EPOCH = to_epoch_seconds(CALENDAR_START)
CALENDAR_END_EPOCH = CALENDAR_START_EPOCH + CALENDAR_DAYS * SECONDS_PER_DAY - 1


def is_in_calendar_range(epoch: Column, ticks_per_second: int = 1) -> Column:
    """Check whether an epoch timestamp is within the calendar range."""
    return epoch.between(
        CALENDAR_START_EPOCH * ticks_per_second,
        (CALENDAR_END_EPOCH + 1) * ticks_per_second - 1,
    )


def normalize_epoch_seconds(epoch: Column) -> Column:
    """Convert epoch milli-, micro- or nanoseconds within the calendar range to seconds. Other values are unchanged.

    The range is narrow enough that the inferred unit is unambiguous.
    """
    candidates = (
        F.when(
            is_in_calendar_range(epoch, ticks),
            F.call_function("div", epoch, F.lit(ticks)),
        )
        for ticks in (10**3, 10**6, 10**9)
    )
    return F.coalesce(*candidates, epoch)


def date_key(epoch: Column) -> Column:
    """Convert epoch seconds to a date key, or null if outside the calendar range."""
    return F.when(
        is_in_calendar_range(epoch),
        F.floor((epoch - CALENDAR_START_EPOCH) / SECONDS_PER_DAY) + 1,
    )


def is_date_key(key: Column) -> Column:
    return key.between(1, CALENDAR_DAYS)


def date_from_key(key: Column) -> Column:
    """Convert a date key to a date, or null if the key is invalid."""
    return F.when(
        is_date_key(key), F.date_add(F.lit(CALENDAR_START), (key - 1).cast("int"))
    )


def date_from_epoch(epoch: Column, start_date: date, end_date: date) -> Column:
    """Convert epoch seconds to a UTC date, or null if not between ``start_date`` and ``end_date`` (inclusive)."""
    day = F.date_add(F.lit(EPOCH_DAY), F.floor(epoch / SECONDS_PER_DAY).cast("int"))
    return F.when(
        epoch.between(
            to_epoch_seconds(start_date),
            to_epoch_seconds(end_date) + SECONDS_PER_DAY - 1,
        ),
        day,
    )


def timestamp_from_epoch(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC ``timestamp_ntz``, or null if outside the calendar range."""
    since_epoch = epoch * F.expr("INTERVAL '1' SECOND")
    return F.when(
        is_in_calendar_range(epoch),
        timestamp_ntz_literal(datetime(1970, 1, 1)) + since_epoch,
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` alone would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
