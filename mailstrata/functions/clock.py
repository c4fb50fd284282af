"""Date and time helpers for ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    lit,
    timestamp_add,
    timestamp_millis,
    to_date,
    trunc,
    unix_micros,
    when,
)

SECONDS_PER_DAY = 86_400

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def clock_time(moment: date | datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, treating a date as midnight."""
    return lit(moment and moment.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), clock_time(date(1970, 1, 1))
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``, or null outside the years 1 to 9999."""
    return when(
        millis.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS),
        to_utc_ntz(timestamp_millis(millis)),
    )


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), to_date(timestamp).cast("timestamp_ntz")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed from ``start`` to a later ``end``."""
    return (end - start).cast("bigint")
