"""Dates, timestamps and fixed-width time buckets, all in UTC. A naive ``datetime`` is treated as UTC."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROSECOND = timedelta(microseconds=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC, treating a naive one as already in UTC."""
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, timezone.utc)


def floor_time(timestamp: datetime, width: timedelta = QUARTER_HOUR) -> datetime:
    """Round ``timestamp`` down to the start of its time bucket."""
    return EPOCH + (as_utc(timestamp) - EPOCH) // width * width


def epoch_micros(timestamp: datetime) -> int:
    """Return the number of microseconds since the Unix epoch."""
    return (as_utc(timestamp) - EPOCH) // MICROSECOND


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that does not depend on the time zone of the Python process."""
    return lit(as_utc(timestamp))


def bucket_start(column: str | Column, width: timedelta = QUARTER_HOUR) -> Column:
    """Round a timestamp column down to the start of its time bucket."""
    micros = unix_micros(column)
    return timestamp_micros(micros - pmod(micros, lit(width // MICROSECOND)))


def time_of_day(column: str | Column) -> Column:
    """Format a timestamp column as ``HH:mm``."""
    return date_format(column, "HH:mm")


def in_date_range(start: date | None, end: date) -> Column:
    """Match log rows with ``event_date`` from ``start`` (unbounded if ``None``) to ``end``, inclusive."""
    if start is not None and start > end:
        raise ValueError(f"There are no days from {start} through {end}")
    event_date = col("event_date")
    return event_date <= end if start is None else event_date.between(start, end)


def on_any_day(days: Iterable[date]) -> Column:
    """Match log rows on any of the given dates. Unlike ``isin``, this is pushed down to the scan as time ranges."""
    return reduce(or_, (in_date_range(day, day) for day in days))


def in_lookback_window(as_of: date, days: int | None = None) -> Column:
    """Match log rows in the ``days`` full days before ``as_of``, or on any earlier date if ``days`` is ``None``."""
    return in_date_range(None if days is None else as_of - days * DAY, as_of - DAY)


def in_time_range(start: datetime | None, end: datetime) -> Column:
    """Match log rows from ``start`` (inclusive, unbounded if ``None``) to ``end`` (exclusive).

    The redundant bounds on ``event_date`` enable partition pruning on a date-partitioned log.
    """
    event_date = col("event_date")
    event_time = col("event_time")
    before_end = (event_time < timestamp_literal(end)) & (
        event_date <= (as_utc(end) - MICROSECOND).date()
    )
    return (
        before_end
        if start is None
        else before_end
        & (event_time >= timestamp_literal(start))
        & (event_date >= as_utc(start).date())
    )
