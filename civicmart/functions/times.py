"""Elapsed time and calendar arithmetic."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicmart.functions import ColumnOrName

Instant = ColumnOrName | datetime

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), UTC)


def format_timestamp_label(timestamp: datetime) -> str:
    """Format a timestamp as a filename-safe UTC string that sorts chronologically."""
    return f"{timestamp.astimezone(UTC):%Y%m%dT%H%M%S.%f}Z"


def elapsed_micros(start: Instant, end: Instant) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return _unix_micros(end) - _unix_micros(start)


def elapsed_whole_units(unit: timedelta, start: Instant, end: Instant) -> Column:
    """Return the whole units elapsed, truncated toward zero: 10:59 to 11:01 is 0 hours."""
    return F.call_function("div", elapsed_micros(start, end), F.lit(to_micros(unit)))


def elapsed_hours(start: Instant, end: Instant) -> Column:
    """Return the elapsed time in fractional hours."""
    return elapsed_micros(start, end) / to_micros(HOUR)


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return (F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)).cast("long")


def weekday_name(day: ColumnOrName) -> Column:
    """Return the full English name of the weekday."""
    return F.date_format(day, "EEEE")


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def _unix_micros(timestamp: Instant) -> Column:
    return F.unix_micros(
        F.lit(timestamp) if isinstance(timestamp, datetime) else timestamp
    )
