"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def utc_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / HOUR_SECONDS) * HOUR_SECONDS
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def utc_midnight(date: Column) -> Column:
    """Return the timestamp of the start of ``date`` in UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * DAY_SECONDS)


def next_midnight(timestamp: Column) -> Column:
    """Return the first UTC midnight at or after ``timestamp``."""
    return utc_midnight(
        F.date_add(utc_date(shift_timestamp(timestamp, -timedelta(microseconds=1))), 1)
    )


def shift_timestamp(timestamp: Column, offset: timedelta) -> Column:
    """Add a fixed duration to ``timestamp``."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )


def elapsed_ms(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end`` in fractional milliseconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1000


def is_recent(timestamp: Column, as_of: Column, max_age: timedelta) -> Column:
    """Check whether ``timestamp`` is between ``as_of - max_age`` and ``as_of``, inclusive."""
    return timestamp.between(shift_timestamp(as_of, -max_age), as_of)


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp formatted like ``2026-03-02T00:14:53Z``; return null for any other text."""
    return F.when(
        text.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"), text.try_cast("timestamp")
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format ``timestamp`` as ISO 8601 in UTC, truncated to seconds. Inverse of ``parse_timestamp``."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), DAY_SECONDS)
    time_of_day = (
        F.floor(second_of_day / HOUR_SECONDS),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return F.concat(
        utc_date(timestamp).cast("string"),
        F.format_string("T%02d:%02d:%02dZ", *time_of_day),
    )
