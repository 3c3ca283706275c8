"""UTC time bucketing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, timestamp_micros, unix_micros

from earshot.functions.integers import floor_div

# Durations in microseconds, the resolution of Spark timestamps.
MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the ``period_micros``-long period containing ``timestamp``, counted from the Unix epoch."""
    return floor_div(unix_micros(timestamp), period_micros)


def hour_start(epoch_hour: Column) -> Column:
    """Convert hours since the Unix epoch to the timestamp at the start of that hour."""
    return timestamp_micros(epoch_hour * HOUR)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour in UTC."""
    return hour_start(period_number(timestamp, HOUR))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))
