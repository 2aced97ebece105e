"""Timestamp expressions that are independent of the session and system time zones.

Timestamps represent instants. Strings without a time zone are interpreted as UTC, and calendar
fields use UTC unless a time zone is passed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

BUSINESS_TIMEZONE = "Asia/Seoul"

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{3})?\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def read_time(text: Column) -> Column:
    """Parse a UTC timestamp in ``yyyy-MM-dd HH:mm:ss[.SSS]`` format; null for any other input."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def to_local_timestamp(timestamp: Column, timezone: str = "UTC") -> Column:
    """Convert a timestamp to local time in ``timezone``, as ``timestamp_ntz``."""
    utc = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    return (
        utc
        if timezone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc)
    )


def to_local_date(timestamp: Column, timezone: str = "UTC") -> Column:
    """Convert a timestamp to the local date in ``timezone``."""
    return to_local_timestamp(timestamp, timezone).cast("date")


def format_timestamp(timestamp: Column, timezone: str = "UTC") -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` in ``timezone``, truncating to milliseconds."""
    # Avoid date_format: it uses the session time zone and shifts times that fall in a DST gap.
    seconds = F.substring(to_local_timestamp(timestamp, timezone).cast("string"), 1, 19)
    millis = F.pmod(F.unix_millis(timestamp), F.lit(1000)).cast("string")
    return F.concat(seconds, F.lit("."), F.lpad(millis, 3, "0"))


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add ``duration`` to a timestamp as elapsed time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def window_start(timestamp: Column, window_duration: timedelta) -> Column:
    """Return the start of the UTC-aligned tumbling window that contains the timestamp."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(window_duration)))
    )
