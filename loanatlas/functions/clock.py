"""Date and TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def time_slot(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing `timestamp`."""
    return F.expr(f"{_whole_seconds(timestamp)} div {bucket_seconds}")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from `start` to `end`, truncating both to whole seconds first."""
    return F.expr(f"{_whole_seconds(end)} - {_whole_seconds(start)}")


def month_number(date: str) -> str:
    """Return SQL for a sequential calendar month index."""
    return f"(year({date}) * 12 + month({date}))"


def _whole_seconds(timestamp: str) -> str:
    # Using year 1 as the epoch keeps the interval positive, so the cast rounds down.
    return f"CAST({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS BIGINT)"
