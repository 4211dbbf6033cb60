"""Event-time and processing-time columns from epoch numbers (all times are UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_time(c: Column | str) -> Column:
    """Timestamp from epoch seconds; null stays null."""
    return F.timestamp_seconds(_col(c))


def epoch_millis_time(c: Column | str) -> Column:
    """Timestamp from epoch milliseconds; null stays null."""
    return F.timestamp_millis(_col(c))


def micros(c: Column | str) -> Column:
    """Epoch microseconds of a timestamp, for exact arithmetic on window bounds."""
    return F.unix_micros(_col(c))
