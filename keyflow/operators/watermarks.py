"""Event-time watermarks and lateness, computed deterministically over arrival order.

A periodic watermark is the largest event time seen so far, over all keys, minus a delay.
Its batch form advances after every row: the watermark *before* a row is the largest event
time of all strictly earlier rows. That is a global running maximum, which
``Window.orderBy(seq)`` alone would compute in one task; here it is a keyless keyed scan,
whose per-slice summary is bounded by the slice count and broadcast.

A row is late only when its own window has closed (watermark >= window end - 1 ms), not
merely for being behind the watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.keyed_scan import keyed_scan, max_before, running_max

MS = 1000  # microseconds per millisecond


def _us(c: str | Column) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def running_max_time(df: DataFrame, time_col: str, seq: str = "seq", out: str = "max_time",
                     bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the largest ``time_col`` of all rows up to and including this one."""
    scanned = keyed_scan(df, [], [seq], [running_max("_max_us", _us(time_col))], bounds_from=bounds_from)
    return scanned.withColumn(out, F.timestamp_micros("_max_us")).drop("_max_us")


def watermark_before(df: DataFrame, time_col: str, delay_us: int, seq: str = "seq",
                     out: str = "watermark", bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the watermark before each row, the largest earlier ``time_col`` minus
    ``delay_us`` microseconds; null for the first row."""
    scanned = keyed_scan(df, [], [seq], [max_before("_wm_us", _us(time_col))], bounds_from=bounds_from)
    return scanned.withColumn(out, F.timestamp_micros(F.col("_wm_us") - F.lit(delay_us))).drop("_wm_us")


def tumbling_start(time_col: str | Column, size_us: int, offset_us: int = 0) -> Column:
    """Start of the epoch-aligned tumbling window holding the time (shifted by ``offset_us``)."""
    t = _us(time_col)
    offset_us = offset_us % size_us
    start = t - F.pmod(t - F.lit(offset_us), F.lit(size_us))
    return F.timestamp_micros(start)


def lateness_status(watermark: str | Column, window_end: str | Column, lateness_us: int = 0) -> Column:
    """'on_time', 'allowed' or 'late' for a row, from the watermark before it and its window end.

    On time: no watermark yet, or watermark < end - 1 ms. Allowed (the window fires again):
    end - 1 ms <= watermark < end - 1 ms + lateness. Late: otherwise.
    """
    wm, end = _us(watermark), _us(window_end)
    closes = end - F.lit(MS)
    return (
        F.when(wm.isNull() | (wm < closes), F.lit("on_time"))
        .when(wm < closes + F.lit(lateness_us), F.lit("allowed"))
        .otherwise(F.lit("late"))
    )


def classify_lateness(df: DataFrame, time_col: str, window_us: int, delay_us: int,
                      lateness_us: int = 0, seq: str = "seq",
                      bounds_from: DataFrame | None = None) -> DataFrame:
    """Add watermark, window_start, window_end and status ('on_time', 'allowed', 'late')."""
    marked = watermark_before(df, time_col, delay_us, seq, bounds_from=bounds_from)
    start = tumbling_start(time_col, window_us)
    end = F.timestamp_micros(_us(start) + F.lit(window_us))
    return (
        marked.withColumn("window_start", start)
        .withColumn("window_end", end)
        .withColumn("status", lateness_status("watermark", "window_end", lateness_us))
    )
