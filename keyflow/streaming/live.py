"""Jobs on live streams, driven by the processing clock: processing-time windows, timers
that fire on real elapsed time, and late-data capture under a periodically advanced
watermark. Their output depends on when rows arrive, as it does on any live feed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from keyflow.functions.tokens import tokens
from keyflow.session import default_slices, ship_by_value

ship_by_value(__name__)


def word_window_live(lines: DataFrame, size: str = "5 seconds", line_col: str = "value") -> DataFrame:
    """Words counted in tumbling windows of the job's own clock: each micro-batch stamps
    its rows with its processing time. Run in update mode; keyed by (word, window_start)."""
    words = lines.select(F.current_timestamp().alias("pt"), F.explode(tokens(line_col)).alias("word"))
    counted = words.groupBy("word", F.window("pt", size)).agg(F.count(F.lit(1)).alias("count"))
    return counted.select("word", F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "count")


def rise_alert_live(readings: DataFrame, key: str, value: str, order: Sequence[str],
                    interval_ms: int = 10_000, initial: float = 0.0) -> DataFrame:
    """The rise alert with real processing-time timers.

    Per key: a rise with no timer pending arms one for now + interval; a fall cancels it;
    the timer fires when the processing clock passes it, even if no row arrives. Emits
    key, armed_seq, armed_at and fired_at for each fired timer (append mode).
    """
    key_type = readings.schema[key].dataType
    out_schema = StructType([StructField(key, key_type), StructField("armed_seq", LongType()),
                             StructField("armed_at", TimestampType()), StructField("fired_at", TimestampType())])
    state_schema = StructType([StructField("previous", DoubleType()), StructField("armed_seq", LongType()),
                               StructField("armed_ms", LongType())])

    def fired(k, seq, armed_ms) -> pd.DataFrame:
        return pd.DataFrame({key: [k], "armed_seq": [seq],
                             "armed_at": [pd.Timestamp(armed_ms, unit="ms")],
                             "fired_at": [pd.Timestamp(armed_ms + interval_ms, unit="ms")]})

    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            previous, seq, armed = state.get
            state.update((previous, None, None))
            yield fired(k[0], seq, armed)
            return
        now = state.getCurrentProcessingTimeMs()
        previous, seq, armed = state.get if state.exists else (initial, None, None)
        out = []
        if armed is not None and armed + interval_ms <= now:
            out.append(fired(k[0], seq, armed))
            armed = None
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(list(order), kind="stable")
        for row_seq, v in zip(pdf[order[0]].to_numpy(), pdf[value].to_numpy(dtype=float)):
            if v > previous and armed is None:
                seq, armed = int(row_seq), now
            elif v < previous:
                armed = None
            previous = float(v)
        state.update((previous, seq if armed is not None else None, armed))
        if armed is not None:
            state.setTimeoutDuration(max(1, armed + interval_ms - now))
        if out:
            yield pd.concat(out, ignore_index=True)

    return readings.groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.ProcessingTimeTimeout)


def late_capture_live(rows: DataFrame, key: str, time_col: str, keep: Sequence[str] = ("seq",),
                      window_ms: int = 3000, delay: str = "10 seconds") -> DataFrame:
    """Tag each row of a live keyed stream as on time or late under the stream's watermark.

    The watermark (largest event time seen minus ``delay``, over all keys) advances once per
    micro-batch, so a short trigger interval advances it periodically. A row is late when
    the watermark has reached its window's end - 1 ms. Late rows are not dropped here: they
    come out with status 'late', for a side output. Emits the ``keep`` columns, key,
    event time, window_start, watermark (null before the first) and status.

    A row's status needs the watermark only, nothing of its key's other rows. So rows are dealt
    evenly into a few groups, however many keys there are or however hot one is.
    """
    keep = [c for c in keep if c not in (key, time_col)]
    out_schema = StructType([rows.schema[c] for c in keep] + [
        StructField(key, StringType()), StructField(time_col, TimestampType()),
        StructField("window_start", TimestampType()), StructField("watermark", TimestampType()),
        StructField("status", StringType())])
    state_schema = StructType([StructField("unused", LongType())])

    def step(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        wm = state.getCurrentWatermarkMs()
        for pdf in batches:
            t_ms = pdf[time_col].astype("datetime64[ms]").astype(np.int64).to_numpy()
            start = t_ms - np.mod(t_ms, window_ms)
            late = (wm > 0) & (wm >= start + window_ms - 1)
            out = pdf[[*keep, key, time_col]].copy()
            out["window_start"] = pd.to_datetime(start, unit="ms")
            out["watermark"] = pd.to_datetime(wm, unit="ms") if wm > 0 else pd.NaT
            out["status"] = np.where(late, "late", "on_time")
            yield out

    marked = rows.select(*keep, key, time_col).withWatermark(time_col, delay)
    groups = 8 * default_slices(rows.sparkSession)
    dealt = marked.withColumn("_group", F.pmod(F.xxhash64(key, time_col, *keep), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)
