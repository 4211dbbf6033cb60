"""Keyed value, list and map state on streams, with ``transformWithStateInPandas``.

These are the stream forms of the keyed-state views: a key's previous value (value state),
its last n values (list state) and its latest value per sub-key (map state). State lives
in the query's checkpoint (RocksDB state store), so a restarted query continues where it
stopped. Rows of one key within a micro-batch are ordered by the given columns; across
micro-batches the source's arrival order holds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, MapType, StructField, StructType

from keyflow.session import ship_by_value, tune_session

ship_by_value(__name__)


def _ordered(rows: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    return pd.concat(list(rows), ignore_index=True).sort_values(list(order), kind="stable")


class PreviousValue(StatefulProcessor):
    """Attach the key's previous value (``default`` at its first row) from value state."""

    def __init__(self, key: str, value: str, order: Sequence[str], keep: Sequence[str], default: float):
        self.key, self.value, self.order, self.keep, self.default = key, value, list(order), list(keep), default

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", StructType([StructField("v", DoubleType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _ordered(rows, self.order)
        values = pdf[self.value].to_numpy(dtype=float)
        before = self.last.get()[0] if self.last.exists() else self.default
        out = pdf[self.keep].copy()
        out[self.key] = key[0]
        out[self.value] = values
        out["previous"] = np.concatenate([[before], values[:-1]])
        self.last.update((float(values[-1]),))
        yield out

    def close(self) -> None:
        pass


class RecentHistory(StatefulProcessor):
    """Attach the key's last ``n`` values, oldest first, kept as list state."""

    def __init__(self, key: str, value: str, order: Sequence[str], keep: Sequence[str], n: int):
        self.key, self.value, self.order, self.keep, self.n = key, value, list(order), list(keep), n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.recent = handle.getListState("recent", StructType([StructField("v", DoubleType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _ordered(rows, self.order)
        window = [v for (v,) in self.recent.get()] if self.recent.exists() else []
        history = []
        for v in pdf[self.value].to_numpy(dtype=float):
            window = (window + [float(v)])[-self.n:]
            history.append(list(window))
        self.recent.put([(v,) for v in window])
        out = pdf[self.keep].copy()
        out[self.key] = key[0]
        out["history"] = history
        yield out

    def close(self) -> None:
        pass


class LatestBySubkey(StatefulProcessor):
    """Per key, a map from sub-key to the value of its latest row, kept as map state;
    emits the key's whole map after each micro-batch that changed it, with ``as_of``, the
    last order value it includes (the map with the highest ``as_of`` is current)."""

    def __init__(self, key: str, subkey: str, value: str, order: Sequence[str]):
        self.key, self.subkey, self.value, self.order = key, subkey, value, list(order)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getMapState("latest", StructType([StructField("k", IntegerType())]),
                                         StructType([StructField("v", DoubleType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _ordered(rows, self.order)
        last = pdf.groupby(self.subkey, sort=False)[self.value].last()
        for sub, v in last.items():
            self.latest.updateValue((int(sub),), (float(v),))
        entries = {k: v for (k,), (v,) in self.latest.iterator()}
        yield pd.DataFrame({self.key: [key[0]], "latest": [entries], "as_of": [int(pdf[self.order[0]].max())]})

    def close(self) -> None:
        pass


def previous_value_stream(df: DataFrame, key: str, value: str, order: Sequence[str],
                          keep: Sequence[str] = (), default: float = 0.0) -> DataFrame:
    tune_session(df.sparkSession)
    keep = [c for c in keep if c not in (key, value)]
    schema = StructType([df.schema[c] for c in keep] + [df.schema[key], StructField(value, DoubleType()),
                                                        StructField("previous", DoubleType())])
    return df.groupBy(key).transformWithStateInPandas(
        PreviousValue(key, value, order, keep, default), schema, "Append", "None")


def recent_history_stream(df: DataFrame, key: str, value: str, order: Sequence[str],
                          keep: Sequence[str] = (), n: int = 5) -> DataFrame:
    tune_session(df.sparkSession)
    keep = [c for c in keep if c != key]
    schema = StructType([df.schema[c] for c in keep] + [df.schema[key],
                                                        StructField("history", ArrayType(DoubleType()))])
    return df.groupBy(key).transformWithStateInPandas(
        RecentHistory(key, value, order, keep, n), schema, "Append", "None")


def latest_by_subkey_stream(df: DataFrame, key: str, subkey: str, value: str, order: Sequence[str]) -> DataFrame:
    """Update-style output: each emitted map replaces the key's previous one."""
    tune_session(df.sparkSession)
    schema = StructType([df.schema[key], StructField("latest", MapType(IntegerType(), DoubleType())),
                         StructField("as_of", LongType())])
    return df.groupBy(key).transformWithStateInPandas(
        LatestBySubkey(key, subkey, value, order), schema, "Append", "None")


class DeadlineTimers(StatefulProcessor):
    """Each row sets an event-time deadline ``time + delay`` and cancels the pending one.

    A deadline fires when the key's next row is past it, or, with no next row yet, when
    the watermark passes it (an event-time timer). Emits the row that set it and the
    deadline.
    """

    def __init__(self, key: str, time_col: str, order: Sequence[str], delay: int, scale_ms: int):
        self.key, self.time_col, self.order = key, time_col, list(order)
        self.delay, self.scale_ms = delay, scale_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        schema = StructType([StructField("seq", LongType()), StructField("t", LongType()),
                             StructField("deadline", LongType())])
        self.pending = handle.getValueState("pending", schema)

    def _row(self, key, pending) -> tuple:
        return (pending[0], key[0], pending[1], pending[2])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _ordered(rows, self.order)
        pending = self.pending.get() if self.pending.exists() else None
        fired = []
        for seq, t in zip(pdf[self.order[0]].to_numpy(), pdf[self.time_col].to_numpy()):
            if pending is not None:
                self.handle.deleteTimer(int(pending[2]) * self.scale_ms)
                if t > pending[2]:
                    fired.append(self._row(key, pending))
            pending = (int(seq), int(t), int(t) + self.delay)
        self.pending.update(pending)
        self.handle.registerTimer(pending[2] * self.scale_ms)
        yield pd.DataFrame(fired, columns=[self.order[0], self.key, self.time_col, "deadline"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        pending = self.pending.get() if self.pending.exists() else None
        self.pending.clear()
        rows = [self._row(key, pending)] if pending is not None else []
        yield pd.DataFrame(rows, columns=[self.order[0], self.key, self.time_col, "deadline"])

    def close(self) -> None:
        pass


def event_time_deadlines_stream(df: DataFrame, key: str, time_col: str, event_time: str, delay: str,
                                deadline_after: int, order: Sequence[str] = ("seq",),
                                scale_ms: int = 1000) -> DataFrame:
    """Streaming deadlines with event-time timers. ``time_col`` holds epoch numbers in units
    of ``scale_ms`` milliseconds (seconds by default); ``event_time`` is the timestamp the
    watermark (``delay``) is declared on."""
    tune_session(df.sparkSession)
    first = list(order)[0]
    schema = StructType([StructField(first, LongType()), df.schema[key], StructField(time_col, LongType()),
                         StructField("deadline", LongType())])
    marked = df.select(first, key, time_col, event_time).withWatermark(event_time, delay)
    return marked.groupBy(key).transformWithStateInPandas(
        DeadlineTimers(key, time_col, order, deadline_after, scale_ms), schema, "Append", "EventTime")


class RunningOver(StatefulProcessor):
    """``count`` and ``sum`` over (partition by key order by time), RANGE frame, on a stream.

    Rows wait in list state until the watermark passes their time (an event-time timer per
    time value); then they are released in time order, rows with equal time together, each
    with the key's count and sum up to its time. Totals so far live in value state.
    """

    def __init__(self, key: str, time_col: str, value: str, seq: str, scale_ms: int):
        self.key, self.time_col, self.value, self.seq, self.scale_ms = key, time_col, value, seq, scale_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", StructType([
            StructField("seq", LongType()), StructField("t", LongType()), StructField("v", LongType())]))
        self.totals = handle.getValueState("totals", StructType([
            StructField("cnt", LongType()), StructField("total", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        values = pdf[self.value].astype("Int64")
        self.buffer.appendList([(int(s), int(t), None if pd.isna(v) else int(v))
                                for s, t, v in zip(pdf[self.seq], pdf[self.time_col], values)])
        for t in sorted(set(int(t) for t in pdf[self.time_col])):
            self.handle.registerTimer(t * self.scale_ms)
        yield pd.DataFrame(columns=[self.seq, self.key, self.time_col, self.value, "cnt", "sum"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = expiredTimerInfo.getExpiryTimeInMs() // self.scale_ms
        held = list(self.buffer.get()) if self.buffer.exists() else []
        ready = sorted((r for r in held if r[1] <= due), key=lambda r: (r[1], r[0]))
        waiting = [r for r in held if r[1] > due]
        if waiting:
            self.buffer.put(waiting)
        else:
            self.buffer.clear()
        cnt, total = self.totals.get() if self.totals.exists() else (0, None)
        out = []
        for t in sorted(set(r[1] for r in ready)):
            peers = [r for r in ready if r[1] == t]
            cnt += len(peers)
            sums = [r[2] for r in peers if r[2] is not None]
            if sums:
                total = (total or 0) + sum(sums)
            out += [(r[0], key[0], r[1], r[2], cnt, total) for r in peers]
        self.totals.update((cnt, total))
        yield pd.DataFrame(out, columns=[self.seq, self.key, self.time_col, self.value, "cnt", "sum"])

    def close(self) -> None:
        pass


def running_over_stream(df: DataFrame, key: str, time_col: str, event_time: str, value: str, delay: str,
                        seq: str = "seq", scale_ms: int = 1000) -> DataFrame:
    """Streaming RANGE ``OVER`` count and sum per key, emitted once the watermark passes each
    row's time. ``time_col`` holds epoch numbers in units of ``scale_ms`` milliseconds."""
    tune_session(df.sparkSession)
    schema = StructType([StructField(seq, LongType()), df.schema[key], StructField(time_col, LongType()),
                         StructField(value, LongType()), StructField("cnt", LongType()),
                         StructField("sum", LongType())])
    marked = df.select(seq, key, time_col, value, event_time).withWatermark(event_time, delay)
    return marked.groupBy(key).transformWithStateInPandas(
        RunningOver(key, time_col, value, seq, scale_ms), schema, "Append", "EventTime")
