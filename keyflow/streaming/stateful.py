"""Per-key state carried across micro-batches with ``applyInPandasWithState``.

Each function receives one key's rows of one micro-batch (a bounded amount: the batch
size), orders them, continues from the key's stored state and stores the new state in
the query's checkpoint, so a restart resumes without losing or repeating output. Across
micro-batches, order is the order in which the source delivers files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from keyflow.session import ship_by_value

ship_by_value(__name__)


def _rows(batches: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    """One key's rows of a micro-batch as one frame, sorted by ``order`` (cheap when the
    rows already arrive sorted, as they usually do)."""
    chunks = list(batches)
    pdf = chunks[0] if len(chunks) == 1 else pd.concat(chunks, ignore_index=True)
    if len(pdf) > 1:
        index = np.lexsort([pdf[c].to_numpy() for c in reversed(list(order))])
        if (np.diff(index) != 1).any():
            pdf = pdf.iloc[index]
    return pdf.reset_index(drop=True)


def jump_alert_stream(readings: DataFrame, key: str, value: str, order: Sequence[str],
                      threshold: float = 5.0, keep: Sequence[str] = ()) -> DataFrame:
    """Streaming jump alert: the key's previous ``value`` lives in state.

    Emits ``keep`` columns, key, previous, current and diff for every row whose value
    differs from the key's previous one by strictly more than ``threshold``.
    """
    key_type = readings.schema[key].dataType
    keep = [c for c in keep if c != key]
    out_schema = StructType(
        [readings.schema[c] for c in keep]
        + [StructField(key, key_type), StructField("previous", DoubleType()),
           StructField("current", DoubleType()), StructField("diff", DoubleType())]
    )
    state_schema = StructType([StructField("previous", DoubleType())])

    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _rows(batches, order)
        values = pdf[value].to_numpy(dtype=float)
        before = state.get[0] if state.exists else np.nan
        previous = np.concatenate([[before], values[:-1]])
        diff = np.abs(values - previous)
        hit = ~np.isnan(previous) & (diff > threshold)
        state.update((float(values[-1]),))
        out = pdf.loc[hit, keep].copy()
        out[key] = k[0]
        out["previous"], out["current"], out["diff"] = previous[hit], values[hit], diff[hit]
        yield out

    return readings.groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def running_count_stream(df: DataFrame, key: str, order: Sequence[str], name: str = "count") -> DataFrame:
    """For every row, the number of rows of its key so far (itself included), in ``order``
    within a batch and in arrival order across batches: one output row per input row."""
    out_schema = StructType([*df.schema.fields, StructField(name, LongType())])
    state_schema = StructType([StructField("seen", LongType())])

    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _rows(batches, order)
        seen = state.get[0] if state.exists else 0
        pdf[name] = seen + np.arange(1, len(pdf) + 1, dtype=np.int64)
        state.update((int(seen + len(pdf)),))
        yield pdf

    return df.groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def running_sum_stream(df: DataFrame, key: str, value: str, order: Sequence[str], name: str = "total") -> DataFrame:
    """For every row, the running sum of ``value`` for its key (a rolling ``sum`` that
    emits once per row, not once per micro-batch)."""
    out_schema = StructType([*df.schema.fields, StructField(name, DoubleType())])
    state_schema = StructType([StructField("total", DoubleType())])

    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _rows(batches, order)
        before = state.get[0] if state.exists else 0.0
        pdf[name] = before + pdf[value].fillna(0.0).astype(float).cumsum().to_numpy()
        state.update((float(pdf[name].iat[-1]),))
        yield pdf

    return df.groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def retract_changelog_stream(df: DataFrame, key: str, seq: str = "seq", name: str = "cnt") -> DataFrame:
    """Streaming changelog of a per-key count: (true, 1) for a key's first row, then
    (false, old) and (true, old + 1) for each later one, each carrying the row's seq."""
    from pyspark.sql import functions as F

    counted = running_count_stream(df.select(seq, key), key, [seq], "_n")
    add = F.struct(F.lit(True).alias("is_add"), F.col("_n").alias(name))
    withdraw = F.struct(F.lit(False).alias("is_add"), (F.col("_n") - 1).alias(name))
    messages = F.when(F.col("_n") == 1, F.array(add)).otherwise(F.array(withdraw, add))
    return counted.select(seq, key, F.inline(messages)).select(seq, "is_add", key, name)


def rolling_extreme_stream(df: DataFrame, key: str, value: str, order: Sequence[str], fields: Sequence[str],
                           lowest: bool = True) -> DataFrame:
    """Streaming minimum-by (or maximum-by): after every row, the key's record with the
    lowest (highest) ``value`` so far, the earliest winning ties. The best record lives in
    state. Emits the order columns, key, rec_<order[0]> and the record's ``fields``."""
    order, fields = list(order), [f for f in fields if f != key]
    first = order[0]
    record = [first, value, *[f for f in fields if f not in (first, value)]]
    rec_fields = [StructField(f"rec_{first}", df.schema[first].dataType)] + [df.schema[f] for f in record[1:]]
    out_schema = StructType([df.schema[c] for c in order] + [df.schema[key]] + rec_fields)
    state_schema = StructType([StructField(c, df.schema[c].dataType) for c in record])

    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _rows(batches, order)
        best = tuple(state.get) if state.exists else None
        chosen = []
        for row in pdf[record].itertuples(index=False, name=None):
            v = row[1]
            if best is None or (v < best[1] if lowest else v > best[1]):
                best = row
            chosen.append(best)
        state.update(tuple(None if pd.isna(x) else x for x in best))
        out = pdf[order].reset_index(drop=True)
        out[key] = k[0]
        picked = pd.DataFrame(chosen, columns=[f"rec_{first}", *record[1:]])
        yield pd.concat([out, picked], axis=1)

    return df.groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def rolling_reduce_stream(df: DataFrame, key: str, order: Sequence[str], largest: Sequence[str] = (),
                          smallest: Sequence[str] = ()) -> DataFrame:
    """Streaming running summary per key: each ``largest`` column keeps its maximum and each
    ``smallest`` column its minimum so far, nulls ignored; one output row per input row."""
    order, folded = list(order), [*largest, *smallest]
    out_schema = StructType([df.schema[c] for c in order] + [df.schema[key]] + [df.schema[c] for c in folded])
    state_schema = StructType([df.schema[c] for c in folded])

    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _rows(batches, order)
        current = list(state.get) if state.exists else [None] * len(folded)
        rows = []
        for values in pdf[folded].itertuples(index=False, name=None):
            for i, v in enumerate(values):
                if v is None or (isinstance(v, float) and np.isnan(v)):
                    continue
                if current[i] is None or (v > current[i] if i < len(largest) else v < current[i]):
                    current[i] = v
            rows.append(tuple(current))
        state.update(tuple(current))
        out = pdf[order].reset_index(drop=True)
        out[key] = k[0]
        yield pd.concat([out, pd.DataFrame(rows, columns=folded)], axis=1)

    return df.groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def count_windows_stream(df: DataFrame, key: str, value: str, order: Sequence[str], size: int,
                         slide: int | None = None) -> DataFrame:
    """Streaming count windows: per key, on every ``slide``-th row (every ``size``-th when
    tumbling) the count and sum of the last ``size`` rows. State keeps the row count and
    the last ``size`` values. Emits key, fire_no, end_<order[0]>, cnt, sum."""
    slide = slide or size
    first = list(order)[0]
    out_schema = StructType([df.schema[key], StructField("fire_no", LongType()),
                             StructField(f"end_{first}", df.schema[first].dataType),
                             StructField("cnt", LongType()), StructField("sum", DoubleType())])
    state_schema = StructType([StructField("rows", LongType()), StructField("tail", ArrayType(DoubleType()))])

    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _rows(batches, order)
        seen, tail = (state.get[0], list(state.get[1])) if state.exists else (0, [])
        fires = []
        for position, v in zip(pdf[first].to_numpy(), pdf[value].to_numpy(dtype=float)):
            seen += 1
            tail = (tail + [float(v)])[-size:]
            if seen % slide == 0:
                fires.append((k[0], seen // slide, position, len(tail), float(sum(tail))))
        state.update((seen, tail))
        yield pd.DataFrame(fires, columns=[key, "fire_no", f"end_{first}", "cnt", "sum"])

    return df.groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)
