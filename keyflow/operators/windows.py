"""Time windows (tumbling, sliding, session) and count windows over keyed rows.

Time windows group by (key, window), which Spark aggregates partially on the map side, so
a hot key is spread over its windows. Count windows number each key's rows with a keyed
scan and then group blocks of rows, which also never gathers a key in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.keyed_scan import keyed_scan, previous, running_count, running_sum


def time_windows(df: DataFrame, keys: Sequence[str], time_col: str, size: str,
                 slide: str | None = None, offset: str | None = None,
                 aggs: Sequence[Column] = ()) -> DataFrame:
    """Group by keys and epoch-aligned windows [start, start + size) every ``slide``
    (tumbling when omitted), shifted by ``offset``; adds window_start and window_end."""
    window = F.window(time_col, size, slide or size, offset) if offset else F.window(time_col, size, slide or size)
    aggs = list(aggs) or [F.count(F.lit(1)).alias("cnt")]
    out = df.groupBy(*keys, window.alias("w")).agg(*aggs)
    return out.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *[c for c in out.columns if c not in (*keys, "w")])


def reduce_offset(offset_seconds: int, slide_seconds: int) -> int:
    """Spark needs |offset| < slide; an offset of a whole slide or more shifts nothing more."""
    return offset_seconds % slide_seconds


def sliding_windows(df: DataFrame, keys: Sequence[str], time_col: str, size_s: int, slide_s: int,
                    folds: Mapping[str, tuple[Callable[[Column], Column], Column]], offset_s: int = 0) -> DataFrame:
    """Windows of ``size_s`` seconds every ``slide_s`` seconds, for windows that overlap much.

    ``folds`` maps an output column to an aggregate and the column it takes. The aggregate must
    give the same for parts as for the whole, as F.sum, F.min and F.max do; count with the sum
    of 1. Rows are aggregated once, in panes that no window cuts. Each window is then folded over
    the panes that follow its start, in blocks of time, so panes aren't copied to every window
    they lie in. Rows without a time are in no window.
    """
    pane_s, shift = math.gcd(size_s, slide_s), offset_s % slide_s
    pane = F.window(time_col, f"{pane_s} seconds", f"{pane_s} seconds", f"{offset_s % pane_s} seconds")
    panes = df.groupBy(*keys, pane.alias("_pane")).agg(*[fold(value).alias(name) for name, (fold, value) in folds.items()])

    def down(time: Column, step: int) -> Column:
        return time - F.pmod(time, F.lit(step))

    # Times count from the shift, so windows start at multiples of the slide.
    block_s = slide_s * math.ceil(8 * size_s / slide_s)
    t, block = F.col("_t"), F.col("_block")
    timed = panes.withColumn("_t", F.unix_seconds("_pane.start") - shift)
    first_start = t + (pane_s - size_s)
    # A pane is needed in the block of each window it lies in: its own and perhaps the one before.
    blocks = timed.withColumn("_block", F.explode(F.sequence(down(first_start, block_s), down(t, block_s), F.lit(block_s))))
    part = Window.partitionBy(*keys, "_block")
    # Each window is listed at the first pane in it: it starts after the pane before that one.
    low = F.greatest(F.lag("_t").over(part.orderBy("_t")) + 1, block, first_start)
    listed = blocks.withColumns({"_low": -down(-low, slide_s), "_high": F.least(down(t, slide_s), block + (block_s - slide_s))})
    starts = F.when(F.col("_low") <= F.col("_high"), F.sequence("_low", "_high", F.lit(slide_s))).otherwise(F.array().cast("array<bigint>"))
    rows = listed.withColumn("_at", F.explode(F.array_union(starts, F.array("_t"))))
    frame = part.orderBy("_at").rangeBetween(0, size_s - pane_s)
    at = F.col("_at")
    folded = rows.select(*keys, "_block", "_at", *[fold(F.when(at == t, F.col(name))).over(frame).alias(name) for name, (fold, _) in folds.items()])
    return folded.where((F.pmod(at, F.lit(slide_s)) == 0) & (down(at, block_s) == block)).select(
        *keys, F.timestamp_seconds(at + shift).alias("window_start"), F.timestamp_seconds(at + (shift + size_s)).alias("window_end"), *folds)


def with_session_numbers(df: DataFrame, key: str, time_col: str, gap_us: int, seq: str = "seq") -> DataFrame:
    """Add ``_t``, the time in microseconds, and ``_sid``, the number of the row's session among
    those of its key; see ``sessions``."""
    timed = df.withColumn("_t", F.unix_micros(F.col(time_col)))
    order = ["_t", seq]
    # Both scans slice the same time column, so its bounds are computed once.
    bounds = timed.select("_t")
    prev = keyed_scan(timed, [key], order, [previous("_prev_t", F.col("_t"))], bounds_from=bounds)
    starts = F.when(F.col("_prev_t").isNull() | (F.col("_t") - F.col("_prev_t") > F.lit(gap_us)), F.lit(1))
    numbered = keyed_scan(prev.withColumn("_new", starts), [key], order, [running_count("_sid", F.col("_new"))],
                          bounds_from=bounds)
    return numbered.drop("_prev_t", "_new")


def sessions(df: DataFrame, key: str, time_col: str, gap_us: int, seq: str = "seq",
             aggs: Sequence[Column] = ()) -> DataFrame:
    """Gap sessions per key: events ordered by time form one session while each is at most
    ``gap_us`` after the previous. Returns key, session_start, session_end (last event +
    gap), cnt and any ``aggs``.

    Spark's own batch session windows merge every row of a key in one task; here a keyed
    scan finds each event's predecessor and a second one numbers the sessions, so a very
    active key is spread across slices of time.
    """
    numbered = with_session_numbers(df, key, time_col, gap_us, seq)
    aggs = [F.count(F.lit(1)).alias("cnt"), *aggs]
    grouped = numbered.groupBy(key, "_sid").agg(F.min("_t").alias("_s"), F.max("_t").alias("_e"), *aggs)
    return grouped.select(
        key,
        F.timestamp_micros("_s").alias("session_start"),
        F.timestamp_micros(F.col("_e") + F.lit(gap_us)).alias("session_end"),
        *[c for c in grouped.columns if c not in (key, "_sid", "_s", "_e")],
    )


def count_windows(df: DataFrame, key: str, value: str, size: int, slide: int | None = None,
                  seq: str = "seq", bounds_from: DataFrame | None = None) -> DataFrame:
    """Count windows per key over rows numbered 1, 2, 3 in arrival order.

    Tumbling (no slide): each complete block of ``size`` rows. Sliding: on every
    ``slide``-th row, the last ``size`` rows (fewer at the start). An incomplete tail never
    fires. Returns key, fire_no (the firing row's number / slide), end_seq, cnt, sum.

    Rows are grouped into blocks of gcd(size, slide) rows; each block is added to the few
    windows it belongs to, so no window's rows are ever gathered as a list.
    """
    slide = slide or size
    g = math.gcd(size, slide)
    numbered = keyed_scan(df, [key], [seq], [running_count("_rn")], bounds_from=bounds_from)
    blocks = numbered.groupBy(key, ((F.col("_rn") - 1) / g).cast("long").alias("_b")).agg(
        F.count(F.lit(1)).alias("_cnt"), F.sum(value).alias("_sum"), F.max(seq).alias("_last"),
    )
    per_block, per_fire = size // g, slide // g
    # Firing blocks are the multiples of per_fire (0-based block b fires as block b + 1).
    targets = F.filter(F.sequence(F.col("_b"), F.col("_b") + F.lit(per_block - 1)),
                       lambda f: F.pmod(f + 1, F.lit(per_fire)) == 0)
    spread = blocks.withColumn("_f", F.explode(targets))
    own = F.col("_f") == F.col("_b")
    fires = spread.groupBy(key, "_f").agg(
        F.sum("_cnt").alias("cnt"),
        F.sum("_sum").alias("sum"),
        F.max(F.when(own, F.col("_last"))).alias("end_seq"),
        F.max(F.when(own, F.col("_cnt"))).alias("_own_cnt"),
    )
    return fires.where(F.col("_own_cnt") == g).select(
        key, ((F.col("_f") + 1) / per_fire).cast("long").alias("fire_no"), "end_seq", "cnt", "sum",
    )


def running_total(df: DataFrame, key: str, value: str, seq: str = "seq", out: str = "total") -> DataFrame:
    """Per key, the running sum of ``value`` in arrival order (a rolling ``sum``)."""
    return keyed_scan(df, [key], [seq], [running_sum(out, F.col(value))])
