"""Running values per key in arrival order that stay balanced when one key is hot.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one task, so a
key holding a third of the data would make one task sort a third of the data. A keyed scan
instead cuts the order column into slices of similar size (approximate quantiles of the
order column), and evaluates in three steps:

1. the running value inside each (key, slice), a window partitioned by both;
2. one summary row per (key, slice), grouped on the same partitioning, so without a shuffle;
3. per key, the value carried in from earlier slices, a window over the summary table,
   which holds at most one row per slice for any key however hot; joined back and combined.

The rows are shuffled once, by key and slice; only the summary table is shuffled again. Every
summary is written in terms of the running column, so it can be computed from the same
shuffle as the running values. Every value here is an associative
combination (minimum, maximum, sum, count, first, previous, next, last n), which is what
makes the split exact. With no key the summary has one row per slice and is broadcast: its
size is bounded by the slice count, not by the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keyflow.session import default_slices

SLICE = "_slice"


_BOUNDS_CACHE: dict[tuple[int, str, int], list[float]] = {}


def slice_bounds(df: DataFrame, order_col: str, slices: int) -> list[float]:
    """Boundaries that cut ``order_col`` into about ``slices`` parts of similar row counts.

    One pass over a single column; the result has at most ``slices - 1`` numbers. Bounds
    only balance the work (any bounds give the same results), so they are reused for the
    same input within a process.
    """
    values = df.select(F.col(order_col).cast("double").alias(order_col))
    key = (values.semanticHash(), order_col, slices)
    if len(_BOUNDS_CACHE) > 1000:  # every micro-batch of a long stream is an input of its own
        _BOUNDS_CACHE.clear()
    if key not in _BOUNDS_CACHE:
        probs = [i / slices for i in range(1, slices)]
        found = values.stat.approxQuantile(order_col, probs, 1.0 / (4 * slices))
        _BOUNDS_CACHE[key] = sorted(set(found))
    return _BOUNDS_CACHE[key]


def with_slices(
    df: DataFrame,
    order_col: str,
    slices: int | None = None,
    bounds_from: DataFrame | None = None,
    out: str = SLICE,
) -> DataFrame:
    """Add ``out``, the order slice of each row: non-decreasing along ``order_col``.

    ``bounds_from`` may give a cheaper frame with the same order column (say the raw table
    before parsing) to estimate the boundaries from; they only need to be roughly balanced.
    """
    slices = slices or default_slices(df.sparkSession)
    source = bounds_from if bounds_from is not None else df
    bounds = slice_bounds(source, order_col, slices) if slices > 1 else []
    if not bounds:
        return df.withColumn(out, F.lit(0))
    tmp = f"{out}_x"
    bucketizer = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol=tmp, outputCol=out)
    ranked = bucketizer.transform(df.withColumn(tmp, F.col(order_col).cast("double")))
    return ranked.drop(tmp).withColumn(out, F.col(out).cast("int"))


@dataclass(frozen=True)
class Scan:
    """One running value.

    local:   the value inside a slice, given the slice window ordered by the order columns;
    total:   the summary of a whole slice, given the local column and the order struct;
    carry:   from the summary column and the per-key window over slices (ordered by slice),
             the value brought in from other slices;
    combine: (local, carried) to the final value.
    """

    name: str
    local: Callable[[WindowSpec], Column]
    total: Callable[[Column, Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


_BEFORE = (Window.unboundedPreceding, -1)
_RUNNING = (Window.unboundedPreceding, Window.currentRow)


def _frame(w: WindowSpec, peers: bool) -> WindowSpec:
    return w.rangeBetween(*_RUNNING) if peers else w.rowsBetween(*_RUNNING)


def running_min(name: str, value: Column, peers: bool = False) -> Scan:
    """Smallest value so far (nulls ignored). Structs compare field by field."""
    return Scan(
        name,
        lambda w: F.min(value).over(_frame(w, peers)),
        lambda local, order: F.min(local),
        lambda total, ws: F.min(total).over(ws.rowsBetween(*_BEFORE)),
        lambda a, b: F.least(a, b),
    )


def running_max(name: str, value: Column, peers: bool = False) -> Scan:
    """Largest value so far (nulls ignored). Structs compare field by field."""
    return Scan(
        name,
        lambda w: F.max(value).over(_frame(w, peers)),
        lambda local, order: F.max(local),
        lambda total, ws: F.max(total).over(ws.rowsBetween(*_BEFORE)),
        lambda a, b: F.greatest(a, b),
    )


def max_before(name: str, value: Column) -> Scan:
    """Largest value of all strictly earlier rows; null for the first row."""
    return Scan(
        name,
        lambda w: F.max(value).over(w.rowsBetween(*_BEFORE)),
        lambda local, order: F.greatest(F.max(local), F.max(value)),
        lambda total, ws: F.max(total).over(ws.rowsBetween(*_BEFORE)),
        lambda a, b: F.greatest(a, b),
    )


def _add_nullable(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def running_sum(name: str, value: Column, peers: bool = False) -> Scan:
    """Sum so far of non-null values; null while there are none."""
    return Scan(
        name,
        lambda w: F.sum(value).over(_frame(w, peers)),
        lambda local, order: F.max_by(local, order),
        lambda total, ws: F.sum(total).over(ws.rowsBetween(*_BEFORE)),
        _add_nullable,
    )


def running_count(name: str, value: Column | None = None, peers: bool = False) -> Scan:
    """Count so far of non-null ``value`` (of rows when omitted); with seq order, the row number."""
    value = F.lit(1) if value is None else value
    return Scan(
        name,
        lambda w: F.count(value).over(_frame(w, peers)),
        lambda local, order: F.max(local),
        lambda total, ws: F.sum(total).over(ws.rowsBetween(*_BEFORE)),
        lambda a, b: a + F.coalesce(b, F.lit(0)),
    )


def first_of(name: str, value: Column) -> Scan:
    """``value`` at the key's first row. Wrap nullable values in a struct."""
    return Scan(
        name,
        lambda w: F.first(value).over(w.rowsBetween(*_RUNNING)),
        lambda local, order: F.first(local),
        lambda total, ws: F.first(total).over(ws.rowsBetween(*_BEFORE)),
        lambda a, b: F.coalesce(b, a),
    )


def previous(name: str, value: Column) -> Scan:
    """``value`` at the key's previous row; null at its first row."""
    boxed = F.struct(value.alias("v"))
    return Scan(
        name,
        lambda w: F.lag(boxed).over(w),
        lambda local, order: F.max_by(boxed, F.struct(order, local.isNull())),
        lambda total, ws: F.lag(total).over(ws),
        lambda a, b: F.coalesce(a, b).getField("v"),
    )


def following(name: str, value: Column) -> Scan:
    """``value`` at the key's next row; null at its last row."""
    boxed = F.struct(value.alias("v"))
    return Scan(
        name,
        lambda w: F.lead(boxed).over(w),
        lambda local, order: F.min_by(boxed, F.struct(order, local.isNull())),
        lambda total, ws: F.lead(total).over(ws),
        lambda a, b: F.coalesce(a, b).getField("v"),
    )


def last_n(name: str, value: Column, n: int, element_type: str = "double") -> Scan:
    """The key's last ``n`` values up to this row, oldest first.

    Each earlier slice contributes its own last ``n`` values, so the ``n`` previous slices
    of the key are always enough; no list grows beyond ``n`` elements per row.
    """

    def combine(a: Column, b: Column) -> Column:
        joined = F.concat(F.coalesce(b, F.array().cast(f"array<{element_type}>")), a)
        return F.slice(joined, F.greatest(F.size(joined) - n + 1, F.lit(1)), n)

    def carry(total: Column, ws: WindowSpec) -> Column:
        tails = F.flatten(F.collect_list(total).over(ws.rowsBetween(-n, -1)))
        return F.slice(tails, F.greatest(F.size(tails) - n + 1, F.lit(1)), n)

    return Scan(
        name,
        lambda w: F.collect_list(value).over(w.rowsBetween(1 - n, 0)),
        lambda local, order: F.max_by(local, order),
        carry,
        combine,
    )


def _filled(key: Column, kind: str) -> Column:
    """A key without nulls, of a type that shuffles well; null keys are told apart elsewhere."""
    if kind in ("tinyint", "smallint", "int", "bigint"):
        return F.coalesce(key, F.lit(0).cast(kind))
    return F.coalesce(key.cast("string"), F.lit(""))


def _groups(keys: Sequence[str], kinds: dict[str, str]) -> dict[str, Column]:
    """For every key, whether it is null and its filled value."""
    out = {}
    for i, k in enumerate(keys):
        out |= {f"_null_{i}": F.col(k).isNull(), f"_key_{i}": _filled(F.col(k), kinds.get(k, "string"))}
    return out


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Sequence[Scan],
    slices: int | None = None,
    bounds_from: DataFrame | None = None,
    before: DataFrame | None = None,
) -> DataFrame:
    """Add one column per scan: its running value per ``keys`` in ``order``.

    ``order[0]`` is numeric and decides the slices; the full ``order`` must be unique within
    a key (or, for ``peers`` scans, rows with equal order share a result). A null key is a
    key like any other.

    ``before`` continues earlier input, such as the last micro-batches of a stream: a row for
    each key seen then, with the keys and, named like each scan, the value it had reached
    (of ``previous`` a struct with the field ``v``). It counts as one more
    slice in front, so only these few rows are joined.
    """
    keys, order = list(keys), list(order)
    sliced = with_slices(df, order[0], slices, bounds_from)
    # Windows, summaries and the join all go by the same non-null columns and plain equality,
    # so the rows keep the partitioning of their one shuffle up to the end.
    groups = _groups(keys, dict(df.dtypes))
    sliced = sliced.withColumns(groups) if groups else sliced
    part = [*groups, SLICE]
    w = Window.partitionBy(*part).orderBy(*order)
    local = sliced.withColumns({f"_l_{s.name}": s.local(w) for s in scans})
    order_key = F.struct(*[F.col(c) for c in order])
    totals = local.groupBy(*part).agg(
        *[s.total(F.col(f"_l_{s.name}"), order_key).alias(f"_t_{s.name}") for s in scans]
    )
    if before is not None:
        earlier = [F.col(s.name).alias(f"_t_{s.name}") for s in scans]
        totals = totals.unionByName(before.select(*[c.alias(n) for n, c in groups.items()], F.lit(-1).alias(SLICE), *earlier))
    ws = Window.partitionBy(*groups).orderBy(SLICE) if keys else Window.orderBy(SLICE)
    carried = totals.select(
        *part, *[s.carry(F.col(f"_t_{s.name}"), ws).alias(f"_c_{s.name}") for s in scans]
    )
    carried = carried.select(*[F.col(c).alias(f"_k_{c}") for c in part],
                             *[F.col(f"_c_{s.name}") for s in scans])
    if not keys:
        # One row per slice: bounded by the slice count, so broadcasting it is safe.
        carried = F.broadcast(carried)
    on = [local[c] == carried[f"_k_{c}"] for c in part]
    joined = local.join(carried, on, "left").drop(*[f"_k_{c}" for c in part])
    out = joined.withColumns(
        {s.name: s.combine(F.col(f"_l_{s.name}"), F.col(f"_c_{s.name}")) for s in scans}
    )
    helpers = [*part, *[f"_{p}_{s.name}" for s in scans for p in ("l", "c")]]
    return out.drop(*helpers)
