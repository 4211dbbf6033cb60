"""Reduce each key's rows, in order, with a function that the caller supplies."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.keyed_scan import SLICE, with_slices

#: Partial results that are folded one after another in one call.
RUN = 1000


def _folded(rows: DataFrame, by: list[str], order: Sequence[str], combine: Callable[[Column, Column], Column]) -> DataFrame:
    """One row for each ``by``: its partial results combined in order."""
    place = F.struct(*order)
    runs = F.transform(F.array_sort(F.collect_list(F.struct(place.alias("place"), "partial"))), lambda x: x["partial"])
    total = F.aggregate(F.slice("runs", 2, F.size("runs")), F.get("runs", F.lit(0)), combine)
    return rows.groupBy(*by).agg(runs.alias("runs")).select(*by, total.alias("partial"))


def reduce_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], partial: Column, combine: Callable[[Column, Column], Column],
    out: str = "result", bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Fold the rows of each key in ``order`` into one value: the keys and ``out``.

    ``partial`` is the partial result of a single row, and ``combine(earlier, later)`` joins
    two of neighbouring stretches into one of the same type. It must be associative; it need
    not be commutative. Both are column expressions, so no row leaves the JVM.

    A key's rows are folded in runs of at most ``RUN``, first inside slices of ``order[0]``
    (numeric), then over them, so no task or list ever holds all rows of a hot key. Rows with
    equal ``order`` are folded in the order of their partial results. A null key is a key.
    """
    keys, order = list(keys), list(order)
    sliced = with_slices(df, order[0], bounds_from=bounds_from).withColumn("partial", partial)

    def runs(rows: DataFrame, within: list[str], by: list[str]) -> DataFrame:
        number = F.row_number().over(Window.partitionBy(*within).orderBy(*by))
        return rows.withColumn("run", F.floor((number - 1) / RUN))

    first = _folded(runs(sliced, [*keys, SLICE], order), [*keys, SLICE, "run"], order, combine)
    second = runs(first.withColumnRenamed("run", "first_run"), keys, [SLICE, "first_run"])
    second = _folded(second, [*keys, "run"], [SLICE, "first_run"], combine)
    return _folded(second, keys, ["run"], combine).withColumnRenamed("partial", out)
