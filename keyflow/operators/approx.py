"""Sketches that summarise a column in bounded memory, merged across tasks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_min_sketch(df: DataFrame, col: str, eps: float, delta: float) -> tuple[DataFrame, int, int]:
    """(sketch, width, depth) of a count-min sketch over ``col``.

    The sketch is a table (row, cell, count) with at most width x depth rows, width =
    ceil(e / eps) and depth = ceil(ln(1 / delta)): its size depends only on the error
    parameters, never on the data. Each value adds one to one cell per row; the cell of
    row ``r`` is xxhash64(r, value) mod width. Counts are combined map-side before the
    shuffle, so the shuffle is at most one sketch per task.
    """
    width = math.ceil(math.e / eps)
    depth = math.ceil(math.log(1.0 / delta))
    cells = F.array(*[F.struct(F.lit(r).alias("row"),
                               F.pmod(F.xxhash64(F.lit(r), F.col(col)), F.lit(width)).alias("cell"))
                      for r in range(depth)])
    sketch = (df.select(F.inline(cells))
                .groupBy("row", "cell").agg(F.count(F.lit(1)).alias("count")))
    return sketch, width, depth


def count_min_estimates(df: DataFrame, col: str, eps: float = 0.0005, delta: float = 0.001,
                        out: str = "approx_count") -> DataFrame:
    """Every distinct value of ``col`` with its count-min estimate: never below the true
    count, and above it by more than eps x N for at most a delta share of values.

    The sketch is broadcast to the probe; its size is bounded by the error parameters.
    """
    sketch, width, depth = count_min_sketch(df, col, eps, delta)
    values = df.select(col).distinct()
    probes = values.select(col, F.inline(F.array(*[
        F.struct(F.lit(r).alias("row"), F.pmod(F.xxhash64(F.lit(r), F.col(col)), F.lit(width)).alias("cell"))
        for r in range(depth)])))
    joined = probes.join(F.broadcast(sketch), ["row", "cell"])
    return joined.groupBy(col).agg(F.min("count").alias(out))
