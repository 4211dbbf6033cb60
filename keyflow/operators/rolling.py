"""Rolling (per-row) aggregates per key in arrival order, and their changelog form.

Each emits one row per input row, as a keyed stream would. They are keyed scans, so a hot
key is spread over many tasks (see ``keyed_scan``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.keyed_scan import (
    first_of,
    keyed_scan,
    running_count,
    running_max,
    running_min,
    running_sum,
)


def rolling_min_by(
    df: DataFrame, key: str, value: str, fields: Sequence[str], seq: str = "seq",
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Per key, after every row, the whole record with the lowest ``value`` so far.

    Ties keep the earliest record. Adds struct column ``best`` holding ``rec_seq`` and the
    fields of the chosen record.
    """
    rec = F.struct(F.col(value).alias("_v"), F.col(seq).alias("rec_seq"), *[F.col(f) for f in fields])
    out = keyed_scan(df, [key], [seq], [running_min("best", rec)], bounds_from=bounds_from)
    return out.withColumn("best", F.col("best").dropFields("_v"))


def rolling_max_by(
    df: DataFrame, key: str, value: str, fields: Sequence[str], seq: str = "seq",
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Per key, after every row, the whole record with the highest ``value`` so far.

    Ties keep the earliest record: the struct compares (value, -seq), so the lowest seq wins.
    """
    rec = F.struct(
        F.col(value).alias("_v"), (-F.col(seq)).alias("_neg_seq"), F.col(seq).alias("rec_seq"),
        *[F.col(f) for f in fields],
    )
    out = keyed_scan(df, [key], [seq], [running_max("best", rec)], bounds_from=bounds_from)
    return out.withColumn("best", F.col("best").dropFields("_v", "_neg_seq"))


def rolling_min_with_first(
    df: DataFrame, key: str, value: str, fields: Sequence[str], seq: str = "seq",
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Per key, the lowest ``value`` so far as ``min_value``, with the other ``fields`` of the
    key's first row in struct ``first`` (a running ``min`` tracks only its own field)."""
    scans = [
        running_min("min_value", F.col(value)),
        first_of("first", F.struct(*[F.col(f) for f in fields])),
    ]
    return keyed_scan(df, [key], [seq], scans, bounds_from=bounds_from)


def rolling_reduce(
    df: DataFrame, key: str, largest: Sequence[str] = (), smallest: Sequence[str] = (),
    total: Sequence[str] = (), seq: str = "seq", bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Per key, fold every row into a running summary where each field is reduced on its own.

    Columns in ``largest`` keep their maximum, ``smallest`` their minimum and ``total`` their
    sum; nulls are ignored, so a field is null until a value arrives. The summary replaces
    the named columns, and may match no real record.
    """
    scans = (
        [running_max(c, F.col(c)) for c in largest]
        + [running_min(c, F.col(c)) for c in smallest]
        + [running_sum(c, F.col(c)) for c in total]
    )
    return keyed_scan(df, [key], [seq], scans, bounds_from=bounds_from)


def rolling_count(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "count",
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Per key, the running number of rows in ``order`` (1, 2, 3 ...)."""
    return keyed_scan(df, keys, order, [running_count(name)], bounds_from=bounds_from)


def over_running_range(
    df: DataFrame, key: str, order: str, sums: Sequence[str], count_name: str = "cnt",
) -> DataFrame:
    """``count(1)`` and ``sum(c)`` over (partition by key order by ``order``): RANGE frame, so
    rows with equal order values are peers and share one result. Sums are named ``sum_<c>``."""
    scans = [running_count(count_name, peers=True)] + [
        running_sum(f"sum_{c}", F.col(c), peers=True) for c in sums
    ]
    return keyed_scan(df, [key], [order], scans)


def retract_changelog(
    df: DataFrame, key: str, counted: str, seq: str = "seq", name: str = "cnt",
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """The add and withdraw messages of a per-key ``count(counted)``, in arrival order.

    A key's first row emits (true, 1); each later row emits (false, old) then (true, old + 1),
    both carrying the row's ``seq``. Columns: seq, is_add, key, ``name``.
    """
    counted_df = keyed_scan(
        df.where(F.col(counted).isNotNull()), [key], [seq], [running_count("_n")],
        bounds_from=bounds_from,
    )
    add = F.struct(F.lit(True).alias("is_add"), F.col("_n").alias(name))
    withdraw = F.struct(F.lit(False).alias("is_add"), (F.col("_n") - 1).alias(name))
    messages = F.when(F.col("_n") == 1, F.array(add)).otherwise(F.array(withdraw, add))
    return counted_df.select(seq, key, F.inline(messages)).select(seq, "is_add", key, name)

