"""Whiten embeddings: project them on the main axes of their covariance, each scaled to variance 1.

The covariance comes from variances alone. For every dimension, and for the sum of every two
dimensions, exact squares of centred whole numbers are added up; half of what the variance
of a sum has beyond the two single ones is their covariance. Whole-number sums are the same
however the rows are split, so reruns agree to the last digit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.runtime import map_batches, ship_package, stored
from keyflow.sources.tables import read_table

#: Entries become whole numbers: floor(STEPS * entry) + OFFSET.
STEPS, OFFSET = 64, 1_000_000
COMPONENTS = 16
#: From here on an entry has no whole number of 64 bits with room for arithmetic.
HUGE = 2.0**50
_SAFE = 2.0**62


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, length, x) of the vectors without null, non-finite and huge entries, x as whole numbers."""
    entry = F.transform(F.col(vector_col), lambda c: c.cast("double"))
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < HUGE))
    return (
        rows.where(F.coalesce(finite, F.lit(False)) & (F.size(vector_col) > 0))
        .select(F.col(id_col).alias("id"), F.size(vector_col).alias("length"),
                F.transform(entry, lambda c: F.floor(c * STEPS) + OFFSET).alias("x"))
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact(values: np.ndarray, terms: int) -> np.ndarray:
    """``values`` as Python integers if ``terms`` of their squares might not fit in 64 bits."""
    most = float(np.abs(values).max(initial=0))
    return values if most * most * terms < _SAFE else values.astype(object)


def _of_each_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    lengths = batch.column("length").to_numpy()
    for length in np.unique(lengths):
        yield int(length), batch.filter(pa.array(lengths == length))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sum of the vectors of each length, by dimension."""
    for batch in batches:
        for length, some in _of_each_length(batch):
            x = _matrix(some.column("x"))
            total = map(int, _exact(x, len(x)).sum(axis=0))
            yield pa.RecordBatch.from_arrays(
                [pa.array([length] * length, pa.int32()), pa.array(range(length), pa.int32()),
                 pa.array([len(x)] * length, pa.int64()), pa.array(list(total), pa.decimal128(38, 0))],
                ["length", "i", "n", "total"],
            )


def _squares(centres: dict[int, np.ndarray]) -> Callable:
    """A task that adds up squares of centred entries (i = j) and of sums of two of them (i < j)."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, some in _of_each_length(batch):
                y = _matrix(some.column("x")) - centres[length]
                y = _exact(y, 4 * len(y))
                squares = []
                for i in range(length):
                    pair = y[:, i:i + 1] + y[:, i:]
                    pair[:, 0] = y[:, i]
                    squares.append((pair * pair).sum(axis=0).astype(object))
                found[length] = found.get(length, 0) + np.concatenate(squares)
        for length, squares in found.items():
            i, j = np.triu_indices(length)
            yield pa.RecordBatch.from_arrays(
                [pa.array([length] * len(i), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                 pa.array(list(map(int, squares)), pa.decimal128(38, 0))],
                ["length", "i", "j", "squares"],
            )

    return add_up


@dataclass(frozen=True)
class Whitening:
    """What a fit on ``n`` vectors of one length gives.

    The mean is ``centre + rest / n``, both whole numbers. ``axes`` has a column for each
    component, already divided by the root of its variance.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def _solve(rows: pd.DataFrame, n: int, rest: np.ndarray, components: int) -> tuple:
    """Axes, explained part and identity error from the squares of one vector length."""
    d = len(rest)
    squares = np.zeros((d, d), object)
    squares[rows["i"], rows["j"]] = [int(x) for x in rows["squares"]]
    rest = rest.astype(object)
    # n^2 times the variance of each entry, and of each sum of two.
    single = n * squares.diagonal() - rest * rest
    sums = n * squares - (rest[:, None] + rest) ** 2
    upper = np.triu((sums - single[:, None] - single) // 2, 1)
    covariance = upper + upper.T + np.diag(single)
    v = (covariance / (n * n)).astype(np.float64)
    values, vectors = np.linalg.eigh(v)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    real = values > max(values[0], 0) * d * np.finfo(float).eps
    values, vectors = values[real], vectors[:, real]
    axes = vectors / np.sqrt(values)
    error = np.abs(axes.T @ v @ axes - np.eye(len(values))).max(initial=0.0)
    return axes, values / max(np.trace(v), np.finfo(float).tiny), float(error)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """A whitening for each length of the distinct ``x`` of ``whole_vectors``.

    The driver receives sums only: for each length one number for every two dimensions.
    Directions without variance have no component.
    """
    ship_package(vectors.sparkSession)
    distinct = stored(vectors.select("length", "x").distinct())
    sums = (
        map_batches(distinct, _sums, "length int, i int, n long, total decimal(38,0)")
        .groupBy("length", "i").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("length", "i").toPandas()
    )
    first = {}
    for length, some in sums.groupby("length"):
        n, total = int(some["n"].iloc[0]), np.array([int(x) for x in some["total"]], object)
        centre = (2 * total + n) // (2 * n)
        first[int(length)] = (n, centre.astype(np.int64), total - n * centre)
    squares = (
        map_batches(distinct, _squares({k: c for k, (_, c, _) in first.items()}), "length int, i int, j int, squares decimal(38,0)")
        .groupBy("length", "i", "j").agg(F.sum("squares").alias("squares")).toPandas()
    )
    return {
        int(length): Whitening(*first[length], *_solve(some, first[length][0], first[length][2], components))
        for length, some in squares.groupby("length")
    }


def whitened_embeddings(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each row and component.

    The fit takes each distinct rounded vector once, so copies do not weigh more; ``n`` is
    their number and ``deviation`` the exact squared distance of a vector from their mean, in
    units of 1 / n (null beyond 64 bits). Components are numbered from 1 by falling variance;
    those without any are left out, so a table of equal vectors gives no rows. Vectors that
    are null, empty or hold null, non-finite or huge entries (``HUGE``) are left out too. Vectors of each length
    have a fit of their own. Rows may repeat and ids be null; each row comes out.
    """
    vectors = whole_vectors(rows, id_col, vector_col)
    fits = fit_whitening(vectors, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, some in _of_each_length(batch):
                fit = fits[length]
                y = _matrix(some.column("x")) - fit.centre
                most = (float(np.abs(y).max()) + 1) * fit.n
                kind = np.int64 if most * most * length < _SAFE else object
                away = y.astype(kind) * fit.n - fit.rest.astype(kind)
                deviation = [x if x < 2**63 else None for x in (away * away).sum(axis=1).tolist()]
                white = (y - fit.rest.astype(np.float64) / fit.n) @ fit.axes
                k = white.shape[1]
                each = np.repeat(np.arange(len(y)), k)
                yield pa.RecordBatch.from_arrays(
                    [some.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(y))),
                     pa.array(np.full(len(each), fit.n)), pa.array(deviation, pa.int64()).take(pa.array(each)),
                     pa.array(white.ravel()), pa.array(np.tile(fit.explained, len(y))), pa.array(np.full(len(each), fit.identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return map_batches(
        vectors, project,
        f"vec_id {rows.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, whitened double, "
        "explained double, identity_error double",
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 16 main axes, each with variance 1."""
    return whitened_embeddings(read_table(spark, data_dir, "embeddings"))
