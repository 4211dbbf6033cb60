"""Checks and arithmetic shared by the operators on embedding vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, without null or non-finite parts."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector, length) of the usable vectors; only those of one length can be compared."""
    good = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    return good.where(usable(F.col("vector")) & F.col("id").isNotNull()).withColumn("length", F.size("vector"))


def for_each_length(vectors: pd.Series, compute: Callable[[np.ndarray], np.ndarray]) -> pd.Series:
    """What ``compute`` gives for the unit rows of each length, in the order of ``vectors``."""
    parts = [pd.Series(list(compute(unit_rows(same))), same.index) for _, same in vectors.groupby(vectors.map(len))]
    return pd.concat(parts).reindex(vectors.index) if parts else vectors


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of unit rows; equal pairs give equal results wherever they stand."""
    return (a * b).sum(axis=1)
