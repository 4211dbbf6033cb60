"""Tables from literal records, for small inputs and tests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: StructType | str) -> DataFrame:
    """A DataFrame of literal records with a declared schema (never inferred)."""
    return spark.createDataFrame(list(rows), schema)
