"""How the operators run Python on executors, and where they keep intermediate results."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import keyflow
from keyflow.session import checkpoint_root, scratch_path

BATCH_ROWS = 2000

# The package archive given to each Spark application; the folders go when Python ends.
_ARCHIVES: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Let executors import this package, also where it is not installed on them.

    Batches sent to Python are kept to a size that suits rows with whole documents in them.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    context = spark.sparkContext
    if context.applicationId in _ARCHIVES:
        return
    folder = _ARCHIVES[context.applicationId] = tempfile.TemporaryDirectory(prefix="keyflow-package-")
    root = Path(keyflow.__file__).parent
    with zipfile.ZipFile(archive := f"{folder.name}/keyflow-package.zip", "w") as out:
        for path in sorted(root.rglob("*.py")):
            out.write(path, path.relative_to(root.parent))
    context.addPyFile(archive)


def stretch(text: Column, length: int, seed: Column) -> Column:
    """``length`` characters from a place in ``text`` that ``seed`` decides; shorter texts whole."""
    places = F.greatest(F.length(text) - length, F.lit(0)) + 1
    return F.substring(text, (F.pmod(F.xxhash64(seed, F.lit("place")), places) + 1).cast("int"), F.lit(length))


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and written to the shared checkpoint folder.

    Later steps read the written copy, so a lost executor costs its own tasks only.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like ``stored``, as a table whose size the planner knows when it chooses a join.

    A table under its broadcast threshold spares the other side a shuffle; a larger one is
    joined by key.
    """
    path = f"{scratch_path(df.sparkSession, 'tables')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
