"""Cut groups whose members are compared with each other into cells of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparison_cells(rows: DataFrame, group: list[str], member: str, limit: int) -> DataFrame:
    """``rows`` with columns ``part``, ``low`` and ``high``: the cell (low, high) each is sent to.

    A group of more than ``limit`` rows is dealt into parts by a hash of ``member``. Any two
    of its rows meet in exactly the cell named by their two parts, so comparing the rows of
    each cell compares the whole group, and no cell holds much more than ``2 * limit`` rows.
    Smaller groups stay whole, in cell (0, 0). Null group keys are not supported.
    """
    sizes = (
        rows.groupBy(*group).count().where(F.col("count") > limit)
        .select(*group, F.ceil(F.col("count") / limit).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    return (
        rows.join(sizes, group, "left")
        .withColumn("part", F.pmod(F.xxhash64(member, F.lit("part")), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .drop("parts", "other")
    )
