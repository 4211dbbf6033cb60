"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Iterative quantisation learns rotations that bring vectors closest to the corners of a cube;
the signs of a turned vector are its code. Codes are cut into chunks, one table for each, and
vectors that agree on a chunk are compared by their original vectors. Chunks lengthen with the
table, so that their groups stay equally large, and as longer chunks agree less often, there
are more of them: about the 0.22nd power of the rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.blocks import comparison_cells
from keyflow.llm.components import connected_components
from keyflow.llm.runtime import ship_package, stored
from keyflow.llm.simhash import merge_groups
from keyflow.llm.vectors import cosines, for_each_length, unit_rows, usable
from keyflow.sources.tables import read_table

#: Vectors the rotations are learned from, and the most bits of one rotation.
SAMPLE_ROWS, CODE_BITS = 4096, 64
#: Dimensions for each round of learning. In few dimensions, many rounds would lead every start
#: to the same rotation, and a pair that one rotation parts would be parted by all.
ROUND_DIMENSIONS = 8
#: Vectors that agree on a chunk, if vectors are spread evenly, and the part of links that may be missed.
BUCKET_ROWS, MISSED = 256, 0.0005
CELL_ROWS, STEP_ROWS, STEP_PAIRS = 8192, 256, 100_000
#: Stands for the id of a row that has none, so that it is the smallest of no group with ids.
NO_ID = 2**63 - 1


def chunk_plan(rows: int, least: float) -> tuple[int, int]:
    """Bits of a chunk and number of chunks for a table of ``rows`` different vectors.

    A bit of two vectors differs as often as a random plane parts them. Chunks are as many as it
    takes for vectors with a cosine of ``least`` to agree on one, but for a part of ``MISSED``.
    """
    width = max(0, math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS)))
    agree = (1 - math.acos(max(-1.0, min(least, 1.0))) / math.pi) ** width
    return width, 1 if agree == 1 else math.ceil(math.log(MISSED) / math.log1p(-agree))


def learn_rotations(units: np.ndarray, bits: int) -> np.ndarray:
    """``bits`` directions whose signs lose little of the sample, from as many rotations as needed."""
    _, _, axes = np.linalg.svd(units, full_matrices=False)
    axes, draw, turns = axes[:CODE_BITS].T, np.random.default_rng(0), [np.zeros((units.shape[1], 0))]
    flat = units @ axes
    while sum(turn.shape[1] for turn in turns) < bits:
        turn = np.linalg.qr(draw.normal(size=(flat.shape[1],) * 2))[0]
        for _ in range(max(1, flat.shape[1] // ROUND_DIMENSIONS)):
            left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
            turn = (left @ right).T
        turns.append(axes @ turn)
    return np.concatenate(turns, axis=1)[:, :bits]


def links_in_cell(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """(id, mark, root_id, root_mark, links) of the vectors that have links in this cell.

    A pair is counted only in the first table where it meets, with the copies of the other
    vector. The root is a member of the group that the cell's links form.
    """
    units, chunks = unit_rows(rows["vector"]), np.stack(rows["chunks"].to_numpy())[:, :rows["table"].iloc[0]]
    copies, part = rows["copies"].to_numpy(), rows["part"].to_numpy()
    across = rows["low"].iloc[0] != rows["high"].iloc[0]
    first, second = (np.flatnonzero(part == rows[side].iloc[0]) for side in ("low", "high"))
    links, label = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for at in range(0, len(first), STEP_ROWS):
        own, others = first[at:at + STEP_ROWS], second if across else second[at:]
        # Products of matrices differ from exact cosines in the last digits only.
        a, b = np.nonzero(units[own] @ units[others].T >= least - 1e-9)
        a, b = own[a], others[b]
        if not across:
            a, b = a[a < b], b[a < b]
        for i in range(0, len(a), STEP_PAIRS):
            x, y = a[i:i + STEP_PAIRS], b[i:i + STEP_PAIRS]
            near = ~(chunks[x] == chunks[y]).any(axis=1)
            x, y = x[near], y[near]
            near = cosines(units[x], units[y]) >= least
            x, y = x[near], y[near]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            label = merge_groups(label, x, y)
    names = rows[["id", "mark"]].reset_index(drop=True)
    roots = names.iloc[label].set_axis(["root_id", "root_mark"], axis=1).reset_index(drop=True)
    return pd.concat([names, roots], axis=1).assign(links=links)[links > 0]


def linked_vectors(
    rows: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row: links are cosines of ``least`` or more.

    ``component_id`` is the smallest id reachable by links, and the row with that id is kept.
    Equal vectors are compared as one and counted as often as they occur. Vectors of different
    lengths are not linked; those that are null, zero or not finite have no links and are kept.
    The rotations of each length are learned from about ``SAMPLE_ROWS`` vectors at most; all are
    indexed. Rows with the same id count as different rows. A row without an id links like any
    other but is not kept; its component is null if no linked row has an id.
    """
    spark = rows.sparkSession
    ship_package(spark)
    every = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.when(usable(F.col(vector_col)), F.col(vector_col)).alias("vector"))
    different = stored(
        every.where("vector is not null").groupBy("vector")
        .agg(F.min(F.coalesce("vec_id", F.lit(NO_ID))).alias("id"), F.count("*").alias("copies"))
        .withColumn("mark", F.xxhash64("vector")).withColumn("length", F.size("vector"))
    )
    sizes = different.groupBy("length").count()
    sample = different.join(sizes, "length").where(F.pmod("mark", "count") < SAMPLE_ROWS).select("mark", "vector", "length", "count")
    directions, plans = {}, {}
    for length, some in sample.toPandas().sort_values("mark").groupby("length"):
        plans[length] = width, tables = chunk_plan(int(some["count"].iloc[0]), least)
        directions[length] = learn_rotations(unit_rows(some["vector"]), width * tables)

    @F.pandas_udf("array<int>")
    def chunks(column: pd.Series) -> pd.Series:
        def encode(units: np.ndarray) -> np.ndarray:
            width, tables = plans[units.shape[1]]
            signs = (units @ directions[units.shape[1]] >= 0).reshape(len(units), tables, width)
            return (signs @ (1 << np.arange(width))).astype(np.int32)
        return for_each_length(column, encode)

    filed = different.withColumn("chunks", chunks("vector")).select("*", F.posexplode("chunks").alias("table", "chunk"))
    cells = comparison_cells(filed, ["length", "table", "chunk"], "mark", CELL_ROWS)
    found = stored(
        cells.groupBy("length", "table", "chunk", "low", "high").applyInPandas(
            lambda cell: links_in_cell(cell, least), "id long, mark long, root_id long, root_mark long, links long"
        ).select(F.struct("id", "mark").alias("vector_key"), F.struct(F.col("root_id").alias("id"), F.col("root_mark").alias("mark")).alias("root"), "links")
    )
    groups = connected_components(found.select("vector_key", "root")).select(F.col("node").alias("vector_key"), F.col("component.id").alias("smallest"))
    known = (
        different.withColumn("vector_key", F.struct("id", "mark"))
        .join(found.groupBy("vector_key").agg(F.sum("links").alias("links")), "vector_key", "left").join(groups, "vector_key", "left")
        .select(
            "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.nullif(F.coalesce("smallest", "id"), F.lit(NO_ID)).alias("component_id"),
        )
    )
    component = F.when(F.col("vector").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return every.join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, groups and kept representatives of all embeddings, by a cosine of 0.9."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
