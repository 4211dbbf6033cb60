"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard transform) turns a
unit vector, and the signed axis nearest to it is its hash. Each table has rotations of its own
and joins two hashes, the second over as many axes as keep buckets small. A query looks into its
best buckets in every table, and whatever it finds there is compared exactly.

How many buckets it takes is measured: some queries are first compared with all vectors, and
the ranks of the buckets where their nearest lie tell how far the others must look.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.runtime import ship_package, stored
from keyflow.llm.vectors import cosines, for_each_length, unit_rows, usable_vectors
from keyflow.sources.tables import read_table

#: Hash tables. Queries compared with all vectors, and the part of their nearest that must lie in
#: the buckets looked into; recall over all queries is close to it.
TABLES, SAMPLE_QUERIES, RECALL = 16, 200, 0.95
#: Vectors of a bucket, and queries to it, that meet in one task; pairs compared in one step,
#: and those of them compared exactly at once.
CELL_ROWS, STEP_PAIRS, EXACT_PAIRS = 50_000, 4_000_000, 100_000


def rotated(units: np.ndarray, table: int) -> np.ndarray:
    """Rows after the table's pseudo-rotation, padded with zeros to a power of two."""
    size = 1 << max(units.shape[1] - 1, 0).bit_length()
    out = np.zeros((len(units), size))
    out[:, :units.shape[1]] = units
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for sign in signs:
        out *= sign
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def second_axes(rows: int, length: int) -> int:
    """Signed axes of the second hash: buckets grow with the power 0.6 of the table.

    So the vectors of a bucket, and the buckets a table has, both grow slower than the table.
    """
    axes = 2 << max(length - 1, 0).bit_length()
    return min(axes, 1 << max(0, round(np.log2(8 * rows**0.6 / axes))))


def axis_scores(units: np.ndarray, table: int, second: int) -> tuple[np.ndarray, np.ndarray]:
    """How near each row is to the signed axes of the table's two hashes."""
    first, other = rotated(units, 2 * table), np.zeros((len(units), 1))
    if second > 1:
        other = rotated(units, 2 * table + 1)[:, :second // 2]
        other = np.concatenate([other, -other], axis=1)
    return np.concatenate([first, -first], axis=1), other


def own_bucket(units: np.ndarray, table: int, second: int) -> np.ndarray:
    """The bucket each row is filed under: its nearest axis in both hashes."""
    first, other = axis_scores(units, table, second)
    return first.argmax(axis=1) * second + other.argmax(axis=1)


def bucket_scores(units: np.ndarray, table: int, second: int) -> np.ndarray:
    """How near each row is to every bucket of a table."""
    first, other = axis_scores(units, table, second)
    return (first[:, :, None] + other[:, None, :]).reshape(len(units), -1)


def best_buckets(units: np.ndarray, table: int, second: int, count: int) -> np.ndarray:
    """The ``count`` buckets nearest to each row."""
    parts = []
    for at in range(0, len(units), 64):
        scores = bucket_scores(units[at:at + 64], table, second)
        parts.append(np.argpartition(-scores, min(count, scores.shape[1]) - 1, axis=1)[:, :count])
    return np.concatenate(parts)


def buckets_needed(queries: np.ndarray, near: np.ndarray, second: int) -> int:
    """Buckets to look into in each table so that ``RECALL`` of the pairs (query, near) meet."""
    ranks = np.full(len(near), np.iinfo(np.int64).max)
    for table in range(TABLES):
        own = own_bucket(near, table, second)
        for at in range(0, len(near), 64):
            scores = bucket_scores(queries[at:at + 64], table, second)
            reached = np.take_along_axis(scores, own[at:at + 64, None], axis=1)
            ranks[at:at + 64] = np.minimum(ranks[at:at + 64], (scores > reached).sum(axis=1) + 1)
    return int(np.quantile(ranks, RECALL, method="higher"))


def nearest_rows(own: np.ndarray, asked: np.ndarray, ids: np.ndarray, units: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query id, id, cosine) of the k of ``units`` nearest to each of ``asked`` but itself.

    ``ids`` ascend, so that ties go to the smaller id. Each step keeps k rows a query, so ties
    cost no more memory than other vectors.
    """
    found, step = [], max(1, STEP_PAIRS // len(ids))
    for at in range(0, len(own), step):
        near = asked[at:at + step] @ units.T
        near[own[at:at + step, None] == ids[None, :]] = -np.inf
        least = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(near), -2.0)
        q, r = np.nonzero(near >= np.maximum(least - 1e-9, -2)[:, None])
        parts = [slice(i, i + EXACT_PAIRS) for i in range(0, len(q), EXACT_PAIRS)]
        score = np.concatenate([cosines(asked[at + q[i]], units[r[i]]) for i in parts] or [np.zeros(0)])
        order = np.lexsort((r, -score, q))
        best = order[np.arange(len(q)) - np.searchsorted(q, q) < k]
        found.append((own[at + q[best]], ids[r[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def best_in_cell(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k nearest of the ``rows`` in the buckets it looks into, other than itself.

    Rows have a ``second`` bucket and queries a list of them; without these columns all meet.
    Of equal vectors only the k + 1 smallest ids can be among the nearest.
    """
    rows = rows.sort_values("id")
    asked, units = unit_rows(queries["vector"]), unit_rows(rows["vector"])
    same = pd.Series([x.tobytes() for x in units])
    few = (same.groupby(same, sort=False).cumcount() <= k).to_numpy()
    units, ids, own = units[few], rows["id"].to_numpy()[few], queries["id"].to_numpy()
    if "second" in rows:
        filed, looks = np.concatenate(rows["second"].to_numpy())[few], queries["second"].to_numpy()
        asks, wanted = np.repeat(np.arange(len(own)), [len(x) for x in looks]), np.concatenate(looks)
    else:
        filed, asks, wanted = np.zeros(len(ids), int), np.arange(len(own)), np.zeros(len(own), int)
    by_bucket, by_wanted = np.argsort(filed, kind="stable"), np.argsort(wanted, kind="stable")
    found = []
    for bucket in np.intersect1d(filed, wanted):
        i = by_bucket[slice(*np.searchsorted(filed, [bucket, bucket + 1], sorter=by_bucket))]
        j = asks[by_wanted[slice(*np.searchsorted(wanted, [bucket, bucket + 1], sorter=by_wanted))]]
        found.append(nearest_rows(own[j], asked[j], ids[i], units[i], k))
    query, near, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    order = np.lexsort((near, -score, query))
    best = order[np.arange(len(query)) - np.searchsorted(query[order], query[order]) < k]
    return pd.DataFrame({"query_id": query[best], "vec_id": near[best], "score": score[best]})


def fewer_copies(vectors: DataFrame, k: int) -> DataFrame:
    """``vectors`` without those that are never among the k nearest: all but k + 1 of equal ones."""
    equal = Window.partitionBy("length", "vector").orderBy("id")
    return vectors.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy")


def search_plan(vectors: DataFrame, queries: DataFrame, k: int) -> dict[int, tuple[int, int]]:
    """For each length of vectors: axes of the second hash, and buckets to look into in a table.

    ``SAMPLE_QUERIES`` queries are compared with all vectors. Lengths that they miss are rare
    and have no entry; their vectors share one bucket.
    """
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_QUERIES).toPandas()
    if sample.empty:
        return {}

    def nearest(batches):
        best = pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "vector": []})
        for batch in batches:
            for length, rows in batch.groupby("length"):
                if (asked := sample[sample["length"] == length]).empty:
                    continue
                found = best_in_cell(asked, rows, k).merge(rows[["id", "vector"]], left_on="vec_id", right_on="id")
                best = pd.concat([best, found.drop(columns="id")]) if len(best) else found.drop(columns="id")
                best = best.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id").head(k)
        yield best

    found = vectors.mapInPandas(nearest, "query_id long, vec_id long, score double, vector array<double>")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).toPandas()
    pairs = near.merge(sample, left_on="query_id", right_on="id", suffixes=("", "_asked"))
    lengths = [int(n) for n in pairs["length"].unique()]
    plan = {}
    for length, rows in vectors.where(F.col("length").isin(lengths)).groupBy("length").count().collect():
        same, second = pairs[pairs["length"] == length], second_axes(rows, length)
        plan[length] = second, buckets_needed(unit_rows(same["vector_asked"]), unit_rows(same["vector"]), second)
    return plan


def probe(vectors: DataFrame, queries: DataFrame, k: int, plan: dict[int, tuple[int, int]]) -> DataFrame:
    """(query_id, vec_id, score) of the k nearest in each group of buckets that a query looks into.

    A group holds the buckets with the same axis in the first hash. Vectors of a length without
    a plan are all in one bucket.
    """

    def buckets(choose):
        @F.pandas_udf("array<struct<bucket: long, second: array<long>>>")
        def assign(column: pd.Series) -> pd.Series:
            def find(units: np.ndarray) -> list:
                if (own := plan.get(units.shape[1])) is None:
                    return [[(0, [0])]] * len(units)
                axes, places = 2 << max(units.shape[1] - 1, 0).bit_length(), [[] for _ in units]
                for table in range(TABLES):
                    first, second = np.divmod(np.sort(choose(units, table, *own), axis=1), own[0])
                    first += table * axes
                    for place, x, y in zip(places, first.tolist(), second.tolist()):
                        together = {}
                        for bucket, within in zip(x, y):
                            together.setdefault(bucket, []).append(within)
                        place += together.items()
                return places
            return for_each_length(column, find)
        return assign

    filed = buckets(lambda units, table, second, count: own_bucket(units, table, second)[:, None])
    places = stored(
        vectors.select("id", "vector", "length", F.lit(False).alias("asks"), filed("vector").alias("places"))
        .union(queries.select("id", "vector", "length", F.lit(True), buckets(best_buckets)("vector")))
    )
    both = places.withColumn("place", F.explode("places")).select("id", "vector", "length", "asks", "place.*")
    # A large bucket is cut both ways, by vectors and by queries, into cells where all meet.
    sizes = both.groupBy("length", "bucket").agg(
        F.ceil(F.count_if(~F.col("asks")) / CELL_ROWS).alias("files"), F.ceil(F.count_if("asks") / CELL_ROWS).alias("asked")
    ).where("files > 0 and asked > 0")
    mine, others = (F.when(F.col("asks"), F.col(a)).otherwise(F.col(b)) for a, b in (("asked", "files"), ("files", "asked")))
    cells = (
        both.join(sizes, ["length", "bucket"]).withColumn("mine", F.pmod(F.xxhash64("id"), mine))
        .withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
        .withColumn("cell", F.when(F.col("asks"), F.struct("mine", "other")).otherwise(F.struct(F.col("other").alias("mine"), F.col("mine").alias("other"))))
        .select("length", "bucket", "cell", "id", "vector", "asks", "second")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy(bool)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_in_cell(rows[asks], rows[~asks], k)

    return cells.groupBy("length", "bucket", "cell").applyInPandas(compare, "query_id long, vec_id long, score double")


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors of ``rows`` with the largest cosines found.

    A query never finds its own id. If fewer than k were in its buckets, it is compared with
    all vectors. Only vectors of its own length count; those that are null, zero or not finite
    take no part. Ids are taken to be unique. An empty table gives no rows.
    """
    ship_package(rows.sparkSession)
    every = usable_vectors(rows, id_col, vector_col)
    vectors = stored(fewer_copies(every, k))
    asked = every.join(queries.select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    found = stored(ranked(probe(vectors, asked, k, search_plan(vectors, asked, k))))
    short = asked.join(found.where(F.col("rank") == k), F.col("id") == F.col("query_id"), "left_anti")
    if not short.isEmpty():
        found = ranked(found.drop("rank").union(probe(vectors, short, k, {})))
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one, among all others."""
    rows = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(rows, rows.where("vec_id % 50 = 0"))
