"""Exact duplicates among whole texts, with the most copied ones handled apart.

Texts are compared by a digest of their words and single spaces. A pass of Misra-Gries
counters finds the digests that may hold a large part of all rows; their exact counts and the
row that stays are broadcast, so rows of such groups are settled where they are. All other
digests are rare enough to be shuffled by digest without filling a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.runtime import stored, written
from keyflow.session import default_slices
from keyflow.sources.tables import read_table

#: A digest is handled apart from this part of an average partition's rows on, and from this
#: part of all rows on at the latest: the counters, and what is broadcast, are at most 10,000.
PARTITION_SHARE, LEAST_SHARE = 0.25, 1e-4


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with each run of ASCII white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def frequent_digests(rows: DataFrame, share: float) -> DataFrame:
    """(digest, first, size) of every digest that has more than ``share`` of all rows, and maybe others.

    Misra-Gries counters (``freqItems``) name the candidates, at most ``1 / share`` of them; a
    second pass over the rows counts them exactly. ``first`` is the smallest ``place``.
    """
    candidates = rows.freqItems(["digest"], share).select(F.explode("digest_freqItems").alias("digest"))
    return (
        rows.join(F.broadcast(candidates), "digest")
        .groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of ``docs``.

    Rows with equal texts form a group, null and empty texts one of them. Exactly one row of a
    group is kept: the one with the smallest id, of repeated ids any one, and a row without an
    id only where no row has one (``keep_id`` is null then). Other columns are not read.
    """
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"))
    # The row numbers hold for this one computation, so it is written before it is used.
    rows = stored(docs.select(row.alias("place"), text_digest(F.col(text_col)).alias("digest")))
    share = max(PARTITION_SHARE / default_slices(docs.sparkSession), LEAST_SHARE)
    frequent = F.broadcast(written(frequent_digests(rows, share)))
    group = Window.partitionBy("digest")
    rare = rows.join(frequent, "digest", "left_anti").select(
        "digest", "place", F.min("place").over(group).alias("first"), F.count("*").over(group).alias("size")
    )
    settled = rows.join(frequent, "digest").select("digest", "place", "first", "size").union(rare)
    return settled.select(
        F.col("place.id").alias("doc_id"), F.col("first.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("place") == F.col("first")).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, as ``exact_duplicates`` chooses it.

    Rows that share both text and id are alike here; one of them stays, whatever their other
    columns hold.
    """
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(
        F.xxhash64("text_sha256", "keep_id").alias("key"), "keep_id", "text_sha256"
    )
    named = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
    named = named.withColumn("key", F.xxhash64("digest", "id"))
    chosen = named.join(kept, "key").where(F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("digest") == F.col("text_sha256")))
    return chosen.dropDuplicates(["key", "digest"]).select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the group of equal texts they belong to and the one that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
