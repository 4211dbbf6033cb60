"""Every version of each student's record, kept in tables that a stream of records extends."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.keyed_scan import following, keyed_scan, previous, running_count
from keyflow.sinks.keyed_table import KeyedTable
from keyflow.streaming.runner import run_available

FIELDS = ["name", "age", "class_name"]
VERSION = "id int, version int, name string, age int, class_name string, from_seq long, records long"


def _current(path: str) -> KeyedTable:
    return KeyedTable(f"{path}/current", VERSION, ("id",))


def update_record_history(records: DataFrame, path: str, checkpoint: str) -> None:
    """Extend the record history under ``path`` with a stream of student records in seq order.

    A record whose name, age or class differs from the student's record just before begins a
    new version; two nulls are equal, and records without an id are left out. Current versions
    are replaced as they grow; a version that ends is moved to ``closed`` once, under the
    number of its micro-batch.
    """
    spark, current = records.sparkSession, _current(path)
    holding: list[DataFrame] = []

    def held(rows: DataFrame) -> DataFrame:
        """``rows``, computed once for the several uses that a keyed scan makes of them."""
        holding.append(rows.persist(StorageLevel.MEMORY_AND_DISK))
        return rows

    def step(batch: DataFrame, number: int) -> None:
        rows = held(batch.where("id is not null").select("id", "seq", *FIELDS))
        known = current.read(spark, number - 1)
        record = F.struct(*FIELDS)
        compared = held(keyed_scan(
            rows, ["id"], ["seq"], [previous("before", record)], before=known.select("id", F.struct(record.alias("v")).alias("before"))
        ))
        # A null struct stands for no record at all, so the first one always begins a version.
        begins = F.when(~F.col("before").eqNullSafe(record), F.lit(1))
        numbered = keyed_scan(
            compared.withColumn("begins", begins), ["id"], ["seq"], [running_count("version", F.col("begins"))],
            before=known.select("id", F.col("version").cast("long").alias("version")),
        )
        parts = held(numbered.groupBy("id", F.col("version").cast("int").alias("version")).agg(
            F.min_by(F.struct(*FIELDS), "seq").alias("record"), F.min("seq").alias("from_seq"), F.count("*").alias("records")
        ))
        # The versions that this micro-batch continues or ends.
        touched = known.join(parts.select("id").distinct(), "id", "left_semi")
        versions = held(
            parts.select("id", "version", "record.*", "from_seq", "records").unionByName(touched).groupBy("id", "version")
            .agg(F.min_by(F.struct(*FIELDS), "from_seq").alias("record"), F.min("from_seq").alias("from_seq"), F.sum("records").alias("records"))
            .select("id", "version", "record.*", "from_seq", "records")
        )
        staged = f"{path}/changes/batch_id={number}"
        keyed_scan(versions, ["id"], ["from_seq"], [following("to_seq", F.col("from_seq"))]).write.mode("overwrite").parquet(staged)
        changes = spark.read.schema(f"{VERSION}, to_seq long").parquet(staged)
        changes.where("to_seq is not null").write.mode("overwrite").parquet(f"{path}/closed/batch_id={number}")
        current.update(spark, changes.where("to_seq is null"), number)
        while holding:
            holding.pop().unpersist()

    run_available(records.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint))


def record_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions as of now; ``to_seq`` is where the next one begins, null for the current one."""
    closed = spark.read.schema(f"{VERSION}, to_seq long").parquet(f"{path}/closed/*")
    current = _current(path).read(spark).withColumn("to_seq", F.lit(None).cast("long"))
    return closed.unionByName(current).select("id", "version", *FIELDS, "from_seq", "to_seq", "records")


STUDENT_RECORD_HISTORY_SQL = """
WITH compared AS (
  SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR age IS DISTINCT FROM lag(age) OVER w
         OR class_name IS DISTINCT FROM lag(class_name) OVER w AS begins
  FROM student_rows WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY seq)
), numbered AS (
  SELECT *, CAST(sum(begins::INT) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS INT) AS version FROM compared
), versions AS (
  SELECT id, version, any_value(name) AS name, any_value(age) AS age, any_value(class_name) AS class_name, min(seq) AS from_seq,
         count(*) AS records
  FROM numbered GROUP BY id, version
)
SELECT id, version, name, age, class_name, from_seq, lead(from_seq) OVER (PARTITION BY id ORDER BY version) AS to_seq, records FROM versions
"""
