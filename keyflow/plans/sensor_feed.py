"""The whole sensor feed as one resumable job: readings, jump alerts and an hourly report.

Every micro-batch writes its part of each table under its own number, replacing what a failed
attempt left, and reads only what earlier micro-batches wrote. So restarts lose and repeat
nothing, and where the input is cut into micro-batches makes no difference.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.parsing import sensor_fields
from keyflow.operators.keyed_scan import keyed_scan, previous
from keyflow.sinks.keyed_table import KeyedTable
from keyflow.streaming.runner import run_available

READINGS = "sensor_id int, temperature double, ts long, seq long, received_at timestamp, jump boolean, previous double"
_SAME = ["sensor_id", "temperature", "ts"]


def _last_readings(path: str) -> KeyedTable:
    return KeyedTable(f"{path}/last_readings", "sensor_id int, temperature double", ("sensor_id",))


def _hours(rows: DataFrame):
    return rows.groupBy("sensor_id", F.date_trunc("hour", "received_at").alias("hour_start"))


def run_sensor_feed(lines: DataFrame, path: str, checkpoint: str, threshold: float = 5.0) -> None:
    """Bring the tables under ``path`` up to date with a stream of sensor lines.

    ``lines`` has seq, received_at and line, and delivers them in seq order. A line is sent
    again if an earlier one has the same sensor, temperature and time; it is counted but is no
    reading. Tables: ``quarantine`` (lines that do not parse), ``readings`` (by day of their
    time, with the sensor's previous reading and whether they jump), ``alerts`` (the jumps) and
    ``hours`` (parts of the hourly report; see ``hourly_report``).

    Repeats are looked for among all earlier readings, but only the days that a micro-batch
    has readings of are read. Each sensor's last reading is carried to the next micro-batch.
    """
    spark, last = lines.sparkSession, _last_readings(path)

    def write(rows: DataFrame, table: str, batch: int, *by: str) -> None:
        rows.write.mode("overwrite").partitionBy(*by).parquet(f"{path}/{table}/batch_id={batch}")

    def step(batch: DataFrame, number: int) -> None:
        parsed = batch.select("seq", "received_at", "line", sensor_fields("line").alias("p")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write(parsed.where("not p.ok").select("seq", "line"), "quarantine", number)
            accepted = parsed.where("p.ok").select("seq", "received_at", *[f"p.{c}" for c in _SAME])
            first = accepted.groupBy(*_SAME).agg(F.min(F.struct("seq", "received_at")).alias("first"))
            fresh = first.select(*_SAME, "first.*", F.floor(F.col("ts") / 86400).alias("day"))
            if number > 0:
                days = [r[0] for r in accepted.select(F.floor(F.col("ts") / 86400)).distinct().collect()]
                earlier = spark.read.schema(f"{READINGS}, batch_id long, day long").parquet(f"{path}/readings")
                earlier = earlier.where((F.col("batch_id") < number) & F.col("day").isin(days))
                fresh = fresh.join(earlier.select("day", *_SAME), ["day", *_SAME], "left_anti")
            before = last.read(spark, number - 1).select("sensor_id", F.struct(F.col("temperature").alias("v")).alias("previous"))
            scanned = keyed_scan(
                fresh, ["sensor_id"], ["seq"], [previous("previous", F.col("temperature"))], bounds_from=parsed.select("seq"), before=before
            )
            jump = F.coalesce(F.abs(F.col("temperature") - F.col("previous")) > threshold, F.lit(False))
            write(scanned.withColumn("jump", jump).hint("rebalance", "day"), "readings", number, "day")
            readings = spark.read.schema(f"{READINGS}, day long").parquet(f"{path}/readings/batch_id={number}")
            write(
                readings.where("jump").select("seq", "sensor_id", "previous", F.col("temperature").alias("current"),
                                              F.abs(F.col("temperature") - F.col("previous")).alias("diff")),
                "alerts", number,
            )
            counted = _hours(readings).agg(
                F.count("*").alias("readings"), F.count_if("jump").alias("jumps"), F.min("temperature").alias("min_temp"),
                F.max("temperature").alias("max_temp"), F.sum("temperature").alias("total"),
            )
            write(_hours(accepted).agg(F.count("*").alias("lines")).join(counted, ["sensor_id", "hour_start"], "left"), "hours", number)
            last.update(spark, readings.groupBy("sensor_id").agg(F.max_by("temperature", "seq").alias("temperature")), number)
        finally:
            parsed.unpersist()

    run_available(lines.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint))


def hourly_report(spark: SparkSession, path: str) -> DataFrame:
    """Per sensor and hour of arrival, as of now: readings, lines sent again, jumps, and the
    lowest, highest and mean temperature of the readings."""
    parts = spark.read.parquet(f"{path}/hours").groupBy("sensor_id", "hour_start").agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"), F.coalesce(F.sum("jumps"), F.lit(0)).alias("jumps"),
        F.min("min_temp").alias("min_temp"), F.max("max_temp").alias("max_temp"), F.sum("total").alias("total"),
    )
    return parts.select(
        "sensor_id", "hour_start", "readings", (F.col("lines") - F.col("readings")).alias("resends"), "jumps", "min_temp", "max_temp",
        (F.col("total") / F.nullif("readings", F.lit(0))).alias("avg_temp"),
    )


SENSOR_FEED_REPORT_SQL = """
WITH accepted AS (
  SELECT seq, sensor_id, temperature, ts, received_at,
         row_number() OVER (PARTITION BY sensor_id, temperature, ts ORDER BY seq) > 1 AS resend
  FROM ({readings})
), readings AS (
  SELECT *, coalesce(abs(temperature - lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq)) > 5.0, false) AS jump
  FROM accepted WHERE NOT resend
), every AS (
  SELECT *, NULL AS jump FROM accepted WHERE resend UNION ALL SELECT * FROM readings
)
SELECT sensor_id, date_trunc('hour', received_at) AS hour_start, count(*) FILTER (NOT resend) AS readings,
       count(*) FILTER (resend) AS resends, count(*) FILTER (jump) AS jumps,
       min(temperature) FILTER (NOT resend) AS min_temp, max(temperature) FILTER (NOT resend) AS max_temp,
       avg(temperature) FILTER (NOT resend) AS avg_temp
FROM every GROUP BY ALL
"""
