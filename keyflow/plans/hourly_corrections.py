"""Hourly averages of sensors that are published when an hour closes and corrected afterwards.

The job follows a stream of sensor lines with the lateness rules of single rows, not of whole
micro-batches: the watermark before a reading is known exactly, because the largest time of
all earlier input is carried from one micro-batch to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.keyed_scan import keyed_scan, max_before, running_count, running_sum
from keyflow.sinks.keyed_table import KeyedTable
from keyflow.sources.tables import split_sensor_lines
from keyflow.streaming.runner import run_available

HOUR = 3600
_READING = "seq long, sensor_id int, temperature double, hour long, status string, newest long"


def _hours(path: str) -> KeyedTable:
    """Per sensor and hour: the on-time readings, those accepted in all, and the late ones."""
    return KeyedTable(
        f"{path}/hours", "sensor_id int, hour long, first_cnt long, first_total double, cnt long, total double, late long",
        ("sensor_id", "hour"), buckets=512, spread="hour",
    )


def _average(total: str, count: str):
    return F.col(total) / F.nullif(count, F.lit(0))


def run_hourly_corrections(lines: DataFrame, path: str, checkpoint: str, delay: int = 10, lateness: int = HOUR) -> None:
    """Publish and correct hourly averages under ``path`` from a stream of sensor lines.

    ``lines`` has seq and line, and delivers them in seq order. The watermark before a reading is
    the largest time of all earlier ones minus ``delay`` seconds. An hour closes when the
    watermark reaches its end; readings count for ``lateness`` seconds more. Outputs:

    * ``results``: each hour's count and average once, when it closes;
    * ``corrections``: the corrected count and average for each reading accepted after that;
    * ``late``: readings that came too late to count.

    ``hourly_results`` sums them up.
    """
    spark, hours = lines.sparkSession, _hours(path)
    clock = KeyedTable(f"{path}/clock", "name string, newest long", ("name",), buckets=1)

    def write(rows: DataFrame, table: str, number: int) -> str:
        rows.write.mode("overwrite").parquet(out := f"{path}/{table}/batch_id={number}")
        return out

    def step(batch: DataFrame, number: int) -> None:
        readings, _ = split_sensor_lines(batch.select("seq", "line"))
        before = clock.read(spark, number - 1).select("newest")
        timed = keyed_scan(readings, [], ["seq"], [max_before("newest", F.col("ts"))], bounds_from=batch.select("seq"), before=before)
        hour = F.floor(F.col("ts") / HOUR)
        past = F.col("newest") - delay - (hour + 1) * HOUR
        status = F.when(past.isNull() | (past < 0), "on time").when(past < lateness, "allowed").otherwise("late")
        staged = write(
            timed.select("seq", "sensor_id", "temperature", hour.alias("hour"), status.alias("status"), F.greatest("newest", "ts").alias("newest")),
            "readings", number,
        )
        rows = spark.read.schema(_READING).parquet(staged)
        write(rows.where("status = 'late'").select("seq", "sensor_id", "temperature", "hour"), "late", number)

        touched = [r[0] for r in rows.select("hour").distinct().collect()]
        known = hours.read(spark, number - 1, touched)
        running = keyed_scan(
            rows.where("status <> 'late'"), ["sensor_id", "hour"], ["seq"], [running_count("cnt"), running_sum("total", F.col("temperature"))],
            before=known.where("cnt > 0").select("sensor_id", "hour", "cnt", "total"),
        )
        write(
            running.where("status = 'allowed'").select("seq", "sensor_id", "hour", "cnt", _average("total", "cnt").alias("avg")), "corrections", number
        )

        def of(status: str):
            return F.col("status") == status

        new = rows.groupBy("sensor_id", "hour").agg(
            F.count_if(of("on time")).alias("first_cnt"), F.sum(F.when(of("on time"), F.col("temperature"))).alias("first_total"),
            F.count_if(~of("late")).alias("cnt"), F.sum(F.when(~of("late"), F.col("temperature"))).alias("total"), F.count_if(of("late")).alias("late"),
        )
        continued = known.join(new.select("sensor_id", "hour"), ["sensor_id", "hour"], "left_semi")
        sums = [F.sum(c).alias(c) for c in ("first_cnt", "first_total", "cnt", "total", "late")]
        hours.update(spark, new.unionByName(continued).groupBy("sensor_id", "hour").agg(*sums), number)

        earlier, newest = before.agg(F.max("newest")).first()[0], rows.agg(F.max("newest")).first()[0]
        newest = max((x for x in (earlier, newest) if x is not None), default=None)
        clock.update(spark, spark.createDataFrame([("newest", newest)] if newest is not None else [], "name string, newest long"), number)
        closed = F.lit(False)
        closing = None
        if newest is not None:
            end, start = (newest - delay) // HOUR, None if earlier is None else (earlier - delay) // HOUR
            closed = F.col("hour") < end
            if start is not None:
                closed, closing = closed & (F.col("hour") >= start), range(start, min(end, start + hours.buckets))
        done = hours.read(spark, number, closing).where(closed & (F.col("first_cnt") > 0))
        write(done.select("sensor_id", "hour", F.col("first_cnt").alias("cnt"), _average("first_total", "first_cnt").alias("avg")), "results", number)

    run_available(lines.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint))


def hourly_results(spark: SparkSession, path: str) -> DataFrame:
    """Per sensor and hour, as of now: count and average as first published and as corrected,
    and how many readings came too late. Hours that are still open count as if they closed now."""
    return _hours(path).read(spark).select(
        "sensor_id", F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"), "first_cnt", _average("first_total", "first_cnt").alias("first_avg"),
        F.col("cnt").alias("final_cnt"), _average("total", "cnt").alias("final_avg"), "late",
    )


SENSOR_HOURLY_CORRECTIONS_SQL = """
WITH r AS (
  SELECT *, floor(ts / 3600)::BIGINT AS h, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10 AS wm FROM ({readings})
), s AS (
  SELECT *, wm IS NULL OR wm < (h + 1) * 3600 AS on_time, wm IS NULL OR wm < (h + 2) * 3600 AS counted FROM r
)
SELECT sensor_id, make_timestamp(h * 3600000000) AS hour_start, count(*) FILTER (on_time) AS first_cnt, avg(temperature) FILTER (on_time) AS first_avg,
       count(*) FILTER (counted) AS final_cnt, avg(temperature) FILTER (counted) AS final_avg, count(*) FILTER (NOT counted) AS late
FROM s GROUP BY sensor_id, h
"""
