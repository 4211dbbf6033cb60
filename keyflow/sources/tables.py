"""Typed input tables, and the parsed views the jobs share.

Parsers stay lazy column expressions, so Catalyst prunes columns and pushes filters into
the Parquet scan of whatever job consumes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.parsing import keyed_time_fields, sensor_fields
from keyflow.session import tune_session


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``<data_dir>/<name>.parquet``."""
    tune_session(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def with_sensor_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Sensor lines with their parsed fields in ``_p``. Persist them where both outputs of
    ``split_sensor_lines`` are used, so that no line is parsed twice."""
    return lines.withColumn("_p", sensor_fields(F.col(line_col)))


def split_sensor_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(readings, quarantine) of raw sensor lines; the two partition the input.

    Readings keep every other input column and add sensor_id, temperature and ts;
    the quarantine keeps the input rows as they came. Lines from ``with_sensor_fields`` are
    not parsed again.
    """
    tagged = lines if "_p" in lines.columns else with_sensor_fields(lines, line_col)
    readings = (
        tagged.where(F.col("_p.ok"))
        .withColumns({c: F.col(f"_p.{c}") for c in ("sensor_id", "temperature", "ts")})
        .drop("_p")
    )
    quarantine = tagged.where(~F.col("_p.ok")).drop("_p")
    return readings, quarantine


def fail_fast_sensor_lines(lines: DataFrame, line_col: str = "line", seq_col: str = "seq") -> DataFrame:
    """Readings of sensor lines; the job stops with an error at a line that does not parse."""
    tagged = lines.withColumn("_p", sensor_fields(F.col(line_col)))
    checked = tagged.withColumn(
        "_p",
        F.when(F.col("_p.ok"), F.col("_p")).otherwise(
            F.raise_error(F.concat(F.lit("unparsable sensor line at seq "), F.col(seq_col).cast("string")))
        ),
    )
    return checked.withColumns(
        {c: F.col(f"_p.{c}") for c in ("sensor_id", "temperature", "ts")}
    ).drop("_p")


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sensor lines as readings: seq, sensor_id, temperature, ts, received_at."""
    readings, _ = split_sensor_lines(read_table(spark, data_dir, "sensor_lines"))
    return readings.select("seq", "sensor_id", "temperature", "ts", "received_at")


def split_keyed_time_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of ``key,time`` lines; rows add key, event_time and event_ms."""
    tagged = lines.withColumn("_p", keyed_time_fields(F.col(line_col)))
    rows = (
        tagged.where(F.col("_p.ok"))
        .withColumn("key", F.col("_p.key"))
        .withColumn("event_time", F.col("_p.event_time"))
        .withColumn("event_ms", F.unix_millis(F.col("_p.event_time")))
        .drop("_p")
    )
    quarantine = tagged.where(~F.col("_p.ok")).drop("_p")
    return rows, quarantine


def keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted keyed time lines: seq, key, event_time, event_ms, received_at."""
    rows, _ = split_keyed_time_lines(read_table(spark, data_dir, "keyed_time_lines"))
    return rows.select("seq", "key", "event_time", "event_ms", "received_at")
