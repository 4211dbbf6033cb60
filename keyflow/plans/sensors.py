"""Jobs over raw sensor socket lines (``sensor_lines``): parsing, alerts, keyed state,
windows and outputs. A line is ``<sensor id> <temperature> <epoch seconds>``; readings are
taken per sensor in arrival order (seq), and the alerts never read the reading time."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import alerts, routing, windows
from keyflow.operators.reducing import reduce_by_key
from keyflow.session import scratch_path
from keyflow.sinks.files import read_labelled, write_by_key, write_labelled, write_routes
from keyflow.sources.tables import fail_fast_sensor_lines, read_table, split_sensor_lines

READING = ["seq", "sensor_id", "temperature", "ts", "received_at"]


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_lines")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, _ = split_sensor_lines(lines(spark, data_dir))
    return accepted.select(*READING)


def seq_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table's arrival column: a cheap source for slice boundaries."""
    return lines(spark, data_dir).select("seq")


# Expected-result SQL: accepted sensor lines typed, the parse rule stated for DuckDB.
SENSOR_READINGS_SQL = r"""
WITH parts AS (
  SELECT seq, received_at, line, string_split(line, ' ') AS f FROM sensor_lines
), typed AS (
  SELECT seq, received_at, line, len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS sensor_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[2] AS DOUBLE) END AS temperature,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS ts
  FROM parts
)
SELECT seq, sensor_id, temperature, ts, make_timestamp(epoch_us(received_at)) AS received_at
FROM typed WHERE n >= 3 AND sensor_id IS NOT NULL AND temperature IS NOT NULL AND ts IS NOT NULL
"""


def _with_readings(sql: str) -> str:
    return f"WITH readings AS ({SENSOR_READINGS_SQL})\n{sql}"


def sensor_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the sensor lines that parse; see ``sensor_line_quarantine``."""
    return readings(spark, data_dir)


def sensor_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not parse, with their seq and text."""
    _, rejected = split_sensor_lines(lines(spark, data_dir))
    return rejected.select("seq", "line")


def sensor_line_parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail-fast parse: the job stops at the first line that does not parse."""
    return fail_fast_sensor_lines(lines(spark, data_dir)).select(*READING)


SENSOR_LINE_PARSE_SQL = SENSOR_READINGS_SQL


def sensor_jump_alert(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Readings that differ from the sensor's previous reading by more than ``threshold``."""
    alerted = alerts.jump_alert(readings(spark, data_dir), "sensor_id", "temperature", threshold,
                                bounds_from=seq_bounds(spark, data_dir))
    return alerted.select("seq", "sensor_id", "previous", "current", "diff")


SENSOR_JUMP_ALERT_SQL = _with_readings("""
SELECT seq, sensor_id, previous, current, abs(current - previous) AS diff FROM (
  SELECT seq, sensor_id, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS previous,
         temperature AS current
  FROM readings
) WHERE previous IS NOT NULL AND abs(current - previous) > 5.0
""")


def sensor_rise_alert(spark: SparkSession, data_dir: str, interval_us: int = 10_000_000) -> DataFrame:
    """Rises not followed by a fall within ``interval_us`` of the arrival clock."""
    return alerts.rise_alerts(readings(spark, data_dir), "sensor_id", "temperature", "received_at",
                              interval_us, bounds_from=seq_bounds(spark, data_dir))


def sensor_previous_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the sensor's previous temperature (0.0 for its first)."""
    out = alerts.with_previous(readings(spark, data_dir), "sensor_id", "temperature", default=0.0,
                               bounds_from=seq_bounds(spark, data_dir))
    return out.select("seq", "sensor_id", "temperature", "previous")


SENSOR_PREVIOUS_VALUE_SQL = _with_readings("""
SELECT seq, sensor_id, temperature,
       coalesce(lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq), 0.0) AS previous
FROM readings
""")


def sensor_recent_history(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each reading with the sensor's last ``n`` temperatures, oldest first."""
    out = alerts.recent_history(readings(spark, data_dir), "sensor_id", "temperature", n,
                                bounds_from=seq_bounds(spark, data_dir))
    return out.select("seq", "sensor_id", "history")


SENSOR_RECENT_HISTORY_SQL = _with_readings("""
SELECT seq, sensor_id,
       list(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS history
FROM readings
""")


def sensor_latest_by_hour_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, a map from UTC hour of day to the temperature of its last reading then."""
    hour = F.hour(F.timestamp_seconds("ts"))
    return alerts.latest_by_subkey(readings(spark, data_dir), "sensor_id", hour, "temperature")


SENSOR_LATEST_BY_HOUR_MAP_SQL = _with_readings("""
SELECT sensor_id, map_from_entries(list(struct_pack(k := h, v := t) ORDER BY h)) AS latest FROM (
  SELECT sensor_id, CAST(((ts % 86400) + 86400) % 86400 // 3600 AS INTEGER) AS h,
         arg_max(temperature, seq) AS t
  FROM readings GROUP BY ALL
) GROUP BY sensor_id
""")


def sensor_event_time_deadline(spark: SparkSession, data_dir: str, delay: int = 60) -> DataFrame:
    """Deadlines ts + ``delay`` that pass before the sensor's next reading (or with none)."""
    out = alerts.event_time_deadlines(readings(spark, data_dir), "sensor_id", "ts", delay,
                                      bounds_from=seq_bounds(spark, data_dir))
    return out.select("seq", "sensor_id", "ts", "deadline")


SENSOR_EVENT_TIME_DEADLINE_SQL = _with_readings("""
SELECT seq, sensor_id, ts, ts + 60 AS deadline FROM (
  SELECT seq, sensor_id, ts, lead(ts) OVER (PARTITION BY sensor_id ORDER BY seq) AS nxt FROM readings
) WHERE nxt IS NULL OR nxt > ts + 60
""")


def sensor_count_window_sliding(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 5) -> DataFrame:
    """On every ``slide``-th reading of a sensor, the sum of its last ``size`` readings."""
    out = windows.count_windows(readings(spark, data_dir), "sensor_id", "temperature", size, slide,
                                bounds_from=seq_bounds(spark, data_dir))
    return out.select("sensor_id", "end_seq", "cnt", F.col("sum").alias("sum_temp"))


SENSOR_COUNT_WINDOW_SLIDING_SQL = _with_readings("""
SELECT sensor_id, seq AS end_seq, cnt, sum_temp FROM (
  SELECT sensor_id, seq,
         row_number() OVER w AS rn,
         count(*) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS cnt,
         sum(temperature) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS sum_temp
  FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY seq)
) WHERE rn % 5 = 0
""")


def sensor_count_window_tumbling(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Per sensor, the sum of each complete block of ``size`` consecutive readings."""
    out = windows.count_windows(readings(spark, data_dir), "sensor_id", "temperature", size,
                                bounds_from=seq_bounds(spark, data_dir))
    return out.select("sensor_id", F.col("fire_no").alias("block_no"), "end_seq", F.col("sum").alias("sum_temp"))


SENSOR_COUNT_WINDOW_TUMBLING_SQL = _with_readings("""
SELECT sensor_id, b AS block_no, max(seq) AS end_seq, sum(temperature) AS sum_temp FROM (
  SELECT sensor_id, seq, temperature, (row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1) // 10 + 1 AS b
  FROM readings
) GROUP BY sensor_id, b HAVING count(*) = 10
""")


def low_route(df: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Add route: main above ``threshold``, low otherwise (the threshold itself included)."""
    return routing.route(df, F.col("temperature") > F.lit(threshold), "main", "low")


def sensor_low_side_output(spark: SparkSession, data_dir: str, path: str | None = None,
                           threshold: float = 30.0) -> DataFrame:
    """Readings routed to main (> threshold) and low; each route is written as its own
    output, and both are read back with their route."""
    path = path or scratch_path(spark, "sensor_low_side_output")
    write_routes(low_route(readings(spark, data_dir).select("seq", "sensor_id", "temperature", "ts"), threshold), path, "route")
    back = [read_labelled(spark, path, r).withColumn("route", F.lit(r)) for r in ("main", "low")]
    return routing.union_all(*back).select("seq", "route", "sensor_id", "temperature", "ts")


SENSOR_LOW_SIDE_OUTPUT_SQL = _with_readings("""
SELECT seq, CASE WHEN temperature > 30.0 THEN 'main' ELSE 'low' END AS route, sensor_id, temperature, ts
FROM readings
""")


def sensor_hourly_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and hour of reading time: count, min, max and mean temperature."""
    timed = readings(spark, data_dir).withColumn("et", F.timestamp_seconds("ts"))
    return windows.time_windows(timed, ["sensor_id"], "et", "1 hour", aggs=[
        F.count(F.lit(1)).alias("cnt"), F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"), F.avg("temperature").alias("avg_temp"),
    ])


SENSOR_HOURLY_WINDOW_STATS_SQL = _with_readings("""
SELECT sensor_id, make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       count(*) AS cnt, min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS avg_temp
FROM (SELECT *, floor(ts / 3600)::BIGINT AS h FROM readings) GROUP BY sensor_id, h
""")


def sensor_moving_day(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Per sensor and full hour: count, min, max and mean temperature of the ``hours`` before it,
    by reading time. Shows slow drift that hourly figures hide. Totals are rounded to six decimals,
    so that the mean doesn't depend on the order in which readings are added."""
    timed = readings(spark, data_dir).withColumn("et", F.timestamp_seconds("ts"))
    temperature = F.col("temperature")
    days = windows.sliding_windows(timed, ["sensor_id"], "et", hours * 3600, 3600, {
        "cnt": (F.sum, F.lit(1)), "min_temp": (F.min, temperature), "max_temp": (F.max, temperature), "total": (F.sum, temperature),
    })
    return days.withColumn("avg_temp", F.round("total", 6) / F.col("cnt")).drop("total")


SENSOR_MOVING_DAY_SQL = _with_readings("""
SELECT sensor_id, make_timestamp(s * 3600000000) AS window_start, make_timestamp((s + 24) * 3600000000) AS window_end,
       count(*) AS cnt, min(temperature) AS min_temp, max(temperature) AS max_temp, round(sum(temperature), 6) / count(*) AS avg_temp
FROM (SELECT *, floor(ts / 3600)::BIGINT - unnest(range(24)) AS s FROM readings) GROUP BY sensor_id, s
""")


def greatest_climb(earlier: Column, later: Column) -> Column:
    """Joins what two neighbouring stretches of readings know of climbs.

    A stretch keeps its lowest and highest reading, of equal ones the first, and its greatest
    climb. The greatest climb of both lies in one of them or leads from the earlier stretch's
    lowest to the later one's highest reading. Values that shall be great are kept negated, so
    the least one is wanted everywhere.
    """
    low, high = earlier["low"], later["high"]
    across = F.struct(
        (high["negated"] + low["value"]).alias("negated"), high["seq"].alias("high_seq"), low["seq"].alias("low_seq"), low["value"].alias("low"),
        (-high["negated"]).alias("high"),
    )
    return F.struct(
        F.least(earlier["low"], later["low"]).alias("low"), F.least(earlier["high"], later["high"]).alias("high"),
        F.least(earlier["climb"], later["climb"], across).alias("climb"),
    )


def sensor_daily_climb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day of arrival, the greatest rise from a reading to a later one."""
    value = F.col("temperature")
    none = F.lit(None).cast("struct<negated:double,high_seq:bigint,low_seq:bigint,low:double,high:double>")
    single = F.struct(
        F.struct(value.alias("value"), "seq").alias("low"), F.struct((-value).alias("negated"), "seq").alias("high"), none.alias("climb")
    )
    daily = readings(spark, data_dir).select("sensor_id", F.to_date("received_at").alias("day"), "seq", "temperature")
    found = reduce_by_key(daily, ["sensor_id", "day"], ["seq"], single, greatest_climb, "found", bounds_from=seq_bounds(spark, data_dir))
    return found.where("found.climb.negated < 0").select(
        "sensor_id", "day", (-F.col("found.climb.negated")).alias("climb"),
        *[f"found.climb.{c}" for c in ("low", "low_seq", "high", "high_seq")],
    )


SENSOR_DAILY_CLIMB_SQL = _with_readings("""
, daily AS (SELECT sensor_id, CAST(received_at AS DATE) AS day, seq, temperature FROM readings),
climbs AS (
  SELECT *, min(temperature) OVER (PARTITION BY sensor_id, day ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS low FROM daily
), best AS (
  SELECT sensor_id, day, temperature - low AS climb, low, temperature AS high, seq AS high_seq FROM climbs WHERE temperature > low
  QUALIFY row_number() OVER (PARTITION BY sensor_id, day ORDER BY temperature - low DESC, seq) = 1
)
SELECT b.sensor_id, b.day, any_value(climb) AS climb, any_value(low) AS low, min(d.seq) AS low_seq, any_value(high) AS high,
       any_value(high_seq) AS high_seq
FROM best b JOIN daily d ON d.sensor_id = b.sensor_id AND d.day = b.day AND d.temperature = b.low GROUP BY b.sensor_id, b.day
""")


def sensor_parse_quality_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: lines received, accepted, rejected, and repeats of an earlier line."""
    from keyflow.functions.parsing import sensor_fields

    per_text = (lines(spark, data_dir)
                .groupBy("landing_file", "line")
                .agg(F.count(F.lit(1)).alias("n"))
                .withColumn("ok", sensor_fields("line").getField("ok")))
    out = per_text.groupBy("landing_file").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("ok"), F.col("n")).otherwise(0)).alias("accepted"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    return out.select(
        "landing_file", "lines", "accepted", (F.col("lines") - F.col("accepted")).alias("rejected"),
        (F.col("lines") - F.col("_distinct")).alias("repeated"),
    )


SENSOR_PARSE_QUALITY_PER_FILE_SQL = _with_readings("""
SELECT l.landing_file, count(*) AS lines, count(r.seq) AS accepted, count(*) - count(r.seq) AS rejected,
       count(*) - count(DISTINCT l.line) AS repeated
FROM sensor_lines l LEFT JOIN readings r ON l.seq = r.seq GROUP BY l.landing_file
""")


def sensor_alert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and arrival day: jump alerts, rise alerts and low readings."""
    base = readings(spark, data_dir)
    bounds = seq_bounds(spark, data_dir)
    jumps = alerts.jump_alert(base, "sensor_id", "temperature", 5.0, bounds_from=bounds).select(
        "sensor_id", F.to_date("received_at").alias("day"), F.lit("jump").alias("kind"))
    rises = alerts.rise_alerts(base, "sensor_id", "temperature", "received_at", bounds_from=bounds).select(
        "sensor_id", F.to_date("armed_at").alias("day"), F.lit("rise").alias("kind"))
    lows = base.where(~(F.col("temperature") > 30.0)).select(
        "sensor_id", F.to_date("received_at").alias("day"), F.lit("low").alias("kind"))
    every = routing.union_all(jumps, rises, lows)
    return every.groupBy("sensor_id", "day").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(f"{k}s") for k in ("jump", "rise", "low")]
    )


def sensor_key_partitioned_write(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Readings written in files ordered by sensor, read back."""
    path = path or scratch_path(spark, "sensor_key_partitioned_write")
    write_by_key(readings(spark, data_dir).select("seq", "sensor_id", "temperature", "ts"), path, "sensor_id", "seq")
    return spark.read.parquet(path).select("seq", "sensor_id", "temperature", "ts")


SENSOR_KEY_PARTITIONED_WRITE_SQL = _with_readings("SELECT seq, sensor_id, temperature, ts FROM readings")


def sensor_outputs(parsed: DataFrame, threshold: float = 30.0, jump: float = 5.0,
                   bounds_from: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three result streams of one sensor job: jump alerts, rise alerts, low readings."""
    return {
        "jump": alerts.jump_alert(parsed, "sensor_id", "temperature", jump, bounds_from=bounds_from)
                      .select("seq", "sensor_id", "previous", "current", "diff"),
        "rise": alerts.rise_alerts(parsed, "sensor_id", "temperature", "received_at", bounds_from=bounds_from),
        "low": parsed.where(~(F.col("temperature") > F.lit(threshold))).select("seq", "sensor_id", "temperature", "ts"),
    }


def labelled_alert_outputs(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Jump alerts, rise alerts and low readings of one job written under one location by
    label (each with its own columns), read back as label, seq, sensor_id.

    The lines are parsed once: the readings are persisted for the three writes.
    """
    path = path or scratch_path(spark, "labelled_alert_outputs")
    parsed = readings(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_labelled(sensor_outputs(parsed, bounds_from=seq_bounds(spark, data_dir)), path)
    finally:
        parsed.unpersist()
    seq_of = {"jump": "seq", "rise": "armed_seq", "low": "seq"}
    back = [read_labelled(spark, path, label).select(F.lit(label).alias("label"), F.col(c).alias("seq"), "sensor_id")
            for label, c in seq_of.items()]
    return routing.union_all(*back)


def latest_per_key(df: DataFrame, key: str, seq: str = "seq") -> DataFrame:
    """Each key's row with the highest ``seq`` (partial aggregation, no per-key gathering)."""
    others = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(seq)).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in others])


def approx_sensor_temperature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per sensor: exact reading count and estimated median and 95th percentile (rank error
    at most n / ``accuracy``), merged from map-side sketches."""
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    out = readings(spark, data_dir).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("sensor_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
