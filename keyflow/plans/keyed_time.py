"""Jobs over keyed timestamp lines (``keyed_time_lines``): ``key,yyyy-MM-dd HH:mm:ss``
from a socket, with event-time windows, a watermark over all keys and late-data capture."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import windows
from keyflow.operators.keyed_scan import keyed_scan, running_count
from keyflow.operators.watermarks import classify_lateness, lateness_status, running_max_time
from keyflow.sources.csv_table import register_table
from keyflow.sources.tables import read_table, split_keyed_time_lines

SECOND_US = 1_000_000


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyed_time_lines")


def rows(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, _ = split_keyed_time_lines(lines(spark, data_dir))
    return accepted.select("seq", "key", "event_time", "event_ms", "received_at")


def seq_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines(spark, data_dir).select("seq")


KEYED_ROWS_SQL = r"""
WITH parts AS (SELECT seq, received_at, string_split(line, ',') AS f FROM keyed_time_lines),
typed AS (
  SELECT seq, received_at, f[1] AS key,
         CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM parts
)
SELECT seq, key, event_time, epoch_ms(event_time) AS event_ms, make_timestamp(epoch_us(received_at)) AS received_at
FROM typed WHERE event_time IS NOT NULL
"""


def _with_rows(sql: str) -> str:
    return f"WITH keyed AS ({KEYED_ROWS_SQL})\n{sql}"


def keyed_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines: key as written and the event time read as UTC, also in epoch ms."""
    return rows(spark, data_dir)


def keyed_time_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not parse, with their seq and text."""
    _, rejected = split_keyed_time_lines(lines(spark, data_dir))
    return rejected.select("seq", "line")


KEYED_TIME_PARSE_SQL = KEYED_ROWS_SQL


def keyed_watermark_trace(spark: SparkSession, data_dir: str, delay_us: int = 10 * SECOND_US) -> DataFrame:
    """Every row with the largest event time so far (over all keys) and that minus the delay."""
    traced = running_max_time(rows(spark, data_dir), "event_time", bounds_from=seq_bounds(spark, data_dir))
    return traced.select(
        "seq", "key", "event_time", "max_time",
        F.timestamp_micros(F.unix_micros("max_time") - F.lit(delay_us)).alias("watermark"),
    )


KEYED_WATERMARK_TRACE_SQL = _with_rows("""
SELECT seq, key, event_time, max_time, max_time - INTERVAL 10 SECOND AS watermark FROM (
  SELECT seq, key, event_time, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_time
  FROM keyed
)
""")


def classified(spark: SparkSession, data_dir: str, window_s: int = 3, delay_s: int = 10,
               lateness_s: int = 0) -> DataFrame:
    """Rows with watermark (over all keys), window bounds and lateness status."""
    return classify_lateness(rows(spark, data_dir), "event_time", window_s * SECOND_US, delay_s * SECOND_US,
                             lateness_s * SECOND_US, bounds_from=seq_bounds(spark, data_dir))


def keyed_window_late_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and 3-second window, the on-time members; late rows leave through
    ``keyed_late_rows``."""
    on_time = classified(spark, data_dir).where(F.col("status") == "on_time")
    return on_time.groupBy("key", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"), F.sort_array(F.collect_list("event_time")).alias("members"),
    )


# Common table expressions of the lateness SQL: the watermark before each row (over all keys,
# 10 s delay), its 3-second window, and its status with no and with 5 s allowed lateness.
_CLASSIFIED_SQL = """
, marked AS (
  SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS wm,
         make_timestamp((epoch_us(event_time) // 3000000) * 3000000) AS window_start
  FROM keyed
), classified AS (
  SELECT *, window_start + INTERVAL 3 SECOND AS window_end,
         CASE WHEN wm IS NULL OR epoch_us(wm) < epoch_us(window_start) + 3000000 - 1000 THEN 'on_time'
              WHEN epoch_us(wm) < epoch_us(window_start) + 3000000 - 1000 + 5000000 THEN 'allowed'
              ELSE 'late' END AS status5,
         CASE WHEN wm IS NULL OR epoch_us(wm) < epoch_us(window_start) + 3000000 - 1000 THEN 'on_time'
              ELSE 'late' END AS status0
  FROM marked
)
"""

KEYED_WINDOW_LATE_CAPTURE_SQL = _with_rows("").rstrip() + _CLASSIFIED_SQL + """
SELECT key, window_start, window_end, count(*) AS cnt, list(event_time ORDER BY event_time) AS members
FROM classified WHERE status0 = 'on_time' GROUP BY ALL
"""


def keyed_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose 3-second window had closed when they arrived, with the watermark then."""
    late = classified(spark, data_dir).where(F.col("status") == "late")
    return late.select("seq", "key", "event_time", "window_start", "watermark")


KEYED_LATE_ROWS_SQL = _with_rows("").rstrip() + _CLASSIFIED_SQL + """
SELECT seq, key, event_time, window_start, wm AS watermark FROM classified WHERE status0 = 'late'
"""


def keyed_allowed_lateness(spark: SparkSession, data_dir: str, lateness_s: int = 5) -> DataFrame:
    """Each row's status: on time, allowed late (its window fires again) or late."""
    out = classified(spark, data_dir, lateness_s=lateness_s)
    return out.select("seq", "key", "window_start", "status")


KEYED_ALLOWED_LATENESS_SQL = _with_rows("").rstrip() + _CLASSIFIED_SQL + """
SELECT seq, key, window_start, status5 AS status FROM classified
"""


def keyed_window_firings(spark: SparkSession, data_dir: str, lateness_s: int = 5) -> DataFrame:
    """Every result of the keyed 3-second windows: the one at closing, and a corrected one for
    each allowed late row.

    The watermark never falls, so a window's on-time rows all come before its allowed ones, and
    the rows that a corrected result covers are those up to the row that caused it.
    """
    window = ["key", "window_start", "window_end"]
    kept = classified(spark, data_dir, lateness_s=lateness_s).where("status <> 'late'")
    closing = kept.where("status = 'on_time'").groupBy(*window).agg(F.count(F.lit(1)).alias("cnt")).select(
        *window, F.lit(1).alias("firing"), F.lit(None).cast("long").alias("cause_seq"), "cnt")
    allowed = F.when(F.col("status") == "allowed", 1)
    counted = keyed_scan(kept, ["key", "window_start"], ["seq"], [running_count("cnt"), running_count("again", allowed)],
                         bounds_from=seq_bounds(spark, data_dir))
    closed_before = (F.col("cnt") > F.col("again")).cast("int")
    corrected = counted.where("status = 'allowed'").select(
        *window, (F.col("again") + closed_before).cast("int").alias("firing"), F.col("seq").alias("cause_seq"), "cnt")
    return closing.unionByName(corrected)


KEYED_WINDOW_FIRINGS_SQL = _with_rows("").rstrip() + _CLASSIFIED_SQL + """
, fired AS (
  SELECT key, window_start, window_end, NULL::BIGINT AS cause_seq, count(*) AS cnt
  FROM classified WHERE status5 = 'on_time' GROUP BY ALL
  UNION ALL
  SELECT a.key, a.window_start, a.window_end, a.seq, count(*)
  FROM classified a JOIN classified b ON a.key = b.key AND a.window_start = b.window_start
  WHERE a.status5 = 'allowed' AND (b.status5 = 'on_time' OR b.status5 = 'allowed' AND b.seq <= a.seq)
  GROUP BY ALL
)
SELECT key, window_start, window_end,
       CAST(row_number() OVER (PARTITION BY key, window_start ORDER BY cause_seq NULLS FIRST) AS INTEGER) AS firing,
       cause_seq, cnt
FROM fired
"""


def keyed_watermark_delay_comparison(spark: SparkSession, data_dir: str, delays_s: tuple[int, ...] = (0, 2, 3, 10)) -> DataFrame:
    """What each watermark delay would cost: late rows, and 3-second windows short of rows or lost.

    One pass counts the late rows of every window under all delays at once.
    """
    marked = classified(spark, data_dir, delay_s=0)

    def late(delay_s: int) -> Column:
        watermark = F.timestamp_micros(F.unix_micros("watermark") - F.lit(delay_s * SECOND_US))
        return F.count(F.when(lateness_status(watermark, "window_end") == "late", 1))

    per_window = marked.groupBy("key", "window_start").agg(
        F.count(F.lit(1)).alias("rows"), F.array(*map(late, delays_s)).alias("late"))
    by_delay = per_window.select("rows", F.posexplode("late").alias("at", "late"))
    return by_delay.groupBy(F.element_at(F.array(*map(F.lit, delays_s)), F.col("at") + 1).alias("delay_s")).agg(
        F.sum(F.col("rows") - F.col("late")).alias("on_time"), F.sum("late").alias("late"),
        F.count(F.lit(1)).alias("windows"), F.count_if(F.col("late") > 0).alias("short_windows"),
        F.count_if(F.col("late") == F.col("rows")).alias("lost_windows"),
    )


KEYED_WATERMARK_DELAY_COMPARISON_SQL = _with_rows("""
, marked AS (
  SELECT key, epoch_us(event_time) // 3000000 * 3000000 AS start_us,
         max(epoch_us(event_time)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_us
  FROM keyed
), per_window AS (
  SELECT delay_s, key, start_us, count(*) AS n,
         count(*) FILTER (WHERE before_us - delay_s * 1000000 >= start_us + 3000000 - 1000) AS late
  FROM marked, (SELECT unnest([0, 2, 3, 10]) AS delay_s) GROUP BY ALL
)
SELECT delay_s, CAST(sum(n - late) AS BIGINT) AS on_time, CAST(sum(late) AS BIGINT) AS late, count(*) AS windows,
       count(*) FILTER (WHERE late > 0) AS short_windows, count(*) FILTER (WHERE late = n) AS lost_windows
FROM per_window GROUP BY delay_s
""")


def keyed_late_rate_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of event time: rows on time, allowed late and late (5 s allowed lateness)."""
    out = classified(spark, data_dir, lateness_s=5).withColumn("hour_start", F.date_trunc("hour", "event_time"))
    return out.groupBy("hour_start").agg(
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in ("on_time", "allowed", "late")]
    )


KEYED_LATE_RATE_PER_HOUR_SQL = _with_rows("").rstrip() + _CLASSIFIED_SQL + """
SELECT date_trunc('hour', event_time) AS hour_start,
       count(*) FILTER (WHERE status5 = 'on_time') AS on_time,
       count(*) FILTER (WHERE status5 = 'allowed') AS allowed,
       count(*) FILTER (WHERE status5 = 'late') AS late
FROM classified GROUP BY ALL
"""

HOP_SQL = """
SELECT window.start AS window_start, window.end AS window_end, count(1) AS cnt
FROM {view} GROUP BY window(event_time, '{size}', '{slide}')
"""


def keyed_hop_sql_count(spark: SparkSession, data_dir: str, slide: str = "2 seconds",
                        size: str = "4 seconds") -> DataFrame:
    """SQL hopping windows (slide first, then size, as HOP takes them): rows per window,
    over all keys."""
    view = f"keyed_rows_{uuid.uuid4().hex[:8]}"
    register_table(rows(spark, data_dir), view)
    return spark.sql(HOP_SQL.format(view=view, size=size, slide=slide))


KEYED_HOP_SQL_COUNT_SQL = _with_rows("""
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 4) * 1000000) AS window_end, count(*) AS cnt
FROM (SELECT unnest([e - e % 2, e - e % 2 - 2]) AS s FROM (SELECT epoch_ms(event_time) // 1000 AS e FROM keyed))
GROUP BY s
""")


def keyed_tumble_offset(spark: SparkSession, data_dir: str, size_s: int = 5, offset_s: int = 2) -> DataFrame:
    """Rows per key in tumbling windows shifted by an offset (reduced modulo the size)."""
    offset = windows.reduce_offset(offset_s, size_s)
    return windows.time_windows(rows(spark, data_dir), ["key"], "event_time", f"{size_s} seconds",
                                offset=f"{offset} seconds")


KEYED_TUMBLE_OFFSET_SQL = _with_rows("""
SELECT key, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 5) * 1000000) AS window_end, count(*) AS cnt
FROM (SELECT key, e - ((e - 2) % 5 + 5) % 5 AS s FROM (SELECT key, epoch_ms(event_time) // 1000 AS e FROM keyed))
GROUP BY key, s
""")


def keyed_window_all_contents(spark: SparkSession, data_dir: str, size: str = "3 seconds") -> DataFrame:
    """Unkeyed windows over all rows: bounds, row count and members (key, event_time)
    sorted by time and key."""
    member = F.struct(F.col("event_time"), F.col("key"))
    out = windows.time_windows(rows(spark, data_dir), [], "event_time", size, aggs=[
        F.count(F.lit(1)).alias("cnt"), F.sort_array(F.collect_list(member)).alias("_m"),
    ])
    members = F.transform("_m", lambda m: F.struct(m["key"].alias("key"), m["event_time"].alias("event_time")))
    return out.select("window_start", "window_end", "cnt", members.alias("members"))


KEYED_WINDOW_ALL_CONTENTS_SQL = _with_rows("""
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 3) * 1000000) AS window_end, count(*) AS cnt,
       list(struct_pack(key := key, event_time := event_time) ORDER BY event_time, key COLLATE "C") AS members
FROM (SELECT key, event_time, (epoch_ms(event_time) // 1000) // 3 * 3 AS s FROM keyed) GROUP BY s
""")
