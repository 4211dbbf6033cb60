"""Jobs over typed user traces (``user_traces``): event time in epoch milliseconds,
watermarks, sliding and session windows, and per-hour distinct users."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import windows
from keyflow.operators.watermarks import watermark_before
from keyflow.operators.window_rows import apply_to_windows
from keyflow.session import ship_by_value
from keyflow.sources.tables import read_table

ship_by_value(__name__)

SECOND_US = 1_000_000


def traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_traces").withColumn("event_time", F.timestamp_millis("ts"))


def seq_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_traces").select("seq")


def trace_bounded_watermark(spark: SparkSession, data_dir: str, delay_ms: int = 3000) -> DataFrame:
    """Every trace with the bounded-disorder watermark before it (largest earlier ts over all
    users minus the delay) and whether it is at or behind that watermark."""
    marked = watermark_before(traces(spark, data_dir), "event_time", delay_ms * 1000,
                              bounds_from=seq_bounds(spark, data_dir))
    behind = F.coalesce(F.col("event_time") <= F.col("watermark"), F.lit(False))
    return marked.select("seq", "user_id", "event_time", "watermark", behind.alias("behind"))


TRACE_BOUNDED_WATERMARK_SQL = """
SELECT seq, user_id, make_timestamp(ts * 1000) AS event_time, make_timestamp((wm - 3000) * 1000) AS watermark,
       coalesce(ts <= wm - 3000, false) AS behind
FROM (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM user_traces)
"""


def trace_ascending_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trace with the ascending-time watermark before it (largest earlier ts minus
    1 ms) and whether its ts is below an earlier one, breaking the ascending promise."""
    marked = watermark_before(traces(spark, data_dir), "event_time", 1000, bounds_from=seq_bounds(spark, data_dir))
    # watermark + 1 ms is the largest earlier time; a smaller ts is out of order.
    out_of_order = F.coalesce(
        F.unix_micros("event_time") < F.unix_micros("watermark") + F.lit(1000), F.lit(False))
    return marked.select("seq", "user_id", "event_time", "watermark", out_of_order.alias("out_of_order"))


TRACE_ASCENDING_WATERMARK_SQL = """
SELECT seq, user_id, make_timestamp(ts * 1000) AS event_time, make_timestamp((wm - 1) * 1000) AS watermark,
       coalesce(ts < wm, false) AS out_of_order
FROM (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM user_traces)
"""


def trace_type_tumble_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type and hour: events and distinct users (batch form of the stream job)."""
    kept = traces(spark, data_dir).where(F.col("event_type").isNotNull())
    return windows.time_windows(kept, ["event_type"], "event_time", "1 hour", aggs=[
        F.count(F.lit(1)).alias("cnt"), F.count_distinct("user_id").alias("users"),
    ])


TRACE_TYPE_TUMBLE_COUNTS_SQL = """
SELECT event_type, make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       count(*) AS cnt, count(DISTINCT user_id) AS users
FROM (SELECT *, ts // 3600000 AS h FROM user_traces WHERE event_type IS NOT NULL) GROUP BY event_type, h
"""


def user_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per user in 15-second windows sliding every 5 seconds. A window offset of a
    whole number of slides (such as 5 minutes) reduces to zero."""
    kept = traces(spark, data_dir).where(F.col("user_id").isNotNull())
    offset = windows.reduce_offset(300, 5)
    return windows.time_windows(kept, ["user_id"], "event_time", "15 seconds", "5 seconds",
                                offset=f"{offset} seconds")


USER_SLIDING_WINDOW_SQL = """
SELECT user_id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 15000) * 1000) AS window_end, count(*) AS cnt
FROM (SELECT user_id, unnest([b, b - 5000, b - 10000]) AS s
      FROM (SELECT user_id, ts - ts % 5000 AS b FROM user_traces WHERE user_id IS NOT NULL))
GROUP BY user_id, s
"""


def user_session_window(spark: SparkSession, data_dir: str, gap_s: int = 10) -> DataFrame:
    """Sessions per user: events at most ``gap_s`` apart in event time share a session."""
    kept = traces(spark, data_dir).where(F.col("user_id").isNotNull())
    return windows.sessions(kept, "user_id", "event_time", gap_s * SECOND_US)


USER_SESSION_WINDOW_SQL = """
WITH t AS (SELECT user_id, ts, seq FROM user_traces WHERE user_id IS NOT NULL),
f AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) <= 10000 THEN 0 ELSE 1 END AS n FROM t),
s AS (SELECT *, sum(n) OVER (PARTITION BY user_id ORDER BY ts, seq) AS sid FROM f)
SELECT user_id, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp((max(ts) + 10000) * 1000) AS session_end,
       count(*) AS cnt
FROM s GROUP BY user_id, sid
"""


def steps_of_session(session: tuple, events: Iterator[tuple[int, int, int]]) -> Iterator[tuple[str, int, int, int]]:
    """(user, type, next type, milliseconds between) of each event but a session's first."""
    for (_, before, left), (_, after, reached) in pairwise(events):
        yield session[0], before, after, reached - left


def trace_type_transitions(spark: SparkSession, data_dir: str, gap_s: int = 10) -> DataFrame:
    """How often one event type follows another within the sessions of a user, how soon, and
    with what share of all steps from that type. Events without a user or type do not count."""
    kept = traces(spark, data_dir).where("user_id is not null and event_type is not null")
    events = windows.with_session_numbers(kept, "user_id", "event_time", gap_s * SECOND_US)
    steps = apply_to_windows(
        events.select("user_id", "_sid", "seq", "event_type", "ts"), ["user_id", "_sid"], ["ts", "seq"], steps_of_session,
        "user_id string, from_type int, to_type int, gap_ms long",
    )
    by_user = steps.groupBy("from_type", "to_type", "user_id").agg(F.count("*").alias("n"), F.sum("gap_ms").alias("gap"))
    pairs = by_user.groupBy("from_type", "to_type").agg(F.sum("n").alias("steps"), F.count("*").alias("users"), F.sum("gap").alias("gap"))
    from_all = pairs.groupBy("from_type").agg(F.sum("steps").alias("all"))
    return pairs.join(from_all, "from_type").select(
        "from_type", "to_type", "steps", "users", (F.col("gap") / F.col("steps") / 1000).alias("avg_gap_s"), (F.col("steps") / F.col("all")).alias("share")
    )


TRACE_TYPE_TRANSITIONS_SQL = """
WITH t AS (SELECT *, lag(ts) OVER w AS before, lag(event_type) OVER w AS from_type FROM user_traces
           WHERE user_id IS NOT NULL AND event_type IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT from_type, event_type AS to_type, count(*) AS steps, count(DISTINCT user_id) AS users, avg(ts - before) / 1000 AS avg_gap_s,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
FROM t WHERE ts - before <= 10000 GROUP BY from_type, event_type
"""


def approx_distinct_users_per_hour(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per hour of event time: exact event count and a HyperLogLog++ estimate of distinct
    users (relative standard deviation ``rsd``), merged from map-side sketches."""
    hourly = traces(spark, data_dir).withColumn("hour_start", F.date_trunc("hour", "event_time"))
    return hourly.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", rsd).alias("approx_users"),
    )
