"""Small hand-built inputs with known answers: ties, peers, thresholds, timers, lateness
and window boundaries. Rows are listed in arrival order; seq is 1, 2, 3 ..."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyflow.operators import rolling, windows
from keyflow.operators.watermarks import classify_lateness

UTC = dt.timezone.utc


def ts(s: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(s, UTC).replace(tzinfo=None)


def students(spark):
    rows = [(1, "jack", 20, "A", 100), (2, "lala", 18, "B", 101), (3, "tom", 17, "A", 104),
            (4, "mack", 17, "A", 104), (5, "jerry", 19, "B", 105), (6, "amy", 21, "A", 111)]
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)],
                                 "seq long, id int, name string, age int, class_name string, ts long")


def by_seq(df, *cols):
    return [tuple(r) for r in df.orderBy("seq").select(*cols).collect()]


def test_rolling_extremes(spark):
    df = students(spark)
    fields = ["id", "name", "age", "ts"]
    assert [r[0] for r in by_seq(rolling.rolling_min_by(df, "class_name", "age", fields), "best.id")] == [1, 2, 3, 3, 2, 3]
    assert [r[0] for r in by_seq(rolling.rolling_max_by(df, "class_name", "age", fields), "best.id")] == [1, 2, 1, 1, 5, 6]
    mins = rolling.rolling_min_with_first(df, "class_name", "age", ["id", "name"])
    assert by_seq(mins, "first.id", "min_value") == [(1, 20), (2, 18), (1, 17), (1, 17), (2, 18), (1, 17)]
    red = rolling.rolling_reduce(df, "class_name", largest=["id", "name"], smallest=["age"])
    assert by_seq(red, "id", "name", "age") == [(1, "jack", 20), (2, "lala", 18), (3, "tom", 17),
                                               (4, "tom", 17), (5, "lala", 18), (6, "tom", 17)]


def test_over_running_range_peers(spark):
    out = rolling.over_running_range(students(spark), "class_name", "ts", ["age"])
    assert by_seq(out, "cnt", "sum_age") == [(1, 20), (1, 18), (3, 54), (3, 54), (2, 37), (4, 75)]


def test_tumbling_sql_window(spark):
    df = students(spark).withColumn("et", F.timestamp_seconds("ts"))
    out = windows.time_windows(df, ["class_name"], "et", "5 seconds",
                               aggs=[F.count(F.lit(1)).alias("cnt"), F.sum("age").alias("s")])
    got = sorted((r.class_name, r.cnt, r.s, r.window_start, r.window_end) for r in out.collect())
    assert got == [("A", 1, 21, ts(110), ts(115)), ("A", 3, 54, ts(100), ts(105)),
                   ("B", 1, 18, ts(100), ts(105)), ("B", 1, 19, ts(105), ts(110))]


def test_retract_changelog(spark):
    rows = [(1, "Ines", 31), (2, "Omar", 31), (3, "Yuki", 27), (4, "Pavel", 31), (5, "Ada", 27)]
    df = spark.createDataFrame(rows, "seq long, name string, age int").withColumn("id", F.col("seq"))
    out = rolling.retract_changelog(df, "age", "id")
    got = [(r.is_add, r.age, r.cnt) for r in out.orderBy("seq", "is_add").collect()]
    assert got == [(True, 31, 1), (False, 31, 1), (True, 31, 2), (True, 27, 1), (False, 31, 2),
                   (True, 31, 3), (False, 27, 1), (True, 27, 2)]


def sensors(spark):
    rows = [(1, 30.0, 0), (1, 35.0, 4), (2, -1.0, 5), (1, 35.0, 8), (1, 41.0, 12), (1, 20.0, 15), (2, 2.0, 16)]
    return spark.createDataFrame([(i + 1, k, v, ts(c)) for i, (k, v, c) in enumerate(rows)],
                                 "seq long, sensor_id int, temperature double, received_at timestamp")


def test_late_rows_batch_rule(spark):
    times = [0, 2, 12, 1, 13, 2, 18, 1]
    df = spark.createDataFrame([(i + 1, "k", ts(1573557900 + t)) for i, t in enumerate(times)],
                               "seq long, key string, event_time timestamp")
    plain = classify_lateness(df, "event_time", 3_000_000, 10_000_000)
    assert [r.status for r in plain.orderBy("seq").collect()] == ["on_time"] * 5 + ["late", "on_time", "late"]
    lenient = classify_lateness(df, "event_time", 3_000_000, 10_000_000, 5_000_000)
    assert [r.status for r in lenient.orderBy("seq").collect()] == ["on_time"] * 5 + ["allowed", "on_time", "late"]


def test_session_hop_and_offset_windows(spark):
    df = spark.createDataFrame([(1, "u", ts(100)), (2, "u", ts(110)), (3, "u", ts(121))],
                               "seq long, k string, t timestamp")
    s = windows.sessions(df, "k", "t", 10_000_000)
    assert sorted((r.session_start, r.session_end, r.cnt) for r in s.collect()) == [(ts(100), ts(120), 2), (ts(121), ts(131), 1)]
    hop = spark.createDataFrame([(ts(100),), (ts(101),), (ts(103),)], "t timestamp")
    h = windows.time_windows(hop, [], "t", "4 seconds", "2 seconds")
    assert sorted((r.window_start, r.cnt) for r in h.collect()) == [(ts(98), 2), (ts(100), 3), (ts(102), 1)]
    one = spark.createDataFrame([(ts(6),)], "t timestamp")
    # Sizes that are no multiple of the slide, offsets, times before 1970 and none.
    times = spark.createDataFrame([(ts(t),) for t in range(-40, 40, 3)] + [(None,)], "t timestamp")
    for size, slide, offset in ((6, 4, 3), (7, 2, 1), (15, 5, 0), (5, 5, 1)):
        panes = windows.sliding_windows(times, [], "t", size, slide, {"cnt": (F.sum, F.lit(1))}, offset)
        plain = windows.time_windows(times, [], "t", f"{size} seconds", f"{slide} seconds", f"{offset} seconds")
        assert sorted(panes.collect()) == sorted(plain.collect())
    o = windows.time_windows(one, [], "t", "5 seconds", offset=f"{windows.reduce_offset(2, 5)} seconds")
    assert [(r.window_start, r.window_end) for r in o.collect()] == [(ts(2), ts(7))]


def test_count_windows(spark):
    df = spark.createDataFrame([(i, 1, float(i)) for i in range(1, 18)], "seq long, k int, v double")
    sliding = windows.count_windows(df, "k", "v", 10, 5)
    assert sorted((r.end_seq, r.cnt, r.sum) for r in sliding.collect()) == [(5, 5, 15.0), (10, 10, 55.0), (15, 10, 105.0)]
    tumbling = windows.count_windows(df, "k", "v", 10)
    assert [(r.fire_no, r.end_seq, r.sum) for r in tumbling.collect()] == [(1, 10, 55.0)]
    odd = windows.count_windows(df, "k", "v", 4, 6)
    assert sorted((r.end_seq, r.cnt, r.sum) for r in odd.collect()) == [(6, 4, 18.0), (12, 4, 42.0)]
