"""Jobs without exact SQL: the rise alert against a plain sequential scan, composed
summaries against their parts, and approximations against their error bounds."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyflow.plans import sensors, students, text, traces
from tests.compare import sql_rows

INTERVAL = dt.timedelta(seconds=10)


def rise_alerts_by_scan(data_dir):
    """One pass over all readings in seq order, keeping each sensor's state and timer."""
    _, readings = sql_rows(data_dir, sensors.SENSOR_READINGS_SQL + " ORDER BY seq")
    readings.sort(key=lambda r: r[0])
    state, out = {}, []
    for seq, sensor, temp, _ts, clock in readings:
        prev, timer = state.get(sensor, (0.0, None))
        if timer and timer[1] + INTERVAL <= clock:
            out.append((sensor, timer[0], timer[1], timer[1] + INTERVAL))
            timer = None
        if temp > prev and timer is None:
            timer = (seq, clock)
        elif temp < prev:
            timer = None
        state[sensor] = (temp, timer)
    out += [(s, t[0], t[1], t[1] + INTERVAL) for s, (_, t) in state.items() if t]
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rise_alert_equals_sequential_scan(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = sorted(tuple(r) for r in sensors.sensor_rise_alert(spark, data_dir).collect())
    assert got == rise_alerts_by_scan(data_dir)


def test_daily_summary_adds_up(spark, sf001):
    summary = sensors.sensor_alert_daily_summary(spark, sf001)
    totals = summary.agg(F.sum("jumps"), F.sum("rises"), F.sum("lows")).collect()[0]
    assert totals[0] == sensors.sensor_jump_alert(spark, sf001).count()
    assert totals[1] == sensors.sensor_rise_alert(spark, sf001).count()
    low = sensors.readings(spark, sf001).where(~(F.col("temperature") > 30.0)).count()
    assert totals[2] == low
    assert summary.groupBy("sensor_id", "day").count().where("count > 1").count() == 0


def test_labelled_outputs_keep_counts(spark, sf001):
    out = sensors.labelled_alert_outputs(spark, sf001)
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts["jump"] == sensors.sensor_jump_alert(spark, sf001).count()
    assert counts["rise"] == sensors.sensor_rise_alert(spark, sf001).count()
    assert counts["low"] == sensors.readings(spark, sf001).where("NOT temperature > 30.0").count()


def test_quarantine_partitions_input(spark, odd):
    accepted = sensors.sensor_line_parse(spark, odd).select("seq")
    rejected = sensors.sensor_line_quarantine(spark, odd).select("seq")
    everything = sensors.lines(spark, odd).select("seq")
    assert accepted.count() + rejected.count() == everything.count()
    assert accepted.intersect(rejected).count() == 0


def test_fail_fast_parse_stops(spark, odd):
    with pytest.raises(Exception, match="unparsable sensor line"):
        sensors.sensor_line_parse_strict(spark, odd).collect()


def test_word_frequency_sketch_bounds(spark, sf001):
    exact = {r.word: r["count"] for r in text.batch_word_count(spark, sf001).collect()}
    approx = {r.word: r.approx_count for r in text.approx_word_frequencies(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    total = sum(exact.values())
    assert all(approx[w] >= c for w, c in exact.items())
    close = sum(1 for w, c in exact.items() if approx[w] - c <= 0.001 * total)
    assert close >= 0.99 * len(exact)


def test_distinct_users_estimate(spark, sf001):
    _, exact = sql_rows(sf001, """
        SELECT date_trunc('hour', make_timestamp(ts * 1000)) AS h, count(*) AS events, count(DISTINCT user_id) AS users
        FROM user_traces GROUP BY ALL""")
    got = {r.hour_start: (r.events, r.approx_users) for r in traces.approx_distinct_users_per_hour(spark, sf001).collect()}
    assert len(got) == len(exact)
    for hour, events, users in exact:
        e, a = got[hour]
        assert e == events
        assert abs(a - users) <= (2 if users < 40 else 0.05 * users)


def test_temperature_quantiles_rank_error(spark, sf001):
    _, readings = sql_rows(sf001, sensors.SENSOR_READINGS_SQL)
    temps = {}
    for _seq, sensor, temp, _ts, _clock in readings:
        temps.setdefault(sensor, []).append(temp)
    got = {r.sensor_id: r for r in sensors.approx_sensor_temperature_quantiles(spark, sf001).collect()}
    for sensor, values in temps.items():
        values.sort()
        n = len(values)
        row = got[sensor]
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.95, row.p95)):
            target = max(1, math.ceil(q * n - 1e-9))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert any(abs(r - target) <= max(1, 0.01 * n) for r in ranks), (sensor, q, est)


def test_csv_export_round_trip_keeps_odd_values(spark, odd):
    out = Counter(tuple(r) for r in students.student_csv_export(spark, odd).collect())
    _, want = sql_rows(odd, "SELECT name, age FROM student_rows WHERE id > 3")
    assert out == Counter(want)
    assert any(name and name != name.strip() for name, _ in out)
