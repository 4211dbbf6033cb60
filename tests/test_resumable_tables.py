"""Tables that streams keep up to date: any cut of the input into micro-batches and any restart
leave what one pass over all rows gives."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from keyflow.operators.keyed_scan import keyed_scan, last_n, max_before, previous, running_count, running_min, running_sum
from keyflow.plans import hourly_corrections, sensor_feed, student_history
from keyflow.streaming.runner import table_stream
from pyspark.sql import functions as F
from tests.compare import rows_of

START = datetime(2024, 3, 1, 23, 30, tzinfo=timezone.utc)


def in_pieces(spark, folder, rows, schema, cuts, run):
    """Let ``rows`` arrive in pieces, one file each, and restart the job after every second one."""
    bounds = [0, *cuts, len(rows)]
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        spark.createDataFrame(rows[a:b], schema).coalesce(1).write.mode("append").parquet(folder)
        if i % 2 or b == len(rows):
            run(table_stream(spark, folder, max_files_per_trigger=1))


def test_keyed_scan_continues_earlier_input(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice(["a", "a", "b", None]), draw.choice([None, 1.0, 2.0, 3.0])) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, k string, v double")
    scans = [previous("p", F.col("v")), running_min("m", F.col("v")), running_count("n"), running_sum("s", F.col("v")), last_n("l", F.coalesce("v", F.lit(0.0)), 3)]
    whole = keyed_scan(df, ["k"], ["seq"], scans)
    first = keyed_scan(df.where("seq < 200"), ["k"], ["seq"], scans)
    reached = first.groupBy("k").agg(
        F.max_by(F.struct(F.col("v").alias("v")), "seq").alias("p"), F.min("m").alias("m"), F.max("n").alias("n"), F.max_by("s", "seq").alias("s"),
        F.max_by("l", "seq").alias("l"),
    )
    second = keyed_scan(df.where("seq >= 200"), ["k"], ["seq"], scans, before=reached)
    assert rows_of(second) == rows_of(whole.where("seq >= 200"))
    late = keyed_scan(df.where("seq >= 200"), [], ["seq"], [max_before("x", F.col("seq"))], before=spark.createDataFrame([(500,)], "x long"))
    assert {r.x for r in late.collect()} == {500}


def sensor_lines(draw, n=400):
    """Made-up lines with repeats, late times and lines that do not parse."""
    rows = []
    for seq in range(n):
        t = START + timedelta(seconds=30 * seq)
        line = f"{draw.choice([1, 1, 2, 3])} {draw.randrange(100, 400) / 10} {int(t.timestamp()) - draw.choice([0, 0, 0, 5, 900, 5000, 20000])}"
        rows.append((seq, t, draw.choice([line] * 8 + ["broken", rows[-draw.randrange(1, 60)][2] if len(rows) > 60 else line])))
    return rows


LINES = "seq long, received_at timestamp, line string"


@pytest.mark.parametrize("cuts", [[], [1, 2, 150, 151, 300], [60, 200]])
def test_sensor_feed_equals_a_plain_loop(spark, tmp_path, cuts):
    rows = sensor_lines(random.Random(len(cuts)))
    path = str(tmp_path / "feed")
    in_pieces(spark, str(tmp_path / "in"), rows, LINES, cuts, lambda lines: sensor_feed.run_sensor_feed(lines, path, str(tmp_path / "c")))
    seen, last, hours, alerts = set(), {}, {}, []
    for seq, t, line in rows:
        if line == "broken":
            continue
        sensor, value, ts = int(line.split()[0]), float(line.split()[1]), int(line.split()[2])
        hour = hours.setdefault((sensor, t.replace(minute=0, second=0)), [[], 0, 0])
        if (sensor, value, ts) in seen:
            hour[1] += 1
            continue
        seen.add((sensor, value, ts))
        if sensor in last and abs(value - last[sensor]) > 5.0:
            hour[2] += 1
            alerts.append((seq, sensor, last[sensor], value))
        last[sensor] = value
        hour[0].append(value)
    expected = {k: (len(v), again, jumps, min(v, default=None), max(v, default=None)) for k, (v, again, jumps) in hours.items()}
    found = sensor_feed.hourly_report(spark, path).collect()
    assert {(r.sensor_id, r.hour_start.astimezone(timezone.utc)): (r.readings, r.resends, r.jumps, r.min_temp, r.max_temp) for r in found} == expected
    assert all(r.avg_temp is None or abs(r.avg_temp - sum(v) / len(v)) < 1e-9 for r in found for v in [hours[r.sensor_id, r.hour_start.astimezone(timezone.utc)][0]])
    assert sorted((r.seq, r.sensor_id, r.previous, r.current) for r in spark.read.parquet(f"{path}/alerts").collect()) == alerts
    assert spark.read.parquet(f"{path}/quarantine").count() == sum(line == "broken" for *_, line in rows)


@pytest.mark.parametrize("cuts", [[], [1, 130, 131, 280]])
def test_hourly_corrections_equal_a_plain_loop(spark, tmp_path, cuts):
    rows = sensor_lines(random.Random(9))
    path = str(tmp_path / "hours")
    in_pieces(spark, str(tmp_path / "in"), rows, LINES, cuts, lambda lines: hourly_corrections.run_hourly_corrections(lines, path, str(tmp_path / "c")))
    newest, hours, corrections = None, {}, []
    for seq, _, line in rows:
        if line == "broken":
            continue
        sensor, value, ts = int(line.split()[0]), float(line.split()[1]), int(line.split()[2])
        hour = hours.setdefault((sensor, ts // 3600), [0, 0, 0])
        past = -1 if newest is None else newest - 10 - (ts // 3600 + 1) * 3600
        newest = ts if newest is None else max(newest, ts)
        hour[0] += past < 0
        hour[1] += past < 3600
        hour[2] += past >= 3600
        if 0 <= past < 3600:
            corrections.append((seq, sensor, ts // 3600, hour[1]))
    found = hourly_corrections.hourly_results(spark, path).collect()
    assert {(r.sensor_id, int(r.hour_start.timestamp()) // 3600): [r.first_cnt, r.final_cnt, r.late] for r in found} == hours
    assert sorted((r.seq, r.sensor_id, r.hour, r.cnt) for r in spark.read.parquet(f"{path}/corrections").collect()) == corrections
    published = [(r.sensor_id, r.hour, r.cnt) for r in spark.read.parquet(f"{path}/results").collect()]
    closed = [(s, h, n) for (s, h), (n, *_) in hours.items() if n and (h + 1) * 3600 <= newest - 10]
    assert sorted(published) == sorted(closed) and closed
    assert spark.read.parquet(f"{path}/late").count() == sum(late for *_, late in hours.values()) > 0


@pytest.mark.parametrize("cuts", [[], [1, 90, 91, 200]])
def test_record_history_equals_a_plain_loop(spark, tmp_path, cuts):
    draw, path = random.Random(3), str(tmp_path / "history")
    rows = [(3 * i, draw.choice([1, 1, 2, 3, None]), draw.choice(["Ann", "ann", None]), draw.choice([20, 20, None]), "class-01") for i in range(300)]
    in_pieces(spark, str(tmp_path / "in"), rows, "seq long, id int, name string, age int, class_name string", cuts,
              lambda records: student_history.update_record_history(records, path, str(tmp_path / "c")))
    versions = {}
    for seq, who, *fields in rows:
        own = versions.setdefault(who, [])
        if own and own[-1][0] == fields:
            own[-1][2] += 1
        else:
            own.append([fields, seq, 1])
    expected = [
        (who, i + 1, *fields, seq, own[i + 1][1] if i + 1 < len(own) else None, n)
        for who, own in versions.items() if who is not None for i, (fields, seq, n) in enumerate(own)
    ]
    assert sorted(map(tuple, student_history.record_history(spark, path).collect()), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])
