"""Keyed value, list and map state on streams equal their batch forms."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from keyflow.streaming.runner import run_available


def _readings(spark, folder, files=4, per_file=60, seed=9):
    """Made-up readings written as several Parquet files that stream in arrival order."""
    rnd = random.Random(seed)
    seq = 0
    for f in range(files):
        rows = []
        for _ in range(per_file):
            seq += 1
            rows.append((seq, 1 if rnd.random() < 0.5 else rnd.randint(2, 5), round(rnd.uniform(-5, 40), 1), rnd.randint(0, 23)))
        spark.createDataFrame(rows, "seq long, sensor_id int, temperature double, hour int") \
            .coalesce(1).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def _run(df, path, ckpt):
    run_available(df.writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", ckpt).outputMode("append"))


def _stream(spark, folder):
    return spark.readStream.schema("seq long, sensor_id int, temperature double, hour int") \
        .option("maxFilesPerTrigger", "1").parquet(folder)


def test_changelog_and_running_sum_streams(spark, tmp_path):
    from keyflow.operators import rolling
    from keyflow.operators.windows import running_total
    from keyflow.streaming.stateful import retract_changelog_stream, running_sum_stream

    batch = _readings(spark, str(tmp_path / "in"), seed=6)
    log = retract_changelog_stream(_stream(spark, str(tmp_path / "in")), "sensor_id")
    _run(log, str(tmp_path / "log"), str(tmp_path / "ckpt1"))
    got = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "log")).select("seq", "is_add", "sensor_id", "cnt").collect())
    want = rolling.retract_changelog(batch, "sensor_id", "seq").select("seq", "is_add", "sensor_id", "cnt")
    assert got == sorted(tuple(r) for r in want.collect())
    sums = running_sum_stream(_stream(spark, str(tmp_path / "in")), "sensor_id", "temperature", ["seq"])
    _run(sums, str(tmp_path / "sum"), str(tmp_path / "ckpt2"))
    got = {r.seq: r.total for r in spark.read.parquet(str(tmp_path / "sum")).collect()}
    for r in running_total(batch, "sensor_id", "temperature").collect():
        assert abs(got[r.seq] - r.total) < 1e-6


def test_delimited_fields(spark):
    from keyflow.functions.parsing import delimited_fields
    from keyflow.sources.collection import from_rows

    df = from_rows(spark, [("1,jack,20",), ("2,lala",), ("x,tom,3",), ("4,amy,19,extra",)], "line string")
    parsed = df.select(delimited_fields("line", ",", [("id", "int"), ("name", "string"), ("age", "int")]).alias("p"))
    got = [(r.p.ok, r.p.id, r.p.name, r.p.age) for r in parsed.collect()]
    assert got == [(True, 1, "jack", 20), (False, 2, "lala", None), (False, None, "tom", 3), (True, 4, "amy", 19)]


def test_rolling_extreme_reduce_and_count_window_streams(spark, tmp_path):
    from keyflow.operators import rolling, windows
    from keyflow.streaming.stateful import count_windows_stream, rolling_extreme_stream, rolling_reduce_stream

    batch = _readings(spark, str(tmp_path / "in"), seed=8)
    low = rolling_extreme_stream(_stream(spark, str(tmp_path / "in")), "sensor_id", "temperature", ["seq"], ["hour"])
    _run(low, str(tmp_path / "low"), str(tmp_path / "c1"))
    got = sorted((r.seq, r.rec_seq) for r in spark.read.parquet(str(tmp_path / "low")).collect())
    want = rolling.rolling_min_by(batch, "sensor_id", "temperature", ["hour"])
    assert got == sorted((r.seq, r.best.rec_seq) for r in want.collect())

    red = rolling_reduce_stream(_stream(spark, str(tmp_path / "in")), "sensor_id", ["seq"], largest=["hour"],
                                smallest=["temperature"])
    _run(red, str(tmp_path / "red"), str(tmp_path / "c2"))
    got = sorted((r.seq, r.hour, r.temperature) for r in spark.read.parquet(str(tmp_path / "red")).collect())
    want = rolling.rolling_reduce(batch, "sensor_id", largest=["hour"], smallest=["temperature"])
    assert got == sorted((r.seq, r.hour, r.temperature) for r in want.collect())

    fired = count_windows_stream(_stream(spark, str(tmp_path / "in")), "sensor_id", "temperature", ["seq"], 10, 5)
    _run(fired, str(tmp_path / "cw"), str(tmp_path / "c3"))
    got = sorted((r.end_seq, r.cnt, round(r.sum, 6)) for r in spark.read.parquet(str(tmp_path / "cw")).collect())
    want = windows.count_windows(batch, "sensor_id", "temperature", 10, 5)
    assert got == sorted((r.end_seq, r.cnt, round(r.sum, 6)) for r in want.collect())


def test_running_over_stream_releases_peers_together(spark, tmp_path):
    from keyflow.operators import rolling
    from keyflow.streaming.keyed_state import running_over_stream

    rnd = random.Random(21)
    rows, t = [], 1_700_000_000
    for seq in range(1, 241):
        t += rnd.choice([0, 0, 1, 2, 5])
        rows.append((seq, rnd.choice(["A", "B", "C"]), t, None if rnd.random() < 0.1 else rnd.randint(15, 26)))
    folder = str(tmp_path / "in")
    schema = "seq long, class_name string, ts long, age int"
    for part in range(3):
        spark.createDataFrame(rows[part * 80:(part + 1) * 80], schema).coalesce(1).write.mode("append").parquet(folder)
    # A made-up record far in the future closes every earlier time.
    spark.createDataFrame([(9999, "~end", t + 100_000, 1)], schema).coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)
    out = running_over_stream(stream.withColumn("et", F.timestamp_seconds("ts")), "class_name", "ts", "et", "age",
                              "10 seconds")
    _run(out, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    got = sorted((r.seq, r.cnt, r["sum"]) for r in spark.read.parquet(str(tmp_path / "out")).where("seq != 9999").collect())
    want = rolling.over_running_range(spark.createDataFrame(rows, schema), "class_name", "ts", ["age"])
    assert got == sorted((r.seq, r.cnt, r.sum_age) for r in want.collect())
