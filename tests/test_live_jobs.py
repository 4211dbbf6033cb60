"""Jobs whose times come from the clock, checked by what holds at any time of day, and the rows
that parsers and checks of sources set apart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyflow.plans import keyed_time, students, text
from keyflow.streaming.live import late_capture_live
from keyflow.streaming.runner import run_available, table_stream
from tests.compare import duck

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_student_times(spark, data_root, scale):
    timed = students.student_time_attributes(spark, f"{data_root}/{scale}")
    assert "EventTimeWatermark" in timed._jdf.queryExecution().logical().toString()
    before = dt.datetime.now()
    rows = timed.collect()
    assert len({r.pt for r in rows}) == 1 and before <= rows[0].pt <= dt.datetime.now()
    wrong = F.coalesce(F.unix_seconds("et"), F.lit(-1)) != F.coalesce("ts", F.lit(-1))
    assert timed.where(wrong).count() == 0
    key = lambda row: str(tuple(row))
    expected = duck(f"{data_root}/{scale}").execute("SELECT seq, id, name, age, ts FROM student_rows").fetchall()
    assert sorted((tuple(r)[:5] for r in rows), key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("scale", SCALES)
def test_rows_set_apart_and_kept_rows_are_all_rows(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    for kept, apart, source in (
        (keyed_time.keyed_time_parse, keyed_time.keyed_time_quarantine, "keyed_time_lines"),
        (students.student_csv_source_validation, students.student_csv_quarantine, "student_rows"),
    ):
        found = [r.seq for job in (kept, apart) for r in job(spark, data_dir).select("seq").collect()]
        assert sorted(found) == sorted(seq for (seq,) in duck(data_dir).execute(f"SELECT seq FROM {source}").fetchall())
    for r in students.student_csv_quarantine(spark, data_dir).collect():
        assert r.missing and set(r.missing) <= {"id", "name", "age"}


def test_live_lateness_keeps_no_state_for_each_key(spark, tmp_path):
    rows = spark.range(500).selectExpr("id AS seq", "cast(id AS string) AS key", "timestamp_seconds(id) AS event_time")
    rows.write.parquet(str(tmp_path / "in"))
    tagged = late_capture_live(table_stream(spark, str(tmp_path / "in")), "key", "event_time")
    query = run_available(tagged.writeStream.format("parquet").option("path", str(tmp_path / "out"))
                          .option("checkpointLocation", str(tmp_path / "checkpoint")))
    assert sum(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) == 0
    assert spark.read.parquet(str(tmp_path / "out")).select("seq", "key").distinct().count() == 500
