"""Plan shapes: expression-only jobs stay on the JVM, per-key jobs never gather all rows in
one partition, and scans read only the columns a job needs."""

from __future__ import annotations

import contextlib
import io

import pytest

from keyflow.plans import keyed_time, sensors, students, text, traces
from keyflow.session import SESSION_SETTINGS

PYTHON_STAGES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    text.batch_word_count, text.top_words, sensors.sensor_jump_alert, sensors.sensor_count_window_sliding,
    students.class_min_age_record, students.class_over_running, traces.user_session_window,
    keyed_time.keyed_late_rows,
])
def test_expression_only_jobs_have_no_python_stage(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(stage in plan for stage in PYTHON_STAGES)


@pytest.mark.parametrize("job", [
    sensors.sensor_jump_alert, sensors.sensor_recent_history, students.class_reduce_record,
    students.age_count_retract_changelog, traces.user_session_window, text.stream_word_running_count,
])
def test_keyed_jobs_have_no_single_partition_exchange(spark, sf001, job):
    assert "SinglePartition" not in plan_of(job(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(sensors.sensor_hourly_window_stats(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan
    plan = plan_of(students.student_bind_by_position(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,id:int,name:string>" in plan


@pytest.mark.parametrize("job", [sensors.sensor_jump_alert, students.class_min_age_record, students.class_over_running])
def test_keyed_scans_shuffle_their_rows_once(spark, sf001, job, monkeypatch):
    """Without broadcasts, the side of the final join that holds all rows has one exchange."""
    monkeypatch.setitem(SESSION_SETTINGS, "spark.sql.adaptive.enabled", "false")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    while "Join" not in plan.nodeName():
        plan = plan.children().head()
    assert plan.children().head().toString().count("Exchange hashpartitioning") == 1


def test_panes_are_not_copied_to_every_window(spark, sf001):
    assert "Expand" not in plan_of(sensors.sensor_moving_day(spark, sf001))
