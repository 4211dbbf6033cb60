"""Typed CSV tables, key-laid-out writes and upsert statements on small built inputs."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from keyflow.sources import tables


def test_sensor_lines_with_their_fields_are_not_parsed_again(spark, monkeypatch):
    lines = spark.createDataFrame([("1 20.5 100",), ("n/a",)], "line string")  # made up for the test
    prepared = tables.with_sensor_fields(lines)
    monkeypatch.setattr(tables, "sensor_fields", None)
    readings, quarantine = tables.split_sensor_lines(prepared)
    assert [tuple(r) for r in readings.collect()] == [("1 20.5 100", 1, 20.5, 100)]
    assert [tuple(r) for r in quarantine.collect()] == [("n/a",)]
