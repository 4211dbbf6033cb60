"""Tokenizer and line parsers on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyflow.functions.parsing import delimited_fields, keyed_time_fields, sensor_fields


def test_sensor_lines_accept_and_reject(spark):
    cases = {
        "17 23.4 1709251300": (17, 23.4, 1709251300),
        "0000017 -1.5 1709251300": (17, -1.5, 1709251300),
        "1 35 1709251300 extra words": (1, 35.0, 1709251300),
        "2 23.40 5": (2, 23.4, 5),
        "": None, "   ": None, "17  23.4 1709251300": None, " 17 23.4 1709251300": None,
        "17\t23.4\t1709251300": None, "17 23,4 1709251300": None, "17 n/a 1709251300": None,
        "sensor17 23.4 1709251300": None, "17 23.4": None, "99999999999 1.0 1": None,
        "1 .5 1": None, "1 5. 1": None,
        # A line break is no part of a number, also at its end.
        "17 23.4 1709251300\r": None, "17 23.4 1709251300\n": None, "17\n 23.4 5": None, "17 23.4\r\n 5": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.p for r in df.select("line", sensor_fields("line").alias("p")).collect()}
    for line, want in cases.items():
        p = got[line]
        if want is None:
            assert not p.ok, line
        else:
            assert p.ok and (p.sensor_id, p.temperature, p.ts) == want, line


def test_keyed_time_lines(spark):
    cases = {
        "0001,2019-11-12 11:25:00": ("0001", dt.datetime(2019, 11, 12, 11, 25)),
        "000001,2024-02-29 23:59:59,extra": ("000001", dt.datetime(2024, 2, 29, 23, 59, 59)),
        "0001,2024/03/01 00:00:00": None, "0001,2024-03-01T00:00:00": None, "0001,2024-03-01 00:00": None,
        "0001,2024-03-01 24:00:00": None, "0001,2024-03-01 00:00:61": None, "0001 2024-03-01 00:00:00": None,
        "0001, 2024-03-01 00:00:00": None, "": None, "0001,": None, "0001,2023-02-29 00:00:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    rows = df.select("line", keyed_time_fields("line").alias("p"),
                     F.unix_millis(keyed_time_fields("line").getField("event_time")).alias("ms")).collect()
    got = {r.line: r for r in rows}
    for line, want in cases.items():
        r = got[line]
        if want is None:
            assert not r.p.ok, line
        else:
            assert r.p.ok and r.p.key == want[0], line
            assert r.ms == int(want[1].replace(tzinfo=dt.timezone.utc).timestamp() * 1000), line
    assert got["0001,2019-11-12 11:25:00"].ms == 1573557900000


def test_line_breaks_after_fields_are_rejected(spark):
    df = spark.createDataFrame([("a,2024-03-03 11:25:00\r",), ("a,2024-03-03 11:25:00\n",)], "line string")
    assert df.where(keyed_time_fields("line")["ok"]).count() == 0
    df = spark.createDataFrame([("1;x\r",), ("2\n;x",), ("3;x",)], "line string")
    fields = delimited_fields("line", ";", [("n", "int"), ("t", "string")])
    assert [r.n for r in df.where(fields["ok"]).select(fields["n"].alias("n")).orderBy("n").collect()] == [1, 3]
