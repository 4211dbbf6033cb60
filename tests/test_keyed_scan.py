"""The keyed scan against a plain per-key window, with a hot key and many slices."""

from __future__ import annotations

import contextlib
import io
import re
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from keyflow.operators.keyed_scan import (
    first_of,
    following,
    keyed_scan,
    last_n,
    max_before,
    previous,
    running_count,
    running_max,
    running_min,
    running_sum,
)


def _data(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 40)  # key 1 is hot
        value = None if rnd.random() < 0.05 else float(rnd.randint(-50, 50))
        rows.append((seq * 7 + rnd.randint(0, 3), key, value))
    return spark.createDataFrame(rows, "seq long, k int, v double")


def test_scan_equals_single_window(spark):
    df = _data(spark)
    scans = [running_min("mn", F.col("v")), running_max("mx", F.col("v")), running_sum("sm", F.col("v")),
             running_count("n"), first_of("f", F.struct(F.col("v"))), previous("p", F.col("v")),
             following("nx", F.col("v")), last_n("h", F.col("v"), 3)]
    got = keyed_scan(df, ["k"], ["seq"], scans, slices=13)
    w = Window.partitionBy("k").orderBy("seq")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    want = df.select(
        "seq", F.min("v").over(run).alias("mn"), F.max("v").over(run).alias("mx"),
        F.sum("v").over(run).alias("sm"), F.count(F.lit(1)).over(run).alias("n"),
        F.first(F.struct("v")).over(run).alias("f"), F.lag("v").over(w).alias("p"),
        F.lead("v").over(w).alias("nx"), F.collect_list("v").over(w.rowsBetween(-2, 0)).alias("h"))
    cols = ["seq", "mn", "mx", "sm", "n", "f", "p", "nx"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    # collect_list skips nulls while last_n keeps them; compare on non-null values only.
    g = {r.seq: [x for x in r.h if x is not None] for r in got.select("seq", "h").collect()}
    for r in want.select("seq", "h").collect():
        assert g[r.seq][-len(r.h):] == r.h if r.h else True


def test_keyless_max_before(spark):
    df = _data(spark)
    got = keyed_scan(df, [], ["seq"], [max_before("wm", F.col("v"))], slices=9)
    want = df.select("seq", F.max("v").over(Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)).alias("wm"))
    assert sorted(got.select("seq", "wm").collect()) == sorted(want.collect())


def test_scan_plan_has_no_single_partition_exchange(spark):
    df = _data(spark)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        keyed_scan(df, ["k"], ["seq"], [running_min("mn", F.col("v"))], slices=8).explain()
    plan = out.getvalue()
    assert "SinglePartition" not in plan
    # Key (its null flag and filled value) and slice together decide where a row goes.
    assert re.search(r"hashpartitioning\(_null_0#\d+, _key_0#\d+, _slice#\d+, ", plan)
    assert "PythonUDF" not in plan and "ArrowEval" not in plan


def test_scan_on_empty_and_constant_order(spark):
    empty = spark.createDataFrame([], "seq long, k int, v double")
    assert keyed_scan(empty, ["k"], ["seq"], [running_count("n")], slices=4).count() == 0
    same = spark.createDataFrame([(5, 1, 1.0), (5, 2, 2.0), (5, None, 3.0)], "seq long, k int, v double")
    out = keyed_scan(same, ["k"], ["seq"], [running_sum("s", F.col("v"))], slices=4)
    assert sorted((r.k, r.s) for r in out.collect() if r.k is not None) == [(1, 1.0), (2, 2.0)]
    assert [r.s for r in out.collect() if r.k is None] == [3.0]
