"""Functions that callers supply: reductions of keys and functions over the rows of windows."""

from __future__ import annotations

import random
from itertools import groupby

from pyspark.sql import functions as F

from keyflow.operators import reducing
from keyflow.operators.reducing import reduce_by_key
from keyflow.operators.window_rows import apply_to_windows


def test_reduce_keeps_the_order_of_a_hot_key(spark, monkeypatch):
    monkeypatch.setattr(reducing, "RUN", 7)
    draw = random.Random(2)
    rows = [(i, "hot" if draw.random() < 0.6 else draw.choice(["a", "b", None]), draw.choice("xyz")) for i in range(2000)]
    df = spark.createDataFrame(draw.sample(rows, len(rows)), "seq long, k string, letter string").repartition(6)
    # Joining texts is associative, but every other order gives another text.
    found = reduce_by_key(df, ["k"], ["seq"], F.col("letter"), lambda a, b: F.concat(a, b))
    expected = {}
    for _, k, letter in rows:
        expected[k] = expected.get(k, "") + letter
    assert {r.k: r.result for r in found.collect()} == expected
    assert reduce_by_key(df.limit(0), ["k"], ["seq"], F.col("letter"), lambda a, b: F.concat(a, b)).count() == 0


def test_window_functions_get_rows_in_order(spark):
    draw = random.Random(5)
    rows = [(i, draw.choice(["u", "v", None]), draw.randrange(4), draw.random()) for i in range(500)]
    df = spark.createDataFrame(draw.sample(rows, len(rows)), "seq long, user string, window int, value double").repartition(5)

    def first_two(window, members):
        """Reads no further than it needs."""
        yield *window, next(members)[0], next(members, (None,))[0]

    found = apply_to_windows(df, ["user", "window"], ["seq"], first_two, "user string, window int, first long, second long")
    key = lambda r: (r[1] is None, r[1] or "", r[2])
    expected = []
    for _, own in groupby(sorted(rows, key=lambda r: (*key(r), r[0])), key=key):
        a, b, *_ = [*own, (None,)]
        expected.append((a[1], a[2], a[0], b[0]))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[2]) == sorted(expected, key=lambda r: r[2])


def test_a_window_is_never_held_whole(spark):
    df = spark.range(3_000_000).selectExpr("1 as w", "id", "repeat('x', 100) as text")

    def longest_gap(window, members):
        import resource

        before, last, gap = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss, None, 0
        for number, _ in members:
            gap, last = max(gap, number - (last or 0)), number
        yield gap, resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before

    gap, grown_kb = apply_to_windows(df, ["w"], ["id"], longest_gap, "gap long, grown long").first()
    assert gap == 1 and grown_kb < 150_000
