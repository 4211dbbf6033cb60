"""Exact duplicates against a plain grouping in Python, and with one text on a third of the rows."""

from __future__ import annotations

import hashlib
import re

from keyflow.llm import exact_dedup

SCHEMA = "doc_id long, text string, digest int, place string"
ROWS = [
    (5, "a b"), (3, "a  b"), (9, "a\t\n b"), (4, " a b"), (7, None), (8, ""), (None, "a b"), (None, "only here"), (None, "only  here"),
    (11, "same"), (11, "same"), (12, "A b"), (13, "a b"), (14, "   "), (15, " "), (11, "other"),
] + [(i, "copied by many") for i in range(100, 180)]


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_groups_equal_plain_grouping(spark):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in ROWS], SCHEMA).repartition(5)
    found = exact_dedup.exact_duplicates(docs).collect()
    groups = {}
    for i, text in ROWS:
        groups.setdefault(normal(text), []).append(i)
    expected = []
    for text, ids in groups.items():
        named = [i for i in ids if i is not None]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, min(named, default=None), len(ids), digest) for i in ids]
    key = lambda x: tuple((v is None, v or 0) for v in x[:3]) + x[3:]
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found), key=key) == sorted(expected, key=key)
    kept = [r for r in found if r["kept"]]
    assert len(kept) == len(groups) and all(r["doc_id"] == r["keep_id"] for r in kept)


def test_one_row_of_each_text_stays(spark):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in ROWS], SCHEMA).repartition(5)
    left = exact_dedup.without_exact_duplicates(docs)
    assert left.columns == docs.columns
    texts = [normal(r["text"]) for r in left.collect()]
    assert sorted(texts) == sorted({normal(t) for _, t in ROWS})


def test_frequent_digests_are_found(spark):
    rows = spark.range(30_000, numPartitions=7).selectExpr("if(id % 3 = 0, 'hot', cast(id as string)) digest", "id place")
    found = {r["digest"]: (r["first"], r["size"]) for r in exact_dedup.frequent_digests(rows, 0.01).collect()}
    assert found["hot"] == (0, 10_000) and len(found) <= 100


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert exact_dedup.without_exact_duplicates(empty).count() == 0


def test_no_python_workers(spark, data_root):
    plan = exact_dedup.document_copies(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
