"""The corpus pipeline end to end, and what each of its stages keeps and changes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_packs_the_corpus(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).schema.simpleString() == docs.schema.simpleString()
    packed = corpus_pipeline.run(spark, folder)
    sums = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert packed.count() > 100 and sums.where("n > 2048").count() == 0


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: four owners copy one page with an example key, one has a key of its own."""
    draw = random.Random(8)
    words = {"en": "the river and their friends went with weather children".split(), "de": "der fluss und ihre freunde gingen mit wetter kindern".split()}
    page = " ".join(draw.choices(words["en"], k=80))
    rows = [(i, " ".join(draw.choices(words[lang], k=60)), lang, f"s{i % 3}") for i in range(40) for lang in [("en", "de")[i % 2]]]
    rows += [(100 + i, f"{page} api_key=Zx81kQ0pLm3vT6yRw2 end", "en", f"owner{i}") for i in range(4)]
    rows += [(200, " ".join(draw.choices(words["en"], k=60)) + " password=q9Zt4LmX27bKc81Vw0", "de", "s0"), (201, "12 34", None, "s1"), (202, None, "en", "s1")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text")).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_what_each_stage_keeps_and_changes(spark, corpus):
    stages, docs = dict(corpus_pipeline.STAGES), spark.read.parquet(f"{corpus}/documents.parquet")
    found = {r["doc_id"]: r for r in stages["language ID"](spark, docs, corpus).collect()}
    assert set(found) == {r[0] for r in docs.select("doc_id").collect()} - {201, 202} and found[200]["lang"] == "en"
    docs = docs.where("text is not null and doc_id <> 201")
    left = stages["near-duplicates"](spark, docs, corpus)
    assert {r[0] for r in docs.select("doc_id").collect()} - {r[0] for r in left.select("doc_id").collect()} == {101, 102, 103}
    texts = {r["doc_id"]: (r["text"], r["n_chars"]) for r in stages["secrets"](spark, left, corpus).collect()}
    before = {r["doc_id"]: r["text"] for r in left.collect()}
    assert texts.keys() == before.keys() and all(len(t) == n for t, n in texts.values())
    assert [i for i in texts if texts[i][0] != before[i]] == [200] and texts[200][0].endswith(" [assign]")
    mixed = stages["source mix"](spark, left, corpus)
    size = F.sum(F.size(F.split(F.trim("text"), r"\s+")))
    total = left.agg(size).first()[0]
    assert abs(mixed.agg(size).first()[0] - total) <= 0.2 * total
    packed = stages["packing"](spark, left, corpus)
    assert {r[0] for r in packed.select("doc_id").collect()} == set(before)
