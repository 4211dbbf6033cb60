"""From raw documents to packed training sequences, in five steps over the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.llm.language import in_a_language
from keyflow.llm.mixing import mixed_documents
from keyflow.llm.packing import pack_documents
from keyflow.llm.secrets import without_live_secrets
from keyflow.llm.simhash import one_of_each_group
from keyflow.llm.token_counts import default_vocabulary
from keyflow.session import scratch_path, tune_session
from keyflow.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language, with ``lang`` as identified."""
    return in_a_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking credentials replaced.

    Owners are counted over the whole corpus: near-duplicates that are gone by now show that
    a credential is an example.
    """
    return without_live_secrets(docs, read_table(spark, sf_dir, "documents"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated, cut or left out so that each source has its target share of words."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of at most 2048 tokens."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("language ID", identify_languages),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result, which the next one reads."""
    tune_session(spark)
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
