"""Token counts of whole documents under a public tokenizer's vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.bpe import word_tokenizer
from keyflow.llm.runtime import map_batches
from keyflow.sources.tables import read_table

VOCABULARY, TOKEN_LIMIT = "word_bpe_49k.json", 2048


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names; executors have it too."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_counts(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", limit: int = TOKEN_LIMIT
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row.

    Counts are those of the tokenizers library, without added begin or end tokens. Null and
    empty texts have 0 bytes and 0 tokens; repeated rows are counted each time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(vocabulary)
        for batch in batches:
            ids = tokenizer.encode(batch.column(1).to_pylist())
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), counts], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = map_batches(rows, count, f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of all documents, and which exceed a 2048-token context."""
    return token_counts(read_table(spark, data_dir, "documents"), default_vocabulary())
