"""Jobs over text lines (``text_lines``): tokens, word counts, running counts, windows of
the arrival clock, top words and sketched frequencies.

Tokens follow ``keyflow.functions.tokens``: exact strings, the empty token included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.tokens import tokens
from keyflow.operators import windows
from keyflow.operators.approx import count_min_estimates
from keyflow.operators.keyed_scan import keyed_scan, running_count
from keyflow.sources.tables import read_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def token_rows(df: DataFrame, line: str = "line") -> DataFrame:
    """One row per token with its 0-based position ``pos``; other columns are kept."""
    return df.select("*", F.posexplode(tokens(line)).alias("pos", "token")).drop(line)


def word_counts(df: DataFrame, line: str = "line") -> DataFrame:
    """word, count: occurrences of every exact token (partial counts combine map-side)."""
    return (df.select(F.explode(tokens(line)).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


TOKENS_OF_LINE = """CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(line, ' '), ' ') END"""


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each exact token occurs over all text lines."""
    return word_counts(lines(spark, data_dir))


BATCH_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({TOKENS_OF_LINE}) AS word FROM text_lines) GROUP BY word
"""


def word_tally_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose count in the ``word_tally`` table differs from a recount of the text lines.

    ``stored`` is null for a word that the table lacks, ``actual`` 0 for one not in the text.
    """
    stored = read_table(spark, data_dir, "word_tally").select("word", F.col("count").alias("stored"))
    actual = batch_word_count(spark, data_dir).withColumnRenamed("count", "actual")
    both = stored.join(actual, "word", "full").withColumn("actual", F.coalesce("actual", F.lit(0)))
    return both.where(~F.col("stored").eqNullSafe(F.col("actual")))


WORD_TALLY_AUDIT_SQL = f"""
WITH counted AS ({BATCH_WORD_COUNT_SQL})
SELECT coalesce(w.word, c.word) AS word, w.count AS stored, coalesce(c.count, 0) AS actual
FROM word_tally w FULL JOIN counted c ON c.word = w.word
WHERE w.count IS DISTINCT FROM coalesce(c.count, 0)
"""


def token_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token: the line's seq, the token's position and the token."""
    return token_rows(lines(spark, data_dir).select("seq", "line")).select(
        "seq", F.col("pos").cast("int").alias("pos"), "token")


TOKEN_FLAT_MAP_SQL = f"""
SELECT seq, CAST(pos - 1 AS INTEGER) AS pos, t[pos] AS token FROM (
  SELECT seq, t, unnest(generate_series(1, len(t))) AS pos FROM (SELECT seq, {TOKENS_OF_LINE} AS t FROM text_lines)
)
"""


def line_token_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's tokens as one array."""
    return lines(spark, data_dir).select("seq", tokens("line").alias("tokens"))


LINE_TOKEN_ARRAYS_SQL = f"SELECT seq, {TOKENS_OF_LINE} AS tokens FROM text_lines"


def token_map_filter(spark: SparkSession, data_dir: str, word: str = "love") -> DataFrame:
    """Token occurrences equal to ``word`` exactly: seq, pos, word."""
    toks = token_rows(lines(spark, data_dir).select("seq", "line"))
    return toks.where(F.col("token") == F.lit(word)).select(
        "seq", F.col("pos").cast("int").alias("pos"), F.col("token").alias("word"))


TOKEN_MAP_FILTER_SQL = f"""
SELECT seq, CAST(pos - 1 AS INTEGER) AS pos, t[pos] AS word FROM (
  SELECT seq, t, unnest(generate_series(1, len(t))) AS pos FROM (SELECT seq, {TOKENS_OF_LINE} AS t FROM text_lines)
) WHERE t[pos] = 'love'
"""


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, by count descending and then word, with 1-based rank.

    ``orderBy().limit()`` plans a distributed top-k (each task keeps its best k); only
    those k rows are ranked in one task.
    """
    best = batch_word_count(spark, data_dir).orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return best.select(rank.cast("int").alias("rank"), "word", "count")


TOP_WORDS_SQL = f"""
WITH counted AS (
  SELECT word, count(*) AS count FROM (SELECT unnest({TOKENS_OF_LINE}) AS word FROM text_lines) GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word COLLATE "C") AS INTEGER) AS rank, word, count
FROM counted ORDER BY count DESC, word COLLATE "C" LIMIT 100
"""


def word_proctime_tumble_sum(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Occurrences of each word per tumbling window of the lines' arrival clock."""
    toks = lines(spark, data_dir).select("received_at", F.explode(tokens("line")).alias("word"))
    return windows.time_windows(toks, ["word"], "received_at", size, aggs=[F.count(F.lit(1)).alias("count")])


WORD_PROCTIME_TUMBLE_SUM_SQL = f"""
SELECT word, make_timestamp(s * 5000000) AS window_start, make_timestamp((s + 1) * 5000000) AS window_end, count(*) AS count
FROM (SELECT epoch_us(received_at) // 5000000 AS s, unnest({TOKENS_OF_LINE}) AS word FROM text_lines) GROUP BY word, s
"""


def running_word_counts(df: DataFrame, seq: str = "seq", line: str = "line",
                        bounds_from: DataFrame | None = None) -> DataFrame:
    """For every token occurrence in (seq, pos) order, the word's count so far.

    A keyed scan per word: the most frequent words are spread over slices of seq.
    """
    toks = token_rows(df.select(seq, line)).withColumnRenamed("token", "word")
    counted = keyed_scan(toks, ["word"], [seq, "pos"], [running_count("count")], bounds_from=bounds_from)
    return counted.select(seq, F.col("pos").cast("int").alias("pos"), "word", "count")


def stream_word_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence with its word's running count in arrival order."""
    return running_word_counts(lines(spark, data_dir), bounds_from=lines(spark, data_dir).select("seq"))


STREAM_WORD_RUNNING_COUNT_SQL = f"""
SELECT seq, pos, word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS count FROM (
  SELECT seq, CAST(pos - 1 AS INTEGER) AS pos, t[pos] AS word FROM (
    SELECT seq, t, unnest(generate_series(1, len(t))) AS pos FROM (SELECT seq, {TOKENS_OF_LINE} AS t FROM text_lines)
  )
)
"""


def approx_word_frequencies(spark: SparkSession, data_dir: str, eps: float = 0.0005, delta: float = 0.001) -> DataFrame:
    """Every distinct token with a count-min estimate of its count: never below the truth,
    and within eps x (total tokens) above it for all but a delta share of words."""
    toks = lines(spark, data_dir).select(F.explode(tokens("line")).alias("word"))
    return count_min_estimates(toks, "word", eps, delta).select("word", "approx_count")
