"""Jobs over student records (``student_rows``): typed CSV rows with id, name, age,
class_name and event time ts in epoch seconds, plus the arrival column seq."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import rolling, routing
from keyflow.operators.watermarks import classify_lateness
from keyflow.sinks.files import append_csv, read_csv_back
from keyflow.session import scratch_path, tune_session
from keyflow.sources.csv_table import register_table, split_complete
from keyflow.sources.tables import read_table

FIELDS = ["id", "name", "age", "class_name", "ts"]
RECORD = ["id", "name", "age", "ts"]


def students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_rows")


def seq_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table's arrival column, shared by every job's slice boundaries."""
    return students(spark, data_dir).select("seq")


# --- windows in SQL -------------------------------------------------------------------

CLASS_TUMBLE_SQL = """
SELECT class_name, count(1) AS cnt, sum(age) AS sum_age,
       window.start AS window_start, window.end AS window_end
FROM {view} WHERE class_name IS NOT NULL AND event_time IS NOT NULL
GROUP BY class_name, window(event_time, '{size}')
"""


def class_windows(records: DataFrame, size: str = "5 seconds") -> DataFrame:
    """The class window SQL over a table or a stream of records with an ``event_time``.

    On a stream in append mode, each window comes out once, when the watermark passes its end.
    """
    view = f"student_rows_{uuid.uuid4().hex[:8]}"
    records.createOrReplaceTempView(view)
    return records.sparkSession.sql(CLASS_TUMBLE_SQL.format(view=view, size=size))


def class_tumble_sql_agg(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Per class and epoch-aligned tumbling window of event time: count and sum of ages."""
    return class_windows(students(spark, data_dir).withColumn("event_time", F.timestamp_seconds("ts")), size)


CLASS_TUMBLE_AGG_SQL = """
SELECT class_name, count(*) AS cnt, sum(age)::BIGINT AS sum_age,
       make_timestamp((ts - ((ts % 5) + 5) % 5) * 1000000) AS window_start,
       make_timestamp((ts - ((ts % 5) + 5) % 5 + 5) * 1000000) AS window_end
FROM student_rows WHERE class_name IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""


def class_tumble_zero_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class window job under a zero-delay watermark over all classes: rows whose
    5-second window had already closed when they arrived are dropped before counting."""
    kept = students(spark, data_dir).where(F.col("class_name").isNotNull() & F.col("ts").isNotNull())
    timed = kept.withColumn("et", F.timestamp_seconds("ts"))
    classified = classify_lateness(timed, "et", window_us=5_000_000, delay_us=0)
    return (
        classified.where(F.col("status") == "on_time")
        .groupBy("class_name", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("cnt"), F.sum("age").alias("sum_age"))
        .select("class_name", "cnt", "sum_age", "window_start", "window_end")
    )


CLASS_TUMBLE_ZERO_WATERMARK_SQL = """
WITH kept AS (
  SELECT seq, class_name, age, ts FROM student_rows
  WHERE class_name IS NOT NULL AND ts IS NOT NULL
), marked AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
         ts - ((ts % 5) + 5) % 5 AS ws
  FROM kept
)
SELECT class_name, count(*) AS cnt, sum(age)::BIGINT AS sum_age,
       make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 5) * 1000000) AS window_end
FROM marked WHERE wm IS NULL OR wm * 1000 < (ws + 5) * 1000 - 1
GROUP BY class_name, ws
"""


# --- rolling aggregates per class -------------------------------------------------------


def _classed(spark: SparkSession, data_dir: str, *required: str) -> DataFrame:
    df = students(spark, data_dir)
    for c in ("class_name", *required):
        df = df.where(F.col(c).isNotNull())
    return df


def class_min_age_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, after every record, the whole record with the lowest age so far."""
    out = rolling.rolling_min_by(_classed(spark, data_dir, "age"), "class_name", "age", RECORD,
                                 bounds_from=seq_bounds(spark, data_dir))
    return out.select("seq", "class_name", *[F.col(f"best.{c}").alias(c) for c in ["rec_seq", *RECORD]])


def class_max_age_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, after every record, the whole record with the highest age so far."""
    out = rolling.rolling_max_by(_classed(spark, data_dir, "age"), "class_name", "age", RECORD,
                                 bounds_from=seq_bounds(spark, data_dir))
    return out.select("seq", "class_name", *[F.col(f"best.{c}").alias(c) for c in ["rec_seq", *RECORD]])


def class_min_age_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, the lowest age so far, with id and name of the class's first record."""
    out = rolling.rolling_min_with_first(_classed(spark, data_dir, "age"), "class_name", "age", ["id", "name"],
                                         bounds_from=seq_bounds(spark, data_dir))
    return out.select("seq", "class_name", "first.id", "first.name", F.col("min_value").alias("age"))


def class_reduce_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, a running summary: largest id, greatest name, smallest age, each on its own."""
    out = rolling.rolling_reduce(_classed(spark, data_dir), "class_name", largest=["id", "name"], smallest=["age"],
                                 bounds_from=seq_bounds(spark, data_dir))
    return out.select("seq", "class_name", "id", "name", "age")


def class_over_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record with its class's count and sum of ages up to its event time (peers share)."""
    out = rolling.over_running_range(_classed(spark, data_dir, "ts"), "class_name", "ts", ["age"])
    return out.select("seq", "id", "name", "age", "class_name", "ts", "cnt", "sum_age")


CLASS_MIN_AGE_RECORD_SQL = """
WITH kept AS (SELECT * FROM student_rows WHERE class_name IS NOT NULL AND age IS NOT NULL),
best AS (
  SELECT seq, class_name,
         arg_min(struct_pack(rec_seq := seq, id := id, name := name, age := age, ts := ts),
                 struct_pack(a := age, s := seq))
           OVER (PARTITION BY class_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r
  FROM kept
)
SELECT seq, class_name, r.rec_seq, r.id, r.name, r.age, r.ts FROM best
"""

CLASS_MAX_AGE_RECORD_SQL = """
WITH kept AS (SELECT * FROM student_rows WHERE class_name IS NOT NULL AND age IS NOT NULL),
best AS (
  SELECT seq, class_name,
         arg_max(struct_pack(rec_seq := seq, id := id, name := name, age := age, ts := ts),
                 struct_pack(a := age, s := -seq))
           OVER (PARTITION BY class_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r
  FROM kept
)
SELECT seq, class_name, r.rec_seq, r.id, r.name, r.age, r.ts FROM best
"""

CLASS_OVER_RUNNING_SQL = """
SELECT seq, id, name, age, class_name, ts,
       count(*) OVER w AS cnt, (sum(age) OVER w)::BIGINT AS sum_age
FROM student_rows WHERE class_name IS NOT NULL AND ts IS NOT NULL
WINDOW w AS (PARTITION BY class_name ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CLASS_REDUCE_RECORD_SQL = """
SELECT seq, class_name, max(id) OVER w AS id, max(name COLLATE "C") OVER w AS name, min(age) OVER w AS age
FROM student_rows WHERE class_name IS NOT NULL
WINDOW w AS (PARTITION BY class_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CLASS_MIN_AGE_VALUE_SQL = """
SELECT seq, class_name,
       first(id) OVER w AS id, first(name) OVER w AS name, min(age) OVER w AS age
FROM student_rows WHERE class_name IS NOT NULL AND age IS NOT NULL
WINDOW w AS (PARTITION BY class_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


# --- changelog ------------------------------------------------------------------------


def age_count_retract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and withdraw messages of the per-age count of ids, in arrival order."""
    kept = students(spark, data_dir).where(F.col("age").isNotNull())
    return rolling.retract_changelog(kept, "age", "id", bounds_from=seq_bounds(spark, data_dir))


AGE_COUNT_RETRACT_CHANGELOG_SQL = """
WITH n AS (
  SELECT seq, age, row_number() OVER (PARTITION BY age ORDER BY seq) AS c
  FROM student_rows WHERE age IS NOT NULL AND id IS NOT NULL
)
SELECT seq, true AS is_add, age, c AS cnt FROM n
UNION ALL
SELECT seq, false AS is_add, age, c - 1 AS cnt FROM n WHERE c > 1
"""


# --- routing, binding and selection -----------------------------------------------------

def adult_rules(min_age: int = 18) -> dict:
    """Tag predicates: adult when age >= min_age, nonage when below; null age gets no tag."""
    return {"adult": F.col("age") >= min_age, "nonage": F.col("age") < min_age}


def student_adult_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adult (age >= 18) and nonage streams; rows with null age are in neither."""
    streams = routing.split_streams(students(spark, data_dir), adult_rules())
    tagged = [s.withColumn("tag", F.lit(tag)) for tag, s in streams.items()]
    return routing.union_all(*tagged).select("seq", "tag", *FIELDS)


STUDENT_ADULT_SPLIT_SQL = """
SELECT seq, CASE WHEN age >= 18 THEN 'adult' ELSE 'nonage' END AS tag, id, name, age, class_name, ts
FROM student_rows WHERE age IS NOT NULL
"""


def student_split_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adult and nonage streams merged back into one, duplicates kept."""
    streams = routing.split_streams(students(spark, data_dir), adult_rules())
    merged = routing.union_all(streams["adult"], streams["nonage"])
    return merged.select("seq", "id", "name", "age", "class_name")


STUDENT_SPLIT_UNION_SQL = """
SELECT seq, id, name, age, class_name FROM student_rows WHERE age IS NOT NULL
"""


def student_bind_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading fields id and name bound by position to the names no and n."""
    return routing.bind_by_position(students(spark, data_dir), FIELDS, ["no", "n"], keep=["seq"])


STUDENT_BIND_BY_POSITION_SQL = "SELECT seq, id AS no, name AS n FROM student_rows"


def student_bind_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields chosen, reordered and renamed by name: name, id as no, age as a."""
    return routing.bind_by_name(
        students(spark, data_dir), [("name", "name"), ("id", "no"), ("age", "a")], keep=["seq"]
    )


STUDENT_BIND_BY_NAME_SQL = "SELECT seq, name, id AS no, age AS a FROM student_rows"


def select_where_name(df: DataFrame, name: str) -> DataFrame:
    """Table expression: seq, id, name, age where name equals ``name`` exactly."""
    return df.select("seq", "id", "name", "age").where(F.col("name") == F.lit(name))


def student_select_where(spark: SparkSession, data_dir: str, name: str = "lala") -> DataFrame:
    """Records whose name equals ``name`` exactly; an append-only result."""
    return select_where_name(students(spark, data_dir), name)


STUDENT_SELECT_WHERE_SQL = "SELECT seq, id, name, age FROM student_rows WHERE name = 'lala'"

SQL_VIEW_QUERY = """
SELECT seq, id, name, age, class_name, ts FROM {view} WHERE id > :min_id AND name = :name
"""


def sql_view_query(df: DataFrame, min_id: int, name: str, view: str) -> DataFrame:
    """SQL over ``df`` registered as temporary view ``view``."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(SQL_VIEW_QUERY.format(view=view), args={"min_id": min_id, "name": name})


def table_view_query(df: DataFrame, min_id: int, name: str) -> DataFrame:
    """The same selection as a table expression: chained where clauses mean AND."""
    return routing.where_all(
        df.select("seq", "id", "name", "age", "class_name", "ts"),
        F.col("id") > F.lit(min_id), F.col("name") == F.lit(name),
    )


def student_sql_view_query(spark: SparkSession, data_dir: str, min_id: int = 2, name: str = "tom") -> DataFrame:
    """Records with id > min_id and exactly the given name, selected with SQL over a view."""
    view = f"student_rows_{uuid.uuid4().hex[:8]}"
    return sql_view_query(students(spark, data_dir), min_id, name, view)


STUDENT_SQL_VIEW_QUERY_SQL = """
SELECT seq, id, name, age, class_name, ts FROM student_rows WHERE id > 2 AND name = 'tom'
"""


def student_time_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record with event time et (from epoch seconds, 2 s watermark) and processing time pt."""
    df = students(spark, data_dir).select("seq", "id", "name", "age", "ts")
    timed = df.withColumn("et", F.timestamp_seconds("ts")).withColumn("pt", F.current_timestamp())
    return timed.withWatermark("et", "2 seconds")


def student_csv_source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete records (id, name and age all present) of the student source."""
    complete, _ = student_csv_quarantine_split(spark, data_dir)
    return complete


STUDENT_SOURCE_SCHEMA = "seq bigint, id int, name string, age int"


def student_csv_quarantine_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(complete, quarantine) of the student source, registered as a named table with its
    declared schema; the quarantine names the null fields of each incomplete record."""
    tune_session(spark)
    source = spark.read.schema(STUDENT_SOURCE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/student_rows.parquet")
    table = register_table(source, f"student_source_{uuid.uuid4().hex[:8]}")
    return split_complete(table, ["id", "name", "age"], keep=["seq"])


def student_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomplete records of the student source: seq and the names of the null fields."""
    _, quarantine = student_csv_quarantine_split(spark, data_dir)
    return quarantine


STUDENT_CSV_SOURCE_VALIDATION_SQL = """
SELECT seq, id, name, age FROM student_rows
WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL
"""


def export_adults_csv(df: DataFrame, path: str, min_id: int = 3) -> None:
    """Append name and age of records with id > ``min_id`` to a header-less CSV folder."""
    append_csv(df.where(F.col("id") > F.lit(min_id)).select("name", "age"), path)


def student_csv_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Append name and age of students with id > 3 to a CSV folder; return the folder read back."""
    path = path or scratch_path(spark, "student_csv_export")
    export_adults_csv(students(spark, data_dir), path)
    return read_csv_back(spark, path, "name string, age int")


STUDENT_CSV_EXPORT_SQL = "SELECT name, age FROM student_rows WHERE id > 3"
