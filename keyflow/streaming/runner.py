"""Starting streaming queries and reading tables as streams."""

from __future__ import annotations

import os
import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (file or folder) read as a stream with its own schema; new files
    under a folder are picked up as they arrive."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, _, name = path.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and "*" not in name and not os.path.isdir(path.removeprefix("file:")):
        # A stream source watches a folder; a single file is picked out by its name.
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _raise_failure(query: StreamingQuery) -> None:
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def run_available(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Run a stream over everything available now, then stop: an incremental batch run.

    Progress is kept in the writer's checkpoint location, so the next run starts where
    this one ended, without losing or repeating rows. It takes as long as the data need;
    only a caller that gives ``timeout_s`` has the run stopped then, with an error.
    """
    query = writer.trigger(availableNow=True).start()
    try:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            raise TimeoutError(f"stream {query.name or query.id} still running after {timeout_s} s")
        _raise_failure(query)
    finally:
        query.stop()
    return query


def drain(query: StreamingQuery, linger_s: float = 0.0, poll_s: float = 0.5) -> None:
    """Stop a running stream once it has handled all input and every timer due within ``linger_s``.

    Input has ended when a batch without any has committed, or when no batch runs for lack
    of data. From then on the timers that are still set fall due within ``linger_s`` seconds,
    so the stream stops after a batch that began later than that, or when it is idle then.
    """
    ended = None
    try:
        while True:
            _raise_failure(query)
            now, status, progress = time.time(), query.status, query.lastProgress
            idle = progress is not None and not status["isDataAvailable"] and not status["isTriggerActive"]
            began = None
            if progress is not None and progress["numInputRows"] == 0:
                began = datetime.fromisoformat(progress["timestamp"]).timestamp()
            if ended is None and (idle or began is not None):
                ended = now
            if ended is not None and (idle and now >= ended + linger_s or began is not None and began >= ended + linger_s):
                return
            time.sleep(poll_s)
    finally:
        query.stop()
