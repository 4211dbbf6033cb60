"""Run a caller's function over the rows of each window, in order."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from keyflow.session import ship_by_value

ship_by_value(__name__)

#: Result rows that are sent back together.
OUTPUT_ROWS = 10_000


def apply_to_windows(
    df: DataFrame, window: Sequence[str], order: Sequence[str],
    function: Callable[[tuple, Iterator[tuple]], Iterable[tuple]], schema: str,
) -> DataFrame:
    """The tuples that ``function(key, rows)`` yields for each window, with ``schema``.

    Columns ``window`` name a window (keys, its start); ``key`` is their values. ``rows``
    gives the window's rows one by one as tuples of the remaining columns, sorted by ``order``.
    They are read as the function asks for them and never held together, so a window may be
    larger than the memory of a worker. A function need not read its rows to the end.
    """
    window, rest = list(window), [c for c in df.columns if c not in window]
    types, width = df.sparkSession.createDataFrame([], schema).toArrow().schema, len(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches if batch.num_rows)

        def members(own: Iterator[tuple]) -> Iterator[tuple]:
            return (row[width:] for row in own)

        found = chain.from_iterable(function(key, members(own)) for key, own in groupby(rows, itemgetter(slice(0, width))))
        while some := list(islice(found, OUTPUT_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), types)], schema=types)

    return df.select(*window, *rest).repartition(*window).sortWithinPartitions(*window, *order).mapInArrow(run, schema)
