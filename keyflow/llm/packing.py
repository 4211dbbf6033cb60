"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for the plan, a table of at most as many
rows as a sequence has tokens, so the plan is made once, on the driver, for any amount of
data. It follows the linear grouping scheme for bin packing:

1. Large pieces, by falling length, form groups of equal cardinality, and count as their
   group's longest, which leaves few different sizes.
2. A linear programme over sequence configurations (which sizes share a sequence) is solved
   by column generation, and its whole parts are used.
3. The actual pieces take the places of their groups, which frees some room again.
4. The remaining pieces, small ones above all, go where they leave the least room.

Pieces get their places by their rank among all pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.bpe import word_tokenizer
from keyflow.llm.runtime import map_batches, stored
from keyflow.llm.token_counts import default_vocabulary
from keyflow.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Groups of large pieces, and the part of a sequence from which on a piece is large.
GROUPS, LARGE_FROM = 160, 1 / 3


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Every document's token ids and a closing id 0, cut only where longer than ``capacity``.

    ``task`` and ``place`` number the pieces of each length within a task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, seen = word_tokenizer(vocabulary), [0] * (capacity + 1)
        task = TaskContext.get().partitionId()
        for batch in batches:
            row, piece, start, length, crc, place = rows = [], [], [], [], [], []
            for i, ids in enumerate(tokenizer.encode(batch.column(1).to_pylist())):
                ids += b"\0\0\0\0"
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    n = len(part) // 4
                    for column, value in zip(rows, (i, k, at // 4, n, zlib.crc32(part), seen[n])):
                        column.append(value)
                    seen[n] += 1
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32())]
            columns += [pa.array(x, pa.int64()) for x in (start, length, crc, [task] * len(row), place)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(
        rows, cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task long, place long"
    )


def best_configuration(sizes: np.ndarray, value: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The multiset of sizes within the capacity that is worth most, as counts, and its worth."""
    worth, steps = np.zeros(capacity + 1), []
    room = np.arange(capacity + 1)[:, None] - sizes[None, :]
    while True:
        options = np.where(room >= 0, worth[room] + value, -np.inf)
        pick = options.argmax(axis=1)
        better = np.maximum(worth, options[np.arange(capacity + 1), pick])
        if (better <= worth + 1e-12).all():
            break
        steps.append(np.where(better > worth + 1e-12, pick, -1))
        worth = better
    counts, left = np.zeros(len(sizes)), capacity
    for pick in reversed(steps):
        if pick[left] >= 0:
            counts[pick[left]] += 1
            left -= sizes[pick[left]]
    return float(counts @ value), counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """How often to use which configuration: the whole parts of the linear programme's solution."""
    basis = np.diag((capacity // sizes).astype(float))
    # Slightly unequal demands keep the exchange of configurations from going in circles.
    demand = demand * (1 + 1e-7 * np.arange(len(demand)))
    for _ in range(200 + 20 * len(sizes)):  # any basis is a valid plan, the last ones hardly differ
        inverse = np.linalg.inv(basis)
        amount = np.maximum(inverse @ demand, 0)
        worth, counts = best_configuration(sizes, inverse.sum(axis=0), capacity)
        if worth <= 1 + 1e-6:
            break
        change = inverse @ counts
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, ratio.argmin()] = counts
    return [(int(n + 1e-6), basis[:, i]) for i, n in enumerate(amount) if n + 1e-6 >= 1]


class Plan:
    """Sequences under construction, in runs of neighbours that have the same room left."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.taken = np.zeros(capacity + 1, np.int64)
        self.runs: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room: first, count
        self.rooms = 0  # bit r is set if sequences with room r are open

    def put(self, length: int, first: int, count: int, room: int) -> tuple[int, int, int]:
        """The next ``count`` pieces of a length go to the sequences from ``first`` on."""
        self.runs.append((length, int(self.taken[length]), first, self.capacity - room))
        self.taken[length] += count
        return first, count, room - length

    def leave_open(self, first: int, count: int, room: int) -> None:
        self.open[room].append((first, count))
        self.rooms |= 1 << room

    def start(self, count: int) -> tuple[int, int, int]:
        self.sequences += count
        return self.sequences - count, count, self.capacity

    def use(self, times: int, groups: list[deque]) -> None:
        """Fill ``times`` new sequences with one piece from each group (queues of length, count)."""
        runs = [self.start(times)]
        for group in groups:
            filled = []
            for first, count, room in runs:
                while count and group:
                    length, left = group[0]
                    n = min(count, left)
                    filled.append(self.put(length, first, n, room))
                    first, count, group[0] = first + n, count - n, (length, left - n)
                    if left == n:
                        group.popleft()
                if count:
                    filled.append((first, count, room))
            runs = filled
        for run in runs:
            self.leave_open(*run)

    def best_fit(self, length: int, count: int) -> None:
        """Place pieces of one length where they leave the least room, in new sequences at last."""
        while count:
            if fitting := self.rooms >> length:
                room = length + (fitting & -fitting).bit_length() - 1
                first, n = self.open[room].pop()
                if not self.open[room]:
                    self.rooms &= ~(1 << room)
            else:
                first, n, room = self.start(-(-count // (self.capacity // length)))
            if n > count:
                self.leave_open(first + count, n - count, room)
                n = count
            self.leave_open(*self.put(length, first, n, room))
            count -= n


def packing_plan(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Runs (length, first rank, first sequence, offset) that place ``counts[n]`` pieces of length n.

    Within a run, the piece of the next rank goes to the next sequence, at the same offset.
    """
    plan, left = Plan(capacity), counts.copy()
    lengths = [n for n in range(capacity, int(capacity * LARGE_FROM), -1) if counts[n]]
    each = -(-sum(int(counts[n]) for n in lengths) // GROUPS)
    groups: list[deque] = []
    room = 0
    for n in lengths:
        count = int(counts[n])
        while count:
            if not room:
                groups.append(deque())
                room = each
            groups[-1].append((n, take := min(room, count)))
            room, count = room - take, count - take
    if groups:
        # Groups of the same rounded size are one size to the linear programme.
        by_size: dict[int, deque] = {}
        for group in groups:
            by_size.setdefault(group[0][0], deque()).extend(group)
        sizes = np.array(list(by_size))
        demand = np.array([sum(n for _, n in g) for g in by_size.values()], float)
        for times, counts_of in configurations(sizes, demand, capacity):
            plan.use(times, [by_size[s] for s, n in zip(sizes.tolist(), counts_of) for _ in range(int(n))])
    left -= plan.taken
    for n in range(capacity, 0, -1):
        plan.best_fit(n, int(left[n]))
    return np.array(sorted(plan.runs), np.int64).reshape(-1, 4)


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each piece of a document: where it starts there, and its sequence and offset.

    Null and empty texts are packed as their closing id alone. Repeated rows are packed each
    time. An empty table gives an empty result.
    """
    pieces = stored(tokenised_pieces(docs, vocabulary, capacity, id_col, text_col))
    tasks = pieces.groupBy("task", "length").count()
    # Ranks over all data: the pieces of earlier tasks come first.
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row for each length at most
        counts[length] = n
    runs = packing_plan(counts, capacity)
    # The size of the plan depends on the capacity, not on the data.
    shared = docs.sparkSession.sparkContext.broadcast(runs)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, offset = shared.value.T
        key = length << 48 | first
        for batch in batches:
            n, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            run = np.searchsorted(key, n << 48 | rank, side="right") - 1
            columns = [batch.column(i) for i in range(5)]
            columns += [pa.array(sequence[run] + rank - first[run]), pa.array(offset[run])]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:5] + ["sequence_id", "offset"])

    ranked = pieces.join(tasks.withColumn("before", before), ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("rank")
    )
    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(
        ranked, place,
        f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_vocabulary())
