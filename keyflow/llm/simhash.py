"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A document's fingerprint takes each of its 64 bits from the majority of its shingles'
hashes. Documents are linked when their fingerprints differ in few bits, and a group is
everything reachable over links.

The search is exact. Two fingerprints within ``distance`` bits agree on at least one of
``distance + 1`` bit ranges, so each fingerprint is filed once under each of its ranges and
only meets others filed alike. Inside these files a tree over the fingerprints in Gray order
holds, in every node, the bits that all fingerprints below share; a query adds up its
differences on the way down and leaves a whole subtree as soon as they exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.blocks import comparison_cells
from keyflow.llm.components import connected_components
from keyflow.llm.runtime import map_batches, ship_package, stored
from keyflow.sources.tables import read_table

HASH_SEED = 42
FANOUT = 8
#: Fingerprints compared in one cell, entries of one search step, and rows of one task.
CELL_ROWS, FRONTIER, TASK_ROWS = 1_000_000, 1_000_000, 200_000

# For each byte value, its eight bits from the lowest up.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of a UTF-8 text; 0 if it is null or has no word.

    Words are runs without ASCII white space, with A-Z in lower case. Repeated shingles count
    each time; a text of fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), dtype="<u8"
    )
    by_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(), minlength=2048)
    ones = by_byte.reshape(8, 256) @ _BITS
    return int(np.packbits((2 * ones > len(hashes)).ravel(), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, key, check, fingerprint) of every row; the fingerprint's bits are in a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter(
                (fingerprint(t.as_py(), shingle_words) for t in batch.column(0)), np.uint64, batch.num_rows
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(prints.view(np.int64))], ["id", "key", "check", "fingerprint"]
            )

    rows = docs.select(F.col(text_col).cast("binary").alias("text"), F.col(id_col).cast("long").alias("id"), *_identity(id_col, text_col))
    return map_batches(rows, compute, "id long, key long, check long, fingerprint long")


def _identity(id_col: str, text_col: str) -> list[Column]:
    """Two hashes that only rows with the same id and text share."""
    return [F.xxhash64(id_col, text_col).alias("key"), F.xxhash64(text_col, F.lit("check"), id_col).alias("check")]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Trees over fingerprints, one for each cell, with shared bits factored into upper nodes.

    ``codes`` must be ordered by cell and then by Gray rank. Level 0 holds the fingerprints;
    each further level groups up to ``FANOUT`` neighbours, until a cell has one root.
    """

    def __init__(self, codes: np.ndarray, cell: np.ndarray):
        self.codes = codes
        firsts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        self.root = np.cumsum(np.r_[False, cell[1:] != cell[:-1]])
        place = np.arange(len(codes)) - firsts[self.root]
        cells, every, some = self.root, codes, codes
        self.starts, shared, self.pattern = [], [np.full(len(codes), ~np.uint64(0))], [codes]
        while True:
            place = place // FANOUT
            start = np.flatnonzero(np.r_[True, (cells[1:] != cells[:-1]) | (place[1:] != place[:-1])])
            every, some = np.bitwise_and.reduceat(every, start), np.bitwise_or.reduceat(some, start)
            cells, place = cells[start], place[start]
            self.starts.append(np.r_[start, len(shared[-1])])
            # A child keeps only the shared bits that its parent does not already hold.
            above = ~(every ^ some)
            shared[-1] = shared[-1] & ~np.repeat(above, np.diff(self.starts[-1]))
            shared.append(above)
            self.pattern.append(every)
            if len(start) == len(firsts):
                break
        self.mask = shared

    def uniform(self, label: np.ndarray) -> list[np.ndarray]:
        """For every node, the group all its fingerprints belong to, or -1 if they differ."""
        low, high, out = label, label, [label]
        for start in self.starts:
            low, high = np.minimum.reduceat(low, start[:-1]), np.maximum.reduceat(high, start[:-1])
            out.append(np.where(low == high, low, -1))
        return out

    def links(self, queries: np.ndarray, distance: int, label: np.ndarray) -> Iterator[tuple]:
        """Index pairs of fingerprints within ``distance`` bits that are in different groups yet."""
        groups, top = self.uniform(label), len(self.starts)
        waiting = [(top, queries, self.root[queries], np.zeros(len(queries), np.uint8))]
        while waiting:
            level, query, node, far = waiting.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                waiting += [(level, query[:half], node[:half], far[:half]), (level, query[half:], node[half:], far[half:])]
                continue
            far = far + np.bitwise_count((self.codes[query] ^ self.pattern[level][node]) & self.mask[level][node])
            keep = (far <= distance) & (groups[level][node] != label[query])
            query, node, far = query[keep], node[keep], far[keep]
            if level == 0:
                yield query, node
            elif len(query):
                first = self.starts[level - 1][node]
                width = self.starts[level - 1][node + 1] - first
                ends = np.cumsum(width)
                child = np.arange(ends[-1]) + np.repeat(first - ends + width, width)
                waiting.append((level - 1, np.repeat(query, width), child, np.repeat(far, width)))


def merge_groups(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` after uniting the groups of each a[i] and b[i]; a group is named by its least index."""
    parent = np.arange(len(label))
    a, b = label[a], label[b]
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent[label]
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent = up


def grouped_within(codes: np.ndarray, cell: np.ndarray, distance: int) -> np.ndarray:
    """A group number for each fingerprint: those linked, directly or not, inside a cell.

    Queries run in growing random samples. What a sample joins becomes a uniform subtree that
    later queries of the same group skip, so a dense group is never compared pair by pair.
    """
    order = np.lexsort((gray_rank(codes), cell))
    index, label = GrayIndex(codes[order], cell[order]), np.arange(len(codes))
    queries = np.random.default_rng(0).permutation(len(codes))
    done = 0
    while done < len(queries):
        step = queries[done:max(2 * done, 1024)]
        found = label
        for a, b in index.links(step, distance, label):
            found = merge_groups(found, a, b)
        label, done = found, done + len(step)
    out = np.empty(len(codes), np.int64)
    out[order] = order[label]
    return out


def _end(prefix: str = "") -> Column:
    """A fingerprint as an end of links; those with an id come first, by id."""
    return F.struct(*(F.col(prefix + c).alias(c) for c in ("unnamed", "id", "fingerprint")))


def fingerprint_groups(prints: DataFrame, distance: int) -> DataFrame:
    """(fingerprint, first) of all distinct fingerprints; ``first`` names the group.

    It is the group's fingerprint with the smallest id, a struct of unnamed, id and
    fingerprint. ``unnamed`` says that no row of the whole group has an id.
    """
    distinct = (
        prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
        .select("fingerprint", F.col("id").isNull().alias("unnamed"), F.coalesce("id", F.lit(0)).alias("id"))
    )
    bounds = [64 * i // (distance + 1) for i in range(distance + 2)]
    ranges = [
        F.struct(
            F.lit(i).alias("range"),
            F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1).alias("bits"),
        )
        for i, (low, high) in enumerate(zip(bounds, bounds[1:]))
    ]
    filed = stored(distinct.select("*", F.explode(F.array(*ranges)).alias("x")).select("unnamed", "id", "fingerprint", "x.*"))
    tasks = filed.count() // TASK_ROWS + 1

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        cell = rows.groupby(["range", "bits", "low", "high"], sort=False).ngroup().to_numpy()
        group = grouped_within(rows["fingerprint"].to_numpy().view(np.uint64), cell, distance)
        ends = rows[["unnamed", "id", "fingerprint"]]
        linked = group != np.arange(len(group))
        pairs = ends[linked].add_prefix("a_"), ends.iloc[group[linked]].add_prefix("b_")
        return pd.concat([x.reset_index(drop=True) for x in pairs], axis=1)

    ship_package(prints.sparkSession)
    cells = comparison_cells(filed, ["range", "bits"], "fingerprint", CELL_ROWS)
    links = (
        cells.groupBy(F.pmod(F.xxhash64("range", "bits", "low", "high"), F.lit(max(tasks, 12))))
        .applyInPandas(link, ", ".join(f"{x}_unnamed boolean, {x}_id long, {x}_fingerprint long" for x in "ab"))
    )
    groups = connected_components(links.select(_end("a_").alias("a"), _end("b_").alias("b")))
    groups = groups.select(F.col("node.fingerprint").alias("linked"), "component")
    return (
        distinct.join(groups, F.col("fingerprint") == F.col("linked"), "left")
        .select("fingerprint", F.coalesce("component", _end()).alias("first"))
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """(id, fingerprint, component) of every document; component is the smallest id of its group.

    Equal fingerprints are one entry of the search, so thousands of exact copies cost no more
    than one text. Null and blank texts have fingerprint 0 and are linked like any others. A
    row without an id links others like any row, but names no group; a group of such rows
    only has a null component. Rows that share an id are linked by their texts alone. Repeated
    rows give repeated results; further columns are not read.
    """
    prints = stored(with_fingerprints(docs, id_col, text_col, shingle_words))
    groups = fingerprint_groups(prints, distance)
    component = F.when(~F.col("first.unnamed"), F.col("first.id"))
    return prints.join(groups, "fingerprint").select("id", "fingerprint", component.alias("component"))


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` without near-duplicates: exactly one row of each group stays.

    It is one with the smallest doc_id; a row without a doc_id stays only where no row of its
    group has one. Rows are told apart by id and text, so a repeated id costs no other text.
    """
    prints = stored(with_fingerprints(docs, "doc_id", "text", shingle_words))
    groups = fingerprint_groups(prints, distance).where("fingerprint = first.fingerprint")
    kept = (
        prints.join(groups, "fingerprint").where("coalesce(id = first.id, first.unnamed)")
        .groupBy("fingerprint").agg(F.min(F.struct("key", "check")).alias("row")).select("row.*")
    )
    rows = docs.select(F.struct("*").alias("row"), *_identity("doc_id", "text"))
    return rows.join(kept, ["key", "check"]).dropDuplicates(["key", "check"]).select("row.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
