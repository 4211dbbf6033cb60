"""Align the tokens that two tokenizers give the same text, and count linked tokens over a corpus.

Both token sequences spell the same bytes, so they can be cut wherever a token of each ends.
The cuts are found by divide and conquer: a shared end near the middle of an interval, found
by bisection, splits it in two; an interval without one is a group of tokens that belong
together. All intervals of a block of documents are worked on at once in numpy arrays.

Tokens whose bytes overlap are linked. How many documents hold a pair of ids linked is
counted over the whole corpus and brought back to every document. Documents travel in
blocks: a block asks only once for each pair that occurs in it, so neither the pairs of every
document are shuffled nor the counts of the whole vocabulary sent everywhere.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.bpe import byte_symbols
from keyflow.llm.runtime import map_batches, ship_package, written
from keyflow.sources.tables import read_table

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters of a block of documents, and of those encoded at once; a longer text is alone.
BLOCK_CHARS, ENCODED_CHARS = 1_000_000, 500_000
#: Characters of chunks that a worker remembers with their ids before it starts afresh.
REMEMBERED_CHARS = 4_000_000


class Tokens:
    """Token ids and token bytes of one tokenizer, for texts with a space put before them.

    ``chunks`` cuts a text where no token can cross, and each different chunk is encoded once.
    """

    bytes: list[bytes]

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {}
        self.misspelt: set[str] = set()
        self.size = 0

    def chunks(self, text: str) -> list[str]:
        raise NotImplementedError

    def encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def spell(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))

    def encode(self, texts: list[str]) -> list[np.ndarray | None]:
        """The ids of each text, or None where their bytes are not the text's."""
        parts = [self.chunks(" " + text) for text in texts]
        if self.size > REMEMBERED_CHARS:
            self.known.clear()
            self.misspelt.clear()
            self.size = 0
        fresh = list(set().union(*parts).difference(self.known))
        encoded = self.encode_chunks(fresh)
        self.known.update(zip(fresh, [array("I", ids).tobytes() for ids in encoded]))
        if self.spell(chain.from_iterable(encoded)) != "".join(fresh).encode():
            self.misspelt.update(c for c, ids in zip(fresh, encoded) if self.spell(ids) != c.encode())
        self.size += sum(map(len, fresh))
        found = []
        for text, part in zip(texts, parts):
            ids = np.frombuffer(b"".join(map(self.known.__getitem__, part)), np.uint32)
            doubtful = self.misspelt and not self.misspelt.isdisjoint(part)
            found.append(None if doubtful and self.spell(ids) != b" " + text.encode() else ids)
        return found


class ByteLevelTokens(Tokens):
    """A byte-level vocabulary file of the tokenizers library."""

    # The library's own split into words, numbers, signs and white space, for Latin text. Texts
    # with other characters are left to it whole.
    LETTERS, NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾"
    LATIN = re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^\s{LETTERS}{NUMBERS}]+|\s+(?!\S)|\s+"
    )
    BEYOND_LATIN = re.compile(r"[^\t-\r\x20-\x7e\xa1-ɏ]")

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            vocab = json.load(file)["model"]["vocab"]
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self.bytes = [b""] * self.library.get_vocab_size()
        for token, i in vocab.items():
            if all(c in byte_of for c in token):
                self.bytes[i] = bytes(byte_of[c] for c in token)

    def chunks(self, text: str) -> list[str]:
        return [text] if self.BEYOND_LATIN.search(text) else self.LATIN.findall(text)

    def encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        return [x.ids for x in self.library.encode_batch_fast(chunks, add_special_tokens=False)]


class PieceTokens(Tokens):
    """A sentencepiece model that puts a space before every text."""

    WORDS = re.compile(r" *[^ ]+(?: +\Z)?| +")

    def __init__(self, path: str):
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=path)
        pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        self.bytes = [
            bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        # Words can be encoded one by one if spaces stand only at the beginning of pieces.
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)

    def chunks(self, text: str) -> list[str]:
        return self.WORDS.findall(text) if self.by_word else [text]

    def encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        return self.library.encode([c[1:] for c in chunks], num_threads=1)


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Which of ``a_ends`` are in ``b_ends`` too; both ascend to the same last value.

    From the middle of each open interval the search widens to both sides, twice as far each
    time, until a shared end splits the interval or none is left in it.
    """
    shared = np.zeros(len(a_ends), bool)
    shared[-1:] = True
    low, high = np.array([0]), np.array([len(a_ends) - 1])
    low, high = low[low < high], high[low < high]
    middle = (low + high) // 2
    # [left, right) has been searched.
    left, right = middle.copy(), middle.copy()
    while len(low):
        step = right - left + 1
        new_left, new_right = np.maximum(left - step, low), np.minimum(right + step, high)
        before, width = left - new_left, (left - new_left) + (new_right - right)
        ends = np.cumsum(width)
        place = np.arange(ends[-1]) - np.repeat(ends - width, width)
        at = place + np.repeat(new_left, width) + np.where(place >= np.repeat(before, width), np.repeat(right - left, width), 0)
        value = a_ends[at]
        hit = b_ends[np.searchsorted(b_ends, value)] == value
        # The hit nearest to the middle: distances to the right count double, to the left one less.
        offset = at - np.repeat(middle, width)
        rank = np.where(hit, np.where(offset >= 0, 2 * offset, -2 * offset - 1), np.iinfo(np.int64).max)
        nearest = np.minimum.reduceat(rank, ends - width)
        found = nearest < np.iinfo(np.int64).max
        cut = middle + np.where(nearest % 2 == 0, nearest // 2, -(nearest // 2) - 1)
        shared[cut[found]] = True
        searching = ~found & ((new_left > low) | (new_right < high))
        fresh_low = np.concatenate([low[found], cut[found] + 1])
        fresh_high = np.concatenate([cut[found], high[found]])
        open_ = fresh_low < fresh_high
        fresh_low, fresh_high = fresh_low[open_], fresh_high[open_]
        fresh_middle = (fresh_low + fresh_high) // 2
        low, high, middle, left, right = (
            np.concatenate([old[searching], new])
            for old, new in (
                (low, fresh_low), (high, fresh_high), (middle, fresh_middle), (new_left, fresh_middle), (new_right, fresh_middle)
            )
        )
    return shared


class Aligner:
    """Aligns blocks of texts under two tokenizers."""

    def __init__(self, byte_level: str, pieces: str):
        self.sides = (ByteLevelTokens(byte_level), PieceTokens(pieces))
        self.lengths = [np.array([len(x) for x in s.bytes]) for s in self.sides]
        # An id and what follows it: in its group, or at the end of the group's part.
        self.labels = [f"{i}{after}" for s, end in zip(self.sides, "|;") for after in (",", end) for i in range(len(s.bytes))]

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides for each text; none where a side's bytes are not the text's."""
        none = np.empty(0, np.uint32)
        found = [[ids for start, stop in _runs(texts, ENCODED_CHARS) for ids in s.encode(texts[start:stop])] for s in self.sides]
        whole = [text and a is not None and b is not None for text, a, b in zip(texts, *found)]
        return tuple([ids if good else none for ids, good in zip(side, whole)] for side in found)

    def align(self, texts: list[str]) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
        """Columns for each text, and the distinct pairs of the block with their documents."""
        ids = self.tokens(texts)
        sizes = [np.array([len(x) for x in side]) for side in ids]
        a, b = (np.concatenate(side).astype(np.int64) for side in ids)
        bounds_a, bounds_b = (np.r_[0, np.cumsum(n)] for n in sizes)
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        cut_a = shared_ends(ends_a, ends_b)
        at_b = np.searchsorted(ends_b, ends_a[cut_a])
        cut_b = np.zeros(len(b), bool)
        cut_b[at_b] = True

        # Where each token stands when every group is written out, one side after the other.
        group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
        before_b, upto_a = np.r_[0, at_b + 1], np.r_[np.flatnonzero(cut_a) + 1, 0]
        written_out = np.empty(len(a) + len(b), np.int64)
        v = [len(s.bytes) for s in self.sides]
        written_out[np.arange(len(a)) + before_b[group_a]] = a + cut_a * v[0]
        written_out[np.arange(len(b)) + upto_a[group_b]] = b + 2 * v[0] + cut_b * v[1]
        bounds = (bounds_a + bounds_b).tolist()
        groups = ["".join(map(self.labels.__getitem__, written_out[i:j].tolist()))[:-1] for i, j in zip(bounds, bounds[1:])]

        # Between two neighbouring ends, of either side, lies the overlap of one pair of tokens.
        ends = np.concatenate([ends_a, ends_b[~cut_b]])
        order = np.argsort(ends, kind="stable")
        ends, of_a, of_b = ends[order], order < len(a), np.r_[cut_a, np.ones(len(ends) - len(a), bool)][order]
        pair = a[np.cumsum(of_a) - of_a] << 32 | b[np.cumsum(of_b) - of_b]
        last = np.r_[0, ends_a][bounds_a]
        link_bounds = np.searchsorted(ends, last, side="right")
        distinct, place = np.unique(pair, return_inverse=True)
        document = np.repeat(np.arange(len(texts)), np.diff(link_bounds))
        linked, times = np.unique(document * max(len(distinct), 1) + place, return_counts=True)
        place = linked % max(len(distinct), 1)
        holds = np.searchsorted(linked, np.arange(len(texts) + 1) * max(len(distinct), 1))
        columns = {
            "n_a": sizes[0], "n_b": sizes[1], "n_groups": np.diff(np.r_[0, np.cumsum(cut_a)][bounds_a]),
            "n_links": np.diff(link_bounds), "groups": groups,
            "links": [_packed(place[i:j], times[i:j]) for i, j in zip(holds, holds[1:])],
        }
        return columns, distinct, np.bincount(place, minlength=len(distinct))


def _packed(place: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending places among a block's pairs, as gaps, and how often each occurs."""
    return zlib.compress(np.concatenate([np.diff(place, prepend=0), times]).astype("<u4").tobytes(), 1)


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    gaps, times = np.frombuffer(zlib.decompress(data), "<u4").astype(np.int64).reshape(2, -1)
    return np.cumsum(gaps), times


@lru_cache(maxsize=2)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner for each pair of files and process."""
    return Aligner(byte_level, pieces)


def _runs(texts: list[str], chars: int) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts of at most so many characters, or one longer text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs`` with its aligned tokens, in one pass over the texts.

    ``byte_level`` is a byte-level vocabulary file of the tokenizers library (side a) and
    ``pieces`` a sentencepiece model (side b); executors read both under the same path.
    Strings of special tokens inside texts are plain text.

    Returns doc_id, n_a, n_b, n_groups, n_links and ``groups``: the ids of each group, side a
    before side b, as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that a side's
    tokens do not spell exactly, have no tokens: zeros and an empty string. Rows may repeat and
    ids be null; other columns are not read. The columns block, links and pairs serve
    ``with_link_counts``.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by, task, blocks = aligner(byte_level, pieces), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, stop in _runs(texts, BLOCK_CHARS):
                columns, pairs, holders = by.align(texts[start:stop])
                listed = pa.StructArray.from_arrays([pa.array(pairs), pa.array(holders)], ["pair", "docs"])
                # The block's pairs stand in its first row.
                where = pa.array([0, *[len(pairs)] * (stop - start)], pa.int32())
                columns |= {"block": [f"{task}-{blocks}"] * (stop - start), "pairs": pa.ListArray.from_arrays(where, listed)}
                blocks += 1
                arrays = [pa.array(x) if not isinstance(x, pa.Array) else x for x in columns.values()]
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:stop], *arrays], ["doc_id", *columns])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(
        rows, align,
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, block string, "
        "pairs array<struct<pair:long,docs:long>>",
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, best) of all id pairs linked anywhere: ``pair`` holds the id of side a in
    its upper and that of side b in its lower 32 bits, ``count`` the number of documents that
    hold it linked, ``best`` whether no pair with the same id of side a has more."""
    counted = aligned.select(F.explode("pairs").alias("x")).groupBy("x.pair").agg(F.sum("x.docs").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counted.select("pair", "count", (F.col("count") == most).alias("best"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add to rows of ``aligned_tokens`` how common their links are in the whole corpus.

    ``n_best`` is the number of links whose pair is the most frequent of its id of side a (ties
    included) and ``count_sum`` the sum of all links' counts. ``aligned`` is computed once and
    written to the shared folder, so leave out large columns that are not needed.
    """
    aligned = written(aligned)
    kept = [f for f in aligned.schema.fields if f.name not in ("links", "pairs", "block")]
    asked = aligned.select(F.col("block").alias("home"), F.explode("pairs").alias("x")).select("home", "x.pair")
    answers = asked.join(link_counts(aligned), "pair")

    def add_up(rows: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts.column("pair").to_numpy())
        count, best = counts.column("count").to_numpy()[order], counts.column("best").to_numpy()[order]
        sums = []
        for data in rows.column("links"):
            place, times = _unpacked(data.as_py())
            sums.append((int(times[best[place]].sum()), int((times * count[place]).sum())) if len(place) else (0, 0))
        out = rows.select([f.name for f in kept])
        for i, name in enumerate(("n_best", "count_sum")):
            out = out.append_column(name, pa.array([s[i] for s in sums], pa.int64()))
        return out

    ship_package(aligned.sparkSession)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return (
        aligned.drop("pairs").groupBy("block").cogroup(answers.groupBy("home"))
        .applyInArrow(add_up, f"{schema}, n_best long, count_sum long")
    )


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents aligned under a byte-level and a piece vocabulary, with corpus-wide counts.

    Both files are in the folder that TOKENIZER_DIR names. The groups come as a digest.
    """
    folder = os.environ["TOKENIZER_DIR"]
    aligned = aligned_tokens(read_table(spark, data_dir, "documents"), f"{folder}/{BYTE_LEVEL}", f"{folder}/{PIECES}")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
