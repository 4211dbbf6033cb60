"""Byte-pair encoding of many words at once, with the vocabulary file of a word-end tokenizer.

Pre-tokens lie one after another in flat arrays. In each round every pre-token applies its
own lowest-ranked pair, wherever it occurs, until none can merge any more. That equals
merging one pair at a time, because a pair's result has only pairs of higher rank.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

NO_RANK = np.int32(2**31 - 1)
_FREE = np.uint32(2**32 - 1)
#: Characters of the chunks that a worker remembers before it starts afresh, the longest chunk
#: that is remembered beyond its group of texts, and characters of a group.
REMEMBERED_CHARS, LONGEST_REMEMBERED, GROUP_CHARS = 4_000_000, 64, 500_000
#: These controls are white space to Python, but not to the tokenizer.
SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")
CHUNK = re.compile(r"(?:\S|[\x1c-\x1f])+")


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others take the characters from 256 up, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


_BLANK, _LETTER, _DIGIT, _OTHER = range(4)
# The kind of each character that lower-cased Latin text can hold.
_KINDS = np.array(
    [_BLANK if c == 32 else {"L": _LETTER, "N": _DIGIT}.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x370)],
    np.uint8,
)


class PairRanks:
    """Rank of a pair of symbols, looked up for whole arrays in an open-addressed table."""

    BITS = 19

    def __init__(self, left: np.ndarray, right: np.ndarray):
        keys = left.astype(np.uint32) << np.uint32(16) | right.astype(np.uint32)
        self.keys = np.full(1 << self.BITS, _FREE)
        self.ranks = np.full(1 << self.BITS, NO_RANK)
        slot, rank = self._slot(keys), np.arange(len(keys), dtype=np.int32)
        while len(keys):
            free = np.flatnonzero(self.keys[slot] == _FREE)
            _, first = np.unique(slot[free], return_index=True)
            put = free[first]
            self.keys[slot[put]], self.ranks[slot[put]] = keys[put], rank[put]
            rest = np.ones(len(keys), bool)
            rest[put] = False
            keys, rank, slot = keys[rest], rank[rest], (slot[rest] + 1) & (1 << self.BITS) - 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint32(2654435761) >> np.uint32(32 - self.BITS)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.uint32) << np.uint32(16) | right.astype(np.uint32)
        slot = self._slot(keys)
        found, out = self.keys[slot], self.ranks[slot]
        open_ = np.flatnonzero((found != keys) & (found != _FREE))
        out[found != keys] = NO_RANK
        while len(open_):
            slot[open_] = slot[open_] + 1 & (1 << self.BITS) - 1
            found = self.keys[slot[open_]]
            hit = open_[found == keys[open_]]
            out[hit] = self.ranks[slot[hit]]
            open_ = open_[(found != keys[open_]) & (found != _FREE)]
        return out


class WordTokenizer:
    """Token ids as the tokenizers library gives them for a lower-casing word-end BPE file.

    Tokens never cross white space, so a text's ids are those of its white-space separated
    chunks in turn, and each different chunk is encoded once. Latin chunks are split into
    pre-tokens here; others, and those with apostrophes, by the library's own rules. Only
    chunks that hold a special token are encoded by the library.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        end = spec["model"]["end_of_word_suffix"]
        self.library = Tokenizer.from_file(path)
        self.special = [x["content"] for x in spec["added_tokens"]]
        self.inner = np.array([vocab[c] for c in byte_symbols()], np.int32)
        self.final = np.array([vocab[c + end] for c in byte_symbols()], np.int32)
        self.byte_of = np.zeros(512, np.uint8)
        self.byte_of[[ord(c) for c in byte_symbols()]] = range(256)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.ranks = PairRanks(*(np.array([vocab[p[i]] for p in pairs]) for i in (0, 1)))
        self.merged = np.array([vocab["".join(p)] for p in pairs], np.int32)
        self.known: dict[str, bytes] = {}
        self.size = 0

    def merge(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each owner (ascending numbers) as far as they go."""
        done = []
        rank = np.full(len(symbols), NO_RANK)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            start = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            width = np.diff(np.r_[start, len(symbols)])
            least = np.repeat(np.minimum.reduceat(rank, start), width)
            if (over := least == NO_RANK).any():
                done.append((symbols[over], owner[over]))
                symbols, owner, rank, least = (x[~over] for x in (symbols, owner, rank, least))
            at = np.flatnonzero(rank == least)
            if not len(at):
                break
            # Of overlapping pairs, as in "aaa", the first, third, ... are taken.
            place = np.arange(len(at))
            first = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1], place, 0))
            at = at[(place - first) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            at -= np.arange(len(at))
            for i in (at, at[at > 0] - 1):
                rank[i] = NO_RANK
                i = i[i + 1 < len(symbols)]
                i = i[owner[i] == owner[i + 1]]
                rank[i] = self.ranks(symbols[i], symbols[i + 1])
        symbols, owner = (np.concatenate([x[i] for x in done] or [symbols]) for i in (0, 1))
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]

    def _encode_latin(self, chunks: list[str]) -> list[bytes]:
        """Ids, as little-endian 32-bit numbers, of Latin chunks without apostrophes.

        Such a chunk splits into runs of letters, single digits, and runs of anything else.
        """
        text = " ".join(chunks).lower()
        data = np.frombuffer(text.encode(), np.uint8)
        letters = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kind = np.repeat(_KINDS[letters], 1 + (letters >= 0x80).astype(np.int64))
        head = data & 0xC0 != 0x80
        starts = np.r_[True, (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)] & head
        ends = np.r_[starts[1:], True]
        symbols = np.where(ends, self.final[data], self.inner[data])
        filled = kind != _BLANK
        chunk_of = np.cumsum(~filled)
        owner = np.cumsum(starts) - 1
        symbols, owner = self.merge(symbols[filled], owner[filled])
        bounds = 4 * np.searchsorted(chunk_of[starts][owner], np.arange(len(chunks) + 1))
        ids, cuts = symbols.astype("<u4").tobytes(), bounds.tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _encode_split(self, chunks: list[str]) -> list[bytes]:
        """Ids of any chunks without special tokens, split into pre-tokens by the library's rules."""
        clean, split = self.library.normalizer.normalize_str, self.library.pre_tokenizer.pre_tokenize_str
        pieces = [[piece for piece, _ in split(clean(chunk))] for chunk in chunks]
        width = np.array([len(p) for own in pieces for p in own], np.int64)
        text = "".join(p for own in pieces for p in own)
        data = self.byte_of[np.frombuffer(text.encode("utf-32-le"), "<u4")]
        symbols = self.inner[data]
        last = np.cumsum(width) - 1
        symbols[last] = self.final[data[last]]
        symbols, owner = self.merge(symbols, np.repeat(np.arange(len(width)), width))
        firsts = np.r_[0, np.cumsum([len(own) for own in pieces])]
        cuts = (4 * np.searchsorted(owner, firsts)).tolist()
        ids = symbols.astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _encode_special(self, chunks: list[str]) -> list[bytes]:
        found = self.library.encode_batch(chunks, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def learn(self, chunks: set[str]) -> list[str]:
        """Encode the chunks that are not known yet; returns those to forget after use."""
        if self.size > REMEMBERED_CHARS:
            self.known.clear()
            self.size = 0
        fresh = chunks.difference(self.known)
        special = set()
        if any(x in " ".join(fresh) for x in self.special):
            special = {c for c in fresh if any(x in c for x in self.special)}
        others = {c for c in fresh - special if "'" in c or not c.isascii() and max(c.lower()) >= "ɐ" or SEPARATOR_CONTROLS.search(c)}
        for encode, some in (
            (self._encode_latin, fresh - special - others), (self._encode_split, others), (self._encode_special, special)
        ):
            if some := list(some):
                self.known.update(zip(some, encode(some)))
        long = [c for c in fresh if len(c) > LONGEST_REMEMBERED]
        self.size += sum(map(len, fresh)) - sum(map(len, long))
        return long

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        out: list[bytes] = []
        group: list[list[str]] = []

        def flush() -> None:
            long = self.learn(set().union(*group))
            out.extend(b"".join(map(self.known.__getitem__, words)) for words in group)
            for chunk in long:
                del self.known[chunk]
            group.clear()

        size = 0
        for text in texts:
            group.append(CHUNK.findall(text) if SEPARATOR_CONTROLS.search(text) else text.split())
            size += len(text)
            if size > GROUP_CHARS:
                flush()
                size = 0
        flush()
        return out


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each file and process, with the chunks it has met so far."""
    return WordTokenizer(path)
