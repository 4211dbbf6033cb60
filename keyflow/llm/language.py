"""Language identification by cross-parsing entropy.

Each language is a sample of labelled text in a suffix automaton, which accepts exactly the
sample's substrings. A document is parsed into the longest phrases that occur in the sample,
one after another. Text in the sample's language needs few phrases, so the language with the
fewest, normalised by what it takes to point into its sample, wins. A character that a sample
lacks cannot be pointed to and costs as much as writing it out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.runtime import ship_package, stretch
from keyflow.sources.tables import read_table

#: The fitted sample of each language: documents, and characters of a stretch of each.
SAMPLE_DOCS, SAMPLE_CHARS = 200, 200
#: A text is parsed in stretches of this many characters, and so many characters at once.
STRETCH, GROUP_CHARS = 1024, 2_000_000
#: Bits that name one of all letters there are.
LETTER_BITS = 17
UNKNOWN = "und"


def suffix_automaton(codes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transitions (from state, code, to state) of the automaton of all substrings; state 0 starts."""
    edges, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        new = len(edges)
        edges.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and code not in edges[at]:
            edges[at][code] = new
            at = link[at]
        if at >= 0:
            target = edges[at][code]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(edges)
                edges.append(dict(edges[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = link[new] = copy
                while at >= 0 and edges[at].get(code) == target:
                    edges[at][code] = copy
                    at = link[at]
        last = new
    triples = np.array([(s, c, t) for s, out in enumerate(edges) for c, t in out.items()], np.int32)
    return tuple(triples.reshape(-1, 3).T)


def packed_transitions(source: np.ndarray, code: np.ndarray, target: np.ndarray, states: int) -> tuple[np.ndarray, np.ndarray]:
    """A sparse table of transitions, and the number by which it knows each state.

    ``table[state + code]`` holds the state it belongs to and the next one; where the first is
    another state, there is no such transition. States with many transitions are placed first,
    each at a random number where all its places are free.
    """
    order = np.argsort(source, kind="stable")
    source, code, target = source[order], code[order], target[order]
    degree = np.bincount(source, minlength=states)
    first = np.cumsum(degree) - degree
    width, size = int(code.max(initial=0)) + 1, 4 * (len(source) + states)
    owner, number = np.full(size + width, -1, np.int32), np.full(states, -1, np.int32)
    taken, draw = np.zeros(size, bool), np.random.default_rng(0)
    for count in np.unique(degree)[::-1]:
        waiting = np.flatnonzero(degree == count)
        while len(waiting):
            at = draw.integers(0, size, len(waiting))
            places = at[:, None] + code[first[waiting][:, None] + np.arange(count)]
            # Of states that want the same place in one round, the first comes first.
            claimed = np.full(size + width, len(waiting), np.int32)
            np.minimum.at(claimed, places, np.arange(len(waiting), dtype=np.int32)[:, None])
            fits = ((owner[places] < 0) & (claimed[places] == np.arange(len(waiting))[:, None])).all(axis=1) & ~taken[at]
            fits[fits] = np.isin(np.arange(fits.sum()), np.unique(at[fits], return_index=True)[1])
            number[waiting[fits]] = at[fits]
            taken[at[fits]] = True
            owner[places[fits]] = at[fits][:, None]
            waiting = waiting[~fits]
    table = np.stack([owner, np.zeros_like(owner)], axis=1)
    table[number[source] + code, 1] = number[target]
    return table.view(np.int64)[:, 0], number


class LanguageModel:
    """Samples of several languages, ready to parse many documents at once.

    A language whose sample has no letter is left out: nothing can be told from it.
    """

    def __init__(self, samples: dict[str, str]):
        samples = {x: text for x, text in samples.items() if any(map(str.isalpha, text))}
        self.languages = sorted(samples)
        counts = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
        self.letters = "".join(c for c, _ in counts.most_common())
        coded = [self.encode(samples[x]) for x in self.languages]
        self.bits = np.array([np.log2(len(x) + 2) for x in coded])
        self.first, self.starts, self.table = self._parser([suffix_automaton(x.tolist()) for x in coded])

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "codes"}

    @cached_property
    def codes(self) -> np.ndarray:
        """The code of every character: 0 for no letter, then the known letters, then any other."""
        out = np.zeros(0x110000, np.int32)
        other = np.frombuffer("".join(chr(c) for c in range(128, 0x110000) if chr(c).isalpha()).encode("utf-32-le"), "<u4")
        out[other] = len(self.letters) + 1
        out[[*range(97, 123)]] = len(self.letters) + 1
        out[[ord(c) for c in self.letters]] = np.arange(1, len(self.letters) + 1)
        return out

    def _parser(self, automata: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The state after a phrase's first character, for language and code; start states; transitions.

        Where the automaton has no transition the character begins a phrase. One that the sample
        lacks is a phrase of its own, after which the start state follows.
        """
        sizes = [int(target.max()) + 1 for _, _, target in automata]
        starts = np.cumsum([0, *sizes], dtype=np.int64)
        source, code, target = (
            np.concatenate([x[i] + (0 if i == 1 else at) for x, at in zip(automata, starts)] or [np.zeros(0, np.int64)]) for i in range(3)
        )
        begins = np.isin(source, starts[:-1])
        table, number = packed_transitions(source[~begins], code[~begins], target[~begins], int(starts[-1]))
        first = np.repeat(number[starts[:-1]][:, None], len(self.letters) + 2, axis=1)
        first[np.searchsorted(starts, source[begins]), code[begins]] = number[target[begins]]
        return first, number[starts[:-1]], table

    def encode(self, text: str) -> np.ndarray:
        """Codes of a text in lower case, with runs of other characters than letters as one."""
        codes = self.codes[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")]
        return codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]] if len(codes) else codes

    def cost(self, texts: list[np.ndarray]) -> np.ndarray:
        """Bits that each encoded text needs in each language; no phrase crosses a stretch."""
        stretches = [(i, x[a:a + STRETCH]) for i, x in enumerate(texts) for a in range(0, len(x), STRETCH)]
        stretches.sort(key=lambda x: -len(x[1]))
        size = np.array([len(x) for _, x in stretches])
        grid = np.zeros((len(stretches), STRETCH), np.int32)
        for row, (_, codes) in zip(grid, stretches):
            row[:len(codes)] = codes
        grid = np.ascontiguousarray(grid.T)
        state = np.tile(self.starts[:, None], len(stretches))
        begun, lacking = np.zeros((2, *state.shape), np.int32)
        for step, active in enumerate(np.searchsorted(-size, -np.arange(size.max(initial=0)), side="left")):
            codes, before = grid[step, :active], state[:, :active]
            found = self.table[before + codes].view(np.int32).reshape(*before.shape, 2)
            begins = found[..., 0] != before
            after = np.where(begins, self.first[:, codes], found[..., 1])
            begun[:, :active] += begins
            lacking[:, :active] += after == self.starts[:, None]
            state[:, :active] = after
        out = np.zeros((len(texts), len(self.starts)))
        np.add.at(out, [i for i, _ in stretches], (begun - lacking).T * self.bits + LETTER_BITS * lacking.T)
        return out

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """(lang, score) of each text: the winner, and its relative lead over the second, 0 to 1."""
        out = pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
        group, size = [], 0
        for i, text in enumerate(texts):
            codes = self.encode(text or "")
            if codes.any() and self.languages:
                group.append((i, codes))
                size += len(codes)
            if group and (size > GROUP_CHARS or i == len(texts) - 1):
                cost = self.cost([x for _, x in group])
                best = cost.argmin(axis=1)
                least = cost.min(axis=1)
                cost[np.arange(len(cost)), best] = np.inf
                second = cost.min(axis=1)
                rows = [i for i, _ in group]
                out.loc[rows, "lang"] = np.array(self.languages, object)[best]
                out.loc[rows, "score"] = 1 - least / second
                group, size = [], 0
        return out


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """A model of the languages in ``lang_col``; rows without a language or text are left out.

    It learns from a fixed random sample: up to ``SAMPLE_DOCS`` documents of each language, and
    ``SAMPLE_CHARS`` characters from a random place in each, as headers and menus stand first.
    """
    draw = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "text")
    rows = (
        labelled.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), stretch(F.col(text_col), SAMPLE_CHARS, F.col(id_col)).alias("text"))
        .where("lang is not null and text is not null")
        .withColumn("n", F.row_number().over(draw)).where(F.col("n") <= SAMPLE_DOCS)
        .groupBy("lang").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", "text"))), lambda x: x["text"]), " ").alias("text"))
    )
    return LanguageModel({r["lang"]: r["text"] for r in rows.collect()})


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """struct(lang, score) of a text column: ``und`` and 0 for null or a text without a letter."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield shared.value.predict(texts.tolist())

    # Marked so, a result that is both filtered on and kept is computed once.
    return predict.asNondeterministic()(text)


def in_a_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those in no language; ``lang`` becomes the identified one.

    The languages are those that ``lang`` names already. Only null texts and texts without a
    letter are rejected, or all if no row has a language to learn from.
    """
    found = docs.withColumn("_found", language_of(docs.sparkSession, fit_languages(docs), F.col("text")))
    return found.where(F.col("_found.lang") != UNKNOWN).withColumn("lang", F.col("_found.lang")).select(docs.columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(spark, model, F.col("text")).alias("x")).select(
        "doc_id", "held_out", F.col("x.lang").alias("lang_pred"), F.col("x.score").alias("score")
    )
