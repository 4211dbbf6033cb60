"""Toxicity scores by weak supervision.

Many weak voters, word lists and patterns, look at each document of a sample. A generative
model explains their votes by a hidden label; it estimates how accurate each voter is and,
through a tree over the voters, which of them merely repeat each other. Its posterior labels
train a linear classifier over words and word beginnings, which then scores every document.

Word lists come from two places: a short list of English insults, and words or beginnings of
words that labelled toxic documents share and clean ones lack, which covers other languages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.runtime import ship_package, stretch
from keyflow.sources.tables import read_table

# English insults and expressions of contempt, by strength of the claim.
INSULTS = {"idiot", "moron", "loser", "scum", "clown", "fool", "imbecile", "bastard", "bitch", "asshole"}
CONTEMPT = {"stupid", "pathetic", "worthless", "disgusting", "trash", "dumb", "filthy", "garbage", "vile"}
ATTACK = re.compile(r"\b(?:shut up|kill yourself|go to hell|hate you|you(?: are|'re) (?:an? |so )?(?:\w+ )?(?:idiot|moron|stupid|loser|scum|trash))\b")
_WORD = re.compile(r"[^\W\d_]+")

#: Labelled documents of each label in the sample, and the longest that is taken.
SAMPLE_DOCS, SAMPLE_CHARS = 1000, 20_000
#: Lengths of word beginnings, and lists that learned terms are dealt into.
BEGINNINGS, LEARNED_VOTERS = (4, 5, 6, 7), 8
#: Standard deviations by which a term's shares in toxic and clean documents must differ,
#: rounds of the label model, and the weight of a known insult before learning.
SURPRISE, ROUNDS, INSULT_WEIGHT = 5.0, 20, 3.0
#: Steps of the classifier's training, and how strongly weights are held to their start.
STEPS, HOLD = 300, 1e-4


def terms(text: str) -> set[str]:
    """Different words of a text, and beginnings of its longer words, marked by a tilde."""
    words = set(_WORD.findall(text.lower()))
    return words.union(*({w[:n] + "~" for w in words if len(w) > n} for n in BEGINNINGS))


def learned_terms(bags: list[set[str]], toxic: np.ndarray) -> list[str]:
    """Terms that toxic documents share and clean ones hardly have, the most telling first."""
    counts = [Counter(), Counter()]
    for bag, label in zip(bags, toxic):
        counts[int(label)].update(bag)
    least = max(3, int(0.005 * toxic.sum()))
    share = (toxic.sum() + 1) / ((~toxic).sum() + 1)
    telling = {t: n for t, n in counts[1].items() if n >= least and n > 20 * share * counts[0][t]}
    return sorted(telling, key=lambda t: (-telling[t], t))


def votes(texts: list[str], bags: list[set[str]], learned: list[str]) -> np.ndarray:
    """One row of votes (0 or 1) for each document."""
    lists = [INSULTS, CONTEMPT, *(set(learned[i::LEARNED_VOTERS]) for i in range(LEARNED_VOTERS))]
    out = np.zeros((len(texts), len(lists) + 2), np.int8)
    for row, text, bag in zip(out, texts, bags):
        row[:len(lists)] = [not words.isdisjoint(bag) for words in lists]
        row[-2] = bool(ATTACK.search(text.lower()))
        row[-1] = len((INSULTS | CONTEMPT) & bag) >= 2
    return out


def voter_tree(joint: np.ndarray) -> list[tuple[int, int]]:
    """(voter, parent) pairs that link the voters most dependent on each other, given the label.

    ``joint[c, i, a, j, b]`` is the probability of label c with votes a and b of voters i and j.
    """
    m = joint.shape[1]
    alone_i, alone_j, label = joint.sum(4, keepdims=True), joint.sum(2, keepdims=True), joint.sum((2, 4), keepdims=True)
    shared = (joint * np.log(joint * label / (alone_i * alone_j))).sum((0, 2, 4))
    order, inside = [(0, -1)], {0}
    while len(inside) < m:
        parent, voter = max(((i, j) for i in inside for j in range(m) if j not in inside), key=lambda x: shared[x])
        order.append((voter, parent))
        inside.add(voter)
    return order


def posterior_labels(cast: np.ndarray) -> np.ndarray:
    """The probability that each document is toxic, from its row of votes alone."""
    patterns, of, counts = np.unique(cast, axis=0, return_inverse=True, return_counts=True)
    guess = np.clip(patterns.mean(axis=1) * 2, 0.02, 0.98)
    is_vote = np.stack([patterns == 0, patterns == 1], axis=2).astype(float)  # pattern, voter, vote
    for _ in range(ROUNDS):
        weight = np.stack([1 - guess, guess]) * counts
        joint = np.einsum("cp,pia,pjb->ciajb", weight, is_vote, is_vote) + 0.25
        joint /= joint.sum((2, 4), keepdims=True)
        label = (weight.sum(1) + 1) / (weight.sum() + 2)
        log = np.tile(np.log(label)[:, None], len(patterns))
        for voter, parent in voter_tree(joint * label[:, None, None, None, None]):
            if parent < 0:
                log += np.log(joint[:, voter, :, voter].sum(2))[:, patterns[:, voter]]
            else:
                pair = joint[:, voter, :, parent]
                log += np.log(pair / pair.sum(1, keepdims=True))[:, patterns[:, voter], patterns[:, parent]]
        guess = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return guess[of.ravel()]


class ToxicityModel:
    """A linear classifier over terms."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, texts: list[str | None]) -> np.ndarray:
        """0 to 1, higher for text that is likelier toxic; null counts as empty."""
        known, get = self.weights.keys(), self.weights.__getitem__
        raw = np.array([self.bias + sum(map(get, sorted(known & terms(t or "")))) for t in texts])
        return 1 / (1 + np.exp(-np.clip(raw, -50, 50)))


def train_classifier(bags: list[set[str]], target: np.ndarray) -> ToxicityModel:
    """Logistic regression on soft labels, over the terms whose shares differ beyond chance."""
    with_label, without = Counter(), Counter()
    for bag, p in zip(bags, target):
        (with_label if p > 0.5 else without).update(bag)
    toxic, clean = max((target > 0.5).sum(), 1), max((target <= 0.5).sum(), 1)
    kept = [t for t in with_label | without if with_label[t] + without[t] >= 3]
    a, b = (np.array([c[t] for t in kept], float) for c in (with_label, without))
    share = (a + b + 1) / (toxic + clean + 2)
    surprise = np.abs(a / toxic - b / clean) / np.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    # Only terms whose shares differ beyond chance; thousands of others would be learned by heart.
    chosen = [t for t, s in sorted(zip(kept, surprise), key=lambda x: (-x[1], x[0])) if s >= SURPRISE]
    chosen += sorted((INSULTS | CONTEMPT) - set(chosen))
    number = {t: i for i, t in enumerate(chosen)}
    pairs = np.array([(i, number[t]) for i, bag in enumerate(bags) for t in sorted(number.keys() & bag)], np.int64).reshape(-1, 2)
    doc, term = pairs.T
    # Insults start with a weight, and are held to it where the sample says little.
    prior = np.array([INSULT_WEIGHT * (t in INSULTS or t in CONTEMPT) for t in chosen])
    weight, bias, speed = prior.copy(), 0.0, np.full(len(chosen) + 1, 1e-6)
    for _ in range(STEPS):
        raw = np.bincount(doc, weight[term], len(bags)) + bias
        error = 1 / (1 + np.exp(-np.clip(raw, -50, 50))) - target
        slope = np.r_[np.bincount(term, error[doc], len(chosen)) / len(bags) + HOLD * (weight - prior), error.mean()]
        speed += slope**2
        change = 0.3 * slope / np.sqrt(speed)
        weight, bias = weight - change[:-1], bias - change[-1]
    return ToxicityModel(dict(zip(chosen, weight.tolist())), float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from documents (doc_id, text) and labels (doc_id, toxic).

    It learns from up to ``SAMPLE_DOCS`` random documents of each label; of longer ones, from
    ``SAMPLE_CHARS`` characters at a random place. Unless both labels occur, only the list of
    insults speaks.
    """
    labels = labels.where("toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    drawn = [labels.where(F.col("toxic") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS) for x in (True, False)]
    # The drawn labels are at most twice SAMPLE_DOCS rows.
    sample = (
        docs.where("text is not null").select("doc_id", stretch(F.col("text"), SAMPLE_CHARS, F.col("doc_id")).alias("text"))
        .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").toPandas().sort_values(["doc_id", "text"])
    )
    if sample["toxic"].nunique() < 2:
        return ToxicityModel({w: INSULT_WEIGHT for w in INSULTS | CONTEMPT}, -2.0)
    texts, toxic = sample["text"].tolist(), sample["toxic"].to_numpy(bool)
    bags = [terms(t) for t in texts]
    target = posterior_labels(votes(texts, bags, learned_terms(bags, toxic)))
    return train_classifier(bags, target)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, of the whole text of every row."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()))

    # Marked so, a score that is used twice is computed once.
    return docs.withColumn("score", score.asNondeterministic()("text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    scored = with_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
