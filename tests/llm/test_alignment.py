"""Aligned tokens against plain loops over small texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from keyflow.llm import alignment

# Made up for the test: several scripts, control characters, special tokens and long runs.
TEXTS = [
    "The quick brown fox", "the quick brown fox jumps", "naïve café – déjà vu", "数据处理 и обработка данных", "😀 a​b",
    " leading\ttabs\r\n and  spaces ", "<|endoftext|> and </s> are text", "a" * 3000, " " * 500, "x = 0x1F; // 1234567890", "\x00\x01",
    "▁ is not a space", "", None, "the", "the",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/{alignment.BYTE_LEVEL}", f"{folder}/{alignment.PIECES}"


def plain(text, sides):
    """Groups and linked id pairs of one text, by comparing every token with every other."""
    spans = []
    ids = sides[0].library.encode(f" {text}", add_special_tokens=False).ids, sides[1].library.encode(text or "")
    for side, own in zip(sides, ids):
        at, found = 0, []
        for i in own:
            found.append((at, at + len(side.bytes[i]), i))
            at = found[-1][1]
        if not text or b"".join(side.bytes[i] for _, _, i in found) != b" " + text.encode():
            return [], [], ""
        spans.append(found)
    a, b = spans
    links = [(i, j) for s, e, i in a for u, v, j in b if s < v and u < e]
    cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
    groups = []
    for low, high in zip([0, *cuts], cuts):
        groups.append("|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in spans))
    return spans, links, ";".join(groups)


def test_alignment_equals_plain_loops(spark, files):
    rows = [(i if i != 4 else None, t, 1, "b") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair int, block string").repartition(3)
    aligned = alignment.aligned_tokens(docs, *files)
    found = {r["doc_id"]: r for r in alignment.with_link_counts(aligned).collect()}
    sides = alignment.aligner(*files).sides
    each = [plain(t, sides) for t in TEXTS]
    count = Counter(pair for _, links, _ in each for pair in set(links))
    best = {}
    for (i, _), n in count.items():
        best[i] = max(best.get(i, 0), n)
    assert len(found) == len(TEXTS)
    for i, (spans, links, groups) in enumerate(each):
        row = found[i if i != 4 else None]
        assert (row["n_a"], row["n_b"]) == (tuple(map(len, spans)) if spans else (0, 0))
        assert row["groups"] == groups and row["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert row["n_links"] == len(links) and row["count_sum"] == sum(count[x] for x in links)
        assert row["n_best"] == sum(count[x] == best[x[0]] for x in links)
    assert found[0]["n_a"] > 0 and found[11]["n_a"] == found[12]["n_a"] == found[13]["n_a"] == 0


def test_chunks_give_the_tokens_of_whole_texts(files, data_root):
    a, b = alignment.aligner(*files).sides
    texts = [t for t in pq.read_table(f"{data_root}/sf0.001/documents.parquet").column("text").to_pylist() if t]
    draw = random.Random(2)
    texts += ["".join(draw.choices("ab'sdé  \n\t\x1c\xa01²½ª×,.ɏɐ中▁", k=30)) for _ in range(3000)]
    for text, ids in zip(texts, a.encode(texts)):
        assert ids.tolist() == a.library.encode(" " + text, add_special_tokens=False).ids
    for text, ids in zip(texts, b.encode(texts)):
        whole = b.library.encode(text)
        assert ids.tolist() == whole if ids is not None else b.spell(whole) != b" " + text.encode()


def test_shared_ends_equal_intersection():
    draw = np.random.default_rng(5)
    for size, part in [(0, 1), (1, 1), (300, 0.5), (3000, 0.02), (3000, 0), (3000, 1)]:
        ends = np.unique(draw.integers(1, 100_000, size))
        other = np.unique(np.r_[ends[draw.random(len(ends)) < part], 2 * draw.integers(50_000, 60_000, size), ends[-1:]])
        other = other[other <= ends[-1]] if len(ends) else other[:0]
        assert (alignment.shared_ends(ends, other) == np.isin(ends, other)).all()


def test_no_rows(spark, files):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert alignment.with_link_counts(alignment.aligned_tokens(empty, *files)).count() == 0


def test_all_documents_have_one_row(spark, data_root):
    found = alignment.aligned_documents(spark, f"{data_root}/sf0.001").toPandas()
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert len(found) == docs.count() and found["doc_id"].is_unique
    full = found[found["n_a"] > 0]
    assert len(full) > 0.9 * len(found) and (full["n_links"] == full["n_a"] + full["n_b"] - full["n_groups"]).all()
    assert (full["groups_sha256"].str.len() == 64).all()
