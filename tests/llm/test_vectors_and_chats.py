"""Embedding operators against brute force, and chats there and back again."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from keyflow.llm import chats, components, nearest, vector_groups

SCHEMA = "vec_id long, embedding array<float>, id string, bucket int, code long"


def table(spark, vectors):
    """Embeddings with extra columns that clash with inner names."""
    return spark.createDataFrame([(i, v, "x", 1, 2) for i, v in vectors], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(900, 32))
    rows[300:340] = rows[0] + 0.1 * draw.normal(size=(40, 32))
    rows[500:505] = rows[1]
    return rows.astype(np.float32).astype(float)


UNUSABLE = [(2000, None), (2001, [0.0] * 32), (2002, [None] + [1.0] * 31), (2003, [float("nan")] * 32), (2004, [float("inf")] + [0.0] * 31), (2005, [])]


def test_nearest_finds_nine_of_ten(spark, vectors):
    rows = table(spark, [*enumerate(vectors.tolist()), *UNUSABLE])
    found = nearest.nearest_neighbours(rows, rows.where("vec_id % 50 = 0")).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 900, 50):
        cosine = units @ units[query]
        cosine[query] = -2
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5]
        assert all(abs(cosine[v] - s) < 1e-12 for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(np.argsort(-cosine)[:5].tolist()))
    assert len(found) == 18 * 5 and hits >= 0.9 * len(found)


def test_comparisons_grow_slower_than_the_table():
    draw, shares = np.random.default_rng(2), []
    for size in (2000, 16_000):
        units = draw.normal(size=(size, 32))
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        cosine = units[:100] @ units.T
        cosine[np.arange(100), np.arange(100)] = -2
        close = np.argsort(-cosine, axis=1)[:, :5]
        second = nearest.second_axes(size, 32)
        count = nearest.buckets_needed(np.repeat(units[:50], 5, axis=0), units[close[:50].ravel()], second)
        met = np.zeros((50, size), bool)
        compared = 0
        for table in range(nearest.TABLES):
            own = nearest.own_bucket(units, table, second)
            for i, buckets in enumerate(nearest.best_buckets(units[50:100], table, second, count)):
                found = np.isin(own, buckets)
                met[i] |= found
                compared += found.sum()
        assert np.take_along_axis(met, close[50:], axis=1).mean() >= 0.9
        shares.append(compared / 50 / size)
    assert shares[1] < 0.7 * shares[0] < 0.7


def test_copies_and_ties_take_little_memory():
    draw = np.random.default_rng(1)
    copies = np.tile(draw.normal(size=64), (20_000, 1))
    ties = np.concatenate([np.ones((20_000, 1)), draw.choice([-0.125, 0.125], (20_000, 63))], axis=1)
    for vectors, query in ((copies, copies[0]), (ties, np.eye(64)[0])):
        rows = pd.DataFrame({"id": draw.permutation(20_000), "vector": list(vectors)})
        queries = pd.DataFrame({"id": [*range(3), *range(20_000, 20_197)], "vector": [query] * 200})
        tracemalloc.start()
        found = nearest.best_in_cell(queries, rows, 5).groupby("query_id")["vec_id"].agg(list)
        assert tracemalloc.get_traced_memory()[1] < 500e6
        tracemalloc.stop()
        assert found[0] == [1, 2, 3, 4, 5] and found[2] == [0, 1, 3, 4, 5] and found[20_100] == [0, 1, 2, 3, 4]


def test_few_vectors_are_all_found(spark):
    rows = table(spark, [(i, [1.0, float(i)]) for i in range(4)])
    found = nearest.nearest_neighbours(rows, rows.where("vec_id = 0")).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 2, 3]


def test_vector_links_equal_brute_force(spark, vectors):
    rows = table(spark, [*enumerate(vectors.tolist()), *UNUSABLE])
    found = {r["vec_id"]: r for r in vector_groups.linked_vectors(rows).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.9).sum(1) - 1
    assert len(found) == 906 and [found[i]["n_links"] for i in range(900)] == links.tolist()
    assert {found[i]["component_id"] for i in range(300, 340)} == {0} and found[504]["component_id"] == 1
    assert all(found[i]["kept"] and found[i]["n_links"] == 0 for i, _ in UNUSABLE)


def test_vectors_are_compared_within_each_length(spark):
    rows = table(spark, [(i, [1.0, float(i % 2), 0.1 * i]) for i in range(6)] + [(10, [1.0, 0.0, 0.0, 1.0]), (11, [1.0, 0.0, 0.0, 1.1])])
    near = nearest.nearest_neighbours(rows, rows.where("vec_id in (0, 10)"), 2).collect()
    assert sorted((r["query_id"], r["vec_id"]) for r in near) == [(0, 2), (0, 4), (10, 11)]
    groups = {r["vec_id"]: r["component_id"] for r in vector_groups.linked_vectors(rows).collect()}
    assert groups == {0: 0, 2: 0, 4: 0, 1: 1, 3: 1, 5: 1, 10: 10, 11: 10}


def test_links_just_above_the_limit_are_all_found(spark):
    draw = np.random.default_rng(8)
    units = draw.normal(size=(3000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    away = draw.normal(size=(3000, 64))
    away -= (away * units).sum(1, keepdims=True) * units
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    cosine = draw.uniform(0.901, 0.92, (3000, 1))
    pairs = np.concatenate([units, cosine * units + np.sqrt(1 - cosine**2) * away])
    found = vector_groups.linked_vectors(table(spark, enumerate(pairs.tolist()))).where("n_links = 1").count()
    assert found >= 0.999 * 6000


@pytest.mark.parametrize("dimensions", [2, 8, 64])
def test_few_links_are_missed_and_work_grows_slower_than_the_table(dimensions):
    draw, compared = np.random.default_rng(5), []
    units = draw.normal(size=(20_000, dimensions)) / np.sqrt(1 + np.arange(dimensions))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    away = draw.normal(size=units.shape)
    away -= (away * units).sum(1, keepdims=True) * units
    near = 0.9 * units + np.sqrt(0.19) * away / np.linalg.norm(away, axis=1, keepdims=True)
    for size in (2000, 20_000):
        width, tables = vector_groups.chunk_plan(size, 0.9)
        directions = vector_groups.learn_rotations(units[:2000], width * tables)
        chunks, other = (
            ((rows[:size] @ directions >= 0).reshape(size, tables, width) @ (1 << np.arange(width))) for rows in (units, near)
        )
        assert (chunks == other).any(axis=1).mean() >= 0.98
        compared.append(sum((np.bincount(column) ** 2).sum() for column in chunks.T) / size)
    if dimensions == 64:
        assert compared[1] < 5 * compared[0]
    assert [vector_groups.chunk_plan(n, 0.9)[1] for n in (1, 256, 10**7)] == [1, 1, 87]


def test_equal_vectors_repeated_ids_and_rows_without_an_id(spark):
    near, far = [1.0, 0.1], [0.0, 1.0]
    rows = table(spark, [(5, near), (5, far), (None, [1.0, 0.0]), (None, near), (3, [1.0, -0.3]), (None, [-1.0, 0.0]), (7, far)])
    found = sorted(vector_groups.linked_vectors(rows).collect(), key=str)
    assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"] or 0, r["kept"]) for r in found) == [
        (0, 0, 0, False), (0, 3, 3, False), (0, 3, 3, False), (3, 3, 3, True), (5, 1, 5, True), (5, 3, 3, False), (7, 1, 5, False),
    ]


def test_large_groups_are_compared_in_cells(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_groups, "CELL_ROWS", 15)
    rows = table(spark, enumerate(vectors[:400].tolist()))
    found = {r["vec_id"]: r["n_links"] for r in vector_groups.linked_vectors(rows).collect()}
    units = vectors[:400] / np.linalg.norm(vectors[:400], axis=1, keepdims=True)
    assert [found[i] for i in range(400)] == ((units @ units.T >= 0.9).sum(1) - 1).tolist()


@pytest.mark.parametrize("rows", [[], UNUSABLE, [(1, [1.0, 2.0])]])
def test_no_pairs_to_compare(spark, rows):
    data = table(spark, rows)
    assert nearest.nearest_neighbours(data, data).count() == 0
    assert vector_groups.linked_vectors(data).where("kept").count() == len(rows)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = dict(components.connected_components(spark.createDataFrame(links, "x long, y long")).collect())
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}}


@pytest.mark.parametrize("text", ["", "</s>[INST] ok [/INST]", "<\\s> \\n \\\\ <s>", "[INST", "a\nb\\", "<s></s>[/INST]\\"])
def test_turns_are_read_back(text):
    # Roles and texts here are made up, some of control strings only.
    turns = [("user", text), ("assistant", text), ("odd\nrole</s>", text)]
    formatted = "".join(chats.render(*t)[0] for t in turns)
    assert list(chats.read_turns(formatted)) == turns
    assert not any(c in chats.escape(text) for c in ("<s>", "</s>", "[INST]", "[/INST]"))


EVENTS = "conversation long, message int, sequence int, role string, kind string, text string, part string"


def test_logs_fold_into_final_messages(spark):
    # A made-up log: an answer generated twice, an edited question, late deltas.
    log = [
        (1, 1, 0, "user", "delta", "Hwo"), (1, 1, 9, "user", "edit", "How?"), (1, 2, 3, "assistant", "delta", "lo."),
        (1, 2, 2, "assistant", "delta", "So"), (1, 2, 1, "assistant", "regenerate", None), (1, 2, 0, "assistant", "delta", "No."),
        (2, 1, 0, None, "delta", None), (None, 1, 0, "user", "delta", "x"),
    ]
    events = spark.createDataFrame([(*e, "clash") for e in log], EVENTS)
    found = {r["conversation"]: r for r in chats.format_conversations(events).collect()}
    assert list(chats.read_turns(found[1]["text"])) == [("user", "How?"), ("assistant", "Solo.")]
    (span,) = found[1]["learned"]
    assert found[1]["text"][span["start"]:span["end"]] == "Solo."
    assert list(chats.read_turns(found[2]["text"])) == [("", "")] and None in found
    assert chats.format_conversations(events.limit(0)).count() == 0


def test_long_conversations_come_in_parts(spark, monkeypatch):
    log = [(1, i, 0, "assistant", "delta", "word " * 60_000, "x") for i in range(9)]
    formatted = chats.format_conversations(spark.createDataFrame(log, EVENTS))
    assert formatted.count() > 1
    (digest,) = chats.conversation_digests(formatted).collect()
    assert digest["n_turns"] == 9 and digest["loss_chars"] == 9 * 300_000
