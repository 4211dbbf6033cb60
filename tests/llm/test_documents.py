"""Document operators against brute force and the tokenizers library, on small made-up rows."""

from __future__ import annotations

import os
import random
import time
import tracemalloc

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyflow.llm import bpe, language, mixing, packing, secrets, simhash, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size int, a int"
OPERATORS = {
    "groups": lambda d: simhash.near_duplicates(d),
    "one of each": lambda d: simhash.one_of_each_group(d),
    "secrets": lambda d: secrets.scan_secrets(d),
    "redacted": lambda d: secrets.without_live_secrets(d),
    "mix": lambda d: mixing.mixed_documents(d),
    "languages": lambda d: language.in_a_language(d),
    "toxicity": lambda d: toxicity.with_toxicity(d, toxicity.ToxicityModel({"idiot": 5.0}, -2.0)),
    "tokens": lambda d: token_counts.token_counts(d, token_counts.default_vocabulary()),
    "packed": lambda d: packing.pack_documents(d, token_counts.default_vocabulary()),
}


def made_up(spark, rows):
    """Documents from (doc_id, text, lang, source), with extra columns that clash with inner names."""
    return spark.createDataFrame([(*r, None, "x", 1, 2) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows(spark):
    long_text = "one very long line of words " * 3000
    rows = [
        (1, "the cat sat on the mat today", "en", "a"), (2, "the cat sat on the mat today", None, None), (3, None, None, "a"),
        (4, "", "en", "a"), (5, " \n\t ", "fr", None), (None, "a row without an id", "en", "b"), (6, long_text, "en", "b"),
        (7, "12345 67 !!", None, "c"), (8, "the cat sat on the mat today", "en", "a"), (8, "the cat sat on the mat today", "en", "a"),
    ]
    return made_up(spark, rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_empty_results(spark, name):
    assert OPERATORS[name](made_up(spark, []).limit(0)).count() == 0


@pytest.mark.parametrize("name, rows", [
    ("groups", 10), ("one of each", None), ("secrets", 10), ("redacted", 10), ("mix", None), ("languages", 6), ("toxicity", 10),
    ("tokens", 10), ("packed", None),
])
def test_odd_rows_are_all_handled(odd_rows, name, rows):
    found = OPERATORS[name](odd_rows).collect()
    assert rows is None or len(found) == rows


def test_one_document_of_each_group_stays(odd_rows):
    kept = simhash.one_of_each_group(odd_rows).select("doc_id").collect()
    assert sorted(r[0] or 0 for r in kept) == [0, 1, 3, 6, 7]


def test_every_text_and_link_survives_repeated_and_missing_ids(spark):
    draw = random.Random(5)
    words = [f"w{draw.randrange(10**6)}" for _ in range(300)]
    chain = []
    for i in range(9):
        words[i * 30] = f"changed{i}"
        chain.append(" ".join(words))
    # Every second text of the chain has no id; id 3 stands on two texts that have nothing in common.
    rows = [(None if i % 2 else 50 - i, t, "en", "a") for i, t in enumerate(chain)]
    rows += [(1, "some text that has a copy here", "en", "a"), (3, "some text that has a copy here", "en", "a"), (3, "another text without any copy", "en", "a")]
    rows += [(None, "nobody named this text at all", "en", "a")] * 2
    docs = made_up(spark, rows).repartition(4)
    code = [plain_fingerprint(t) for _, t, *_ in rows]
    label = list(range(len(rows)))
    while (lower := [min(m for m, d in zip(label, code) if (c ^ d).bit_count() <= 4) for c in code]) != label:
        label = lower
    expected = []
    for (i, *_), own in zip(rows, label):
        ids = [j for (j, *_), other in zip(rows, label) if other == own and j is not None]
        expected.append((i or -1, min(ids, default=-1)))
    found = [(r["id"] or -1, -1 if r["component"] is None else r["component"]) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(found) == sorted(expected)
    kept = [r["text"] for r in simhash.one_of_each_group(docs).collect()]
    assert len(kept) == len(set(label)) and {"another text without any copy", "nobody named this text at all"} < set(kept)


def plain_fingerprint(text: str) -> int:
    words = text.lower().split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in ("a", "Some Words here", "a b c d e f g a b c d", "word " * 40 + "end"):
        assert simhash.fingerprint(text.encode(), 4) == plain_fingerprint(text)
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(b" \n", 4) == 0


@pytest.mark.parametrize("seed", range(3))
def test_gray_index_groups_equal_brute_force(seed):
    draw = np.random.default_rng(seed)
    centres = draw.integers(0, 2**64, 30, dtype=np.uint64)
    codes = np.unique([int(c) ^ sum({1 << int(b) for b in draw.integers(0, 64, 3)}) for c in centres for _ in range(25)]).astype(np.uint64)
    draw.shuffle(codes)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4
    label = np.arange(len(codes))
    while (lower := np.where(near, label, len(codes)).min(1)).tolist() != label.tolist():
        label = lower
    found = simhash.grouped_within(codes, np.zeros(len(codes), int), 4)
    assert len(set(zip(found, label))) == len(set(found)) == len(set(label))


def test_near_duplicates_reach_over_chains(spark):
    draw = random.Random(5)
    words = [f"w{draw.randrange(10**6)}" for _ in range(400)]
    texts = []
    for i in range(12):
        words[i * 30] = f"changed{i}"
        texts.append((i, " ".join(words), "en", "a"))
    found = {r["id"]: r for r in simhash.near_duplicates(made_up(spark, texts)).collect()}
    code = [found[i]["fingerprint"] & 2**64 - 1 for i in range(12)]
    for i in range(12):
        reached, grown = {i}, True
        while grown:
            more = {k for k in range(12) for j in reached if (code[j] ^ code[k]).bit_count() <= 4}
            grown, reached = more != reached, more
        assert found[i]["component"] == min(reached)


def test_word_tokenizer_equals_the_library():
    path = token_counts.default_vocabulary()
    draw, letters = random.Random(1), "ab c'sStTrReE 1é́-_.,\n\t<|endoftext|>ßσΣİ字\x1f\x85"
    texts = ["", "aaa aaaaa", "it's I'LL 's", "naïve ÀÉÎ straße", "日本語 😀😀", "x" * 3000, "Ⱥ aȾb"]
    texts += ["".join(draw.choice(letters) for _ in range(draw.randrange(1, 60))) for _ in range(3000)]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in bpe.word_tokenizer(path).encode(texts)] == [x.ids for x in expected]


def test_long_pieces_take_little_memory():
    # Random signs, made up for the test, without a space for 200 signs at a time.
    tokenizer, draw = bpe.WordTokenizer(token_counts.default_vocabulary()), np.random.default_rng(3)
    signs = [" ".join(map("".join, np.array([chr(c) for c in range(0x4E00, 0x6E00)])[draw.integers(0, 0x2000, (250, 200))])) for _ in range(40)]
    tracemalloc.start()
    ids = tokenizer.encode(signs)
    held, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 400e6 and held - sum(map(len, ids)) < 20e6
    assert np.frombuffer(ids[0], "<u4").tolist() == tokenizer.library.encode(signs[0], add_special_tokens=False).ids


def test_packing_places_every_piece_once_and_tightly():
    draw = np.random.default_rng(2)
    counts = np.bincount(draw.integers(1, 2049, 3000), minlength=2049)
    runs = packing.packing_plan(counts, 2048)
    used: dict[int, int] = {}
    for length in np.flatnonzero(counts):
        own = runs[runs[:, 0] == length]
        for (_, first, sequence, offset), end in zip(own, [*own[1:, 1], counts[length]]):
            for i in range(end - first):
                used.setdefault(sequence + i, []).append((offset, length))
    for pieces in used.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(used) <= 1.02 * (counts * np.arange(2049)).sum() / 2048 + 1


def test_mix_meets_targets_and_caps(spark):
    draw = random.Random(3)
    rows = [(i, "word " * draw.randrange(0, 400), "en", draw.choice("aaaaaabc")) for i in range(600)]
    rows += [(1000, "only one here", "en", "tiny"), (1001, "no source " * 50, "en", None)]
    docs = made_up(spark, rows)
    mix = docs.transform(mixing.mixed).select("source", "mix.*", mixing.words_taken().alias("taken"))
    found = mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 2 * mixing.BLOCK_WORDS and r["target"] <= 3 * r["size"] for r in found)
    assert abs(sum(r["target"] for r in found) - sum(r["size"] for r in found)) < 1
    assert mix.where("taken > 3 * size").count() == 0
    written = mixing.mixed_documents(docs).agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert written == sum(r["taken"] for r in found)


def test_sainte_lague_gives_seats_to_the_highest_quotients(spark):
    shares = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 3.0, "e": 0.5}
    table = spark.createDataFrame([(k, v, 17) for k, v in shares.items()], "party string, share double, seats int").withColumn("g", F.lit(1))
    seats = dict.fromkeys(shares, 0)
    for _ in range(17):
        seats[max(seats, key=lambda p: shares[p] / (2 * seats[p] + 1))] += 1
    found = mixing.apportioned(table, ["g"], "party", "share", "seats", "quota").collect()
    assert {r["party"]: r["quota"] for r in found} == seats


def test_secrets_are_found_judged_and_redacted(spark):
    # Keys and tokens here are made up for the test.
    live, shared = "q9Zt4LmX27bKc81Vw0", "Zx81kQ0pLm3vT6yRw2"
    rows = [(1, f"é password = '{live}' end", "en", "a"), (2, "token=short secret: 0123456789abcdefff", "en", "b")]
    rows += [(10 + i, f"api_key={shared}", "en", f"owner{i}") for i in range(4)]
    docs = made_up(spark, rows)
    found = {r["doc_id"]: r["spans"] for r in secrets.scan_secrets(docs).collect()}
    assert [(s["kind"], s["start"], s["end"], s["verdict"]) for s in found[1]] == [("assign", 2, 32, "live")]
    assert [s["kind"] for s in found[2]] == ["assign", "hex"]
    assert found[10][0]["verdict"] == "example" and found[10][0]["owners"] == 4
    texts = {r["doc_id"]: r["text"] for r in secrets.without_live_secrets(docs).collect()}
    assert texts[1] == "é [assign]' end" and texts[10] == rows[2][1]


def test_redaction_takes_time_in_proportion_to_the_text():
    # Checksums made up for the test.
    draw = random.Random(1)
    text = " é ".join(f"{draw.randrange(16**40):040x}" for _ in range(100_000))
    spans = [s for s in secrets.candidates(text) if s["kind"] == "hex"]
    began = time.process_time()
    assert secrets.redacted(text, spans) == " é ".join(["[hex]"] * 100_000)
    assert time.process_time() - began < 5
    assert secrets.redacted("abcdef", [{"start": 1, "end": 3, "kind": "x"}, {"start": 2, "end": 5, "kind": "y"}]) == "a[x]f"


def test_examples_are_told_by_the_whole_corpus(spark):
    # A key made up for the test, copied by four owners; one document of them is left.
    docs = made_up(spark, [(i, "api_key=Zx81kQ0pLm3vT6yRw2", "en", f"owner{i}") for i in range(4)])
    left = docs.where("doc_id = 0")
    assert secrets.without_live_secrets(left, docs).first()["text"] == "api_key=Zx81kQ0pLm3vT6yRw2"
    assert secrets.without_live_secrets(left).first()["text"] == "[assign]"


def test_random_secrets_of_any_alphabet_look_usable():
    # Random strings and fillers, made up for the test.
    draw, hexes, letters = random.Random(6), "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
    mixed = letters + letters.upper() + "0123456789"
    for kind, alphabet, length in (
        ("hex", hexes, 16), ("hex", "0123456789", 16), ("assign", letters, 12), ("assign", mixed, 12), ("bearer", mixed, 20), ("bearer", letters, 20)
    ):
        found = [secrets.looks_usable("".join(draw.choices(alphabet, k=length)), kind) for _ in range(2000)]
        assert sum(found) >= 1998
    for filler in ("your-password-here", "aaaaaaaaaaaaaaa1", "................", "example-token-1"):
        assert not secrets.looks_usable(filler, "assign")
    assert not secrets.looks_usable("0000000000000001", "hex")


def test_automaton_accepts_exactly_the_substrings():
    codes = [1, 2, 1, 2, 2, 3, 1, 2, 3, 3]
    step = {(s, c): t for s, c, t in zip(*(x.tolist() for x in language.suffix_automaton(codes)))}
    inside = {tuple(codes[i:j]) for i in range(10) for j in range(i + 1, 11)}
    for word in {(*w, c) for w in inside | {()} for c in (1, 2, 3)}:
        state = 0
        for c in word:
            state = step.get((state, c), -1) if state >= 0 else -1
        assert (state >= 0) == (word in inside)


# Made-up samples and texts.
ENGLISH = "the weather was fine and the children went to the river with their friends " * 3
GREEK = "ο καιρός ήταν καλός και τα παιδιά πήγαν στο ποτάμι με τους φίλους τους " * 3


def test_short_samples_and_other_scripts_win_no_foreign_text():
    model = language.LanguageModel({"en": ENGLISH, "el": GREEK, "blank": " \n ", "empty": "", "word": "oui", "two": "bonjour madame"})
    texts = ["their friends were at the river", "τα παιδιά και οι φίλοι", "thechildrenwenttotheriver", "ταπαιδιάπήγανστοποτάμι", "oui"]
    assert model.predict(texts)["lang"].tolist() == ["en", "el", "en", "el", "word"]


def test_scripts_with_many_letters_are_told_apart():
    # Made-up languages of 600 signs each, from one script, beside one that repeats 100 signs.
    draw, signs = random.Random(2), [chr(0x4E00 + i) for i in range(1200)]
    common = "".join(chr(0x5E00 + i) for i in range(100)) * 150
    write = {"a": lambda n: "".join(draw.choices(signs[:600], k=n)), "b": lambda n: "".join(draw.choices(signs[600:], k=n))}
    model = language.LanguageModel({"en": ENGLISH, "common": common, **{x: f(8000) for x, f in write.items()}})
    texts = [write[x](40) for x in "ab" * 20]
    assert model.predict([*texts, "the river"])["lang"].tolist() == [*"ab" * 20, "en"]


def test_languages_of_held_out_documents(spark, sf001):
    found = language.document_languages(spark, sf001).where("held_out").join(
        spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang"), "doc_id"
    )
    right, total = found.where("lang is not null").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.97 * total


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    hits = sum(r["toxic"] and r["predicted"] for r in rows)
    assert hits >= 0.8 * sum(r["toxic"] for r in rows) and hits >= 0.9 * sum(r["predicted"] for r in rows)
