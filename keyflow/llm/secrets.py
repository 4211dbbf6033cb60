"""Find credentials in documents, and tell live ones from examples that everybody copies.

One pass over the texts finds candidates. Their hashes are then counted over the whole
corpus, by distinct repositories and owners: a key that many owners have is an example from
some manual, while one that belongs to few owners and is no placeholder may well be in use.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.runtime import map_batches, ship_package, stored
from keyflow.sources.tables import read_table

# Kinds that always count, in order: pattern, group that holds the secret, its least length.
BASE_KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# Further public token formats; these count only if they look live.
FURTHER_KINDS = {
    "bearer": (r"[Bb]earer\x20+([A-Za-z0-9._~+/-]+=*)", 1, 20),
    "github": (r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    "slack": (r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    "jwt": (r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
}
PATTERNS = [(kind, re.compile(p, re.ASCII), group, least) for kind, (p, group, least) in (BASE_KINDS | FURTHER_KINDS).items()]
PLACEHOLDER = re.compile(r"example|sample|dummy|change|your|test|xxxx|1234567", re.IGNORECASE)
#: From this many owners on, a secret is a shared example.
SHARED_OWNERS = 3
#: Least entropy, as a part of what random strings have: of further kinds, and of those that
#: always count, where it only rules out fillers such as zeros.
RANDOM_PART, FILLER_PART = 0.7, 0.5
#: Groups of characters, and how many each has.
ALPHABETS = [(re.compile("[0-9]"), 10), (re.compile("[a-z]"), 26), (re.compile("[A-Z]"), 26), (re.compile("[^0-9a-zA-Z]"), 6)]

_SPANS = "array<struct<start:int,order:int,kind:string,end:int,hash:long,usable:boolean>>"


@lru_cache(maxsize=10_000)
def random_entropy(length: int, letters: int) -> float:
    """Mean entropy, in bits a character, of random strings over so many letters."""
    p, total = (1 - 1 / letters) ** length, 0.0
    for n in range(1, length + 1):
        p *= (length - n + 1) / n / (letters - 1)
        total += p * n / length * math.log2(length / n)
    return letters * total


def looks_usable(secret: str, kind: str) -> bool:
    """Whether a secret is no placeholder and varies as much as its kind demands."""
    bits = sum(n * math.log2(len(secret) / n) for n in Counter(secret).values()) / len(secret)
    letters = 16 if kind == "hex" else sum(size for x, size in ALPHABETS if x.search(secret))
    # Of longer strings the mean hardly grows.
    usual = random_entropy(min(len(secret), 200), letters)
    return bits >= (FILLER_PART if kind in BASE_KINDS else RANDOM_PART) * usual and not PLACEHOLDER.search(secret)


def candidates(text: str) -> list[dict]:
    """All candidate spans of a text, by start and then kind; positions count code points."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        for match in pattern.finditer(text):
            if len(secret := match[group]) >= least:
                found.append({
                    "start": match.start(), "order": order, "kind": kind, "end": match.end(),
                    "hash": xxhash.xxh64_intdigest(secret) - 2**63, "usable": looks_usable(secret, kind),
                })
    return sorted(found, key=lambda x: (x["start"], x["order"]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("start", pa.int32()), ("order", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("hash", pa.int64()), ("usable", pa.bool_())]))
    for batch in batches:
        found = pa.array([candidates(t.as_py() or "") for t in batch.column(0)], spans)
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], found], [*batch.schema.names[1:], "spans"])


def _scanned(docs: DataFrame, id_col: str, text_col: str, repository_col: str, owner_col: str) -> DataFrame:
    """Each row's identity, repository, owner and candidate spans, from one pass over the texts."""
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in (repository_col, owner_col)]
    rows = docs.select(
        F.col(text_col).alias("text"), F.col(id_col).alias("doc_id"), row_key(docs, id_col, text_col).alias("row_key"),
        columns[0].alias("repository"), columns[1].alias("owner"),
    )
    kind = docs.schema[id_col].dataType.simpleString()
    return stored(map_batches(rows, _scan, f"doc_id {kind}, row_key long, repository string, owner string, spans {_SPANS}"))


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source",
    corpus: DataFrame | None = None,
) -> DataFrame:
    """(doc_id, row_key, spans) of every row, ``spans`` with all candidates and their verdicts.

    A span has start, end, kind, repositories, owners and verdict: ``example`` (many owners),
    ``live`` (few owners, no placeholder) or ``weak``. Owners are counted over ``corpus``, which
    holds the texts of ``docs`` too and is ``docs`` if not given. Null and empty texts have no
    spans. A null repository or owner counts as one of its own. Equal rows share a ``row_key``
    and come out each.
    """
    names = id_col, text_col, repository_col, owner_col
    scanned = _scanned(docs, *names)
    counted = scanned if corpus is None else _scanned(corpus, *names)
    spans, every = (
        x.where(F.size("spans") > 0).select("row_key", "repository", "owner", F.explode("spans").alias("x")) for x in (scanned, counted)
    )
    frequency = (
        every.groupBy("x.hash", "owner", "repository").agg(F.lit(1).alias("n"))
        .groupBy("hash", "owner").agg(F.count("*").alias("n"))
        .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    )
    verdict = F.when(F.col("owners") >= SHARED_OWNERS, "example").when(F.col("x.usable"), "live").otherwise("weak")
    judged = (
        spans.select("row_key", "x", F.col("x.hash").alias("hash")).distinct().join(frequency, "hash")
        .select("row_key", F.struct("x.start", "x.order", "x.kind", "x.end", "owners", "repositories", verdict.alias("verdict")).alias("x"))
        .groupBy("row_key").agg(F.array_sort(F.collect_list("x")).alias("judged"))
    )
    return (
        scanned.select("doc_id", "row_key", F.size("spans").alias("found")).join(judged, "row_key", "left")
        .select("doc_id", "row_key", F.when(F.col("found") > 0, F.col("judged")).alias("spans"))
    )


def row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A hash that tells rows apart even where ids are null or repeated."""
    return F.xxhash64(F.col(id_col), F.col(text_col), F.lit("row"))


def redacted(text: str, spans: list[dict]) -> str:
    """``text`` with its spans, given by start, as their kinds in brackets.

    Where spans overlap, the later one goes with the earlier. The text is put together once.
    """
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at:span["start"]], f"[{span['kind']}]"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def without_live_secrets(docs: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """``docs`` with each live-looking secret replaced by its kind in brackets; all rows stay.

    Owners are counted over ``corpus`` (``docs`` if not given): a corpus from which copies were
    removed no longer shows how many owners an example has. ``n_chars``, if there is such a
    column, is counted anew.
    """
    found = scan_secrets(docs, corpus=corpus)
    found = found.select(F.col("row_key").alias("key"), F.filter("spans", lambda x: x["verdict"] == "live").alias("live"))
    found = found.where(F.size("live") > 0).dropDuplicates(["key"])

    @F.pandas_udf("string")
    def redact(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if s is None else redacted(t, s) for t, s in zip(texts, spans)], dtype=object)

    ship_package(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), row_key(docs).alias("key")).join(found, "key", "left")
    # Only texts with live secrets go to Python.
    text = redact(F.when(F.col("live").isNotNull(), F.col("row.text")), F.transform("live", lambda x: F.struct(x["start"], x["end"], x["kind"])))
    rows = rows.select("row", text.alias("text"))
    changed = {"text": F.coalesce("text", "row.text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return rows.select(*(changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    texts = F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]))
    return F.coalesce(F.array_join(texts, ","), F.lit(""))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts and digest of the fixed kinds, all spans, live ones, examples."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    spans, kinds = F.col("spans"), list(BASE_KINDS)

    def number(field: str, value: str) -> Column:
        return F.coalesce(F.size(F.filter(spans, lambda x: x[field] == value)), F.lit(0)).cast("long")

    base = F.filter(spans, lambda x: x["kind"].isin(kinds))
    reported = F.filter(spans, lambda x: x["kind"].isin(kinds) | (x["verdict"] == "live"))
    return found.select(
        "doc_id", *(number("kind", k).alias(f"n_{k}") for k in kinds),
        F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(reported).alias("spans"),
        number("verdict", "live").alias("n_live"), number("verdict", "example").alias("n_examples"),
    )
