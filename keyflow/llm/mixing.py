"""Mix documents of several sources to target weights, in equal blocks of words.

Everything is built from DataFrame functions:

1. Each source's target is its weight's share of all words, but at most ``most_repeats``
   times what it has; what it cannot use goes to the others by weight.
2. The mix is allotted in blocks of equal size. Sainte-Laguë apportionment gives each block
   to the source with the highest quotient target / (2 * blocks so far + 1), and each
   source's blocks to its shards in the same way. Shards hold a bounded number of documents.
3. A shard's documents lie in seeded random order. Its quota takes the whole shard as often
   as it can, and then neighbouring blocks from a seeded random block on, round to the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.runtime import written
from keyflow.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS, SHARD_DOCS = 32, 4096


def word_count(text: Column) -> Column:
    """Number of words, runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, most_repeats: int) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``: the total shared by weight under caps.

    In order of cap per weight, the sources that reach their cap come first. The first source
    whose level (words per unit of weight, shared from it on) keeps it below its cap marks
    where the caps end; later sources would give lower levels.
    """
    order = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(after)
    free = F.col("level") * F.col("weight") <= F.col("cap")
    return (
        sources.withColumn("cap", most_repeats * F.col("source_size"))
        .withColumn("level", level)
        .withColumn("shared", F.max(F.when(free, F.col("level"))).over(everything))
        .withColumn("target", F.least(F.col("cap").cast("double"), F.coalesce(F.col("shared") * F.col("weight"), F.col("cap").cast("double"))))
        .drop("cap", "level", "shared")
    )


def apportioned(parties: DataFrame, group: list[str], party: str, share: str, seats: str, quota: str) -> DataFrame:
    """``parties`` with ``quota``: each group's seats, given by Sainte-Laguë to its parties.

    ``seats`` holds the group's number of seats on every row. Of n parties, one with the part
    p of all shares gets its exact claim, seats * p, to within (n * p + 1) / 2 seats. So only
    the quotients in that range compete, about two for each party.
    """
    whole = Window.partitionBy(*group)
    claim = F.col(seats) * F.col("_part")
    reach = (F.col("_parties") * F.col("_part") + 1) / 2
    ranked = Window.partitionBy(*group).orderBy(F.desc("_quotient"), party)
    bounded = (
        parties.withColumn("_part", F.coalesce(F.try_divide(share, F.sum(share).over(whole)), F.lit(0.0)))
        .withColumn("_parties", F.count("*").over(whole))
        .withColumn("_sure", F.greatest(F.lit(0), F.ceil(claim - reach - 1e-6)).cast("long"))
        .withColumn("_most", F.greatest("_sure", F.floor(claim + reach + 1e-6)).cast("long"))
        .withColumn("_left", F.col(seats) - F.sum("_sure").over(whole))
    )
    won = (
        bounded.where("_most > _sure")
        .withColumn("_seat", F.explode(F.sequence(F.col("_sure"), F.col("_most") - 1)))
        .withColumn("_quotient", F.col(share) / (2 * F.col("_seat") + 1))
        .withColumn("_place", F.row_number().over(ranked))
        .where("_place <= _left").groupBy(*group, party).agg(F.count("*").alias("_won"))
    )
    return (
        bounded.join(won, [*group, party], "left")
        .withColumn(quota, F.col("_sure") + F.coalesce("_won", F.lit(0)))
        .drop("_part", "_parties", "_sure", "_most", "_left", "_won")
    )


def shard_quotas(sizes: DataFrame, weights: list[int], most_repeats: int, block: int) -> DataFrame:
    """(rank, shard, shard_size, source_size, target, quota) from documents' (source, shard, size).

    ``rank`` numbers the sources by code point, null last. The tables here have one row for
    each source or shard, not for each document.
    """
    shards = sizes.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        shards.groupBy("source").agg(F.sum("shard_size").alias("source_size"))
        .withColumn("rank", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int")))
    )
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block).cast("long")
    sources = capped_targets(sources, most_repeats).withColumn("mix", F.lit("all")).withColumn("blocks", blocks)
    sources = apportioned(sources, ["mix"], "rank", "target", "blocks", "source_blocks")
    named = shards.join(sources.drop("mix", "blocks", "weight"), shards["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    return apportioned(named, ["rank"], "shard", "shard_size", "source_blocks", "quota").drop("source_blocks")


def mixed(
    docs: DataFrame, weights: list[int] = (1, 2, 3), most_repeats: int = 3, seed: int = 1, block: int = BLOCK_WORDS,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", out: str = "mix",
) -> DataFrame:
    """``docs`` with a column ``out``, in place of any of that name: what the mix takes of each document.

    Its fields are size, source_size, target, whole (times the whole document is taken), and
    the word ranges [from, to) and [0, again) taken once more, the second where a selection
    that began in this document comes round to it. Sources take ``weights`` in turn, by code
    point, null last. Documents without words, and all documents of an empty mix, are taken 0
    times. The same rows and seed give the same mix; repeated rows are taken alike or follow
    one another in any order.
    """
    # Numbered names cannot clash, and columns that the caller drops are never shuffled.
    names = {f"_column{i}": c for i, c in enumerate(docs.columns) if c != out}
    rows = docs.select(*(F.col(c).alias(n) for n, c in names.items()), F.col(source_col).alias("_source"), F.col(id_col).alias("_id"), word_count(F.col(text_col)).alias("_size"))
    draw = F.xxhash64("_id", F.lit(seed))
    documents = rows.select("_source", F.col("_size").alias("size"), draw.alias("_draw"))
    shards = documents.groupBy("_source").agg(F.ceil(F.count("*") / SHARD_DOCS).alias("_shards"))
    shards = written(shards)

    def dealt(df: DataFrame) -> DataFrame:
        return (
            df.join(shards.withColumnRenamed("_source", "_of"), F.col("_source").eqNullSafe(F.col("_of")))
            .withColumn("shard", F.pmod(F.col("_draw"), F.col("_shards"))).drop("_of", "_shards")
        )

    quotas = written(shard_quotas(dealt(documents).select(F.col("_source").alias("source"), "shard", "size"), list(weights), most_repeats, block))
    quotas = quotas.select(F.col("source").alias("_of"), F.col("shard").alias("_shard"), "rank", "shard_size", "source_size", "target", "quota")
    # Rows may hold whole texts. With their number given, partitions are not merged into larger ones.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        dealt(rows.withColumn("_draw", draw))
        .join(quotas, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("shard") == F.col("_shard")))
        .repartition(partitions, "rank", "shard")
        .withColumn("_end", F.sum("_size").over(Window.partitionBy("rank", "shard").orderBy(F.xxhash64("_draw"), "_id", "_size").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_start", F.col("_end") - F.col("_size"))
    )
    words = F.least(F.col("quota") * block, most_repeats * F.col("shard_size"))
    size = F.greatest("shard_size", F.lit(1))
    first = block * F.pmod(F.xxhash64("rank", "shard", F.lit(seed)), F.ceil(size / block))

    def overlap(low: Column, high: Column) -> list[Column]:
        """The words of the document that lie in [low, high) of its shard, as a range."""
        start = F.greatest(low - F.col("_start"), F.lit(0))
        return [start, F.greatest(start, F.least(high - F.col("_start"), F.col("_size")))]

    rest = words % size
    start, end = overlap(first, F.least(first + rest, size))
    again = overlap(F.lit(0), first + rest - size)[1]
    taken = F.struct(
        F.col("_size").alias("size"), "source_size", "target", F.floor(words / size).alias("whole"),
        start.alias("from"), end.alias("to"), again.alias("again"),
    )
    return placed.select(*(F.col(n).alias(c) for n, c in names.items()), taken.alias(out))


def words_taken() -> Column:
    """How many words the mix takes of a document, repeats counted."""
    return F.col("mix.whole") * F.col("mix.size") + F.col("mix.to") - F.col("mix.from") + F.col("mix.again")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: ``docs`` repeated, cut or left out as it takes them, with their columns.

    A document that is taken in part keeps its own white space between words; ``n_chars``,
    if there is such a column, is counted anew.
    """
    chosen = mixed(docs, out="_mix")
    no_words = F.array().cast("array<string>")
    partial = (F.col("_mix.to") > F.col("_mix.from")) | (F.col("_mix.again") > 0)
    words = F.when(partial, F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))).otherwise(no_words)

    def cut(start: Column, end: Column) -> Column:
        return F.when(end > start, F.array(F.array_join(F.slice(F.col("_words"), start.cast("int") + 1, (end - start).cast("int")), ""))).otherwise(no_words)

    texts = F.concat(
        F.array_repeat("text", F.when(F.col("_mix.size") > 0, F.col("_mix.whole")).otherwise(0).cast("int")),
        cut(F.col("_mix.from"), F.greatest("_mix.from", "_mix.to")), cut(F.lit(0), F.col("_mix.again")),
    )
    out = chosen.withColumn("_words", words).withColumn("text", F.explode(texts))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources, weighed 1, 2, 3 in turn and repeated up to 3 times, takes of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixed(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", words_taken().alias("taken"))
