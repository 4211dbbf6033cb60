"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.runtime import stored


def _towards_minimum(links: DataFrame) -> DataFrame:
    """One round of the alternating star method: links point to ever smaller nodes.

    First every node hands its larger neighbours the smallest node it knows (large star),
    then every node links its smaller neighbours to the smallest of them (small star). The
    minimum per node is a partial aggregate joined back, so a node with very many links is
    never gathered in one task.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    large = (
        both.join(least, "a").where("b > a")
        .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    )
    least = large.groupBy("a").agg(F.min("b").alias("low"))
    return (
        large.join(least, "a")
        .select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("x"))
        .select("x.a", F.col("x.low").alias("b")).where("a <> b").distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that occurs in ``links``; component is its smallest node.

    ``links`` has two columns of nodes, of any type that has an order; direction, repeats and self-links do not
    matter, and links with a null end are ignored. Each round is written to the checkpoint
    folder, and the rounds end when one changes nothing (a logarithmic number of them).
    """
    a, b = links.columns
    links = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    )

    def mark(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = mark(links)
    while before[0]:
        links = stored(_towards_minimum(links))
        after = mark(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
