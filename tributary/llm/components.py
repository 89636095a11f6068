"""Connected components of a link table, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tributary.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node reachable.

    Each turn first ties every node's larger neighbours to its smallest one, then its smaller
    neighbours. Long chains halve, and the links end as stars around the roots. A node with many
    neighbours is only ever aggregated or joined, never gathered.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    stars = stored(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), "links")
    state = None
    while True:
        digest = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if digest == state:
            return (stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
                    .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
        state = digest
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = stars.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = stored(smaller.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct(), "links")
