"""Parties connected through shared domain names, as connected components.

The graph is bipartite: parties (feed A accounts, feed B customers) and the
normalised domain names they mention. Components are found by min-label
propagation with joins and aggregates, plus pointer jumping, so the number
of rounds grows with the logarithm of a component's diameter rather than the
diameter itself. The edge list and each round's labels are written to the run
folder, so rounds keep short plans and survive lost executors. Their joins are
ordinary shuffled ones, which adaptive execution splits where one party has very
many names. A name mentioned by very many parties is one aggregate key,
pre-aggregated map-side, never a list of pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions import norm_key
from tributary.session import new_run_dir


def min_label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node_id)``, ``edges(node_id, item)`` -> ``(node_id, cluster_id)``, cluster = smallest node id.

    Each round: every item takes the smallest label of its nodes, every node
    the smallest label of its items, then every node jumps to its label's
    label (pointer jumping), which shortens label chains geometrically. Labels
    are always node ids of the same component and only decrease, so the
    smallest id of each component wins and the loop ends once no label moves.

    Items of a single node link nothing, so they and the nodes that have no others stay
    out of the rounds; such nodes are clusters of their own.

    The edge list and each round's labels are written once and read from files,
    which cuts the lineage.
    """
    spark = nodes.sparkSession
    run = new_run_dir(spark, "components")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    everyone = nodes.select("node_id").distinct()
    shared = edges.groupBy("item").agg(F.min("node_id").alias("low"), F.max("node_id").alias("high")).where("low < high").select("item")
    pairs = save(edges.select("node_id", "item").join(shared, on="item", how="left_semi").distinct(), "edges")
    labels = save(everyone.join(pairs, on="node_id", how="left_semi").withColumn("label", F.col("node_id")), "labels_0")
    rounds = 0
    while True:
        rounds += 1
        item_min = pairs.join(labels, on="node_id").groupBy("item").agg(F.min("label").alias("m"))
        hooked = pairs.join(item_min, on="item").groupBy("node_id").agg(F.min("m").alias("p"))
        step = (labels.join(hooked, on="node_id", how="left")
                .select("node_id", F.col("label").alias("old"),
                        F.least("label", F.coalesce("p", "label")).alias("label")))
        parent = step.select(F.col("node_id").alias("label"), F.col("label").alias("jump"))
        jumped = (step.join(parent, on="label", how="left")
                  .select("node_id", F.least("label", F.coalesce("jump", "label")).alias("label"), "old"))
        new = save(jumped, f"labels_{rounds}")
        if new.where(F.col("label") < F.col("old")).isEmpty():
            return everyone.join(new, on="node_id", how="left").select("node_id", F.coalesce("label", "node_id").alias("cluster_id"))
        labels = new.select("node_id", "label")


def domain_owner_clusters(userfile: DataFrame, user_product: DataFrame, b_customer: DataFrame,
                          b_acctprod: DataFrame) -> DataFrame:
    """Clusters of feed A accounts and feed B customers linked by a shared domain name."""
    a_id = F.concat(F.lit("a:"), F.lower("export_group_id"), F.lit(":"), F.lower("userid"))
    b_id = F.concat(F.lit("b:"), F.col("customer"))
    nodes = reduce(DataFrame.unionByName, [
        userfile.select(a_id.alias("node_id")), user_product.select(a_id.alias("node_id")),
        b_customer.select(b_id.alias("node_id")), b_acctprod.select(b_id.alias("node_id"))]).distinct()
    edges = reduce(DataFrame.unionByName, [
        userfile.select(a_id.alias("node_id"), norm_key("domain").alias("item")),
        user_product.select(a_id.alias("node_id"), norm_key("virtkey").alias("item")),
        b_acctprod.select(b_id.alias("node_id"), norm_key("name").alias("item"))]).where(F.col("item").isNotNull())
    return min_label_components(nodes, edges)
