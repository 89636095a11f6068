"""Matching feed B customers to hub customers that are the same party under another id.

Two customers match if at least two of three fields agree: company, contact person (the first and the
last word of the whole name) and first address line. So a party is still found after it has moved, changed its
contact or been renamed. Email addresses are made of the person's name here and prove no more than it. Case, punctuation and repeated spaces don't count. Every group of two or more fields is a
join key, so a pair that matches always meets. On the hub side a key needs only its two
smallest customer ids, one of which is not the customer's own, so a value
shared by many hub rows never multiplies into all pairs and no match is lost.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.analytics.clusters import min_label_components
from tributary.functions import norm_key
from tributary.plans.params import DEFAULT
from tributary.session import written


def _norm(c: str | Column) -> Column:
    kept = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"[^\p{L}\p{N}@. ]", "")
    return norm_key(F.regexp_replace(kept, " +", " "))


def _person(*names: str) -> Column:
    """First and last word of a name, so that middle names may stand in either part, both or none."""
    words = F.split(_norm(F.concat_ws(" ", *names)), " ")
    return F.concat_ws(" ", F.element_at(words, 1), F.element_at(words, -1))


FIELDS = ("company", "person", "address1")
LEAST_AGREEING = 2


def _fields(rows: DataFrame, company: str, names: tuple[str, ...], *ids: str) -> DataFrame:
    return rows.select(*ids, _norm(company).alias("company"), F.nullif(_person(*names), F.lit("")).alias("person"), _norm("address1").alias("address1"))


def _feed_b_fields(b_customer: DataFrame) -> DataFrame:
    return _fields(b_customer, "name", ("contact",), "customer")


def _hub_fields(hub: DataFrame, *ids: str) -> DataFrame:
    return _fields(hub, "company", ("first_name", "last_name"), *ids)


def _keys(df: DataFrame, *ids: str) -> DataFrame:
    """One row per group of present fields: the ids, how many fields, which ones, and their values."""
    groups = [g for n in range(LEAST_AGREEING, len(FIELDS) + 1) for g in combinations(FIELDS, n)]
    whole = [F.struct(F.lit(len(g)).alias("score"), F.lit(" ".join(g)).alias("matched_on"),
                      F.when(reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in g]), F.to_json(F.array(*g))).alias("key"))
             for g in groups]
    return df.select(*ids, F.explode(F.array(*whole)).alias("k")).select(*ids, "k.*").where(F.col("key").isNotNull())


def match_feed_b_to_hub(b_customer: DataFrame, hub_customer: DataFrame) -> DataFrame:
    """One row per feed B customer with a likely hub twin whose id differs.

    Columns: customer, customer_id, customer_userid, export_group_id, score (agreeing fields
    out of three) and matched_on (these fields). The most agreeing twin wins, then the smallest customer_id.
    """
    b = _keys(_feed_b_fields(b_customer), "customer").distinct()
    match = ["score", "matched_on", "key"]
    ids = ["customer_id", "customer_userid", "export_group_id"]
    by_user = (_keys(_hub_fields(hub_customer, *ids), *ids).groupBy(*match, "customer_userid")
               .agg(F.min(F.struct("customer_id", "export_group_id")).alias("h"))
               .select(*match, "customer_userid", "h.*"))
    first_two = (by_user.withColumn("place", F.row_number().over(Window.partitionBy(*match).orderBy("customer_id")))
                 .where(F.col("place") <= 2).drop("place"))
    found = (b.join(first_two, on=match)
             .where(~F.lower("customer").eqNullSafe(F.lower("customer_userid"))))
    best = found.groupBy("customer").agg(
        F.max_by(F.struct(*ids, "score", "matched_on"), F.struct("score", -F.col("customer_id"), "matched_on")).alias("m"))
    return best.select("customer", *[f"m.{c}" for c in ids], "m.score", "m.matched_on")


def take_over_customers(prior: DataFrame, hub_customer: DataFrame, b_customer: DataFrame) -> DataFrame:
    """Which current customer each customer of an earlier hub is: prior_id, customer_id, in_hub.

    Feed B customers tie both hubs together: each is linked to the hub rows that match it, and to those that hold its own id
    in the feed B group. All that links connect is one party. customer_id is the smallest id that the party has in the
    current hub or, where it has none (``in_hub`` is false), in the earlier one. Fields that many rows share are
    nodes of the graph, so they never multiply into pairs.
    """
    def items(fields: DataFrame, node: Column, key: str) -> DataFrame:
        pairs = _keys(fields, key).where(F.col("score") == LEAST_AGREEING)
        return pairs.select(node.alias("node_id"), digest("matched_on", "key").alias("item"))

    def own_id(rows: DataFrame, node: Column, key: str) -> DataFrame:
        return rows.where(norm_key(key).isNotNull()).select(node.alias("node_id"), digest(F.lit("id"), norm_key(key)).alias("item"))

    def digest(*values: str | Column) -> Column:
        return F.unhex(F.md5(F.concat_ws(":", *values)))            # far shorter than the values

    b_node, feed_b = F.concat(F.lit("b"), "customer"), norm_key("export_group_id") == DEFAULT.feed_b_tag
    known = items(_feed_b_fields(b_customer), b_node, "customer").unionByName(own_id(b_customer, b_node, "customer"))
    hubs = {"h": hub_customer, "p": prior}
    nodes = {k: F.concat(F.lit(k), F.col("customer_id").cast("string")) for k in hubs}
    held = reduce(DataFrame.unionByName, [items(_hub_fields(df, "customer_id"), nodes[k], "customer_id").unionByName(
        own_id(df.where(feed_b), nodes[k], "customer_userid")) for k, df in hubs.items()])
    # All that hold an item are linked to its first feed B customer; what no feed B customer holds links nothing.
    first = known.groupBy("item").agg(F.min("node_id").alias("first"))
    tied = known.unionByName(held).join(first, on="item").select("node_id", F.coalesce("first", F.hex("item")).alias("item"))
    # A customer that was taken over before has kept its id.
    both = hub_customer.select("customer_id").join(prior.select("customer_id"), on="customer_id").distinct()
    taken = reduce(DataFrame.unionByName, [both.select(node.alias("node_id"), nodes["h"].alias("item")) for node in nodes.values()])
    links = written(tied.unionByName(taken).where("node_id is not null").distinct(), "party-links")
    place = F.substring("node_id", 1, 1)
    number = F.when(place != "b", F.expr("substring(node_id, 2)").cast("bigint"))
    party = min_label_components(links, links).select("cluster_id", place.alias("place"), number.alias("id")).where("place <> 'b'")
    ids = party.groupBy("cluster_id").agg(F.min(F.when(F.col("place") == "h", F.col("id"))).alias("current"), F.min("id").alias("any"))
    linked = party.where("place = 'p'").join(ids, on="cluster_id").select(F.col("id").alias("prior_id"), "current", "any")
    everyone = prior.select(F.col("customer_id").alias("prior_id")).where("prior_id is not null").distinct()
    return everyone.join(linked, on="prior_id", how="left").select(
        "prior_id", F.coalesce("current", "any", "prior_id").alias("customer_id"), F.col("current").isNotNull().alias("in_hub"))
