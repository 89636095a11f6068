"""Analytics jobs over a root folder holding the feed and hub tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.analytics import clusters, deactivation, matching, profile
from tributary.operators import max_id
from tributary.session import new_run_dir
from tributary.sources.hub import Hub
from tributary.sources.schemas import HUB_CUSTOMER
from tributary.sources.tables import Tables


def domain_owner_clusters(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return clusters.domain_owner_clusters(t["userfile"], t["user_product"], t["b_customer"], t["b_acctprod"])


def approx_domains_per_group(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_domains_per_group(Tables(spark, root)["user_product"])


def approx_products_per_account(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_products_per_account(Tables(spark, root)["user_product"])


def top_accounts_by_products(spark: SparkSession, root: str) -> DataFrame:
    return profile.top_accounts_by_products(Tables(spark, root)["user_product"])


def predict_account_deactivation(spark: SparkSession, root: str) -> DataFrame:
    return deactivation.predict_account_deactivation(Tables(spark, root)["userfile"])


def match_feed_b_to_hub(spark: SparkSession, root: str) -> DataFrame:
    """Twins of feed B customers in the hub and among the customers of an earlier hub."""
    t = Tables(spark, root)
    return matching.match_feed_b_to_hub(t["b_customer"], t["hub_customer"].unionByName(t["hub_customer_prior"], allowMissingColumns=True))


def take_over_prior_hub(spark: SparkSession, root: str, hub: str | None = None) -> DataFrame:
    """Map an earlier hub's customers to the lasting hub in the folder ``hub``, or a new one, and add the parties it lacks."""
    t, run = Tables(spark, root), new_run_dir(spark, "take_over_prior_hub")
    current, prior = Hub.opened(spark, hub or f"{run}/hub", t), t["hub_customer_prior"]
    matching.take_over_customers(prior, current.read("hub_customer"), t["b_customer"]).write.parquet(f"{run}/id_map")
    id_map = spark.read.parquet(f"{run}/id_map")
    added = prior.join(id_map.where("not in_hub and prior_id = customer_id"), on="customer_id", how="left_semi")
    new = spark.createDataFrame([], HUB_CUSTOMER).unionByName(added, allowMissingColumns=True)
    new.write.parquet(f"{run}/customers")
    current.reserve_ids("hub_customer", 0, above=max_id(spark.read.schema(HUB_CUSTOMER).parquet(f"{run}/customers"), "customer_id"))
    current.append("hub_customer", f"{run}/customers")
    return id_map
