"""Profiles of the add-on product table: distinct domains, rows per account, top accounts.

All three are aggregates with map-side partial aggregation, so the reseller
master account (a tenth of all rows under one key) is pre-counted in every
task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions import norm_key


def approx_domains_per_group(user_product: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalised add-on domain names per raw group."""
    return (user_product.groupBy("export_group_id")
            .agg(F.approx_count_distinct(norm_key("virtkey"), rsd).cast("double").alias("domains")))


def approx_products_per_account(user_product: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile of rows per account in each group, and the exact maximum."""
    per_account = user_product.groupBy("export_group_id", "userid").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (per_account.groupBy("export_group_id").agg(q.alias("q"), F.max("n").alias("max_rows"))
            .select("export_group_id", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"), F.col("q")[2].cast("double").alias("p99"),
                    F.col("max_rows").cast("bigint").alias("max_rows")))


def top_accounts_by_products(user_product: DataFrame, k: int = 10) -> DataFrame:
    """Accounts ranked by product rows (rank = 1 + accounts with more rows), rank <= k, ties kept.

    Ranks are computed on the histogram of row counts (one row per distinct
    count, a small table), never with a window over all accounts.
    """
    counts = user_product.groupBy("userid", "export_group_id").agg(F.count(F.lit(1)).alias("product_rows"))
    hist = counts.groupBy("product_rows").agg(F.count(F.lit(1)).alias("accounts"))
    above = Window.orderBy(F.col("product_rows").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (hist.withColumn("rank", (F.coalesce(F.sum("accounts").over(above), F.lit(0)) + 1).cast("int"))
             .where(F.col("rank") <= k).select("product_rows", "rank"))
    return counts.join(F.broadcast(ranks), on="product_rows").select("userid", "export_group_id", "product_rows", "rank")


# Reference SQL (DuckDB) for the exact ranking.
TOP_ACCOUNTS_BY_PRODUCTS_SQL = """
WITH c AS (SELECT userid, export_group_id, count(*) AS product_rows FROM user_product GROUP BY userid, export_group_id),
r AS (SELECT *, CAST(rank() OVER (ORDER BY product_rows DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""
