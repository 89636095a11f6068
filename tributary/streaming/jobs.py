"""Streaming jobs over a root folder: each streams one whole table and runs until caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.session import new_run_dir
from tributary.sources.hub import Hub
from tributary.sources.tables import Tables
from tributary.streaming.accounts import account_latest_state, start_account_latest
from tributary.streaming.alerts import start_zero_price_alerts
from tributary.streaming.domains import new_domain_rows, start_new_domains
from tributary.streaming.source import stored_table_stream


def stream_new_domains(spark: SparkSession, root: str, hub: str | None = None) -> DataFrame:
    """Names that add-on products bring to the hub; ``hub`` is the folder of a lasting hub, else a new one is begun."""
    t, run = Tables(spark, root), new_run_dir(spark, "stream_new_domains")
    rows = stored_table_stream(spark, root, "user_product")
    start_new_domains(rows, t["gl_ref"], Hub.opened(spark, hub or f"{run}/hub", t), f"{run}/names", f"{run}/checkpoint").awaitTermination()
    return new_domain_rows(spark, f"{run}/names").select("fqdn")


def stream_account_latest(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_account_latest")
    rows = stored_table_stream(spark, root, "userfile")
    start_account_latest(rows, f"{run}/state", f"{run}/checkpoint").awaitTermination()
    return account_latest_state(spark, f"{run}/state")


def stream_zero_price_alerts(spark: SparkSession, root: str) -> DataFrame:
    t, run = Tables(spark, root), new_run_dir(spark, "stream_zero_price_alerts")
    rows = stored_table_stream(spark, root, "userfile")
    start_zero_price_alerts(rows, t["dealers"], t["subchannels"], t["plan_prices"], f"{run}/alerts",
                            f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/alerts")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Final results of the streams equal these batch statements over the whole table.

STREAM_ZERO_PRICE_ALERTS_SQL = """
SELECT u.export_group_id, u.userid, u.plancode, u.reseller, p.pr_month
FROM userfile u
JOIN dealers d ON d.export_group_id = u.export_group_id AND d.dealerid = u.reseller AND d.status_rec = 'A'
JOIN subchannels s ON s.export_group_id = u.export_group_id AND s.ppid = d.ppid AND s.status_rec = 'A'
JOIN plan_prices p ON p.export_group_id = u.export_group_id AND p.ppid = d.ppid AND p.pricecode = s.pricecode
                  AND p.plancode = u.plancode AND p.status_rec = 'A'
WHERE u.acct_status = 'A' AND p.pr_month = 0
"""

STREAM_ACCOUNT_LATEST_SQL = """
SELECT lower(userid) AS userid, lower(export_group_id) AS export_group_id, max(upd_stamp) AS upd_stamp,
       nullif(max({'at': coalesce(upd_stamp, TIMESTAMP '0001-01-01'), 'status': coalesce(acct_status, '')}).status, '')
           AS acct_status, count(*) AS rows_seen
FROM userfile GROUP BY 1, 2
"""
