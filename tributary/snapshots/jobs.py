"""Snapshot jobs over a root folder holding the feed and hub tables.

Snapshots and restores are written below the session's shared scratch folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tributary.plans.params import DEFAULT
from tributary.session import new_run_dir
from tributary.snapshots import export as ex
from tributary.snapshots import restore, retention
from tributary.sources.schemas import SCHEMA_TABLES
from tributary.sources.tables import Tables

MANIFEST_COLUMNS = ["snapshot_id", "snapshot_ts", "schema_name", "table_name", "row_count"]
AS_OF = dt.datetime(2025, 6, 29, 23, 59, 59, 999999)


def _snapshot(spark: SparkSession, root: str, schemas=("feed_a", "feed_b", "hub")) -> tuple[str, DataFrame]:
    """Export the named schemas of ``root``; returns the snapshot folder and its manifest."""
    dest = new_run_dir(spark, "snapshot")
    tables = ex.schema_tables(Tables(spark, root).read, schemas, SCHEMA_TABLES)
    manifest = ex.export_snapshot(spark, tables, dest, DEFAULT.run_ts)
    return f"{dest}/{ex.snapshot_id_for(DEFAULT.run_ts)}", manifest


def export_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _snapshot(spark, root)[1].select(*MANIFEST_COLUMNS)


def export_as_of(spark: SparkSession, root: str) -> DataFrame:
    userfile = Tables(spark, root)["userfile"]
    return ex.export_as_of(spark, userfile, "feed_a", "userfile", ["userid", "export_group_id"], "upd_stamp", AS_OF,
                           new_run_dir(spark, "export_as_of"), DEFAULT.run_ts)


def import_snapshot(spark: SparkSession, root: str) -> DataFrame:
    snap, _ = _snapshot(spark, root)
    return restore.import_snapshot(spark, snap, new_run_dir(spark, "import_snapshot"), exclude_tables=["user_product"])


def import_schemas(spark: SparkSession, root: str) -> DataFrame:
    snap, _ = _snapshot(spark, root)
    return restore.import_schemas(spark, snap, new_run_dir(spark, "import_schemas"), ["hub"])


def import_remap(spark: SparkSession, root: str) -> DataFrame:
    snap, _ = _snapshot(spark, root)
    return restore.import_remap(spark, snap, new_run_dir(spark, "import_remap"), {"feed_a": "feed_a_copy"})


def expire_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Userfile as a snapshot history by upd_stamp; kept rows are rewritten, all rows returned flagged."""
    dest = f"{new_run_dir(spark, 'expire_snapshots')}/userfile.parquet"
    return retention.expire_snapshots(Tables(spark, root)["userfile"], "upd_stamp", DEFAULT.run_ts, dest, keep_days=7)


def clone_empty(spark: SparkSession, root: str) -> DataFrame:
    """An empty table with hub_customer's columns, written and read back."""
    dest = f"{new_run_dir(spark, 'clone_empty')}/hub_customer_empty.parquet"
    Tables(spark, root)["hub_customer"].limit(0).write.parquet(dest)
    return spark.read.parquet(dest)


def snapshot_size_gib(spark: SparkSession, root: str) -> DataFrame:
    snap, _ = _snapshot(spark, root)
    return retention.snapshot_sizes(spark, snap)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _counts_sql(pairs, schema_alias=None) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{schema_alias or s}' AS schema_name, '{t}' AS table_name, count(*) AS row_count FROM {t}"
        for s, t in pairs)


_ALL_TABLES = [(s, t) for s in ("feed_a", "feed_b", "hub") for t in SCHEMA_TABLES[s]]

EXPORT_SNAPSHOT_SQL = f"""
SELECT 'snap_202506301800' AS snapshot_id, TIMESTAMP '2025-06-30 18:00:00' AS snapshot_ts, schema_name, table_name,
       row_count
FROM ({_counts_sql(_ALL_TABLES)}) c
"""

IMPORT_SNAPSHOT_SQL = _counts_sql([p for p in _ALL_TABLES if p[1] != "user_product"])
IMPORT_SCHEMAS_SQL = _counts_sql([p for p in _ALL_TABLES if p[0] == "hub"])
IMPORT_REMAP_SQL = _counts_sql([p for p in _ALL_TABLES if p[0] == "feed_a"], "feed_a_copy")

RESTORE_REPLACE_SQL = """
SELECT 'hub_customer' AS table_name, count(*) AS row_count FROM hub_customer
UNION ALL SELECT 'hub_domain', count(*) FROM hub_domain
"""

EXPORT_AS_OF_SQL = """
WITH h AS (SELECT DISTINCT * FROM userfile
           WHERE upd_stamp IS NOT NULL AND upd_stamp <= TIMESTAMP '2025-06-29 23:59:59.999999')
SELECT * FROM h QUALIFY upd_stamp = max(upd_stamp) OVER (PARTITION BY userid, export_group_id)
"""

EXPIRE_SNAPSHOTS_SQL = """
SELECT *, coalesce(date_diff('microsecond', upd_stamp, TIMESTAMP '2025-06-30 18:00:00') >= 0
                   AND date_diff('microsecond', upd_stamp, TIMESTAMP '2025-06-30 18:00:00') // 86400000000 > 7,
                   false) AS expired
FROM userfile
"""

CLONE_EMPTY_SQL = "SELECT * FROM hub_customer WHERE 1 = 2"
