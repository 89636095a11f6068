"""Snapshot export: whole schemas copied to one compressed, minute-stamped folder.

Layout of a snapshot ``{dest}/{snapshot_id}/``::

    {schema}/{table}.parquet   the rows, gzip-compressed Parquet
    _manifest.parquet          one row per table: schema, table, column DDL,
                               exact row count, path; written last
    _log.json                  what was exported, when and how many rows

Each table is one distributed write; the row count is read back from the
written files, so the manifest states what is on disk. Tables are written
concurrently from a small thread pool (each write is itself parallel).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions import ntz

MANIFEST_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.StringType()), T.StructField("snapshot_ts", T.TimestampNTZType()),
    T.StructField("schema_name", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("ddl", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("path", T.StringType()),
])
LOG_SCHEMA = T.StructType([T.StructField("ts", T.TimestampNTZType()), T.StructField("message", T.StringType())])


def snapshot_id_for(run_ts: dt.datetime) -> str:
    return "snap_" + run_ts.strftime("%Y%m%d%H%M")


def export_snapshot(spark: SparkSession, tables: Mapping[str, Mapping[str, DataFrame]], dest: str,
                    run_ts: dt.datetime, codec: str = "gzip", parallel: int = 4) -> DataFrame:
    """Export ``{schema: {table: df}}`` under ``dest``; returns the manifest as written."""
    sid = snapshot_id_for(run_ts)
    root = f"{dest.rstrip('/')}/{sid}"
    jobs = [(schema, name, df) for schema, named in tables.items() for name, df in named.items()]

    def write(job):
        schema, name, df = job
        path = f"{root}/{schema}/{name}.parquet"
        df.write.option("compression", codec).parquet(path)
        n = spark.read.parquet(path).count()
        return (sid, run_ts, schema, name, df.schema.toDDL(), int(n), path)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(write, jobs))
    logs = [(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
             f"exported {r[2]}.{r[3]}: {r[5]} rows to {r[6]}") for r in rows]
    spark.createDataFrame(logs, LOG_SCHEMA).coalesce(1).write.json(f"{root}/_log.json")
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{root}/_manifest.parquet")
    return spark.read.parquet(f"{root}/_manifest.parquet")


def latest_as_of(history: DataFrame, keys: Sequence[str], ts_col: str, as_of: dt.datetime) -> DataFrame:
    """Each key's rows at its latest stamp at or before ``as_of``; exact repeats once.

    Rows with no stamp, or a later one, are left out. Distinct rows sharing the
    latest stamp all stay. The latest stamp per key is a partially aggregated
    maximum joined back on (key, stamp), so one key with a huge history is
    neither gathered into one window task nor one join partition. Only the rows
    that remain are compared for repeats.
    """
    h = history.where(F.col(ts_col).isNotNull() & (F.col(ts_col) <= ntz(as_of)))
    latest = h.groupBy(*keys).agg(F.max(ts_col).alias(ts_col))
    return h.join(latest, on=[*keys, ts_col], how="left_semi").select(*history.columns).distinct()


def export_as_of(spark: SparkSession, history: DataFrame, schema: str, table: str, keys: Sequence[str],
                 ts_col: str, as_of: dt.datetime, dest: str, run_ts: dt.datetime) -> DataFrame:
    """Export a table as it stood at ``as_of`` (from its change history) as a snapshot."""
    manifest = export_snapshot(spark, {schema: {table: latest_as_of(history, keys, ts_col, as_of)}}, dest, run_ts)
    return spark.read.parquet(manifest.select("path").first()[0])


def schema_tables(read, schemas: Iterable[str], catalog: Mapping[str, Sequence[str]]) -> dict[str, dict[str, DataFrame]]:
    """``{schema: {table: read(table)}}`` for the named schemas of a catalog."""
    return {s: {t: read(t) for t in catalog[s]} for s in schemas}
