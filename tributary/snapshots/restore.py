"""Restoring snapshots: all tables but some, chosen schemas, remapped names, or a full replace.

Restores read the manifest first and only then the tables it selects, so
unselected schemas are never read. Every restored table is counted back from
its destination and checked against the manifest before it is used.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_SCHEMA = T.StructType([T.StructField("schema_name", T.StringType()),
                              T.StructField("table_name", T.StringType()),
                              T.StructField("row_count", T.LongType())])


class RestoreMismatch(RuntimeError):
    """A restored table's row count differs from the manifest."""


def read_manifest(spark: SparkSession, snapshot: str) -> DataFrame:
    return spark.read.parquet(f"{snapshot.rstrip('/')}/_manifest.parquet")


def _copy(spark: SparkSession, entries, dest: str, schema_map: Mapping[str, str], parallel: int = 4):
    def one(r):
        schema = schema_map.get(r["schema_name"], r["schema_name"])
        path = f"{dest.rstrip('/')}/{schema}/{r['table_name']}.parquet"
        spark.read.schema(r["ddl"]).parquet(r["path"]).write.parquet(path)
        n = spark.read.parquet(path).count()
        if n != r["row_count"]:
            raise RestoreMismatch(f"{schema}.{r['table_name']}: restored {n} rows, manifest says {r['row_count']}")
        return (schema, r["table_name"], int(n), path)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(one, entries))


def _restore(spark: SparkSession, snapshot: str, dest: str, keep, schema_map: Mapping[str, str]) -> DataFrame:
    entries = read_manifest(spark, snapshot).where(keep).collect()
    restored = _copy(spark, entries, dest, schema_map)
    return spark.createDataFrame([r[:3] for r in restored], RESULT_SCHEMA)


def import_snapshot(spark: SparkSession, snapshot: str, dest: str, exclude_tables: Iterable[str] = ()) -> DataFrame:
    """Restore every table of a snapshot except the excluded ones, under their own schema names."""
    excluded = list(exclude_tables)
    keep = ~F.col("table_name").isin(*excluded) if excluded else F.lit(True)
    return _restore(spark, snapshot, dest, keep, {})


def import_schemas(spark: SparkSession, snapshot: str, dest: str, schemas: Iterable[str]) -> DataFrame:
    """Restore only the named schemas; tables of other schemas are not read."""
    return _restore(spark, snapshot, dest, F.col("schema_name").isin(*list(schemas)), {})


def import_remap(spark: SparkSession, snapshot: str, location: str, schema_map: Mapping[str, str]) -> DataFrame:
    """Restore the mapped schemas under their new names at a new storage location."""
    return _restore(spark, snapshot, location, F.col("schema_name").isin(*list(schema_map)), schema_map)


def restore_replace(spark: SparkSession, snapshot: str, schema: str, database: str, staging_root: str) -> DataFrame:
    """Replace a catalog database's whole content with one schema of a snapshot.

    The snapshot's tables are restored into a fresh folder and counted first;
    only then is the database switched: its tables are re-pointed to the
    restored folders, and tables the snapshot lacks are dropped from it.
    Dropping an external table leaves its files alone.
    """
    fresh = f"{staging_root.rstrip('/')}/restore-{uuid.uuid4().hex[:12]}"
    entries = read_manifest(spark, snapshot).where(F.col("schema_name") == schema).collect()
    restored = _copy(spark, entries, fresh, {})
    wanted = {r[1]: r[3] for r in restored}
    existing = {t.name for t in spark.catalog.listTables(database)}
    for name in sorted(existing - set(wanted)):
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    for name, path in wanted.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    return table_counts(spark, database)


def table_counts(spark: SparkSession, database: str) -> DataFrame:
    """Row count of every table of a catalog database."""
    names = sorted(t.name for t in spark.catalog.listTables(database))
    parts = [spark.table(f"`{database}`.`{n}`").select(F.lit(n).alias("table_name"),
                                                        F.count(F.lit(1)).alias("row_count")) for n in names]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
