"""A hub that lasts from one run to the next.

Each published version of the hub is one small entry that names the folders holding each table's
rows. A run writes its rows to new folders and then publishes the next version, so readers see all of
the run or nothing, and a run that stops before changes nothing. Folders are never changed once written.

Tables that are merged into are kept in buckets by id. A merge writes new folders for the buckets that
hold changed rows; the next version names the old folders of all others.

Ids are given out in ranges, written down before they're used. Runs and streams get new ids
without reading what others have written, and no id is given out twice. A range that a failed run leaves unused stays unused.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tributary.operators import Changes, apply_changes, max_id
from tributary.sources.journal import Journal
from tributary.sources.schemas import HUB_SCHEMAS, ID_COLUMNS
from tributary.sources.tables import Tables

BUCKETS = 32


@dataclass(frozen=True)
class Part:
    """A folder with rows of one table. Without a bucket it may hold rows of any."""

    folder: str
    bucket: int | None = None


def bucket_of(id_col: str) -> Column:
    return F.pmod(F.col(id_col), F.lit(BUCKETS)).cast("int")


def read_parts(spark: SparkSession, table: str, parts: Sequence[Part]) -> DataFrame:
    schema = HUB_SCHEMAS[table]
    return spark.read.schema(schema).parquet(*[p.folder for p in parts]) if parts else spark.createDataFrame([], schema)


def merged_rows(table: str, old: DataFrame, changes: Changes) -> DataFrame:
    """The next state of ``old`` with each row's bucket.

    Rows stay where the merge leaves them, so each task adds a file to each bucket: gathering buckets would shuffle the whole table once more.
    """
    id_col = ID_COLUMNS[table]
    return apply_changes(old, changes, id_col, changes.updates.schema["new"].dataType.names).withColumn("bucket", bucket_of(id_col))


def write_merge(table: str, parts: Sequence[Part], read: Callable[[Sequence[Part]], DataFrame], changes: Changes, path: str) -> tuple[list[int], dict[int, int]]:
    """Write a table's changed buckets anew below ``path``, with the rows that are in no bucket yet and the new ones.

    Returns the buckets written, and how many rows change in each bucket that they replace.
    """
    id_col = ID_COLUMNS[table]
    changed = {b: n for b, n in changes.updates.groupBy(bucket_of(id_col)).count().collect()}
    old = read([p for p in parts if p.bucket is None or p.bucket in changed])
    rows = merged_rows(table, old, changes)
    rows.write.partitionBy("bucket").parquet(path)
    written = rows.sparkSession.read.schema(T.StructType([*HUB_SCHEMAS[table], T.StructField("bucket", T.IntegerType())])).parquet(path)
    return sorted(r["bucket"] for r in written.select("bucket").distinct().collect()), changed


def merged_parts(parts: Sequence[Part], path: str, written: Sequence[int], replaced: Collection[int]) -> list[Part]:
    """A table's folders after a merge: the new ones, and those of the buckets that it left alone."""
    return [p for p in parts if p.bucket is not None and p.bucket not in replaced] + [Part(f"{path}/bucket={b}", b) for b in written]


class HubChanged(RuntimeError):
    """Another run has published a version since this one began."""


class Hub:
    """The published versions below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.versions = Journal(spark, f"{self.root}/versions")

    @classmethod
    def opened(cls, spark: SparkSession, root: str, given: Tables, names: Sequence[str] = ("hub_customer", "hub_domain")) -> Hub:
        """The hub at ``root``. A new one starts from the ``given`` tables, which stay where they are."""
        hub = cls(spark, root)
        if not hub.latest()[0]:
            with suppress(HubChanged):
                hub.publish(0, {t: [Part(given.path(t))] for t in names})
        return hub

    def latest(self) -> tuple[int, dict[str, list[Part]]]:
        """Number and tables of the last published version; 0 and no tables in a new hub."""
        number, entry = self.versions.latest()
        return number, {t: [Part(*p) for p in parts] for t, parts in (entry or {}).items()}

    def version(self, number: int) -> dict[str, list[Part]]:
        return {t: [Part(*p) for p in parts] for t, parts in self.versions.entry(number).items()} if number else {}

    def read(self, table: str, number: int | None = None) -> DataFrame:
        """A table as the last, or another, version holds it."""
        tables = self.latest()[1] if number is None else self.version(number)
        return read_parts(self.spark, table, tables.get(table, []))

    def publish(self, after: int, tables: Mapping[str, Sequence[Part]]) -> int:
        """Make ``tables`` the version after version ``after``, unless another one is. Publishing them again changes nothing."""
        tables = {t: list(parts) for t, parts in tables.items() if parts}
        added = self.versions.add(after + 1, {t: [astuple(p) for p in parts] for t, parts in tables.items()})
        if not added and self.version(after + 1) != tables:
            raise HubChanged(f"version {after + 1} of {self.root} was published by another run")
        return after + 1

    def holds(self, table: str, folder: str) -> bool:
        return any(p.folder == folder for p in self.latest()[1].get(table, []))

    def append(self, table: str, folder: str) -> int:
        """Publish a version with one more folder of rows; a folder that the hub already has is added once."""
        while True:
            number, tables = self.latest()
            parts = tables.get(table, [])
            if any(p.folder == folder for p in parts):
                return number
            try:
                return self.publish(number, tables | {table: [*parts, Part(folder)]})
            except HubChanged:
                continue

    def reserve_ids(self, table: str, n: int, above: int = 0) -> int:
        """Set ``n`` new ids aside, all larger than ``above``; returns the number before the first of them."""
        ledger = Journal(self.spark, f"{self.root}/ids/{table}")
        while True:
            number, entry = ledger.latest()
            last = max(above, entry["last"] if entry else max_id(self.read(table), ID_COLUMNS[table]))
            if ledger.add(number + 1, {"first": last + 1, "last": last + n}):
                return last
