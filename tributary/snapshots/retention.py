"""Retention of snapshot history and storage use of snapshots."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import bytes_to_gib, ntz
from tributary.sources.journal import Journal

DAY_US = 86_400 * 1_000_000


def expire_flags(history: DataFrame, ts_col: str, run_ts: dt.datetime, keep_days: int = 7) -> DataFrame:
    """``history`` plus ``expired``: age in whole days (rounded down) greater than ``keep_days``.

    So 7 days 23 hours is kept and 8 days expires. Rows without a stamp, or
    stamped after ``run_ts``, are kept.
    """
    age_us = F.timestamp_diff("MICROSECOND", F.col(ts_col), ntz(run_ts))
    expired: Column = F.coalesce((age_us >= 0) & (F.floor(age_us / F.lit(DAY_US)) > keep_days), F.lit(False))
    return history.withColumn("expired", expired)


class DayHistory:
    """A history kept in one folder a day, of which whole days can expire.

    A small entry names the folders in use. Rows are added, and days expire, by writing the next entry, so
    readers see all of a change or nothing. Folders that are no longer used stay where they are.
    """

    def __init__(self, spark: SparkSession, root: str, ts_col: str):
        self.spark, self.root, self.ts_col = spark, root.rstrip("/"), ts_col
        self.entries = Journal(spark, f"{self.root}/entries")

    def folders(self) -> list[tuple[str, str]]:
        """(day, folder) of all rows; rows without a stamp are on the day ``none``."""
        return [tuple(f) for f in (self.entries.latest()[1] or {"folders": []})["folders"]]

    def read(self) -> DataFrame:
        return self._read(self.folders())

    def _read(self, folders: Sequence[tuple[str, str]]) -> DataFrame:
        entry = self.entries.latest()[1]
        return self.spark.read.schema(entry["columns"]).parquet(*[f for _, f in folders]) if folders else self.spark.createDataFrame([], entry["columns"])

    def _write(self, rows: DataFrame) -> list[tuple[str, str]]:
        """Write rows by day; returns their folders."""
        path, day = f"{self.root}/rows-{uuid.uuid4().hex[:12]}", F.coalesce(F.to_date(self.ts_col).cast("string"), F.lit("none"))
        # Days differ in size, so adaptive execution may split the large ones.
        rows.withColumn("stored_day", day).hint("rebalance", "stored_day").write.partitionBy("stored_day").parquet(path)
        written = self.spark.read.schema(rows.schema.add("stored_day", "string")).parquet(path).select("stored_day").distinct().collect()
        return [(d, f"{path}/stored_day={d}") for d in sorted(r[0] for r in written)]

    def _use(self, after: int, folders: Sequence[tuple[str, str]], columns: str) -> None:
        if not self.entries.add(after + 1, {"columns": columns, "folders": list(folders)}):
            raise RuntimeError(f"the history at {self.root} was changed by another run")

    def add(self, rows: DataFrame) -> None:
        number, folders = self.entries.latest()[0], self.folders()
        self._use(number, [*folders, *self._write(rows)], rows.schema.toDDL())

    def expire(self, run_ts: dt.datetime, keep_days: int = 7) -> list[str]:
        """Drop what ``expire_flags`` flags; returns the folders that are no longer used.

        Whole days go unread and other days stay as they are. Only the day on which the limit falls is written anew.
        """
        number, entry = self.entries.latest()
        border = str((run_ts - dt.timedelta(days=keep_days + 1)).date())
        folders = self.folders()
        split = [f for f in folders if f[0] == border]
        kept = [f for f in folders if f[0] > border]            # 'none' sorts after every date
        if split:
            kept += self._write(expire_flags(self._read(split), self.ts_col, run_ts, keep_days).where(~F.col("expired")).drop("expired"))
        self._use(number, kept, entry["columns"])
        return [f for d, f in folders if d <= border]


def expire_snapshots(history: DataFrame, ts_col: str, run_ts: dt.datetime, dest: str,
                     keep_days: int = 7) -> DataFrame:
    """Flag expired rows, and keep the others as a ``DayHistory`` at ``dest``."""
    kept = DayHistory(history.sparkSession, dest, ts_col)
    kept.add(history)
    kept.expire(run_ts, keep_days)
    return expire_flags(history, ts_col, run_ts, keep_days)


def snapshot_sizes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Bytes and GiB used by each table folder of a snapshot.

    File sizes come from a distributed listing (the binary-file source without
    its content column), so no file is read and the driver lists nothing.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(snapshot.rstrip("/")).select("path", "length"))
    parts = F.split(F.col("path"), "/")
    n = F.size(parts)
    table = F.regexp_replace(F.element_at(parts, n - 1), r"\.parquet$", "")
    schema = F.element_at(parts, n - 2)
    return (files.where(~F.element_at(parts, n - 1).startswith("_"))
            .groupBy(schema.alias("schema_name"), table.alias("table_name"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
            .withColumn("gib", bytes_to_gib("bytes")))
