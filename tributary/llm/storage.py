"""Intermediate tables in the shared folder, so that a lost executor costs one step."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tributary.session import new_run_dir


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and return the written table.

    What follows starts from files that every executor can read: no step before it
    runs again, and the plan stays short in loops. The step's own shuffle files are deleted
    once it is written, not whenever the driver next collects its garbage.
    """
    spark = df.sparkSession
    path, before = new_run_dir(spark, label), spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
