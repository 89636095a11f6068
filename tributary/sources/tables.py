"""Named tables under one root folder, read under their declared schemas.

A table ``name`` of a root lives at ``{root}/{name}.parquet`` (a Parquet file or a
folder of part files). Reading checks the stored columns and types against the
declared schema, so a drifted file fails at the scan instead of deep in a join.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tributary.sources.schemas import ALL_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, declared: T.StructType, what: str) -> DataFrame:
    """Return ``df`` with the declared column order, or raise ``SchemaMismatch``."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in declared.fields}
    missing = sorted(set(wanted) - set(stored))
    extra = sorted(set(stored) - set(wanted))
    wrong = sorted(n for n in wanted if n in stored and stored[n] != wanted[n])
    if missing or extra or wrong:
        detail = "; ".join(
            part for part in (
                f"missing {missing}" if missing else "",
                f"unexpected {extra}" if extra else "",
                ", ".join(f"{n} is {stored[n].simpleString()} not {wanted[n].simpleString()}" for n in wrong),
            ) if part
        )
        raise SchemaMismatch(f"{what}: {detail}")
    return df.select(*declared.fieldNames())


def check_every_file(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` if any file at ``path`` has other columns or types.

    Spark takes a folder's schema from one file. Here each file's footer is read, many at a time.
    """
    files = spark.read.parquet(path).inputFiles()
    with ThreadPoolExecutor(32) as pool:
        list(pool.map(lambda f: check_schema(spark.read.parquet(f), declared, f), files))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], ALL_SCHEMAS[name])


@dataclass(frozen=True)
class Tables:
    """A root folder of Parquet tables, e.g. one source system or one hub schema."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        declared = ALL_SCHEMAS.get(name)
        return check_schema(df, declared, self.path(name)) if declared is not None else df

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)
