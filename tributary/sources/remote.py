"""A second source read inside the same job as local tables.

Feed B's product catalogue lives in another database. Spark reads such a table
through JDBC, split into parallel range reads on a numeric column, or from a
second Parquet root; either way it joins with local tables in one plan, and
filters and column choices are pushed to the remote side.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tributary.sources.schemas import ALL_SCHEMAS
from tributary.sources.tables import check_schema, table_path


@dataclass(frozen=True)
class RemoteSource:
    """Either ``jdbc_url`` (with ``properties``) or ``root`` (a Parquet root) must be set."""

    spark: SparkSession
    jdbc_url: str | None = None
    root: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    def read(self, name: str, partition_column: str | None = None, lower_bound: int = 0,
             upper_bound: int = 0, num_partitions: int = 1) -> DataFrame:
        if self.jdbc_url:
            reader = self.spark.read.format("jdbc").option("url", self.jdbc_url).option("dbtable", name)
            for k, v in self.properties.items():
                reader = reader.option(k, v)
            if partition_column:
                reader = (reader.option("partitionColumn", partition_column)
                          .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                          .option("numPartitions", str(num_partitions)))
            df = reader.load()
        elif self.root:
            df = self.spark.read.parquet(table_path(self.root, name))
        else:
            raise ValueError("a remote source needs jdbc_url or root")
        declared = ALL_SCHEMAS.get(name)
        return check_schema(df, declared, f"remote {name}") if declared is not None else df
