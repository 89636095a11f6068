"""Reading a table's arriving files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.sources.schemas import SOURCE_SCHEMAS
from tributary.sources.tables import table_path

FILES_PER_BATCH = 10_000


def table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Parquet files of ``table`` arriving in ``folder``, under the table's declared schema."""
    return (spark.readStream.schema(SOURCE_SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def stored_table_stream(spark: SparkSession, root: str, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The table of a root folder as a stream, be it one file or a folder of part files.

    The path is given as a pattern that matches only itself: Spark streams a
    plain path only if it is a folder, and a pattern in both cases.
    """
    path = table_path(root, table)
    return table_stream(spark, f"{path[:-1]}[{path[-1]}]", table, files_per_batch)
