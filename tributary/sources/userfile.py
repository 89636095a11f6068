"""Reading raw feed A account files.

The files must carry exactly the declared columns and types (a drifted file
fails the read). Empty text becomes NULL, nothing else changes. Rows without
a key (userid or export_group_id missing) are written to a quarantine folder
and left out of the result; repeated rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions import blank_to_null
from tributary.sources.schemas import USERFILE
from tributary.sources.tables import check_every_file, check_schema


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Every text column with ``''`` replaced by NULL."""
    return df.select(*[blank_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in df.schema.fields])


def read_userfile(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """Keyed account rows of the files at ``path``; unkeyed rows go to ``quarantine``."""
    check_every_file(spark, path, USERFILE)
    rows = blanks_to_null(check_schema(spark.read.parquet(path), USERFILE, path))
    keyed = F.col("userid").isNotNull() & F.col("export_group_id").isNotNull()
    rows.where(~keyed).write.parquet(quarantine)
    return rows.where(keyed)


# Reference SQL (DuckDB): the keyed rows ``read_userfile`` returns.
READ_USERFILE_SQL = "SELECT " + ", ".join(
    f"nullif({f.name}, '') AS {f.name}" if isinstance(f.dataType, T.StringType) else f.name for f in USERFILE.fields
) + " FROM userfile WHERE nullif(userid, '') IS NOT NULL AND nullif(export_group_id, '') IS NOT NULL"
