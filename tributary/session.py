"""Where jobs put their own files.

Every job that writes (step outputs, snapshots, quarantine tables, stream
checkpoints) writes below the shared folder the cluster names in
``spark.checkpoint.dir``. The same folder backs ``DataFrame.checkpoint()``,
which the library uses to cut lineage. A session without that setting gets a
fresh folder only when it runs in local mode, as tests do.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder name that no other run uses: label, UTC time and a random suffix."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{scratch_root(spark)}/tributary/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder and read back: nothing before it runs again, and joins know its size."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used where a job picks a partition count itself."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
