"""Streaming change tracker: per feed A account, the newest change seen.

A keyed streaming aggregate holds, per normalised account key, the greatest
stamp, the status of a row carrying it, and the number of rows seen. Late
rows with older stamps update the count but never the latest change. Each
micro-batch writes the keys it changed to ``{out}/batch={id}``; the current
state is, per key, the row of the latest batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def account_changes(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(F.lower("userid").alias("userid"), F.lower("export_group_id").alias("export_group_id"))
            .agg(F.max(F.struct("upd_stamp", "acct_status")).alias("latest"), F.count(F.lit(1)).alias("rows_seen"))
            .select("userid", "export_group_id", "latest.upd_stamp", "latest.acct_status", "rows_seen"))


def start_account_latest(userfile: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start tracking over ``userfile`` (a streaming DataFrame)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = (account_changes(userfile).writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def account_latest_state(spark: SparkSession, out: str) -> DataFrame:
    """Current state: for each key, its row from the latest batch that changed it."""
    try:
        written = spark.read.parquet(out)
    except AnalysisException:
        return spark.createDataFrame(
            [], "userid string, export_group_id string, upd_stamp timestamp_ntz, acct_status string, rows_seen bigint")
    latest = (written.groupBy("userid", "export_group_id")
              .agg(F.max_by(F.struct("upd_stamp", "acct_status", "rows_seen"), "batch").alias("s")))
    return latest.select("userid", "export_group_id", "s.upd_stamp", "s.acct_status", "s.rows_seen")
