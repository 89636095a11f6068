"""Streaming zero-revenue alerts: arriving accounts priced at exactly zero.

Each arriving account row is joined, stream-static, to the active dealer,
subchannel and price rows exactly as in the full plan-price report; rows
priced at 0.00 are appended to a Parquet folder through the exactly-once file
sink, so a restart with the same checkpoint repeats no alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tributary.plans.reports import priced_accounts


def zero_price_rows(userfile: DataFrame, dealers: DataFrame, subchannels: DataFrame,
                    plan_prices: DataFrame) -> DataFrame:
    return (priced_accounts(userfile, dealers, subchannels, plan_prices)
            .where(F.col("pr_month") == F.lit(0).cast(T.DecimalType(12, 2)))
            .select("export_group_id", "userid", "plancode", "reseller", "pr_month"))


def start_zero_price_alerts(userfile: DataFrame, dealers: DataFrame, subchannels: DataFrame,
                            plan_prices: DataFrame, out: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    writer = (zero_price_rows(userfile, dealers, subchannels, plan_prices).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out)
