"""Every version of each hub customer, with the days on which it was valid.

Days are replayed in turn over one lasting hub. Each day's merge sees the accounts as they stood that evening
and the hub as the day before left it, and publishes the next version of the hub. What it changes is added to a history;
validity follows from the days on which the values of a customer changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tributary.functions import blank_to_null, ntz
from tributary.operators import apply_changes
from tributary.plans.feed_a import MERGE_KEYS, MERGE_VALUES, customer_changes
from tributary.plans.params import DEFAULT, FeedParams
from tributary.snapshots.export import latest_as_of
from tributary.sources.hub import Hub, Part, read_parts
from tributary.sources.schemas import HUB_CUSTOMER, USERFILE

VERSION = ["customer_id", *MERGE_VALUES]
CHANGES_OF_KEY = "customer_userid string, export_group_id string, next int, day int"


def replay_days(userfile: DataFrame, dealers: DataFrame, subchannels: DataFrame, hub: Hub, days: Sequence[dt.date], run: str,
                params: FeedParams = DEFAULT) -> DataFrame:
    """Merge the accounts of each day into ``hub``, at the hour of ``params.run_ts``; returns the versions.

    After the first day only accounts that changed since the day before are merged, with all rows of their key: the
    others would bring what they brought before. So the hub's rows are kept by the next day on which accounts of their
    key change, and a day reads and writes only the rows kept for it. The folder ``run`` takes the accounts by day, the
    states of the hub and the table ``history`` of changed and new rows by day.
    """
    spark, begun = userfile.sparkSession, hub.latest()[0]
    times = [dt.datetime.combine(day, params.run_ts.time()) for day in days]
    write_accounts(userfile, times, run)
    accounts = spark.read.schema(T.StructType([*USERFILE, T.StructField("day", T.IntegerType())])).parquet(f"{run}/accounts")
    changes_of_key = spark.read.schema(CHANGES_OF_KEY).parquet(f"{run}/changes_of_key")
    first = changes_of_key.groupBy(*MERGE_KEYS).agg(F.min("day").alias("next"))
    kept = write_by_next_day(hub.read("hub_customer"), first, f"{run}/hub_customer/start")
    for n, (day, run_ts) in enumerate(zip(days, times)):
        number, tables = hub.latest()
        due = read_parts(spark, "hub_customer", [part for part, next_day in kept if next_day == n])
        changes = customer_changes(latest_as_of(accounts.where(F.col("day") == n).drop("day"), ["userid", "export_group_id"], "upd_stamp", run_ts),
                                   dealers, subchannels, due, lambda count: hub.reserve_ids("hub_customer", count), replace(params, run_ts=run_ts), repaired=True)
        rows = changes.updates.select("customer_id", "new.*").unionByName(changes.inserts.select(*VERSION))
        rows.write.parquet(f"{run}/history/valid_from={day}")
        written = write_by_next_day(apply_changes(due, changes, "customer_id", MERGE_VALUES), changes_of_key.where(F.col("day") == n).drop("day"),
                                    f"{run}/hub_customer/day={day}")
        kept = [(part, next_day) for part, next_day in kept if next_day != n] + written
        hub.publish(number, tables | {"hub_customer": [part for part, _ in kept]})
    history = spark.read.schema(rows.schema.add("valid_from", "date")).parquet(f"{run}/history")
    return versions(hub.read("hub_customer", begun), history, hub.read("hub_customer"))


def write_accounts(userfile: DataFrame, times: Sequence[dt.datetime], run: str) -> None:
    """Write ``accounts``, the rows to merge at each of ``times``, and ``changes_of_key``: when a key changes, and when next.

    A row counts for the first time that is not before its stamp. Of a spelling's rows for one time only the latest can be merged then or later.
    """
    key = [F.lower("userid").alias("customer_userid"), F.lower("export_group_id").alias("export_group_id")]
    day = reduce(Column.__add__, [(F.col("upd_stamp") > ntz(t)).cast("int") for t in times])
    latest = latest_as_of(userfile.withColumn("changed", day), ["userid", "export_group_id", "changed"], "upd_stamp", times[-1])
    latest.write.parquet(f"{run}/latest_accounts")
    latest = userfile.sparkSession.read.schema(latest.schema).parquet(f"{run}/latest_accounts")
    in_time = Window.partitionBy(*MERGE_KEYS).orderBy("day")                    # a key has one row for each time at most
    changes = latest.select(*key, F.col("changed").alias("day")).distinct().withColumn("next", F.lead("day").over(in_time))
    changes.write.partitionBy("day").parquet(f"{run}/changes_of_key")
    changes = userfile.sparkSession.read.schema(CHANGES_OF_KEY).parquet(f"{run}/changes_of_key").select(
        F.col("customer_userid").alias("changed_id"), F.col("export_group_id").alias("changed_group"), "day")
    same_key = (F.lower("userid") == F.col("changed_id")) & (F.lower("export_group_id") == F.col("changed_group"))
    (latest.join(changes, same_key & (F.col("changed") <= F.col("day"))).select(*userfile.columns, "day")
     .write.partitionBy("day").parquet(f"{run}/accounts"))


def write_by_next_day(rows: DataFrame, following: DataFrame, path: str) -> list[tuple[Part, int]]:
    """Write hub customers in one folder for each ``next`` day of their key in ``following``; returns the folders and their days.

    Customers whose key changes no more are kept for day -1, which never comes.
    """
    kept = rows.join(following, on=MERGE_KEYS, how="left").select(*HUB_CUSTOMER.fieldNames(), F.coalesce("next", F.lit(-1)).alias("next"))
    kept.write.partitionBy("next").parquet(path)
    written = rows.sparkSession.read.schema(kept.schema).parquet(path).select("next").distinct().collect()
    return [(Part(f"{path}/next={r['next']}"), r["next"]) for r in written]


def versions(start: DataFrame, history: DataFrame, end: DataFrame) -> DataFrame:
    """One row for each version of a customer: its values, ``valid_from`` (NULL for those of the start) and ``valid_to``.

    Empty text counts as NULL. A change that leaves all values as they were starts no version. The
    latest version has no ``valid_to``. A customer has at most one version a day, so its window stays small.
    """
    rows = start.select(*VERSION, F.lit(None).cast("date").alias("valid_from")).unionByName(history)
    rows = rows.select("customer_id", *[blank_to_null(c).alias(c) for c in MERGE_VALUES], "valid_from")
    in_time = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    values = F.struct(*MERGE_VALUES)
    rows = rows.withColumn("same", F.lag(values).over(in_time).eqNullSafe(values)).where(~F.col("same")).drop("same")
    rows = rows.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(in_time), 1))
    return end.select("customer_id", *MERGE_KEYS).join(rows, on="customer_id").select("customer_id", *MERGE_KEYS, *MERGE_VALUES, "valid_from", "valid_to")


def as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """The customers as the hub held them at the end of a day."""
    day = F.lit(day)
    return history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= day)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day)))
