"""Whole feed runs, restarts, streams over folders of part files, and drifted files."""

from __future__ import annotations

import dataclasses

import pytest

from tests.compare import rows_of_spark
from tributary.plans import jobs
from tributary.plans.runner import FeedRun, feed_a_steps
from tributary.session import new_run_dir
from tributary.sources.tables import SchemaMismatch, Tables
from tributary.sources.userfile import read_userfile
from tributary.streaming import jobs as streams


def _hub_rows(result):
    return sorted((r.table_name, r.row) for r in result.collect() if r.table_name != "load_audit")


def test_a_restart_redoes_steps_that_ran_without_a_failed_one(spark, data_dir):
    folder = f"{data_dir}/sf0.001"

    def broken(run):
        raise ValueError("made to fail in this test")

    first = FeedRun.start(spark, folder, "t_restart")
    first.run([dataclasses.replace(s, build=broken) if s.name == "a_product" else s for s in feed_a_steps()])
    assert first.hub("hub_cust_prod").count() == 0
    tables = Tables(spark, folder)
    again = FeedRun(spark, tables, tables, first.run_root)
    again.run(feed_a_steps())
    clean = jobs.run_feed_a(spark, folder)
    assert again.hub("hub_cust_prod").count() > 0
    assert _hub_rows(again.result()) == _hub_rows(clean)
    assert _hub_rows(FeedRun(spark, tables, tables, first.run_root).result()) == _hub_rows(clean)
    names = {r.table_name for r in clean.select("table_name").distinct().collect()}
    assert {"load_audit", "hub_server", "hub_cust_prod"} <= names


def test_a_stopped_run_ends_like_an_uninterrupted_one(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert _hub_rows(jobs.resume_feed_after_failure(spark, folder)) == _hub_rows(jobs.run_both_feeds(spark, folder))


@pytest.mark.parametrize("name", ["stream_new_domains", "stream_account_latest", "stream_zero_price_alerts"])
def test_streams_read_files_and_folders_alike(spark, data_dir, name):
    folder, parts = f"{data_dir}/sf0.001", new_run_dir(spark, "t_parts")
    for table in ("userfile", "user_product", "gl_ref", "hub_domain", "dealers", "subchannels", "plan_prices"):
        spark.read.parquet(f"{folder}/{table}.parquet").repartition(3).write.parquet(f"{parts}/{table}.parquet")
    whole = rows_of_spark(getattr(streams, name)(spark, folder))
    assert rows_of_spark(getattr(streams, name)(spark, parts)) == whole


def test_any_drifted_file_fails_the_read(spark, data_dir):
    good = spark.read.parquet(f"{data_dir}/sf0.001/userfile.parquet")
    for k, drifted in enumerate((good.drop("email"), good.withColumn("more", good.email), good.withColumn("zip", good.zip.isNull()))):
        for order in ((good, drifted), (drifted, good)):
            path = f"{new_run_dir(spark, f't_drift_{k}')}/userfile.parquet"
            for df in order:
                df.coalesce(1).write.mode("append").parquet(path)
            with pytest.raises(SchemaMismatch):
                read_userfile(spark, path, f"{path}.quarantine")
