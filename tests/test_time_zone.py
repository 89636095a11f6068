"""Run-time literals and date gates do not depend on the session time zone."""

from __future__ import annotations

import pytest

from tests.compare import rows_of_spark
from tributary.plans import jobs
from tributary.snapshots import jobs as snapshot_jobs


@pytest.mark.parametrize("job", [jobs.load_a_customer_counts, jobs.report_channels, jobs.missed_customer_updates,
                                 snapshot_jobs.expire_snapshots, snapshot_jobs.export_as_of])
def test_same_result_in_any_session_time_zone(spark, data_dir, job):
    folder = f"{data_dir}/sf0.01"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of_spark(job(spark, folder))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far = rows_of_spark(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == far
