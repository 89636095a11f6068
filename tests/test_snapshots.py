"""Snapshot export and restore round trips, and retention boundaries."""

from __future__ import annotations

import datetime as dt

from tributary.plans.params import DEFAULT
from tributary.session import new_run_dir
from tributary.snapshots import (
    expire_flags, export_snapshot, import_remap, import_snapshot, read_manifest, snapshot_id_for, snapshot_sizes,
)
from tributary.snapshots.export import schema_tables
from tributary.snapshots.retention import DayHistory
from tributary.sources.schemas import SCHEMA_TABLES
from tributary.sources.tables import Tables


def _export(spark, folder):
    dest = new_run_dir(spark, "t_snap")
    t = Tables(spark, folder)
    export_snapshot(spark, schema_tables(t.read, ["feed_a", "hub"], SCHEMA_TABLES), dest, DEFAULT.run_ts)
    return t, f"{dest}/{snapshot_id_for(DEFAULT.run_ts)}"


def test_export_then_import_returns_the_same_rows_and_types(spark, data_dir):
    t, snap = _export(spark, f"{data_dir}/odd")
    manifest = {(r["schema_name"], r["table_name"]): r for r in read_manifest(spark, snap).collect()}
    assert manifest[("hub", "hub_domain")]["row_count"] == t["hub_domain"].count()
    dest = new_run_dir(spark, "t_restore")
    restored = {(r[0], r[1]) for r in import_snapshot(spark, snap, dest, exclude_tables=["user_product"]).collect()}
    assert ("feed_a", "user_product") not in restored and ("hub", "hub_customer") in restored
    for schema, name in restored:
        back = spark.read.parquet(f"{dest}/{schema}/{name}.parquet")
        src = t[name]
        assert back.schema == src.schema
        assert back.exceptAll(src).isEmpty() and src.exceptAll(back).isEmpty()


def test_remap_restores_under_the_new_schema_only(spark, data_dir):
    _, snap = _export(spark, f"{data_dir}/sf0.001")
    out = import_remap(spark, snap, new_run_dir(spark, "t_remap"), {"feed_a": "feed_a_copy"}).collect()
    assert {r[0] for r in out} == {"feed_a_copy"} and len(out) == len(SCHEMA_TABLES["feed_a"])


def test_snapshot_sizes_cover_every_table(spark, data_dir):
    _, snap = _export(spark, f"{data_dir}/sf0.001")
    sizes = snapshot_sizes(spark, snap).collect()
    assert len(sizes) == 9 and all(r["bytes"] > 0 and r["gib"] == r["bytes"] / 1024 ** 3 for r in sizes)


def test_expiry_boundary(spark):
    run = dt.datetime(2025, 6, 30, 18, 0)
    stamps = [run - dt.timedelta(days=7, hours=23), run - dt.timedelta(days=8), None, run + dt.timedelta(hours=1),
              run - dt.timedelta(days=8, seconds=-1)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(stamps)], "i int, ts timestamp_ntz")
    got = {r["i"]: r["expired"] for r in expire_flags(df, "ts", run, 7).collect()}
    assert got == {0: False, 1: True, 2: False, 3: False, 4: False}


def test_import_schemas_never_reads_unselected_tables(spark, data_dir):
    from pyspark.sql import functions as F

    from tributary.snapshots import import_schemas

    _, snap = _export(spark, f"{data_dir}/sf0.001")
    # A copy of the manifest whose feed_a entries point nowhere: reading any of them would fail.
    broken = new_run_dir(spark, "t_unread")
    manifest = read_manifest(spark, snap).withColumn(
        "path", F.when(F.col("schema_name") == "hub", F.col("path")).otherwise(F.lit(f"{broken}/missing")))
    manifest.write.parquet(f"{broken}/_manifest.parquet")
    out = import_schemas(spark, broken, new_run_dir(spark, "t_unread_dest"), ["hub"]).collect()
    assert sorted(r.table_name for r in out) == ["hub_customer", "hub_domain"]


def test_restore_fails_when_a_count_differs_from_the_manifest(spark, data_dir):
    import pytest
    from pyspark.sql import functions as F

    from tributary.snapshots import RestoreMismatch

    _, snap = _export(spark, f"{data_dir}/sf0.001")
    # A manifest that claims one row more for hub_domain than its files hold.
    wrong = new_run_dir(spark, "t_mismatch")
    read_manifest(spark, snap).withColumn(
        "row_count", F.when(F.col("table_name") == "hub_domain", F.col("row_count") + 1).otherwise(F.col("row_count"))
    ).write.parquet(f"{wrong}/_manifest.parquet")
    with pytest.raises(RestoreMismatch, match="hub_domain"):
        import_snapshot(spark, wrong, new_run_dir(spark, "t_mismatch_dest"), exclude_tables=["user_product"])


def test_only_the_day_at_the_limit_is_rewritten(spark):
    # Made-up stamps: two days beyond the limit, both sides of it, kept days, the future and none.
    run = dt.datetime(2025, 6, 30, 18)
    stamps = [dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 21, 23), dt.datetime(2025, 6, 22, 17), dt.datetime(2025, 6, 22, 18, 0, 1), dt.datetime(2025, 6, 22, 19),
              dt.datetime(2025, 6, 23), dt.datetime(2025, 7, 2), None]
    rows = spark.createDataFrame(list(enumerate(stamps)), "i int, ts timestamp_ntz")
    history = DayHistory(spark, new_run_dir(spark, "t_days"), "ts")
    history.add(rows)
    before = dict(history.folders())
    unused = history.expire(run, 7)
    after = dict(history.folders())
    assert {r.i for r in history.read().collect()} == {r.i for r in expire_flags(rows, "ts", run, 7).where("not expired").collect()} == {3, 4, 5, 6, 7}
    assert {d for d in after if after[d] != before[d]} == {"2025-06-22"} and set(before) - set(after) == {"2025-06-01", "2025-06-21"}
    assert set(unused) == set(before.values()) - set(after.values())
    history.add(rows.where("i = 5"))
    assert history.read().count() == 6
