"""Schema-checked reads, the raw account reader, the second source, and insert_missing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tributary.operators import insert_missing
from tributary.session import new_run_dir
from tributary.sources.remote import RemoteSource
from tributary.sources.schemas import USERFILE
from tributary.sources.tables import SchemaMismatch, Tables
from tributary.sources.userfile import read_userfile


def _userfile_rows(spark, rows):
    """Made-up account rows: (export_group_id, userid, company), other columns NULL."""
    full = [(g, u, None, None, None, None, None, None, c) + (None,) * 11 + (None,) for g, u, c in rows]
    return spark.createDataFrame(full, USERFILE)


def test_drifted_file_fails_the_read(spark):
    root = new_run_dir(spark, "t_drift")
    _userfile_rows(spark, [("eg1", "w1", "x")]).withColumn("upd_stamp", F.lit("yesterday")) \
        .write.parquet(f"{root}/userfile.parquet")
    with pytest.raises(SchemaMismatch, match="upd_stamp"):
        Tables(spark, root)["userfile"]


def test_read_userfile_nulls_blanks_and_quarantines_unkeyed_rows(spark):
    root = new_run_dir(spark, "t_userfile")
    _userfile_rows(spark, [("eg1", "w1", ""), ("eg1", "", "a"), (None, "w2", "b"), ("eg1", "w1", "")]) \
        .write.parquet(f"{root}/userfile.parquet")
    good = read_userfile(spark, f"{root}/userfile.parquet", f"{root}/quarantine.parquet")
    assert [(r.export_group_id, r.userid, r.company) for r in good.collect()] == [("eg1", "w1", None)] * 2
    bad = spark.read.parquet(f"{root}/quarantine.parquet")
    assert sorted((r.userid or "-", r.company) for r in bad.collect()) == [("-", "a"), ("w2", "b")]


def test_second_parquet_root_reads_as_remote_source(spark, data_dir):
    remote = RemoteSource(spark, root=f"{data_dir}/sf0.001")
    local = Tables(spark, f"{data_dir}/sf0.001")
    assert remote.read("gl_ref").exceptAll(local["gl_ref"]).isEmpty()
    with pytest.raises(ValueError):
        RemoteSource(spark).read("gl_ref")


def test_insert_missing_under_both_null_rules(spark):
    target = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, name string")
    cand = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "name string")
    exists = insert_missing(target, cand, [("name", "name")], id_col="id")
    assert sorted((r.id, r.name) for r in exists.collect() if r.name) == [(4, "b")]
    assert exists.count() == 2  # 'b' once and the NULL name, ids 3 and 4
    assert insert_missing(target, cand, [("name", "name")], null_rule="not_in").isEmpty()
    no_null_target = target.where("name is not null")
    assert [r.name for r in insert_missing(no_null_target, cand, [("name", "name")], null_rule="not_in").collect()] == ["b"]
