"""Edge cases of the relational operators, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tributary.functions import changed_on_run_day, ntz
from tributary.operators import (
    anti_not_exists, anti_not_in, anti_not_in_tuple, apply_merge, assign_keys, plan_merge, take_until,
)
from tributary.session import new_run_dir


def one_col(spark, values, name="k"):
    return spark.createDataFrame([(v,) for v in values], f"{name} int")


def two_col(spark, rows):
    return spark.createDataFrame(rows, "a int, b int")


def values(df, col="k"):
    return sorted((r[col] for r in df.collect()), key=lambda v: (v is not None, v))


def test_not_in_with_null_on_right_keeps_nothing(spark):
    out = anti_not_in(one_col(spark, [1, 2]), "k", one_col(spark, [1, None], "t"), "t")
    assert values(out) == []


def test_not_in_drops_null_probe_unless_right_is_empty(spark):
    probe = one_col(spark, [None, 2])
    assert values(anti_not_in(probe, "k", one_col(spark, [1], "t"), "t")) == [2]
    assert values(anti_not_in(probe, "k", one_col(spark, [], "t"), "t")) == [None, 2]


def test_not_exists_keeps_null_probe(spark):
    out = anti_not_exists(one_col(spark, [None, 1]), ["k"], one_col(spark, [None, 1], "t"), ["t"])
    assert values(out) == [None]


def test_tuple_not_in_follows_sql(spark):
    probe = two_col(spark, [(1, 1), (1, None), (2, None), (2, 2), (None, None), (3, 3)])
    target = two_col(spark, [(1, 1), (3, None)]).toDF("x", "y")
    out = anti_not_in_tuple(probe, ["a", "b"], target, ["x", "y"])
    assert sorted((tuple(r) for r in out.collect()), key=repr) == [(2, 2), (2, None)]


def _sql_not_in(probe, target):
    """Row NOT IN by its definition: keep when every target row differs in a column non-NULL on both."""
    def differs(p, t):
        return any(a is not None and b is not None and a != b for a, b in zip(p, t))
    return sorted((p for p in probe if all(differs(p, t) for t in target)), key=repr)


@pytest.mark.parametrize("seed", range(6))
def test_tuple_not_in_matches_definition_on_random_nullable_keys(spark, seed):
    rng = random.Random(seed)
    width = 2 + seed % 2

    def key():
        return tuple(rng.choice([None, 1, 2, 3]) for _ in range(width))

    probe = [key() for _ in range(25)]
    target = [key() for _ in range(rng.choice([0, 1, 3, 6]))]
    cols = ["a", "b", "c"][:width]
    pdf = spark.createDataFrame(probe, ", ".join(f"{c} int" for c in cols))
    tdf = spark.createDataFrame(target, ", ".join(f"t{c} int" for c in cols))
    out = anti_not_in_tuple(pdf, cols, tdf, [f"t{c}" for c in cols])
    assert sorted((tuple(r) for r in out.collect()), key=repr) == _sql_not_in(probe, target)


def test_assign_keys_are_unique_above_start_and_independent_of_partitioning(spark):
    rows = [(f"name{i % 37}", i % 5) for i in range(300)]  # repeats on purpose
    df = spark.createDataFrame(rows, "name string, n int")
    results = []
    for parts in (1, 3, 8):
        keyed = assign_keys(df.repartition(parts), "id", 1000)
        got = [tuple(r) for r in keyed.collect()]
        ids = [r[0] for r in got]
        assert len(set(ids)) == len(ids) == 300
        assert min(ids) == 1001 and max(ids) == 1300
        results.append(sorted(got))
    assert results[0] == results[1] == results[2]


def test_assign_keys_on_empty_input(spark):
    out = assign_keys(spark.createDataFrame([], "name string"), "id", 5)
    assert out.columns == ["id", "name"] and out.count() == 0


def test_take_until_stops_at_first_zero_and_skips_null(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 0), (4, 7)], "pos int, price int")
    out = take_until(df, F.col("price") == 0, [("pos", True)])
    assert sorted((tuple(r) for r in out.collect()), key=repr) == [(1, 5, False), (2, None, False), (3, 0, True)]
    out = take_until(df.where("pos != 3"), F.col("price") == 0, [("pos", True)])
    assert sorted(r["pos"] for r in out.collect()) == [1, 2, 4]


RUN = dt.datetime(2025, 6, 30, 18, 0)


def _merge(spark, source_rows, report=None):
    target = spark.createDataFrame(
        [(1, "k1", "old", dt.datetime(2025, 6, 1)), (2, "k2", "old", dt.datetime(2025, 6, 1)),
         (3, "k3", "old", dt.datetime(2025, 6, 30, 12))],
        "id bigint, key string, v string, ins_dt timestamp_ntz")
    source = spark.createDataFrame(source_rows, "key string, v string, upd_stamp timestamp_ntz")
    def gate():
        return changed_on_run_day("upd_stamp", "t_ins_dt", RUN)

    plan = plan_merge(target, source, ["key"], "id", ["v"], gate, target_gate_cols=["ins_dt"])
    return apply_merge(target, plan, "id", ["v"], {"ins_dt": ntz(RUN)}, report)


def test_merge_updates_gated_rows_keeps_others_and_inserts_new(spark):
    out = _merge(spark, [("k1", "new", dt.datetime(2025, 6, 30, 9)),      # changed today, after insert
                         ("k2", "new", dt.datetime(2025, 6, 29, 9)),      # changed yesterday
                         ("k3", "new", dt.datetime(2025, 6, 30, 9)),      # before its insert time
                         ("k4", "ins", None), ("k4", "ins", None)])       # unmatched, repeated
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [(1, "k1", "new", dt.datetime(2025, 6, 1)), (2, "k2", "old", dt.datetime(2025, 6, 1)),
                    (3, "k3", "old", dt.datetime(2025, 6, 30, 12)), (4, "k4", "ins", RUN), (5, "k4", "ins", RUN)]


def test_merge_leaves_conflicts_alone_and_reports_them(spark):
    report = new_run_dir(spark, "merge")
    out = _merge(spark, [("k1", "a", dt.datetime(2025, 6, 30, 9)), ("k1", "b", dt.datetime(2025, 6, 30, 10)),
                         ("k2", None, dt.datetime(2025, 6, 30, 9)), ("k4", "ins", None)], report)
    assert sorted((r.id, r.v) for r in out.where("id != 2").collect()) == [(1, "old"), (3, "old"), (4, "ins")]
    assert out.where("id = 2").first().v is None  # an update to NULL applies
    assert {r.v for r in spark.read.parquet(f"{report}/conflicts.parquet").collect()} == {"a", "b"}
    counts = {r.action: r.row_count for r in spark.read.parquet(f"{report}/counts.parquet").collect()}
    assert counts == {"updated": 1, "conflicting": 1, "inserted": 1}


def test_a_merge_to_apply_reads_each_source_row_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(v):
        read.add(1)
        return v

    target = spark.createDataFrame([(1, "k1", "old", dt.datetime(2025, 6, 1))], "id bigint, key string, v string, ins_dt timestamp_ntz")
    source = spark.createDataFrame([("k1", "new"), ("k2", "ins"), (None, "no key")], "key string, v string").select("key", counted("v").alias("v"))
    plan = plan_merge(target, source, ["key"], "id", ["v"], lambda: F.col("v") != "old", target_gate_cols=["ins_dt"], write=True)
    out = apply_merge(target, plan, "id", ["v"], {"ins_dt": ntz(RUN)})
    assert sorted((r.id, r.key, r.v) for r in out.collect()) == [(1, "k1", "new"), (2, None, "no key"), (3, "k2", "ins")]
    assert read.value == 3


def test_not_in_plans_use_no_nested_loop_or_python(spark):
    probe = spark.range(1000).select((F.col("id") % 50).alias("a"), (F.col("id") % 7).alias("b"))
    target = spark.range(100).select(F.col("id").alias("x"), (F.col("id") % 3).alias("y"))
    for df in (anti_not_in(probe, "a", target, "x"), anti_not_in_tuple(probe, ["a", "b"], target, ["x", "y"])):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastNestedLoopJoin" not in plan and "EvalPython" not in plan


@pytest.mark.parametrize("width", [1, 2, 3])
def test_tuple_not_in_without_nulls_is_one_anti_join(spark, width):
    cols = ["a", "b", "c"][:width]
    probe = spark.range(50).select(*[(F.col("id") % (i + 3)).alias(c) for i, c in enumerate(cols)])
    target = spark.range(10).select(*[(F.col("id") % (i + 2)).alias(f"t{c}") for i, c in enumerate(cols)])
    out = anti_not_in_tuple(probe, cols, target, [f"t{c}" for c in cols], probe_not_null=True)
    expected = {tuple(r) for r in probe.collect()} - {tuple(r) for r in target.collect()}
    assert {tuple(r) for r in out.collect()} == expected
