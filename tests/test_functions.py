"""Column rules on small made-up values."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tributary.functions import (
    bytes_to_gib, classify_patterns, concat_text, find_position, format_date, host_fallback, map_codes, not_like_any,
    split_contact, split_contact_trimmed, trim_blank,
)
from tributary.functions.codes import OS_RULES_REPAIRED


def col_of(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_trim_blank(spark):
    out = col_of(spark, ["   ", " a ", "", None]).select(trim_blank("v")).collect()
    assert [r[0] for r in out] == [None, "a", None, None]


def test_classify_segments_in_feed_order_and_repaired_order(spark):
    df = col_of(spark, ["mssql", "mysql", "Linux", None, "ss-linux", "mssql2019"])
    feed = [r[0] for r in df.select(classify_patterns(F.col("v"))).collect()]
    fixed = [r[0] for r in df.select(classify_patterns(F.col("v"), OS_RULES_REPAIRED)).collect()]
    assert feed == ["SS", "L", "na", "na", "SS", "SS"]
    assert fixed == ["W", "L", "na", "na", "L", "W"]


def test_channel_codes_with_override(spark):
    df = spark.createDataFrame([("0000000003", "web"), ("0000000009", "web2"), ("0000000010", "white"),
                                ("0000000011", "staff"), ("0000000012", "Web"), ("0000000013", None)],
                               "customer string, channel string")
    got = [r[0] for r in df.select(map_codes(F.col("channel"), override_key=F.col("customer"))).collect()]
    assert got == ["oem", "retail", "oem", "reseller", "na", "na"]


@pytest.mark.parametrize("contact,first,last", [
    ("Ann Lee", "Ann ", "Lee"), ("Ann B Lee", "Ann B ", "B Lee"), ("Ann", None, "Ann"), (None, None, None),
    ("", None, None),
])
def test_split_contact_as_fed(spark, contact, first, last):
    f, la = split_contact("v")
    assert tuple(col_of(spark, [contact]).select(f, la).first()) == (first, last)


@pytest.mark.parametrize("contact,first,last", [
    ("Ann Lee", "Ann", "Lee"), ("Ann B Lee", "Ann B", "Lee"), (" Ann ", None, "Ann"), ("   ", None, None),
])
def test_split_contact_trimmed(spark, contact, first, last):
    f, la = split_contact_trimmed("v")
    assert tuple(col_of(spark, [contact]).select(f, la).first()) == (first, last)


def test_host_fallback_uses_server_for_missing_or_placeholder(spark):
    df = spark.createDataFrame([("Node1", None), ("Node2", "shared.example.net"), ("Node3", "node3.example.net")],
                               "server string, domain string")
    got = [r[0] for r in df.select(host_fallback(F.col("domain"), F.col("server"))).collect()]
    assert got == ["Node1", "Node2", "node3.example.net"]


def test_segment_exclusions_drop_null(spark):
    df = col_of(spark, ["webmon", "a-test-1", None, "monitor"])
    kept = df.where(not_like_any("v", ["%mon", "%test%"]))
    assert [r[0] for r in kept.collect()] == ["monitor"]


@pytest.mark.parametrize("value,sub,first,last", [
    ("a b c", " ", 2, 4), ("abc", " ", 0, 0), ("x--y--z", "--", 2, 5), (None, " ", None, 0),
])
def test_find_position(spark, value, sub, first, last):
    row = col_of(spark, [value]).select(find_position("v", sub), find_position("v", sub, from_end=True)).first()
    assert row[0] == first and (row[1] or 0) == last


def test_concat_text_treats_null_as_empty_and_prints_decimals(spark):
    df = spark.createDataFrame([("g", None, decimal.Decimal("9.50"))], "a string, b string, c decimal(12,2)")
    assert df.select(concat_text("a", F.lit(" - "), "b", F.lit(","), "c")).first()[0] == "g - ,9.50"


def test_format_date_and_gib(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 6, 30, 18, 5), 3 * 1024 ** 3)], "t timestamp_ntz, b bigint")
    row = df.select(format_date("t"), bytes_to_gib("b")).first()
    assert tuple(row) == ("06/30/2025", 3.0)
