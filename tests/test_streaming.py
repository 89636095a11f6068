"""Streams stop and restart on one checkpoint without losing or repeating output."""

from __future__ import annotations

from tests.compare import duck, rows_of_spark, rows_of_sql
from tributary.plans.feed_a import LOAD_A_DOMAIN_ADDON_REPAIRED_SQL
from tributary.session import new_run_dir
from tributary.sources.hub import Hub
from tributary.sources.tables import Tables
from tributary.streaming import (
    account_latest_state, new_domain_rows, start_account_latest, start_new_domains, start_zero_price_alerts,
    table_stream,
)
from tributary.streaming.jobs import STREAM_ZERO_PRICE_ALERTS_SQL


def _land(spark, df, folder, part, parts=2):
    """Write one slice of a table's rows as a new file in a landing folder (test input)."""
    df.where(f"pmod(hash(*), {parts}) = {part}").coalesce(1).write.mode("append").parquet(folder)


def test_new_domains_stream_restarts_without_repeats(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    t, run = Tables(spark, folder), new_run_dir(spark, "t_stream_domains")
    hub = Hub.opened(spark, f"{run}/hub", t)
    land, out, ck = f"{run}/landing", f"{run}/out", f"{run}/ck"
    rows = t["user_product"]
    _land(spark, rows, land, 0)
    start_new_domains(table_stream(spark, land, "user_product"), t["gl_ref"], hub, out, ck
                      ).awaitTermination()
    first = new_domain_rows(spark, out).count()
    _land(spark, rows, land, 1)
    _land(spark, rows, land, 0)  # the same rows arrive again
    start_new_domains(table_stream(spark, land, "user_product"), t["gl_ref"], hub, out, ck
                      ).awaitTermination()
    result = new_domain_rows(spark, out)
    assert 0 < first <= result.count()
    assert result.select("fqdn").distinct().count() == result.count()
    assert result.select("domain_id").distinct().count() == result.count()
    _, expected = rows_of_sql(duck(folder), LOAD_A_DOMAIN_ADDON_REPAIRED_SQL)
    assert rows_of_spark(result.select("fqdn")) == expected
    # The hub holds the new names beside its own, each under an id of its own.
    held = hub.read("hub_domain")
    assert held.count() == t["hub_domain"].count() + result.count() == held.select("domain_id").distinct().count()


def test_zero_price_alerts_are_not_repeated_after_restart(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    t, run = Tables(spark, folder), new_run_dir(spark, "t_stream_alerts")
    land, out, ck = f"{run}/landing", f"{run}/out", f"{run}/ck"
    for part in (0, 1):
        _land(spark, t["userfile"], land, part)
        start_zero_price_alerts(table_stream(spark, land, "userfile"), t["dealers"], t["subchannels"],
                                t["plan_prices"], out, ck).awaitTermination()
    _, expected = rows_of_sql(duck(folder), STREAM_ZERO_PRICE_ALERTS_SQL)
    assert rows_of_spark(spark.read.parquet(out)) == expected


def test_account_latest_ignores_older_late_rows(spark):
    run = new_run_dir(spark, "t_stream_latest")
    land, out, ck = f"{run}/landing", f"{run}/out", f"{run}/ck"
    # Made-up account rows: a newer change arrives first, an older one later.
    cols = ("export_group_id string, userid string, acct_status string, status string, reseller string, "
            "plancode string, wserver string, domain string, company string, fname string, lname string, "
            "add1 string, add2 string, city string, state string, country string, zip string, phone string, "
            "fax string, email string, upd_stamp timestamp_ntz")
    base = [None] * 18

    def rows(*items):
        return spark.createDataFrame([("EG1", uid, st, *base[:17], ts) for uid, st, ts in items], cols)

    import datetime as dt
    rows(("W1", "D", dt.datetime(2025, 6, 30)), ("w2", "A", None)).write.mode("append").parquet(land)
    start_account_latest(table_stream(spark, land, "userfile"), out, ck).awaitTermination()
    rows(("w1", "A", dt.datetime(2025, 6, 1))).write.mode("append").parquet(land)
    start_account_latest(table_stream(spark, land, "userfile"), out, ck).awaitTermination()
    state = {r["userid"]: tuple(r) for r in account_latest_state(spark, out).collect()}
    assert state["w1"] == ("w1", "eg1", dt.datetime(2025, 6, 30), "D", 2)
    assert state["w2"][2] is None and state["w2"][4] == 1
