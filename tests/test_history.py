"""Versions of customers over several days, against a replay in plain Python."""

from __future__ import annotations

import datetime as dt

from tributary.plans.history import as_of, replay_days
from tributary.session import new_run_dir
from tributary.sources.hub import Hub, Part
from tributary.sources.schemas import DEALERS, HUB_CUSTOMER, SUBCHANNELS, USERFILE

DAYS = [dt.date(2025, 6, d) for d in (10, 11, 12, 13)]


def test_versions_follow_the_days_on_which_values_change(spark):
    # Made-up accounts: one changes twice, once back and forth within a day; one is new on the third day; one
    # changes to what it was; two spellings of one account take turns.
    def user(userid, company, day, hour, status="A"):
        return ("eg101", userid, status, "A", "dl1", None, None, None, company) + (None,) * 11 + (dt.datetime(2025, 6, day, hour),)

    accounts = [user("w1", "one", 10, 9), user("w1", "two", 12, 9), user("w1", "three", 12, 12), user("w2", "new", 12, 10), user("w3", "same", 11, 1),
                user("W4", "upper", 10, 9), user("w4", "lower", 11, 9), user("w4", "lower", 12, 9, status="D"), user("w5", "late", 13, 19)]
    held = [(i, f"w{i}", "eg101", "A", company) + (None,) * 11 + ("retail", "sub", "dl1", dt.datetime(2025, 6, 1)) for i, company in
            ((1, "start"), (3, "same"), (4, "start"))]
    hub, run = Hub(spark, new_run_dir(spark, "t_history_hub")), new_run_dir(spark, "t_history")
    spark.createDataFrame(held, HUB_CUSTOMER).write.parquet(f"{run}/start")
    hub.publish(0, {"hub_customer": [Part(f"{run}/start")]})
    got = replay_days(spark.createDataFrame(accounts, USERFILE), spark.createDataFrame([("eg101", "dl1", 1, "A")], DEALERS),
                      spark.createDataFrame([("eg101", 1, "Retail", "sub", "p", "A")], SUBCHANNELS), hub, DAYS, run)
    ten, eleven, twelve = DAYS[:3]
    expected = {("w1", "start", None, dt.date(2025, 6, 9)), ("w1", "one", ten, eleven), ("w1", "three", twelve, None), ("w2", "new", twelve, None),
                ("w3", "same", None, None), ("w4", "start", None, dt.date(2025, 6, 9)), ("w4", "upper", ten, ten), ("w4", "lower", eleven, eleven),
                ("w4", "upper", twelve, None)}
    assert {(r.customer_userid, r.company, r.valid_from, r.valid_to) for r in got.collect()} == expected
    assert {(r.customer_userid, r.company) for r in as_of(got, eleven).collect()} == {("w1", "one"), ("w3", "same"), ("w4", "lower")}
    now = got.where("valid_to is null").select("customer_id", "company")
    assert now.exceptAll(hub.read("hub_customer").select("customer_id", "company")).isEmpty() and now.count() == 4
    assert hub.latest()[0] == 1 + len(DAYS)


def test_a_day_writes_only_customers_whose_accounts_change(spark):
    # Made-up accounts: the second changes on the second day, the first on the first day only.
    accounts = [("eg101", u, "A", "A", "dl1", None, None, None, company) + (None,) * 11 + (dt.datetime(2025, 6, day, 9),)
                for u, company, day in (("w1", "one", 10), ("w33", "one", 10), ("w33", "two", 11))]
    held = [(i, f"w{i}", "eg101", "A", "start") + (None,) * 14 + (dt.datetime(2025, 6, 1),) for i in (1, 33, 65)]
    hub, run = Hub(spark, new_run_dir(spark, "t_history_hub")), new_run_dir(spark, "t_history")
    spark.createDataFrame(held, HUB_CUSTOMER).write.parquet(f"{run}/start")
    hub.publish(0, {"hub_customer": [Part(f"{run}/start")]})
    replay_days(spark.createDataFrame(accounts, USERFILE), spark.createDataFrame([("eg101", "dl1", 1, "A")], DEALERS),
                spark.createDataFrame([("eg101", 1, "Retail", "sub", "p", "A")], SUBCHANNELS), hub, DAYS[:2], run)
    assert [r.customer_id for r in spark.read.parquet(f"{run}/hub_customer/day={DAYS[1]}").collect()] == [33]
    assert {(r.customer_id, r.company) for r in hub.read("hub_customer").collect()} == {(1, "one"), (33, "two"), (65, "start")}
