"""Feed runs: audit, failure isolation, resume, and rerun laws (sf0.001)."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from tributary.plans import feed_a
from tributary.plans.runner import FeedRun, feed_a_steps, feed_b_steps, steps_named
from tributary.plans.sync import hub_keys, sync_steps
from tributary.session import new_run_dir
from tributary.sources.hub import Hub
from tributary.sources.tables import Tables


def _run(spark, folder, label):
    t = Tables(spark, folder)
    return FeedRun(spark, t, t, new_run_dir(spark, label))


def test_failed_step_is_audited_and_later_steps_run(spark, data_dir):
    def broken(run):
        raise ValueError("made to fail in this test")

    run = _run(spark, f"{data_dir}/sf0.001", "t_fail")
    steps = [dataclasses.replace(s, build=broken) if s.name == "a_customer" else s for s in feed_a_steps()]
    audit = {r["step"]: r for r in run.run(steps).collect()}
    assert audit["a_customer"]["status"] == "failed" and "made to fail" in audit["a_customer"]["error"]
    assert all(audit[s]["status"] == "ok" for s in audit if s != "a_customer")
    assert audit["a_cust_prod"]["rows_written"] > 0
    # The failed step left hub_customer as it was.
    assert run.hub("hub_customer").count() == Tables(spark, f"{data_dir}/sf0.001")["hub_customer"].count()


def test_resume_equals_uninterrupted_run_and_writes_no_step_twice(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    t = Tables(spark, folder)
    first = _run(spark, folder, "t_resume")
    first.run(feed_a_steps(repaired=True), max_steps=3)
    again = FeedRun(spark, t, t, first.run_root)
    audit = again.run(feed_a_steps(repaired=True))
    ok = audit.where("status = 'ok'").groupBy("step").count().collect()
    assert all(r["count"] == 1 for r in ok) and len(ok) == 8
    clean = _run(spark, folder, "t_clean")
    clean.run(feed_a_steps(repaired=True))
    for name in again.outputs:
        a, b = again.hub(name), clean.hub(name)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name


def test_ids_of_new_dimension_rows_are_unique_and_above_existing(spark, data_dir):
    run = _run(spark, f"{data_dir}/sf0.001", "t_ids")
    run.run(steps_named(feed_a_steps(), "a_domain_addon", "a_domain_base"))
    hub = run.hub("hub_domain")
    assert hub.select("domain_id").distinct().count() == hub.count()
    base_max = Tables(spark, f"{data_dir}/sf0.001")["hub_domain"].agg(F.max("domain_id")).first()[0]
    added = run.step_output("a_domain_addon").unionByName(run.step_output("a_domain_base"))
    assert added.agg(F.min("domain_id")).first()[0] > base_max


def test_repaired_domain_loads_add_nothing_on_rerun(spark, data_dir):
    run = _run(spark, f"{data_dir}/odd", "t_rerun")
    run.run(steps_named(feed_a_steps(repaired=True), "a_domain_addon", "a_domain_base"))
    t = Tables(spark, f"{data_dir}/odd")
    assert feed_a.load_a_domain_base_repaired(t["userfile"], run.hub("hub_domain")).isEmpty()
    assert feed_a.load_a_domain_addon_repaired(t["user_product"], t["gl_ref"], run.hub("hub_domain")).isEmpty()


def test_repaired_domain_load_ignores_case_and_outer_spaces(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    shouted = t["userfile"].withColumn("domain", F.concat(F.lit("  "), F.upper("domain"), F.lit(" ")))
    hub_shouted = t["hub_domain"].withColumn("fqdn", F.upper("fqdn"))
    a = feed_a.load_a_domain_base_repaired(t["userfile"], t["hub_domain"])
    b = feed_a.load_a_domain_base_repaired(shouted, hub_shouted)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


KEYS = {"userfile": ["userid", "export_group_id", "plancode", "wserver", "domain"],
        "user_product": ["userid", "export_group_id", "acct_code", "virtkey"], "servers": ["server", "fqdn", "export_group_id"],
        "b_acctprod": ["customer", "account", "product", "name"], "b_customer": ["customer"],
        "b_account": ["account", "customer", "server"], "b_product": ["product"], "b_acctprod_sh": [],
        "hub_customer": ["customer_userid", "export_group_id"], "hub_domain": ["fqdn"]}


def _shouted(spark, folder, tables):
    """The tables with their keys in capitals and between spaces."""
    shouted = new_run_dir(spark, "t_shouted")
    for table in tables:
        df = spark.read.parquet(f"{folder}/{table}.parquet")
        df = df.withColumns({c: F.concat(F.lit(" "), F.upper(c), F.lit("  ")) for c in KEYS.get(table, [])})
        df.write.parquet(f"{shouted}/{table}.parquet")
    return shouted


def test_a_second_sync_adds_nothing_however_keys_are_spelt(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    shouted = _shouted(spark, folder, {*KEYS, "gl_ref", "dealers", "subchannels", "b_server"})
    hub = Hub.opened(spark, new_run_dir(spark, "t_sync"), Tables(spark, folder))
    begun = FeedRun(spark, Tables(spark, folder), hub, new_run_dir(spark, "t_sync_run"))
    first = begun.run(sync_steps(), strict=True)
    assert all(r.rows_written > 0 for r in first.collect() if r.step != "b_product")
    begun.publish()
    again = FeedRun(spark, Tables(spark, shouted), hub, new_run_dir(spark, "t_sync_again"))
    added = {r.step: r.rows_written for r in again.run(sync_steps(), strict=True).collect()}
    assert not any(added.values()), added
    assert again.hub("hub_customer").count() == begun.hub("hub_customer").count()
    keys = hub_keys(again)
    assert keys.where("table_name = 'hub_customer' and customer_userid is null").isEmpty()
    new = keys.where("table_name in ('hub_server', 'hub_product')")
    assert new.count() == new.distinct().count() > 0


@pytest.mark.parametrize("feed, names", [
    (feed_a_steps, ["a_server", "a_product", "a_cust_prod", "a_customer_domain", "a_cust_prod_domain"]),
    (feed_b_steps, ["b_product", "b_cust_prod", "b_customer_domain", "b_cust_prod_domain"])])
def test_repaired_links_ignore_case_and_outer_spaces(spark, data_dir, feed, names):
    folder = f"{data_dir}/sf0.001"
    shouted = _shouted(spark, folder, {*KEYS, "gl_ref"})
    runs = [_run(spark, f, "t_case") for f in (folder, shouted)]
    for run in runs:
        run.run(steps_named(feed(repaired=True), *names), strict=True)
    for name in names:
        if name not in ("b_product", "a_product"):
            a, b = (run.step_output(name) for run in runs)
            assert not a.isEmpty() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name


def test_both_feeds_link_only_known_ids(spark, data_dir):
    run = _run(spark, f"{data_dir}/sf0.001", "t_both")
    run.run(feed_a_steps(repaired=True) + feed_b_steps(repaired=True))
    cust, dom = run.hub("hub_customer").select("customer_id"), run.hub("hub_domain").select("domain_id")
    prod = run.hub("hub_product").select("product_id")
    for bridge, dims in (("hub_customer_domain", [(cust, "customer_id"), (dom, "domain_id")]),
                         ("hub_cust_prod", [(cust, "customer_id"), (prod, "product_id")]),
                         ("hub_cust_prod_domain", [(cust, "customer_id"), (dom, "domain_id"), (prod, "product_id")])):
        links = run.hub(bridge)
        assert links.count() > 0, bridge
        for dim, key in dims:
            assert links.join(dim, on=key, how="left_anti").isEmpty(), (bridge, key)


def test_output_written_before_a_crash_is_never_counted(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    t = Tables(spark, folder)
    run = _run(spark, folder, "t_crash")
    # A step that wrote its rows but died before its audit row: an orphan attempt folder.
    rows = feed_a.load_a_server(t["servers"], run.hub("hub_server"))
    rows.withColumn("server_id", F.lit(1).cast("bigint")).write.parquet(f"{run.run_root}/steps/a_server/attempt-x.parquet")
    again = FeedRun(spark, t, t, run.run_root)
    again.run(steps_named(feed_a_steps(), "a_server"))
    clean = _run(spark, folder, "t_crash_clean")
    clean.run(steps_named(feed_a_steps(), "a_server"))
    assert again.hub("hub_server").count() == clean.hub("hub_server").count() == rows.count()
