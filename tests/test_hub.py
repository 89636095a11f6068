"""A hub that lasts: versions, buckets, reserved ids, and runs that stop before they publish."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tributary.operators import Changes
from tributary.plans.runner import FeedRun, feed_a_steps, steps_named
from tributary.session import new_run_dir
from tributary.sources.hub import Hub, HubChanged, Part, merged_rows
from tributary.sources.tables import Tables


def _hub(spark, folder):
    hub = Hub(spark, new_run_dir(spark, "t_hub"))
    hub.publish(0, {t: [Part(Tables(spark, folder).path(t))] for t in ("hub_customer", "hub_domain")})
    return hub


def _run(spark, folder, hub, *names):
    run = FeedRun(spark, Tables(spark, folder), hub, new_run_dir(spark, "t_day"))
    run.run(steps_named(feed_a_steps(repaired=True), *names), strict=True)
    return run


def test_the_next_run_starts_from_what_was_published(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    hub = _hub(spark, folder)
    before = {t: hub.read(t).count() for t in ("hub_customer", "hub_domain")}
    stopped = _run(spark, folder, hub, "a_domain_base")                     # stops before it publishes
    assert stopped.hub("hub_domain").count() > before["hub_domain"]
    assert hub.latest()[0] == 1 and hub.read("hub_domain").count() == before["hub_domain"]

    first = _run(spark, folder, hub, "a_domain_base", "a_customer")
    assert first.publish() == first.publish() == 2
    with pytest.raises(HubChanged):
        stopped.publish()
    second = _run(spark, folder, hub, "a_domain_base", "a_customer")
    assert second.step_output("a_domain_base").isEmpty()
    assert second.hub("hub_domain").count() == first.hub("hub_domain").count() == hub.read("hub_domain").count()
    assert hub.read("hub_customer").count() > before["hub_customer"]
    # Ids of the stopped run are never given out again.
    ids = stopped.step_output("a_domain_base").select("domain_id")
    assert hub.read("hub_domain").join(ids, "domain_id", "left_semi").isEmpty()
    assert hub.read("hub_domain", 1).count() == before["hub_domain"]


def test_a_merge_rewrites_only_buckets_with_changed_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    hub = _hub(spark, folder)
    _run(spark, folder, hub, "a_customer").publish()
    before = {p.bucket: p for p in hub.latest()[1]["hub_customer"]}
    # A few accounts change once more after the first run.
    changed, later = new_run_dir(spark, "t_changed"), F.lit("2030-01-01 00:00:00").cast("timestamp_ntz")
    for table in ("dealers", "subchannels"):
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(f"{changed}/{table}.parquet")
    users = spark.read.parquet(f"{folder}/userfile.parquet").where("acct_status = 'A' and status = 'A'").dropDuplicates(["userid"]).orderBy("userid").limit(8)
    users.withColumns({"company": F.lit("moved company"), "upd_stamp": later}).write.parquet(f"{changed}/userfile.parquet")
    _run(spark, changed, hub, "a_customer").publish()
    after = {p.bucket: p for p in hub.latest()[1]["hub_customer"]}
    moved = {r.customer_id % 32 for r in hub.read("hub_customer").where("company = 'moved company'").collect()}
    assert moved and {b for b in before if before[b] != after[b]} == moved
    assert hub.read("hub_customer").count() == hub.read("hub_customer", 2).count()


def test_ranges_of_ids_never_overlap(spark, data_dir):
    hub = _hub(spark, f"{data_dir}/sf0.001")
    top = hub.read("hub_domain").agg(F.max("domain_id")).first()[0]
    assert [hub.reserve_ids("hub_domain", n) for n in (5, 0, 2, 1)] == [top, top + 5, top + 5, top + 7]
    assert hub.reserve_ids("hub_server", 3) == 0


def test_a_merge_shuffles_rows_by_id_only(spark, data_dir, capsys):
    held = Tables(spark, f"{data_dir}/sf0.001")["hub_customer"]
    updates = held.select("customer_id", F.struct(F.lit("new").alias("company")).alias("new"))
    rows = merged_rows("hub_customer", held, Changes(updates, held.limit(0)))
    rows.explain()
    assert "REBALANCE" not in capsys.readouterr().out
    assert rows.where("company = 'new' and bucket = customer_id % 32").count() == held.count()
