"""Matching of feed B customers and taking over an earlier hub, on made-up rows and the given tables."""

from __future__ import annotations

from tributary.analytics import jobs, matching
from tributary.analytics.clusters import min_label_components
from tributary.analytics.matching import match_feed_b_to_hub, take_over_customers
from tributary.session import new_run_dir
from tributary.sources.hub import Hub
from tributary.sources.schemas import B_CUSTOMER, HUB_CUSTOMER, HUB_CUSTOMER_PRIOR
from tributary.sources.tables import Tables


def test_matching_finds_twins_and_never_multiplies_pairs(spark):
    # Made-up customers: one feed B twin of a hub customer, a look-alike sharing only the company,
    # a customer whose id is also a hub id, and forty hub rows sharing one placeholder email.
    b = [("0000000001", "A", "Acme Hosting", "Ann Lee", "1 Main St", None, "X", "Y", "US", "11111", None, None,
          "ann@acme.example", "web"),
         ("0000000002", "A", "Acme Hosting", "Bo Kim", "9 Side St", None, "X", "Y", "US", "22222", None, None,
          "na", "web"),
         ("w1", "A", "Solo Ltd", "Cy Doe", "5 Elm St", None, "X", "Y", "US", "33333", None, None, "cy@solo.example",
          "web")]
    twin = (10, "w99", "eg101", "A", "acme hosting", "ann", "lee", "1 main st", None, "x", "y", "us", "11111", None,
            None, "ann@acme.example", "retail", None, "dl1", None)
    same_id = (11, "w1", "eg101", "A", "solo ltd", "cy", "doe", "5 elm st", None, "x", "y", "us", "33333", None, None,
               "cy@solo.example", "retail", None, "dl1", None)
    crowd = [(100 + i, f"w{100 + i}", "eg102", "A", "other co", "z", "z", f"{i} road", None, "x", "y", "us",
              "44444", None, None, "na", None, None, None, None) for i in range(40)]
    out = match_feed_b_to_hub(spark.createDataFrame(b, B_CUSTOMER),
                              spark.createDataFrame([twin, same_id, *crowd], HUB_CUSTOMER)).collect()
    assert [(r.customer, r.customer_id, r.score) for r in out] == [("0000000001", 10, 3)]


def test_matching_keeps_twins_beside_own_rows_and_look_alikes(spark):
    # Made-up customers: the customer's own hub row and a look-alike have smaller ids than the twin.
    b = [("0000000001", "A", "Acme Hosting", "Ann Lee", "1 Main St", None, "X", "Y", "US", "11111", None, None,
          "ann@acme.example", "web")]

    def hub(i, user, company, address, email):
        return (i, user, "eg101", "A", company, "ann", "lee", address, None, "x", "y", "us", "11111", None, None, email,
                None, None, None, None)

    rows = [hub(1, "0000000001", "acme hosting", "1 main st", "ann@acme.example"), hub(2, "w2", "acme hosting", "2 other st", None),
            hub(9, "w9", "acme hosting", "1 main st", "ann@acme.example")]
    out = match_feed_b_to_hub(spark.createDataFrame(b, B_CUSTOMER), spark.createDataFrame(rows, HUB_CUSTOMER)).collect()
    assert [(r.customer, r.customer_id, r.score) for r in out] == [("0000000001", 9, 3)]


def test_parties_of_an_earlier_hub_keep_their_current_id(spark):
    # Made-up customers: one party moved and changed its contact between the hubs, one is new, one came twice.
    def b(customer, name, contact, address):
        return (customer, "A", name, contact, address) + (None,) * 9

    def hub(i, user, group, company, first, last, address):
        return (i, user, group, "A", company, first, last, address) + (None,) * 12

    def prior(i, user, group, company, first, last, address):
        return (i, user, group, "A", company, first, last, address, None, None, None, None)

    feed_b = [b("0000000001", "Acme  Hosting", "Ann de Lee", "1 Main St"), b("0000000002", "Solo Ltd", "Bo Kim", "5 Elm St"), b("0000000002", "Solo Ltd", "Bo Kim", "5 Elm St")]
    current = [hub(10, "0000000001", "feed_b", "acme hosting", "ann", "lee", "7 new rd"), hub(11, "w5", "eg101", "other co", "bo", "kim", "8 way")]
    earlier = [prior(900, "x1", "eg102", "ACME HOSTING ", "ann de ", "de lee", "old place 3"), prior(901, "x2", "eg102", "acme hosting", "cy", "doe", "1  MAIN ST"),
               prior(903, "x3", "eg103", "solo ltd", "bo", "kim", "4 gone st"), prior(902, " 0000000002 ", "FEED_B", None, None, None, None),
               prior(904, "x4", "eg103", "lone ltd", "di", "fox", "9 hill")]
    got = take_over_customers(spark.createDataFrame(earlier, HUB_CUSTOMER_PRIOR), spark.createDataFrame(current, HUB_CUSTOMER),
                              spark.createDataFrame(feed_b, B_CUSTOMER))
    assert sorted(map(tuple, got.collect())) == [(900, 10, True), (901, 10, True), (902, 902, False), (903, 902, False), (904, 904, False)]


def test_customers_that_agree_in_all_fields_are_linked_once(spark, monkeypatch):
    # Made-up customers: company, person, address and id are the same in the feed and in both hubs.
    given = []
    monkeypatch.setattr(matching, "min_label_components", lambda nodes, edges: given.append(edges) or min_label_components(nodes, edges))
    same = ("A", "Acme", "Ann", "Lee", "1 Main St")
    got = take_over_customers(spark.createDataFrame([(7, "01", "feed_b", *same) + (None,) * 4], HUB_CUSTOMER_PRIOR),
                              spark.createDataFrame([(5, "01", "feed_b", *same) + (None,) * 12, (6, "w6", "eg101", "A", "Other", "Bo", "Kim", "8 Way") + (None,) * 12], HUB_CUSTOMER),
                              spark.createDataFrame([("01", "A", "Acme", "Ann Lee", "1 Main St") + (None,) * 9], B_CUSTOMER))
    assert [tuple(r) for r in got.collect()] == [(7, 5, True)]
    assert sorted(r.node_id for r in given[0].collect()) == ["b01", "h5", "p7"]


def test_taking_over_adds_each_missing_party_once(spark, data_dir):
    folder, place = f"{data_dir}/sf0.001", new_run_dir(spark, "t_take_over")
    before = Tables(spark, folder)["hub_customer"].count()
    first = {tuple(r) for r in jobs.take_over_prior_hub(spark, folder, place).collect()}
    held = Hub(spark, place).read("hub_customer")
    assert held.count() == before + len({c for _, c, known in first if not known}) == held.select("customer_id").distinct().count()
    again = {tuple(r) for r in jobs.take_over_prior_hub(spark, folder, place).collect()}
    assert Hub(spark, place).read("hub_customer").count() == held.count() and len(again) == len(first)
