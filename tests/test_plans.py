"""Plan shape of the loads, reports and checks: no Python evaluation, no nested-loop or cartesian joins,
scans read only the columns they use."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tributary.analytics import profile
from tributary.plans import checks, feed_a, feed_b, reports
from tributary.sources.schemas import HUB_PRODUCT
from tributary.sources.tables import Tables, empty_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def builders(spark, t):
    def e(name):
        """An empty hub table, as on a first run."""
        return empty_table(spark, name)

    return {
        "load_a_server": lambda: feed_a.load_a_server(t["servers"], e("hub_server")),
        "load_a_domain_addon": lambda: feed_a.load_a_domain_addon(t["user_product"], t["gl_ref"], t["hub_domain"]),
        "load_a_domain_base": lambda: feed_a.load_a_domain_base(t["userfile"], t["hub_domain"]),
        "load_a_cust_prod": lambda: feed_a.load_a_cust_prod(
            t["userfile"], t["user_product"], t["gl_ref"], t["hub_customer"], e("hub_product"), e("hub_server"),
            e("hub_cust_prod")),
        "load_a_customer_domain": lambda: feed_a.load_a_customer_domain(
            t["user_product"], t["userfile"], t["hub_customer"], t["hub_domain"], e("hub_customer_domain")),
        "load_b_customer": lambda: feed_b.load_b_customer(t["b_customer"], t["hub_customer"]),
        "load_b_domain": lambda: feed_b.load_b_domain(t["b_acctprod"], t["b_customer"], t["gl_ref"], t["hub_domain"]),
        "account_plan_prices": lambda: reports.account_plan_prices(
            t["userfile"], t["dealers"], t["subchannels"], t["plan_prices"]),
        "first_zero_revenue_plan": lambda: reports.first_zero_revenue_plan(reports.report_plan_prices(
            t["userfile"], t["dealers"], t["subchannels"], t["plan_prices"])),
        "new_accounts_not_in_hub": lambda: checks.new_accounts_not_in_hub(t["userfile"], t["hub_customer"]),
        "source_domain_inventory": lambda: checks.source_domain_inventory(
            t["userfile"], t["user_product"], t["b_acctprod"], t["hub_domain"]),
        "hub_status_drift": lambda: checks.hub_status_drift(t["userfile"], t["hub_customer"]),
        "top_accounts_by_products": lambda: profile.top_accounts_by_products(t["user_product"]),
    }


@pytest.mark.parametrize("name", sorted(builders(None, None)))
def test_plan_has_no_python_or_nested_loop(spark, data_dir, name):
    text = plan_text(builders(spark, Tables(spark, f"{data_dir}/sf0.001"))[name]())
    for bad in FORBIDDEN:
        assert bad not in text, f"{name}: {bad}"


def test_price_report_prunes_columns_and_pushes_filters(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    text = plan_text(reports.report_plan_prices(t["userfile"], t["dealers"], t["subchannels"], t["plan_prices"]))
    userfile_scan = next(block for block in text.split("\n\n") if "userfile.parquet" in block)
    assert "ReadSchema: struct<export_group_id:string,userid:string,acct_status:string,reseller:string,plancode:string>" \
        in userfile_scan
    assert "EqualTo(acct_status,A)" in userfile_scan and "StringStartsWith(userid,w)" in userfile_scan


def test_domain_links_leave_out_other_products_before_rows_are_made_distinct(spark, data_dir, capsys):
    t = Tables(spark, f"{data_dir}/sf0.001")
    products = spark.createDataFrame([(1, "null", "dnreg", "domain name", "null", "long")], HUB_PRODUCT)
    feed_a.load_a_cust_prod_domain(t["user_product"], t["hub_customer"], t["hub_domain"], products, empty_table(spark, "hub_cust_prod"),
                                   empty_table(spark, "hub_cust_prod_domain")).explain()
    lines = capsys.readouterr().out.splitlines()
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and "virtkey" in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    above, least = [], depth(lines[at])
    for line in reversed(lines[:at]):
        if depth(line) < least:
            above.append(line)
            least = depth(line)
    assert "LeftSemi" in next(line for line in above if "LeftSemi" in line or "HashAggregate" in line)


@pytest.mark.parametrize("load", ["a_customer_domain", "a_cust_prod_domain", "b_customer_domain", "b_cust_prod_domain"])
def test_domain_links_are_made_distinct_only_as_ids(spark, data_dir, load):
    """Rows that name a domain are nearly all different, so making them distinct would shuffle them all once more."""
    t = Tables(spark, f"{data_dir}/sf0.001")
    links = {name: empty_table(spark, name) for name in ("hub_cust_prod", "hub_customer_domain", "hub_cust_prod_domain", "hub_product")}
    hub = t["hub_customer"], t["hub_domain"]
    found = {
        "a_customer_domain": lambda: feed_a.load_a_customer_domain(t["user_product"], t["userfile"], *hub, links["hub_customer_domain"]),
        "a_cust_prod_domain": lambda: feed_a.load_a_cust_prod_domain(
            t["user_product"], *hub, links["hub_product"], links["hub_cust_prod"], links["hub_cust_prod_domain"]),
        "b_customer_domain": lambda: feed_b.load_b_customer_domain(t["b_acctprod"], t["b_customer"], *hub, links["hub_customer_domain"]),
        "b_cust_prod_domain": lambda: feed_b.load_b_cust_prod_domain(
            t["b_acctprod"], t["b_customer"], *hub, links["hub_product"], links["hub_cust_prod"], links["hub_customer_domain"],
            links["hub_cust_prod_domain"]),
    }[load]()
    distinct = re.findall(r"Deduplicate \[(.*)\]", found._jdf.queryExecution().analyzed().toString())
    assert distinct and not [keys for keys in distinct if re.search(r"\b(fqdn|name)#", keys)]
