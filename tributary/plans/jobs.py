"""Ready-to-run jobs over a root folder holding the feed and hub tables.

Each job takes ``(spark, root)``, reads ``{root}/{table}.parquet``, writes what
it must (step outputs, quarantine rows) below the session's shared scratch
folder, and returns a DataFrame of its result. Loads run through ``FeedRun``,
so their rows get surrogate ids and are read back from the written output.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import ntz
from tributary.plans import checks, feed_a, feed_b, reports
from tributary.plans.history import replay_days
from tributary.plans.params import DEFAULT
from tributary.plans.runner import FeedRun, feed_a_steps, feed_b_steps, steps_named
from tributary.plans.sync import hub_keys, sync_steps
from tributary.session import new_run_dir
from tributary.sources.hub import Hub
from tributary.sources.tables import Tables
from tributary.sources.userfile import read_userfile as _read_userfile

AUDIT_COLUMNS = ["feed", "step", "target", "rows_written", "status", "error", "elapsed_ms"]
SERVER_COLUMNS = ["export_group_id", "server_name", "host_name", "p_function", "os"]
CUSTOMER_ROW = ["customer_userid", "export_group_id", "status", "company", "first_name", "last_name", "address1",
                "address2", "city", "state", "country", "zip", "phone", "fax", "email", "id_channel",
                "id_subchannel", "reseller"]


def _run(spark: SparkSession, root: str, label: str, steps, *names: str) -> FeedRun:
    run = FeedRun.start(spark, root, label)
    run.run(steps_named(steps, *names), strict=True)
    return run


def _with_names(run: FeedRun, links: DataFrame) -> DataFrame:
    """Link rows with product name, description and optional server name instead of ids."""
    out = links.join(run.hub("hub_product").select("product_id", "prod_name", "prod_description"), on="product_id")
    if "server_id" in links.columns:
        out = out.join(run.hub("hub_server").select("server_id", "server_name"), on="server_id", how="left")
    return out


# ------------------------------------------------------------ feed A
def load_a_server(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "load_a_server", feed_a_steps(), "a_server").step_output("a_server").select(*SERVER_COLUMNS)


def load_a_product(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root, "load_a_product", feed_a_steps(), "a_product")
    return run.step_output("a_product").select("prod_version", "prod_name", "prod_description", "prod_source",
                                                "plan_long_name")


def load_a_domain_addon(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "load_a_domain_addon", feed_a_steps(), "a_domain_addon").step_output(
        "a_domain_addon").select("fqdn")


def load_a_domain_addon_repaired(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "load_a_domain_addon_repaired", feed_a_steps(repaired=True), "a_domain_addon"
                ).step_output("a_domain_addon").select("fqdn")


def load_a_domain_base(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "load_a_domain_base", feed_a_steps(), "a_domain_base").step_output(
        "a_domain_base").select("fqdn")


def load_a_domain_base_repaired(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "load_a_domain_base_repaired", feed_a_steps(repaired=True), "a_domain_base"
                ).step_output("a_domain_base").select("fqdn")


def assign_domain_ids(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "assign_domain_ids", feed_a_steps(), "a_domain_base").step_output(
        "a_domain_base").select("domain_id", "fqdn")


def load_a_domains_chained(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root, "load_a_domains_chained", feed_a_steps(), "a_domain_addon", "a_domain_base")
    return (run.step_output("a_domain_addon").select("fqdn", F.lit("addon").alias("step"))
            .unionByName(run.step_output("a_domain_base").select("fqdn", F.lit("base").alias("step"))))


def load_a_customer(spark: SparkSession, root: str) -> DataFrame:
    """Next hub_customer state; conflicting source rows and the merge's counts go to the run's report folder."""
    return _run(spark, root, "load_a_customer", feed_a_steps(), "a_customer").hub("hub_customer")


def load_a_customer_repaired(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "load_a_customer_repaired", feed_a_steps(repaired=True), "a_customer").hub("hub_customer")


def customer_change_log(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """What the customer merge overwrites, added to the table ``log``, which keeps the changes and the time of every run."""
    t, run = Tables(spark, root), new_run_dir(spark, "customer_change_log")
    added = f"{log or run}/run={run.rsplit('/', 1)[1]}"
    changes = feed_a.customer_change_log(t["userfile"], t["dealers"], t["subchannels"], t["hub_customer"])
    changes.withColumn("run_ts", ntz(DEFAULT.run_ts)).write.parquet(added)
    return spark.read.parquet(added).drop("run_ts")


def customer_history(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """All versions of each customer over the ``days`` up to the run day, merged day by day."""
    t, run = Tables(spark, root), new_run_dir(spark, "customer_history")
    last = DEFAULT.run_ts.date()
    return replay_days(t["userfile"], t["dealers"], t["subchannels"], Hub.opened(spark, f"{run}/hub", t),
                       [last - dt.timedelta(days=k) for k in range(days - 1, -1, -1)], run)


def load_a_customer_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.customer_merge_counts(t["userfile"], t["dealers"], t["subchannels"], t["hub_customer"])


def merge_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Conflicting hub customers; their source rows are quarantined for review."""
    t = Tables(spark, root)
    report, rows = checks.merge_key_conflicts(t["userfile"], t["dealers"], t["subchannels"], t["hub_customer"])
    out = new_run_dir(spark, "merge_key_conflicts")
    rows.write.parquet(f"{out}/quarantine_source_rows.parquet")
    report.write.parquet(f"{out}/conflicts.parquet")
    return spark.read.parquet(f"{out}/conflicts.parquet")


def load_a_cust_prod(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root, "load_a_cust_prod", feed_a_steps(), "a_server", "a_product", "a_cust_prod")
    return (_with_names(run, run.step_output("a_cust_prod"))
            .select("customer_id", "prod_name", "prod_description", "server_name").distinct())


def load_a_customer_domain(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "load_a_customer_domain", feed_a_steps(), "a_customer_domain").step_output(
        "a_customer_domain")


def load_a_customer_domain_repaired(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "load_a_customer_domain_repaired", feed_a_steps(repaired=True), "a_customer_domain"
                ).step_output("a_customer_domain")


def load_a_cust_prod_domain(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root, "load_a_cust_prod_domain", feed_a_steps(), "a_server", "a_product", "a_cust_prod",
               "a_cust_prod_domain")
    return (_with_names(run, run.step_output("a_cust_prod_domain"))
            .select("customer_id", "domain_id", "prod_name").distinct())


def _whole_run(spark: SparkSession, root: str, label: str, steps, hub: str | None) -> FeedRun:
    """Run the steps over the hub in the folder ``hub``, or a new one begun from the given tables, and publish what they leave."""
    tables, folder = Tables(spark, root), new_run_dir(spark, label)
    run = FeedRun(spark, tables, Hub.opened(spark, hub or f"{folder}/hub", tables), folder)
    run.run(steps)
    run.publish()
    return run


def run_feed_a(spark: SparkSession, root: str, hub: str | None = None) -> DataFrame:
    """The hub tables that feed A changed and the run's audit, told apart by ``table_name``."""
    return _whole_run(spark, root, "run_feed_a", feed_a_steps(), hub).result()


# ------------------------------------------------------------ feed B
def load_b_server(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "load_b_server", feed_b_steps(), "b_server").step_output("b_server").select(*SERVER_COLUMNS)


def load_b_server_repaired(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "load_b_server_repaired", feed_b_steps(repaired=True), "b_server").step_output(
        "b_server").select(*SERVER_COLUMNS)


def load_b_customer(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "load_b_customer", feed_b_steps(), "b_customer").step_output(
        "b_customer").select(*CUSTOMER_ROW)


def load_b_customer_repaired(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "load_b_customer_repaired", feed_b_steps(repaired=True), "b_customer").step_output(
        "b_customer").select(*CUSTOMER_ROW)


def feed_b_customers_blocked(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feed_b.feed_b_customers_blocked(t["b_customer"], t["hub_customer"])


def load_b_product(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "load_b_product", feed_b_steps(), "b_product").step_output("b_product").select(
        "prod_version", "prod_name", "prod_description", "prod_source")


def load_b_domain(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "load_b_domain", feed_b_steps(), "b_domain").step_output("b_domain").select("fqdn")


def load_b_domain_repaired(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "load_b_domain_repaired", feed_b_steps(repaired=True), "b_domain").step_output(
        "b_domain").select("fqdn")


def load_b_cust_prod(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root, "load_b_cust_prod", feed_b_steps(), "b_server", "b_product", "b_cust_prod")
    return (_with_names(run, run.step_output("b_cust_prod"))
            .select("customer_id", "prod_name", "prod_description", "server_name").distinct())


def load_b_customer_domain(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "load_b_customer_domain", feed_b_steps(), "b_customer_domain").step_output(
        "b_customer_domain")


def load_b_cust_prod_domain(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root, "load_b_cust_prod_domain", feed_b_steps(), "b_server", "b_product", "b_cust_prod",
               "b_customer_domain", "b_cust_prod_domain")
    return (_with_names(run, run.step_output("b_cust_prod_domain"))
            .select("customer_id", "domain_id", "prod_name").distinct())


def run_feed_b(spark: SparkSession, root: str, hub: str | None = None) -> DataFrame:
    """The hub tables that feed B changed and the run's audit, told apart by ``table_name``."""
    return _whole_run(spark, root, "run_feed_b", feed_b_steps(), hub).result()


def run_both_feeds(spark: SparkSession, root: str, hub: str | None = None) -> DataFrame:
    """Feed A then feed B over one hub; returns the hub tables and the audit of both."""
    return _whole_run(spark, root, "run_both_feeds", feed_a_steps() + feed_b_steps(), hub).result()


def sync_hub(spark: SparkSession, root: str, hub: str | None = None) -> DataFrame:
    """Both feeds with every key compared regardless of case and outer spaces; returns the hub's keys."""
    return hub_keys(_whole_run(spark, root, "sync_hub", sync_steps(), hub))


def server_impact(spark: SparkSession, root: str) -> DataFrame:
    """How many customers, products and domains depend on each server of both feeds."""
    run_a = _run(spark, root, "server_impact_a", feed_a_steps(), "a_server", "a_product", "a_cust_prod", "a_customer_domain")
    run_b = _run(spark, root, "server_impact_b", feed_b_steps(), "b_server", "b_product", "b_cust_prod", "b_customer_domain")
    both = lambda read: reduce(DataFrame.unionByName, map(read, (run_a, run_b)))
    return checks.server_impact(both(lambda r: r.hub("hub_server").select("server_name")),
                                both(lambda r: _with_names(r, r.hub("hub_cust_prod")).select("customer_id", "prod_name", "server_name")),
                                both(lambda r: r.hub("hub_customer_domain")))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """The step audit of a run of both feeds."""
    run = FeedRun.start(spark, root, "load_audit")
    return run.run(feed_a_steps() + feed_b_steps()).select(*AUDIT_COLUMNS)


def resume_feed_after_failure(spark: SparkSession, root: str, stop_after: int = 10) -> DataFrame:
    """Stop a run of both feeds after some steps and restart it on the same run folder; returns what the whole run leaves."""
    stopped, steps = FeedRun.start(spark, root, "resume_feed"), feed_a_steps() + feed_b_steps()
    stopped.run(steps, max_steps=stop_after)
    tables = Tables(spark, root)
    resumed = FeedRun(spark, tables, tables, stopped.run_root)
    resumed.run(steps)
    return resumed.result()


# ------------------------------------------------------------ reports and checks
def _price_tables(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t["userfile"], t["dealers"], t["subchannels"], t["plan_prices"]


def report_plan_prices(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_plan_prices(*_price_tables(spark, root))


def report_zero_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_zero_revenue(reports.report_plan_prices(*_price_tables(spark, root)))


def first_zero_revenue_plan(spark: SparkSession, root: str) -> DataFrame:
    return reports.first_zero_revenue_plan(reports.report_plan_prices(*_price_tables(spark, root)))


def account_plan_prices(spark: SparkSession, root: str) -> DataFrame:
    return reports.account_plan_prices(*_price_tables(spark, root))


def accounts_without_price(spark: SparkSession, root: str) -> DataFrame:
    return reports.accounts_without_price(*_price_tables(spark, root))


def revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_channel(*_price_tables(spark, root))


def report_channels(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_channels(Tables(spark, root)["subchannels"], DEFAULT.run_ts)


def account_channels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.account_channels(t["userfile"], t["dealers"], t["subchannels"])


def accounts_without_dealer(spark: SparkSession, root: str) -> DataFrame:
    """Accounts the customer merge drops for want of a dealer path, written to a quarantine table."""
    t = Tables(spark, root)
    out = f"{new_run_dir(spark, 'accounts_without_dealer')}/quarantine.parquet"
    reports.accounts_without_dealer(t["userfile"], t["dealers"], t["subchannels"]).write.parquet(out)
    return spark.read.parquet(out)


def hub_status_drift(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.hub_status_drift(t["userfile"], t["hub_customer"])


def new_accounts_not_in_hub(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.new_accounts_not_in_hub(t["userfile"], t["hub_customer"])


def unlinked_products(spark: SparkSession, root: str) -> DataFrame:
    """Active add-on products that feed A links to no customer, each with the reason."""
    t = Tables(spark, root)
    hub = _run(spark, root, "unlinked_products", feed_a_steps(), "a_customer").hub("hub_customer")
    return checks.unlinked_products(t["user_product"], t["userfile"], t["gl_ref"], hub)


def hub_domain_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return checks.hub_domain_duplicates(Tables(spark, root)["hub_domain"])


def orphan_hub_domains(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.orphan_hub_domains(t["hub_domain"], t["userfile"], t["user_product"], t["b_acctprod"])


def source_domain_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.source_domain_inventory(t["userfile"], t["user_product"], t["b_acctprod"], t["hub_domain"])


def read_userfile(spark: SparkSession, root: str) -> DataFrame:
    """Keyed account rows with empty text as NULL; unkeyed rows are quarantined."""
    out = new_run_dir(spark, "read_userfile")
    return _read_userfile(spark, f"{root.rstrip('/')}/userfile.parquet", f"{out}/quarantine.parquet")


def group_price_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.group_price_coverage(*_price_tables(spark, root))


def hub_customer_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.hub_customer_duplicate_keys(Tables(spark, root)["hub_customer"])


def missed_customer_updates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.missed_customer_updates(t["userfile"], t["dealers"], t["subchannels"], t["hub_customer"])
