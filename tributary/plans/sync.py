"""Bringing the hub up to date with keys that ignore case and outer spaces.

The steps are those of both feeds, in order, but both load servers, products, domains and customers before
either links them: feed A's accounts also name domains that only feed B brings. Every key of a source or hub table is lower-cased and
trimmed before it's compared or newly stored, and NULL or blank keys match nothing. Each step adds each key that
the hub lacks once, so no link is missed for its spelling and a second run adds no row. What the hub
already holds keeps its spelling.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions import ntz, with_norm_keys
from tributary.operators import Changes, merge_changes
from tributary.plans import feed_a, feed_b
from tributary.plans.params import DEFAULT, FeedParams
from tributary.plans.runner import FeedRun, Step, with_insertion_time
from tributary.sources.schemas import HUB_SCHEMAS, ID_COLUMNS

#: The columns that hold keys: ids of customers and accounts, groups, products, servers and domains.
KEYS = {
    "userfile": ("userid", "export_group_id", "plancode", "wserver", "domain"),
    "user_product": ("userid", "export_group_id", "acct_code", "virtkey"),
    "servers": ("export_group_id", "group_id", "server", "fqdn"), "gl_ref": ("export_group_id", "acct_code", "product_type_desc"),
    "dealers": ("export_group_id",), "subchannels": ("export_group_id",),
    "b_server": ("server",), "b_customer": ("customer",), "b_acctprod": ("customer", "account", "product", "name"),
    "b_account": ("account", "customer", "server"), "b_acctprod_sh": (), "b_product": ("product",),
    "hub_customer": ("customer_userid", "export_group_id"), "hub_domain": ("fqdn",), "hub_server": ("server_name",),
    "hub_product": ("prod_name", "prod_description"), "hub_cust_prod": (), "hub_customer_domain": (), "hub_cust_prod_domain": (),
}


def once(rows: DataFrame, *keys: str) -> DataFrame:
    """One row for each key that isn't NULL in its first column: the first by its other values."""
    others = [c for c in rows.columns if c not in keys]
    return (rows.where(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(F.min(F.struct(*others)).alias("first"))
            .select(*[F.col("first")[c].alias(c) if c in others else F.col(c) for c in rows.columns]))


def missing(rows: DataFrame, held: DataFrame, *keys: str) -> DataFrame:
    """Rows whose key ``held`` lacks, where a missing value is a value too."""
    held = held.select(*[F.col(k).alias(f"held_{k}") for k in keys]).distinct()
    return rows.join(held, reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"held_{k}")) for k in keys]), "left_anti")


def new_products(gl_ref: DataFrame, hub_product: DataFrame, with_long_name: bool) -> DataFrame:
    """Each name and description of the active catalogue that the hub lacks."""
    found = feed_a.load_a_product(gl_ref, hub_product.limit(0), with_long_name)
    return missing(once(found, "prod_name", "prod_description"), hub_product, "prod_name", "prod_description")


def customer_changes(r: FeedRun, userfile: DataFrame, dealers: DataFrame, subchannels: DataFrame, hub_customer: DataFrame) -> Changes:
    """The repaired customer merge, with one new row for each userid and group."""
    source = feed_a.customer_source(userfile.distinct(), dealers, subchannels)
    plan = feed_a.plan_customer_merge(source, hub_customer, r.params, repaired=True, write=True)
    plan.inserts = once(plan.inserts, "customer_userid", "export_group_id")
    return merge_changes(hub_customer, plan, "customer_id", feed_a.MERGE_VALUES,
                         {"ins_dt": ntz(r.params.run_ts)}, r.new_ids("hub_customer"), r.new_report("customers"))


def sync_steps(params: FeedParams = DEFAULT) -> list[Step]:
    """Both feeds' steps over keys in one spelling."""
    lower = replace(params, b_domain_codes=tuple(c.lower() for c in params.b_domain_codes))
    link = ("customer_id", "product_id", "server_id")

    def step(name: str, target: str, build, *tables: str, mode: str = "append") -> Step:
        def keyed(r: FeedRun) -> DataFrame:
            return build(r, *[with_norm_keys(r.hub(t) if t in HUB_SCHEMAS else r.src(t), *KEYS[t]) for t in tables])

        return Step(name, name[0].upper(), target, mode, keyed)

    def product_links(load):
        """All links that ``load`` finds from its tables, less those that the hub has."""
        return lambda r, *t: missing(load(*t[:-1], t[-1].limit(0), r.params, repaired=True), t[-1], *link)

    steps = [
        step("a_server", "hub_server", lambda r, *t: feed_a.load_a_server_repaired(*t), "servers", "hub_server"),
        step("a_product", "hub_product", lambda r, *t: new_products(*t, with_long_name=True), "gl_ref", "hub_product"),
        step("a_domain_addon", "hub_domain", lambda r, *t: feed_a.load_a_domain_addon_repaired(*t, r.params), "user_product", "gl_ref", "hub_domain"),
        step("a_domain_base", "hub_domain", lambda r, *t: feed_a.load_a_domain_base_repaired(*t), "userfile", "hub_domain"),
        step("a_customer", "hub_customer", customer_changes, "userfile", "dealers", "subchannels", "hub_customer", mode="merge"),
        step("a_cust_prod", "hub_cust_prod", product_links(feed_a.load_a_cust_prod),
             "userfile", "user_product", "gl_ref", "hub_customer", "hub_product", "hub_server", "hub_cust_prod"),
        step("a_customer_domain", "hub_customer_domain", lambda r, *t: feed_a.load_a_customer_domain(*t, repaired=True),
             "user_product", "userfile", "hub_customer", "hub_domain", "hub_customer_domain"),
        step("a_cust_prod_domain", "hub_cust_prod_domain", lambda r, *t: feed_a.load_a_cust_prod_domain(*t, r.params, repaired=True),
             "user_product", "hub_customer", "hub_domain", "hub_product", "hub_cust_prod", "hub_cust_prod_domain"),
        step("b_server", "hub_server", lambda r, new, held: missing(
            once(feed_b.load_b_server(new, held.limit(0), r.params, repaired=True), "server_name"), held, "server_name"), "b_server", "hub_server"),
        step("b_customer", "hub_customer", lambda r, *t: with_insertion_time(
            once(feed_b.load_b_customer(*t, r.params, repaired=True), "customer_userid", "export_group_id"), r.params), "b_customer", "hub_customer"),
        Step("b_product", "B", "hub_product", "append", lambda r: new_products(
            with_norm_keys(r.remote.read("gl_ref"), *KEYS["gl_ref"]), with_norm_keys(r.hub("hub_product"), *KEYS["hub_product"]), with_long_name=False)),
        step("b_domain", "hub_domain", lambda r, *t: feed_b.load_b_domain_repaired(*t, lower), "b_acctprod", "b_customer", "gl_ref", "hub_domain"),
        step("b_cust_prod", "hub_cust_prod", product_links(feed_b.load_b_cust_prod), "b_acctprod", "b_account", "b_acctprod_sh", "b_product",
             "hub_customer", "hub_product", "hub_server", "hub_cust_prod"),
        step("b_customer_domain", "hub_customer_domain", lambda r, *t: feed_b.load_b_customer_domain(*t, r.params, repaired=True),
             "b_acctprod", "b_customer", "hub_customer", "hub_domain", "hub_customer_domain"),
        step("b_cust_prod_domain", "hub_cust_prod_domain", lambda r, *t: feed_b.load_b_cust_prod_domain(*t, r.params, repaired=True),
             "b_acctprod", "b_customer", "hub_customer", "hub_domain", "hub_product", "hub_cust_prod", "hub_customer_domain", "hub_cust_prod_domain"),
    ]
    return sorted(steps, key=lambda s: s.target not in ID_COLUMNS)


def hub_keys(run: FeedRun) -> DataFrame:
    """Every row of the seven hub tables by name: ``table_name``, and the keys that its ids stand for."""
    names = {"customer_id": run.hub("hub_customer").select("customer_id", "customer_userid", "export_group_id"),
             "domain_id": run.hub("hub_domain").select("domain_id", "fqdn"), "server_id": run.hub("hub_server").select("server_id", "server_name"),
             "product_id": run.hub("hub_product").select("product_id", "prod_name", "prod_description")}
    columns: Sequence[str] = ("server_name", "prod_name", "prod_description", "fqdn", "customer_userid", "export_group_id")

    def named(table: str) -> DataFrame:
        ids = [c for c in HUB_SCHEMAS[table].fieldNames() if c in names]
        rows = reduce(lambda df, c: df.join(names[c], on=c, how="left"), ids, run.hub(table).select(*ids)) if len(ids) > 1 else names[ids[0]]
        return rows.select(F.lit(table).alias("table_name"), *[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in columns])

    return reduce(DataFrame.unionByName, map(named, HUB_SCHEMAS))
