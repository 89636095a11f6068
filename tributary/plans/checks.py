"""Reconciliation and data-quality checks between the feeds and the hub.

Each check is one aggregate or anti join; none collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions import norm_key, ntz
from tributary.operators import anti_not_exists, anti_not_in_tuple
from tributary.plans import feed_a, feed_b
from tributary.plans.params import DEFAULT, FeedParams


def hub_status_drift(userfile: DataFrame, hub_customer: DataFrame) -> DataFrame:
    """Active hub customers whose account's latest change deactivated it.

    One aggregate per account key: the max of (stamp, is 'D') is the latest
    stamp together with "some row at that stamp is 'D'".
    """
    latest = (userfile.where(F.col("upd_stamp").isNotNull())
              .groupBy(F.lower("userid").alias("customer_userid"), F.lower("export_group_id").alias("export_group_id"))
              .agg(F.max(F.struct(F.col("upd_stamp").alias("ts"),
                                  F.coalesce(F.trim("acct_status") == F.lit("D"), F.lit(False)).alias("d"))).alias("m"))
              .where(F.col("m.d")).select("customer_userid", "export_group_id", F.col("m.ts").alias("last_change")))
    return (hub_customer.where(F.col("status") == F.lit("A"))
            .join(latest, on=["customer_userid", "export_group_id"])
            .select("customer_id", "customer_userid", "export_group_id", "last_change"))


def unlinked_products(user_product: DataFrame, userfile: DataFrame, gl_ref: DataFrame, hub_customer: DataFrame,
                      params: FeedParams = DEFAULT) -> DataFrame:
    """Active add-on products that the product-link load drops, with the first reason that applies.

    ``customer``: the hub lacks the account, however it's spelt; ``spelling``: it has it, but not as given;
    ``group``: the group isn't active; ``account``: no account row is active or without a status;
    ``catalogue``: the group's active catalogue doesn't describe the product.
    """
    sold = user_product.where(F.col("status_rec") == "A").select("export_group_id", "userid", "acct_code").distinct()
    account = {"export_group_id": F.col("export_group_id"), "userid": F.col("userid")}
    held = hub_customer.select(F.col("export_group_id"), F.col("customer_userid").alias("userid"))
    live = userfile.where((F.col("acct_status") == "A") | F.nullif("acct_status", F.lit("")).isNull())
    offered = gl_ref.where((F.col("status_rec") == "A") & F.col("product_type_desc").isNotNull())

    def marked(rows: DataFrame, mark: str, keys: dict, found: DataFrame) -> DataFrame:
        """``rows`` with whether ``found`` holds their keys."""
        found = found.select(*[F.col(c).alias(f"{mark}_{i}") for i, c in enumerate(found.columns)]).distinct().withColumn(mark, F.lit(True))
        same = [k == F.col(f"{mark}_{i}") for i, k in enumerate(keys.values())]
        return rows.join(found, reduce(lambda a, b: a & b, same), "left").select(*rows.columns, F.coalesce(mark, F.lit(False)).alias(mark))

    rows = marked(sold, "known", {c: norm_key(c) for c in account}, held.select(*[norm_key(c).alias(c) for c in account]))
    rows = marked(marked(rows, "exact", account, held), "live", account, live.select(*account))
    rows = marked(rows, "offered", {"export_group_id": F.col("export_group_id"), "code": F.lower("acct_code")},
                  offered.select("export_group_id", F.lower("acct_code").alias("code")))
    reason = (F.when(~F.col("known"), "customer").when(~F.col("exact"), "spelling")
              .when(~F.col("export_group_id").isin(*params.active_groups), "group").when(~F.col("live"), "account").when(~F.col("offered"), "catalogue"))
    return rows.select("export_group_id", "userid", "acct_code", reason.alias("reason")).where(F.col("reason").isNotNull())


def server_impact(servers: DataFrame, product_links: DataFrame, domain_links: DataFrame) -> DataFrame:
    """What an outage of each server would hit: customers, their products there, and all their domains.

    ``product_links`` has customer_id, prod_name and server_name, ``domain_links`` customer_id and domain_id. A customer
    on several servers counts for each; a domain that several customers of a server share counts once.
    """
    sold = product_links.where(F.col("server_name").isNotNull()).select("server_name", "customer_id", "prod_name").distinct()
    served = sold.groupBy("server_name", "customer_id").agg(F.count(F.lit(1)).alias("products"))
    totals = served.groupBy("server_name").agg(F.count(F.lit(1)).alias("customers"), F.sum("products").alias("products"))
    domains = (served.select("server_name", "customer_id").join(domain_links.distinct(), on="customer_id").select("server_name", "domain_id")
               .distinct().groupBy("server_name").agg(F.count(F.lit(1)).alias("domains")))
    return (servers.select("server_name").distinct().join(totals, on="server_name", how="left").join(domains, on="server_name", how="left")
            .select("server_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("customers", "products", "domains")]))


def new_accounts_not_in_hub(userfile: DataFrame, hub_customer: DataFrame) -> DataFrame:
    """Normalised account keys NOT IN the hub's keys, by SQL row NOT IN (NULL-aware)."""
    probe = userfile.select(F.lower("userid").alias("userid"), F.lower("export_group_id").alias("export_group_id")).distinct()
    return anti_not_in_tuple(probe, ["userid", "export_group_id"], hub_customer, ["customer_userid", "export_group_id"])


def hub_domain_duplicates(hub_domain: DataFrame) -> DataFrame:
    """Normalised names held under two or more domain ids."""
    return (hub_domain.select(norm_key("fqdn").alias("fqdn_norm"), "domain_id").where(F.col("fqdn_norm").isNotNull())
            .groupBy("fqdn_norm").agg(F.count(F.lit(1)).alias("id_count"), F.min("domain_id").alias("first_id"))
            .where(F.col("id_count") >= 2))


def _names(df: DataFrame, col: str) -> DataFrame:
    return df.select(norm_key(col).alias("fqdn")).where(F.col("fqdn").isNotNull())


def source_names(userfile: DataFrame, user_product: DataFrame, b_acctprod: DataFrame) -> DataFrame:
    """Every normalised domain name the two feeds mention, any status."""
    return reduce(DataFrame.unionByName, [_names(userfile, "domain"), _names(user_product, "virtkey"),
                                          _names(b_acctprod, "name")]).distinct()


def orphan_hub_domains(hub_domain: DataFrame, userfile: DataFrame, user_product: DataFrame,
                       b_acctprod: DataFrame) -> DataFrame:
    """Hub domains no source row names; a NULL name is returned too."""
    keyed = hub_domain.withColumn("__k", norm_key("fqdn"))
    names = source_names(userfile, user_product, b_acctprod)
    return anti_not_exists(keyed, ["__k"], names, ["fqdn"]).select("domain_id", "fqdn")


def source_domain_inventory(userfile: DataFrame, user_product: DataFrame, b_acctprod: DataFrame,
                            hub_domain: DataFrame) -> DataFrame:
    """One row per normalised name with where it appears: feed A, feed B, hub."""
    def tagged(df, col, a, b, h):
        return _names(df, col).select("fqdn", F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(h).alias("h"))

    parts = [tagged(userfile, "domain", True, False, False), tagged(user_product, "virtkey", True, False, False),
             tagged(b_acctprod, "name", False, True, False), tagged(hub_domain, "fqdn", False, False, True)]
    return (reduce(DataFrame.unionByName, parts).groupBy("fqdn")
            .agg(F.max("a").alias("in_feed_a"), F.max("b").alias("in_feed_b"), F.max("h").alias("in_hub")))


def merge_key_conflicts(userfile: DataFrame, dealers: DataFrame, subchannels: DataFrame, hub_customer: DataFrame,
                        params: FeedParams = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Hub customers that two or more gated source rows would update, and those source rows."""
    plan = feed_a.plan_customer_merge(feed_a.customer_source(userfile, dealers, subchannels), hub_customer, params)
    counts = plan.gated.groupBy("customer_id").agg(F.count(F.lit(1)).alias("source_rows")).where("source_rows >= 2")
    report = (hub_customer.select("customer_id", "customer_userid", "export_group_id")
              .join(counts, on="customer_id"))
    rows = plan.gated.join(counts.select("customer_id"), on="customer_id", how="left_semi")
    return report, rows


def customer_merge_counts(userfile: DataFrame, dealers: DataFrame, subchannels: DataFrame, hub_customer: DataFrame,
                          params: FeedParams = DEFAULT) -> DataFrame:
    """Rows the feed A customer merge would insert, update, or match without updating."""
    plan = feed_a.plan_customer_merge(feed_a.customer_source(userfile, dealers, subchannels), hub_customer, params)
    gate = feed_a.same_day_gate(params)()
    per_row = plan.matched.groupBy("customer_id").agg(F.max(F.coalesce(gate, F.lit(False))).alias("passed"))
    matched = per_row.agg(F.count_if("passed").alias("updated"), F.count_if(~F.col("passed")).alias("unchanged"))
    pairs = matched.select(F.explode(F.array(
        F.struct(F.lit("updated").alias("action"), F.col("updated").alias("row_count")),
        F.struct(F.lit("unchanged").alias("action"), F.col("unchanged").alias("row_count")))).alias("x")).select("x.*")
    inserted = plan.inserts.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("inserted").alias("action"), "row_count")
    return inserted.unionByName(pairs)


# ---------------------------------------------------------------- reference SQL (DuckDB)

HUB_STATUS_DRIFT_SQL = """
WITH k AS (SELECT lower(userid) AS uid, lower(export_group_id) AS grp, upd_stamp,
                  coalesce(trim(acct_status) = 'D', false) AS d
           FROM userfile WHERE upd_stamp IS NOT NULL),
m AS (SELECT uid, grp, max(upd_stamp) AS ts FROM k GROUP BY uid, grp),
dd AS (SELECT m.uid, m.grp, m.ts FROM m JOIN k ON k.uid = m.uid AND k.grp = m.grp AND k.upd_stamp = m.ts
       GROUP BY m.uid, m.grp, m.ts HAVING bool_or(k.d))
SELECT h.customer_id, h.customer_userid, h.export_group_id, dd.ts AS last_change
FROM hub_customer h JOIN dd ON h.customer_userid = dd.uid AND h.export_group_id = dd.grp
WHERE h.status = 'A'
"""

NEW_ACCOUNTS_NOT_IN_HUB_SQL = """
WITH p AS (SELECT DISTINCT lower(userid) AS userid, lower(export_group_id) AS export_group_id FROM userfile)
SELECT userid, export_group_id FROM p WHERE NOT EXISTS (
  SELECT 1 FROM hub_customer h
  WHERE (h.customer_userid = p.userid OR h.customer_userid IS NULL OR p.userid IS NULL)
    AND (h.export_group_id = p.export_group_id OR h.export_group_id IS NULL OR p.export_group_id IS NULL))
"""

HUB_DOMAIN_DUPLICATES_SQL = """
SELECT nullif(trim(lower(fqdn)), '') AS fqdn_norm, count(*) AS id_count, min(domain_id) AS first_id
FROM hub_domain WHERE nullif(trim(lower(fqdn)), '') IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

_SOURCE_NAMES_SQL = """
SELECT nullif(trim(lower(domain)), '') AS n FROM userfile
UNION SELECT nullif(trim(lower(virtkey)), '') FROM user_product
UNION SELECT nullif(trim(lower(name)), '') FROM b_acctprod
"""

ORPHAN_HUB_DOMAINS_SQL = f"""
SELECT domain_id, fqdn FROM hub_domain h
WHERE NOT EXISTS (SELECT 1 FROM ({_SOURCE_NAMES_SQL}) s WHERE s.n = nullif(trim(lower(h.fqdn)), ''))
"""

SOURCE_DOMAIN_INVENTORY_SQL = """
WITH a AS (SELECT nullif(trim(lower(domain)), '') AS n FROM userfile
           UNION SELECT nullif(trim(lower(virtkey)), '') FROM user_product),
b AS (SELECT DISTINCT nullif(trim(lower(name)), '') AS n FROM b_acctprod),
h AS (SELECT DISTINCT nullif(trim(lower(fqdn)), '') AS n FROM hub_domain),
allnames AS (SELECT n FROM a UNION SELECT n FROM b UNION SELECT n FROM h)
SELECT n AS fqdn, n IN (SELECT n FROM a WHERE n IS NOT NULL) AS in_feed_a,
       n IN (SELECT n FROM b WHERE n IS NOT NULL) AS in_feed_b, n IN (SELECT n FROM h WHERE n IS NOT NULL) AS in_hub
FROM allnames WHERE n IS NOT NULL
"""

_GATED_SQL = f"""
SELECT h.customer_id, h.customer_userid, h.export_group_id,
       coalesce(s.upd_stamp > h.ins_dt AND CAST(s.upd_stamp AS DATE) = DATE '2025-06-30', false) AS passed
FROM ({feed_a._MERGE_SOURCE_SQL}) s
JOIN hub_customer h ON h.customer_userid = s.customer_userid AND h.export_group_id = s.export_group_id
"""

MERGE_KEY_CONFLICTS_SQL = f"""
SELECT customer_id, customer_userid, export_group_id, count(*) AS source_rows FROM ({_GATED_SQL}) g
WHERE passed GROUP BY customer_id, customer_userid, export_group_id HAVING count(*) >= 2
"""

LOAD_A_CUSTOMER_COUNTS_SQL = f"""
WITH per AS (SELECT customer_id, bool_or(passed) AS passed FROM ({_GATED_SQL}) g GROUP BY customer_id)
SELECT 'inserted' AS action, count(*) AS row_count FROM ({feed_a._MERGE_SOURCE_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM hub_customer h WHERE h.customer_userid = s.customer_userid
                  AND h.export_group_id = s.export_group_id)
UNION ALL SELECT 'updated', count(*) FILTER (WHERE passed) FROM per
UNION ALL SELECT 'unchanged', count(*) FILTER (WHERE NOT passed) FROM per
"""


def hub_customer_duplicate_keys(hub_customer: DataFrame) -> DataFrame:
    """Customer keys (userid, group; case and outer spaces ignored) held by two or more hub rows.

    The feed A merge updates every hub row of a matched key, so such keys get
    double updates; this lists them with how many rows hold each.
    """
    return (hub_customer.select(norm_key("customer_userid").alias("customer_userid"),
                                norm_key("export_group_id").alias("export_group_id"), "customer_id")
            .groupBy("customer_userid", "export_group_id")
            .agg(F.count(F.lit(1)).alias("id_count"), F.min("customer_id").alias("first_id"))
            .where(F.col("id_count") >= 2))


HUB_CUSTOMER_DUPLICATE_KEYS_SQL = """
SELECT nullif(trim(lower(customer_userid)), '') AS customer_userid,
       nullif(trim(lower(export_group_id)), '') AS export_group_id, count(*) AS id_count, min(customer_id) AS first_id
FROM hub_customer GROUP BY 1, 2 HAVING count(*) >= 2
"""


def missed_customer_updates(userfile: DataFrame, dealers: DataFrame, subchannels: DataFrame,
                            hub_customer: DataFrame, params: FeedParams = DEFAULT) -> DataFrame:
    """Hub customers with a newer change that the same-day merge gate will never apply.

    A matched source row changed after the hub row's insertion but not on the
    run day is skipped by the merge and, once its day is past, never applied.
    One row per such hub customer with the latest skipped change, unless some
    row of that customer does pass today's gate.
    """
    plan = feed_a.plan_customer_merge(feed_a.customer_source(userfile, dealers, subchannels), hub_customer, params)
    today = feed_a.same_day_gate(params)()
    past = F.to_date("upd_stamp") <= F.to_date(ntz(params.run_ts))   # a later run applies later changes
    per_row = (plan.matched.groupBy("customer_id", "customer_userid", "export_group_id")
               .agg(F.max(F.when((F.col("upd_stamp") > F.col("t_ins_dt")) & past, F.col("upd_stamp"))).alias("last_change"),
                    F.max(F.coalesce(today, F.lit(False))).alias("applied")))
    return (per_row.where(F.col("last_change").isNotNull() & ~F.col("applied"))
            .select("customer_id", "customer_userid", "export_group_id", "last_change"))


MISSED_CUSTOMER_UPDATES_SQL = f"""
SELECT h.customer_id, h.customer_userid, h.export_group_id,
       max(CASE WHEN s.upd_stamp > h.ins_dt AND CAST(s.upd_stamp AS DATE) <= DATE '2025-06-30' THEN s.upd_stamp END) AS last_change
FROM ({feed_a._MERGE_SOURCE_SQL}) s
JOIN hub_customer h ON h.customer_userid = s.customer_userid AND h.export_group_id = s.export_group_id
GROUP BY h.customer_id, h.customer_userid, h.export_group_id
HAVING max(CASE WHEN s.upd_stamp > h.ins_dt AND CAST(s.upd_stamp AS DATE) <= DATE '2025-06-30' THEN s.upd_stamp END) IS NOT NULL
   AND NOT bool_or(coalesce(s.upd_stamp > h.ins_dt AND CAST(s.upd_stamp AS DATE) = DATE '2025-06-30', false))
"""

SERVER_IMPACT_SQL = f"""
WITH links AS (
  SELECT customer_id, prod_name, server_name FROM ({feed_a.LOAD_A_CUST_PROD_SQL}) a
  UNION SELECT customer_id, prod_name, server_name FROM ({feed_b.LOAD_B_CUST_PROD_SQL}) b),
domains AS (SELECT * FROM ({feed_a.LOAD_A_CUSTOMER_DOMAIN_SQL}) a UNION SELECT * FROM ({feed_b.LOAD_B_CUSTOMER_DOMAIN_SQL}) b)
SELECT s.server_name, count(DISTINCT l.customer_id) AS customers, count(DISTINCT (l.customer_id, l.prod_name)) FILTER (l.customer_id IS NOT NULL) AS products,
       count(DISTINCT d.domain_id) AS domains
FROM (SELECT server_name FROM ({feed_a.LOAD_A_SERVER_SQL}) a UNION SELECT server_name FROM ({feed_b.LOAD_B_SERVER_SQL}) b) s
LEFT JOIN links l ON l.server_name = s.server_name
LEFT JOIN domains d ON d.customer_id = l.customer_id
GROUP BY s.server_name
"""

UNLINKED_PRODUCTS_SQL = f"""
WITH hub AS ({feed_a.LOAD_A_CUSTOMER_SQL}),
sold AS (SELECT DISTINCT export_group_id, userid, acct_code FROM user_product WHERE status_rec = 'A')
SELECT * FROM (
  SELECT p.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM hub h WHERE trim(lower(h.customer_userid)) = trim(lower(p.userid)) AND trim(lower(h.export_group_id)) = trim(lower(p.export_group_id)))
      THEN 'customer'
    WHEN NOT EXISTS (SELECT 1 FROM hub h WHERE h.customer_userid = p.userid AND h.export_group_id = p.export_group_id) THEN 'spelling'
    WHEN p.export_group_id NOT IN ('eg101', 'eg102', 'eg103', 'eg104', 'eg105') THEN 'group'
    WHEN NOT EXISTS (SELECT 1 FROM userfile u WHERE u.userid = p.userid AND u.export_group_id = p.export_group_id
                     AND (u.acct_status = 'A' OR nullif(u.acct_status, '') IS NULL)) THEN 'account'
    WHEN NOT EXISTS (SELECT 1 FROM gl_ref g WHERE g.export_group_id = p.export_group_id AND g.status_rec = 'A'
                     AND lower(g.acct_code) = lower(p.acct_code) AND g.product_type_desc IS NOT NULL) THEN 'catalogue' END AS reason
  FROM sold p) r
WHERE reason IS NOT NULL
"""
