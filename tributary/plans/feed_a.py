"""Feed A loads: servers, products, domains, customers and the three link tables.

Each load is a function of DataFrames that returns the rows to add (the
customer merge returns the next table state). Keys are compared exactly as
the feed has always compared them (raw unless lower-cased); ``repaired``
variants normalise both sides. The reseller master account holds a tenth of all
add-on rows. Where these differ in nothing but domains that a load doesn't use, they
are made distinct before joins and collapse map-side instead of skewing a join. Rows that
are nearly all different are made distinct only as ids, so they are shuffled once less.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions import blank_to_null, changed_on_run_day, cut, norm_key, ntz, trim_blank, with_norm_keys
from tributary.operators import (
    anti_not_exists, anti_not_in, anti_not_in_tuple, apply_changes, max_id, merge_changes, plan_merge, union_distinct, updates_by_target,
)
from tributary.operators.merge import Changes, MergePlan
from tributary.plans.params import DEFAULT, FeedParams
from tributary.sources.schemas import CUSTOMER_COLUMNS

A = "A"


def load_a_server(servers: DataFrame, hub_server: DataFrame) -> DataFrame:
    """Active servers owned by their group, with a non-blank host, not yet in the hub."""
    host = trim_blank(F.lower("fqdn"))
    s = servers.where((F.col("status_rec") == A) & (F.col("export_group_id") == F.col("group_id")) & host.isNotNull())
    cand = s.select("export_group_id", F.lower("server").alias("server_name"), host.alias("host_name"),
                    F.lit(0).cast(T.IntegerType()).alias("p_function"), "os", "server", F.lower("fqdn").alias("lfqdn"))
    cand = anti_not_in_tuple(cand, [F.lower("export_group_id"), F.col("server_name"), F.col("lfqdn")],
                             hub_server, ["export_group_id", "server_name", "host_name"])
    cand = anti_not_in(cand, F.col("server"), hub_server, "server_name")
    return cand.select("export_group_id", "server_name", "host_name", "p_function", "os").distinct()


def load_a_server_repaired(servers: DataFrame, hub_server: DataFrame) -> DataFrame:
    """As the server load with normalised keys on both sides: each server name that the hub lacks, once."""
    s = with_norm_keys(servers, "export_group_id", "group_id", "server", "fqdn")
    s = s.where((F.col("status_rec") == A) & (F.col("export_group_id") == F.col("group_id"))
                & F.col("fqdn").isNotNull() & F.col("server").isNotNull())
    first = s.groupBy(F.col("server").alias("server_name")).agg(F.min(F.struct("export_group_id", "fqdn", "os")).alias("s"))
    cand = first.select("s.export_group_id", "server_name", F.col("s.fqdn").alias("host_name"),
                        F.lit(0).cast(T.IntegerType()).alias("p_function"), "s.os")
    return anti_not_exists(cand, ["server_name"], hub_server.select(norm_key("server_name").alias("k")), ["k"])


def load_a_product(gl_ref: DataFrame, hub_product: DataFrame, with_long_name: bool = True) -> DataFrame:
    """Active catalogue rows as products: lower-cased code, description and long name."""
    g = gl_ref.where(F.col("status_rec") == A)
    cols = [F.lit("null").alias("prod_version"), F.lower("acct_code").alias("prod_name"),
            F.lower("product_type_desc").alias("prod_description"), F.lit("null").alias("prod_source")]
    if with_long_name:
        cols.append(F.lower("product_name").alias("plan_long_name"))
    cand = g.select(*cols).distinct()
    return anti_not_in(cand, F.col("prod_name"), hub_product, "prod_name")


def _domain_product_rows(user_product: DataFrame, gl_ref: DataFrame, params: FeedParams) -> DataFrame:
    up = user_product.where(F.col("status_rec") == A)
    g = (gl_ref.where((F.col("status_rec") == A) & (F.col("product_family_desc") == params.domain_family))
         .select("export_group_id", "acct_code").distinct())
    return up.join(g, on=["export_group_id", "acct_code"], how="left_semi")


def load_a_domain_addon(user_product: DataFrame, gl_ref: DataFrame, hub_domain: DataFrame,
                        params: FeedParams = DEFAULT) -> DataFrame:
    """Names of active domain products NOT IN the hub (SQL NULL rules, case-sensitive)."""
    cand = _domain_product_rows(user_product, gl_ref, params).select(
        blank_to_null(F.lower("virtkey")).alias("fqdn")).distinct()
    return anti_not_in(cand, F.col("fqdn"), hub_domain, "fqdn")


def load_a_domain_addon_repaired(user_product: DataFrame, gl_ref: DataFrame, hub_domain: DataFrame,
                                 params: FeedParams = DEFAULT) -> DataFrame:
    """As the add-on load, comparing trimmed lower-case names and ignoring NULL hub names."""
    cand = (_domain_product_rows(user_product, gl_ref, params).select(norm_key("virtkey").alias("fqdn"))
            .where(F.col("fqdn").isNotNull()).distinct())
    hub = hub_domain.select(norm_key("fqdn").alias("k"))
    return anti_not_exists(cand, ["fqdn"], hub, ["k"])


def load_a_domain_base(userfile: DataFrame, hub_domain: DataFrame) -> DataFrame:
    """Primary domains of active accounts that no hub row equals; a missing domain is kept once."""
    cand = (userfile.where(F.col("acct_status") == A).select(blank_to_null(F.lower("domain")).alias("fqdn"))
            .distinct())
    return anti_not_exists(cand, ["fqdn"], hub_domain, ["fqdn"])


def load_a_domain_base_repaired(userfile: DataFrame, hub_domain: DataFrame) -> DataFrame:
    """Primary domains, normalised on both sides, missing ones dropped: a rerun adds nothing."""
    cand = (userfile.where(F.col("acct_status") == A).select(norm_key("domain").alias("fqdn"))
            .where(F.col("fqdn").isNotNull()).distinct())
    return anti_not_exists(cand, ["fqdn"], hub_domain.select(norm_key("fqdn").alias("k")), ["k"])


# ---------------------------------------------------------------- customers

MERGE_KEYS = ["customer_userid", "export_group_id"]
MERGE_VALUES = [c for c in CUSTOMER_COLUMNS if c not in MERGE_KEYS]


def customer_source(userfile: DataFrame, dealers: DataFrame, subchannels: DataFrame) -> DataFrame:
    """Current accounts priced through an active dealer and subchannel, in hub customer form."""
    u = userfile.where((F.col("acct_status") == A) & (F.col("status") == A))
    d = dealers.where(F.col("status_rec") == A).select("export_group_id", F.col("dealerid").alias("reseller"), "ppid")
    s = subchannels.where(F.col("status_rec") == A).select("export_group_id", "ppid", "id_channel", "id_subchannel")
    j = u.join(d, on=["export_group_id", "reseller"]).join(s, on=["export_group_id", "ppid"])

    def low(c: str):
        return blank_to_null(F.lower(c))

    return j.select(
        low("userid").alias("customer_userid"), low("export_group_id").alias("export_group_id"),
        trim_blank("status").alias("status"), low("company").alias("company"), low("fname").alias("first_name"),
        low("lname").alias("last_name"), low("add1").alias("address1"), low("add2").alias("address2"),
        low("city").alias("city"), low("state").alias("state"), low("country").alias("country"),
        blank_to_null("zip").alias("zip"), cut("phone", 20).alias("phone"), cut("fax", 20).alias("fax"),
        low("email").alias("email"), low("id_channel").alias("id_channel"),
        low("id_subchannel").alias("id_subchannel"), low("reseller").alias("reseller"), "upd_stamp")


def same_day_gate(params: FeedParams):
    """Changed after the hub row was inserted and on the run's calendar day."""
    return lambda: changed_on_run_day("upd_stamp", "t_ins_dt", params.run_ts)


def newer_gate():
    return lambda: F.col("upd_stamp") > F.col("t_ins_dt")


def plan_customer_merge(source: DataFrame, hub_customer: DataFrame, params: FeedParams = DEFAULT,
                        repaired: bool = False, write: bool = False) -> MergePlan:
    if repaired:
        return plan_merge(hub_customer, source, MERGE_KEYS, "customer_id", MERGE_VALUES, newer_gate(),
                          target_gate_cols=["ins_dt"], resolve_latest="upd_stamp", write=write)
    return plan_merge(hub_customer, source, MERGE_KEYS, "customer_id", MERGE_VALUES, same_day_gate(params),
                      target_gate_cols=["ins_dt"], write=write)


def customer_changes(userfile: DataFrame, dealers: DataFrame, subchannels: DataFrame, hub_customer: DataFrame,
                     start: int | Callable[[int], int], params: FeedParams = DEFAULT, repaired: bool = False,
                     report: str | None = None) -> Changes:
    """What the feed A merge changes in hub_customer; new customers get ids after ``start``.

    Default: update accounts changed on the run day after their insertion; a
    hub row that two source rows would update is a conflict and stays as it is.
    Repaired: exact repeats of an account row count once, any newer change
    applies, the latest one wins and only a tie at the latest stamp is a
    conflict. The folder ``report`` takes the conflicts' source rows and counts.
    """
    accounts = userfile.distinct() if repaired else userfile
    plan = plan_customer_merge(customer_source(accounts, dealers, subchannels), hub_customer, params, repaired, write=True)
    return merge_changes(hub_customer, plan, "customer_id", MERGE_VALUES, {"ins_dt": ntz(params.run_ts)}, start, report)


def load_a_customer(userfile: DataFrame, dealers: DataFrame, subchannels: DataFrame, hub_customer: DataFrame,
                    params: FeedParams = DEFAULT, repaired: bool = False, report: str | None = None) -> DataFrame:
    """The whole next hub_customer state after the feed A merge, see ``customer_changes``."""
    changes = customer_changes(userfile, dealers, subchannels, hub_customer, max_id(hub_customer, "customer_id"), params, repaired, report)
    return apply_changes(hub_customer, changes, "customer_id", MERGE_VALUES)


def customer_change_log(userfile: DataFrame, dealers: DataFrame, subchannels: DataFrame, hub_customer: DataFrame,
                        params: FeedParams = DEFAULT) -> DataFrame:
    """Every value that the customer merge overwrites, one row per hub row and attribute: old and new value.

    Empty text counts as NULL. Conflicts, which the merge leaves alone, are not listed.
    """
    plan = plan_customer_merge(customer_source(userfile, dealers, subchannels), hub_customer, params)
    new = updates_by_target(plan.gated, "customer_id", MERGE_VALUES).where("source_rows = 1")
    change = [F.struct(F.lit(c).alias("attribute"), blank_to_null(c).alias("old_value"), F.col("new")[c].alias("new_value"))
              for c in MERGE_VALUES]
    return (hub_customer.join(new, on="customer_id").select("customer_id", F.inline(F.array(*change)))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


# ---------------------------------------------------------------- links

def load_a_cust_prod(userfile: DataFrame, user_product: DataFrame, gl_ref: DataFrame, hub_customer: DataFrame,
                     hub_product: DataFrame, hub_server: DataFrame, hub_cust_prod: DataFrame,
                     params: FeedParams = DEFAULT, repaired: bool = False) -> DataFrame:
    """Customer-product-server links for base plans and active add-ons (distinct id triples)."""
    if repaired:
        userfile = with_norm_keys(userfile, "userid", "export_group_id", "plancode", "wserver")
        user_product = with_norm_keys(user_product, "userid", "export_group_id", "acct_code")
        gl_ref = with_norm_keys(gl_ref, "export_group_id", "acct_code", "product_type_desc")
        hub_customer = with_norm_keys(hub_customer, "customer_userid", "export_group_id")
        hub_product = with_norm_keys(hub_product, "prod_name", "prod_description")
        hub_server = with_norm_keys(hub_server, "server_name")
    hc = hub_customer.select("customer_id", "customer_userid", "export_group_id")
    hp = hub_product.select("product_id", "prod_name", "prod_description")
    hs = hub_server.select("server_id", "server_name")

    base = (userfile.where(F.col("acct_status") == A)
            .select(F.lower("userid").alias("customer_userid"), F.lower("export_group_id").alias("export_group_id"),
                    F.lower("plancode").alias("prod_name"), F.lower("wserver").alias("server_name"))
            .join(hc, on=["customer_userid", "export_group_id"])
            .join(hp, on="prod_name")
            .join(hs, on="server_name", how="left")
            .select("customer_id", "product_id", "server_id"))
    guard = ["customer_id", "product_id"] if repaired else ["customer_id", "product_id", "server_id"]
    base = anti_not_exists(base, guard, hub_cust_prod, guard)

    up = (user_product.where(F.col("status_rec") == A)
          .select("export_group_id", F.col("userid").alias("customer_userid"), "acct_code").distinct())
    u = (userfile.where((F.col("acct_status") == A) | F.col("acct_status").isNull())
         .select("export_group_id", F.col("userid").alias("customer_userid"), F.col("wserver").alias("server_name"))
         .distinct())
    g = (gl_ref.where(F.col("status_rec") == A)
         .select("export_group_id", F.lower("acct_code").alias("prod_name"),
                 F.lower("product_type_desc").alias("prod_description")).distinct())
    addon = (up.join(hc.where(F.col("export_group_id").isin(*params.active_groups)),
                     on=["customer_userid", "export_group_id"])
             .join(u, on=["export_group_id", "customer_userid"])
             .withColumn("prod_name", F.lower("acct_code"))
             .join(hp, on="prod_name")
             .join(g, on=["export_group_id", "prod_name", "prod_description"], how="left_semi")
             .join(hs, on="server_name", how="left")
             .select("customer_id", "product_id", "server_id"))
    addon = anti_not_exists(addon, ["customer_id", "product_id"], hub_cust_prod, ["customer_id", "product_id"])
    return union_distinct(base, addon)


def load_a_customer_domain(user_product: DataFrame, userfile: DataFrame, hub_customer: DataFrame,
                           hub_domain: DataFrame, hub_customer_domain: DataFrame,
                           repaired: bool = False) -> DataFrame:
    """Customer-domain links from active add-on domains and account primary domains."""
    key = norm_key if repaired else (lambda c: F.col(c))
    hc = hub_customer.select("customer_id", key("customer_userid").alias("uid"), key("export_group_id").alias("grp"))
    hd = hub_domain.select("domain_id", key("fqdn").alias("name"))
    b1 = (user_product.where(F.col("status_rec") == A)
          .select(key("userid").alias("uid"), key("export_group_id").alias("grp"), key("virtkey").alias("name")))
    b2 = (userfile.where(F.col("acct_status") == A)
          .select(key("userid").alias("uid"), key("export_group_id").alias("grp"), key("domain").alias("name")))
    pairs = (b1.unionByName(b2)
             .join(hc, on=["uid", "grp"]).join(hd, on="name")
             .select("customer_id", "domain_id").distinct())
    return anti_not_in_tuple(pairs, ["customer_id", "domain_id"], hub_customer_domain,
                             ["customer_id", "domain_id"], probe_not_null=True)


def load_a_cust_prod_domain(user_product: DataFrame, hub_customer: DataFrame, hub_domain: DataFrame,
                            hub_product: DataFrame, hub_cust_prod: DataFrame, hub_cust_prod_domain: DataFrame,
                            params: FeedParams = DEFAULT, repaired: bool = False) -> DataFrame:
    """Customer-product-domain links of active domain products whose customer-product link exists."""
    if repaired:
        user_product = with_norm_keys(user_product, "userid", "export_group_id", "virtkey", "acct_code")
        hub_customer = with_norm_keys(hub_customer, "customer_userid", "export_group_id")
        hub_domain = with_norm_keys(hub_domain, "fqdn")
        hub_product = with_norm_keys(hub_product, "prod_name", "prod_description")
    hp = (hub_product.where(F.col("prod_description") == params.domain_description)
          .select("product_id", "prod_name"))
    # Most add-ons are no domain products; they are left out before the rest is shuffled.
    up = (user_product.where(F.col("status_rec") == A)
          .select(F.col("userid").alias("customer_userid"), "export_group_id", F.col("virtkey").alias("fqdn"),
                  F.lower("acct_code").alias("prod_name"))
          .join(hp.select("prod_name"), on="prod_name", how="left_semi"))
    triples = (up.join(hub_customer.select("customer_id", "customer_userid", "export_group_id"),
                       on=["customer_userid", "export_group_id"])
               .join(hub_domain.select("domain_id", "fqdn"), on="fqdn")
               .join(hp, on="prod_name")
               .select("customer_id", "domain_id", "product_id").distinct()
               # After distinct() the join has a shuffle of its own, so a skewed customer can be split.
               .join(hub_cust_prod.select("customer_id", "product_id"), on=["customer_id", "product_id"],
                     how="left_semi").select("customer_id", "domain_id", "product_id"))
    return anti_not_in_tuple(triples, ["customer_id", "domain_id", "product_id"], hub_cust_prod_domain,
                             ["customer_id", "domain_id", "product_id"], probe_not_null=True)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Tests compare the loads with these statements over the source tables as views.

LOAD_A_SERVER_SQL = """
SELECT DISTINCT export_group_id, lower(server) AS server_name, nullif(trim(lower(fqdn)), '') AS host_name,
       CAST(0 AS INTEGER) AS p_function, os
FROM servers
WHERE status_rec = 'A' AND export_group_id = group_id AND nullif(trim(lower(fqdn)), '') IS NOT NULL
"""

LOAD_A_PRODUCT_SQL = """
SELECT DISTINCT 'null' AS prod_version, lower(acct_code) AS prod_name, lower(product_type_desc) AS prod_description,
       'null' AS prod_source, lower(product_name) AS plan_long_name
FROM gl_ref WHERE status_rec = 'A'
"""

_ADDON_ROWS_SQL = """
SELECT up.virtkey FROM user_product up
WHERE up.status_rec = 'A' AND EXISTS (
  SELECT 1 FROM gl_ref g WHERE g.export_group_id = up.export_group_id AND g.acct_code = up.acct_code
    AND g.status_rec = 'A' AND g.product_family_desc = 'Domain Products')
"""

LOAD_A_DOMAIN_ADDON_SQL = f"""
WITH cand AS (SELECT DISTINCT nullif(lower(virtkey), '') AS fqdn FROM ({_ADDON_ROWS_SQL}) r)
SELECT fqdn FROM cand WHERE fqdn NOT IN (SELECT fqdn FROM hub_domain)
"""

LOAD_A_DOMAIN_ADDON_REPAIRED_SQL = f"""
WITH cand AS (SELECT DISTINCT nullif(trim(lower(virtkey)), '') AS fqdn FROM ({_ADDON_ROWS_SQL}) r)
SELECT fqdn FROM cand c WHERE fqdn IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hub_domain h WHERE nullif(trim(lower(h.fqdn)), '') = c.fqdn)
"""

LOAD_A_DOMAIN_BASE_SQL = """
SELECT DISTINCT nullif(lower(domain), '') AS fqdn FROM userfile u
WHERE acct_status = 'A' AND NOT EXISTS (SELECT 1 FROM hub_domain h WHERE h.fqdn = nullif(lower(u.domain), ''))
"""

LOAD_A_DOMAIN_BASE_REPAIRED_SQL = """
SELECT DISTINCT nullif(trim(lower(domain)), '') AS fqdn FROM userfile u
WHERE acct_status = 'A' AND nullif(trim(lower(domain)), '') IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hub_domain h WHERE nullif(trim(lower(h.fqdn)), '') = nullif(trim(lower(u.domain)), ''))
"""

ASSIGN_DOMAIN_IDS_SQL = f"""
WITH base AS ({LOAD_A_DOMAIN_BASE_SQL})
SELECT (SELECT coalesce(max(domain_id), 0) FROM hub_domain) + row_number() OVER (ORDER BY fqdn NULLS FIRST) AS domain_id,
       fqdn
FROM base
"""

LOAD_A_DOMAINS_CHAINED_SQL = f"""
WITH addon AS ({LOAD_A_DOMAIN_ADDON_SQL}),
known AS (SELECT fqdn FROM hub_domain UNION ALL SELECT fqdn FROM addon),
base AS (
  SELECT DISTINCT nullif(lower(domain), '') AS fqdn FROM userfile u
  WHERE acct_status = 'A' AND NOT EXISTS (SELECT 1 FROM known k WHERE k.fqdn = nullif(lower(u.domain), '')))
SELECT fqdn, 'addon' AS step FROM addon UNION ALL SELECT fqdn, 'base' AS step FROM base
"""

LOAD_A_CUSTOMER_DOMAIN_SQL = """
SELECT DISTINCT c.customer_id, d.domain_id
FROM (SELECT userid, export_group_id, virtkey AS name FROM user_product WHERE status_rec = 'A'
      UNION ALL SELECT userid, export_group_id, domain FROM userfile WHERE acct_status = 'A') s
JOIN hub_customer c ON c.customer_userid = s.userid AND c.export_group_id = s.export_group_id
JOIN hub_domain d ON d.fqdn = s.name
"""

LOAD_A_CUSTOMER_DOMAIN_REPAIRED_SQL = """
SELECT DISTINCT c.customer_id, d.domain_id
FROM (SELECT userid, export_group_id, virtkey AS name FROM user_product WHERE status_rec = 'A'
      UNION ALL SELECT userid, export_group_id, domain FROM userfile WHERE acct_status = 'A') s
JOIN hub_customer c ON nullif(trim(lower(c.customer_userid)), '') = nullif(trim(lower(s.userid)), '')
                   AND nullif(trim(lower(c.export_group_id)), '') = nullif(trim(lower(s.export_group_id)), '')
JOIN hub_domain d ON nullif(trim(lower(d.fqdn)), '') = nullif(trim(lower(s.name)), '')
"""

_PRODUCTS_SQL = """
SELECT DISTINCT lower(acct_code) AS prod_name, lower(product_type_desc) AS prod_description,
       lower(product_name) AS plan_long_name
FROM gl_ref WHERE status_rec = 'A'
"""

_CUST_PROD_SQL = f"""
WITH prod AS ({_PRODUCTS_SQL}), srv AS ({LOAD_A_SERVER_SQL}),
base AS (
  SELECT c.customer_id, p.prod_name, p.prod_description, p.plan_long_name, s.server_name
  FROM userfile u
  JOIN hub_customer c ON c.customer_userid = lower(u.userid) AND c.export_group_id = lower(u.export_group_id)
  JOIN prod p ON p.prod_name = lower(u.plancode)
  LEFT JOIN srv s ON s.server_name = lower(u.wserver)
  WHERE u.acct_status = 'A'),
addon AS (
  SELECT c.customer_id, p.prod_name, p.prod_description, p.plan_long_name, s.server_name
  FROM user_product up
  JOIN hub_customer c ON c.customer_userid = up.userid AND c.export_group_id = up.export_group_id
  JOIN userfile u ON u.userid = up.userid AND u.export_group_id = up.export_group_id
  JOIN prod p ON p.prod_name = lower(up.acct_code)
  LEFT JOIN srv s ON s.server_name = u.wserver
  WHERE up.status_rec = 'A' AND (u.acct_status = 'A' OR u.acct_status IS NULL)
    AND c.export_group_id IN ('eg101', 'eg102', 'eg103', 'eg104', 'eg105')
    AND EXISTS (SELECT 1 FROM gl_ref v WHERE v.export_group_id = up.export_group_id AND v.status_rec = 'A'
                AND lower(v.acct_code) = p.prod_name AND lower(v.product_type_desc) = p.prod_description))
SELECT * FROM base UNION ALL SELECT * FROM addon
"""

LOAD_A_CUST_PROD_SQL = f"""
SELECT DISTINCT customer_id, prod_name, prod_description, server_name FROM ({_CUST_PROD_SQL}) l
"""

LOAD_A_CUST_PROD_DOMAIN_SQL = f"""
WITH prod AS ({_PRODUCTS_SQL}), links AS ({_CUST_PROD_SQL})
SELECT DISTINCT c.customer_id, d.domain_id, p.prod_name
FROM user_product up
JOIN hub_customer c ON c.customer_userid = up.userid AND c.export_group_id = up.export_group_id
JOIN hub_domain d ON d.fqdn = up.virtkey
JOIN prod p ON p.prod_name = lower(up.acct_code) AND p.prod_description = 'domain name'
WHERE up.status_rec = 'A' AND EXISTS (
  SELECT 1 FROM links l WHERE l.customer_id = c.customer_id AND l.prod_name = p.prod_name
    AND l.prod_description = p.prod_description AND l.plan_long_name IS NOT DISTINCT FROM p.plan_long_name)
"""

_MERGE_SOURCE_SQL = """
SELECT nullif(lower(u.userid), '') AS customer_userid, nullif(lower(u.export_group_id), '') AS export_group_id,
       nullif(trim(u.status), '') AS status, nullif(lower(u.company), '') AS company,
       nullif(lower(u.fname), '') AS first_name, nullif(lower(u.lname), '') AS last_name,
       nullif(lower(u.add1), '') AS address1, nullif(lower(u.add2), '') AS address2, nullif(lower(u.city), '') AS city,
       nullif(lower(u.state), '') AS state, nullif(lower(u.country), '') AS country, nullif(u.zip, '') AS zip,
       nullif(substr(u.phone, 1, 20), '') AS phone, nullif(substr(u.fax, 1, 20), '') AS fax,
       nullif(lower(u.email), '') AS email, nullif(lower(s.id_channel), '') AS id_channel,
       nullif(lower(s.id_subchannel), '') AS id_subchannel, nullif(lower(u.reseller), '') AS reseller, u.upd_stamp
FROM userfile u
JOIN dealers d ON d.export_group_id = u.export_group_id AND d.dealerid = u.reseller AND d.status_rec = 'A'
JOIN subchannels s ON s.export_group_id = u.export_group_id AND s.ppid = d.ppid AND s.status_rec = 'A'
WHERE u.acct_status = 'A' AND u.status = 'A'
"""

_VALUE_COLUMNS = ("status, company, first_name, last_name, address1, address2, city, state, country, zip, phone, fax, "
                  "email, id_channel, id_subchannel, reseller")

_RAW_ONCE_SQL = _MERGE_SOURCE_SQL.replace("FROM userfile u", "FROM (SELECT DISTINCT * FROM userfile) u")


def _merge_sql(source: str, gate: str, candidates: str) -> str:
    """The next hub_customer state, where ``candidates`` picks among the ``gated`` rows."""
    return f"""
WITH src AS ({source}),
gated AS (
  SELECT h.customer_id, s.* FROM src s
  JOIN hub_customer h ON h.customer_userid = s.customer_userid AND h.export_group_id = s.export_group_id
  WHERE {gate}),
candidates AS ({candidates}),
best AS (SELECT * FROM candidates QUALIFY count(*) OVER (PARTITION BY customer_id) = 1),
ins AS (
  SELECT * FROM src s WHERE NOT EXISTS (
    SELECT 1 FROM hub_customer h WHERE h.customer_userid = s.customer_userid AND h.export_group_id = s.export_group_id))
SELECT h.customer_id, h.customer_userid, h.export_group_id,
       {", ".join(f"CASE WHEN b.customer_id IS NULL THEN h.{c} ELSE b.{c} END AS {c}" for c in _VALUE_COLUMNS.split(", "))},
       h.ins_dt
FROM hub_customer h LEFT JOIN best b ON b.customer_id = h.customer_id
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM hub_customer)
         + row_number() OVER (ORDER BY customer_userid NULLS FIRST, export_group_id NULLS FIRST,
             {", ".join(f"{c} NULLS FIRST" for c in _VALUE_COLUMNS.split(", "))}) AS customer_id,
       customer_userid, export_group_id, {_VALUE_COLUMNS}, TIMESTAMP '2025-06-30 18:00:00' AS ins_dt
FROM ins
"""


_SAME_DAY_SQL = "s.upd_stamp > h.ins_dt AND CAST(s.upd_stamp AS DATE) = DATE '2025-06-30'"

LOAD_A_CUSTOMER_SQL = _merge_sql(_MERGE_SOURCE_SQL, _SAME_DAY_SQL, "SELECT * FROM gated")

LOAD_A_CUSTOMER_REPAIRED_SQL = _merge_sql(
    _RAW_ONCE_SQL, "s.upd_stamp > h.ins_dt",
    "SELECT * FROM gated QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY upd_stamp DESC) = 1")

CUSTOMER_CHANGE_LOG_SQL = f"""
WITH best AS (
  SELECT h.customer_id, s.* FROM ({_MERGE_SOURCE_SQL}) s
  JOIN hub_customer h ON h.customer_userid = s.customer_userid AND h.export_group_id = s.export_group_id
  WHERE {_SAME_DAY_SQL} QUALIFY count(*) OVER (PARTITION BY h.customer_id) = 1)
SELECT * FROM ({" UNION ALL ".join(
    f"SELECT h.customer_id, '{c}' AS attribute, nullif(h.{c}, '') AS old_value, b.{c} AS new_value "
    f"FROM hub_customer h JOIN best b ON b.customer_id = h.customer_id" for c in _VALUE_COLUMNS.split(", "))}) c
WHERE old_value IS DISTINCT FROM new_value
"""
