"""Feed B loads: servers, customers, products, domains and the three link tables.

Feed B customers live in the hub under one group, the feed tag. As for feed
A, each load returns the rows to add, ``repaired`` variants normalise keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions import blank_to_null, classify_patterns, host_fallback, map_codes, norm_key, trim_blank
from tributary.functions import not_like_any, split_contact, split_contact_trimmed, with_norm_keys
from tributary.functions.codes import OS_RULES, OS_RULES_REPAIRED
from tributary.operators import anti_not_exists, anti_not_in, anti_not_in_tuple
from tributary.plans.feed_a import load_a_product
from tributary.plans.params import DEFAULT, FeedParams


def load_b_server(b_server: DataFrame, hub_server: DataFrame, params: FeedParams = DEFAULT,
                  repaired: bool = False) -> DataFrame:
    """Feed B servers with host fallback and an operating system read from the segment.

    As always run, rows are made distinct with the ip and the ip is dropped
    afterwards, so a server listed with two ips gives two equal rows, and the
    'ss' rule shadows 'mssql'. ``repaired`` drops the ip first and tests 'ss' last.
    """
    rules = OS_RULES_REPAIRED if repaired else OS_RULES
    cand = b_server.select(
        F.lit(params.feed_b_tag).alias("export_group_id"), F.lower("server").alias("server_name"),
        host_fallback(F.col("domain"), F.col("server")).alias("host_name"),
        F.lit(1).cast(T.IntegerType()).alias("p_function"), classify_patterns(F.col("segment"), rules).alias("os"),
        "ip")
    cand = anti_not_in(cand, F.col("server_name"), hub_server, "server_name")
    cols = ["export_group_id", "server_name", "host_name", "p_function", "os"]
    if repaired:
        return cand.select(*cols).distinct()
    return cand.distinct().select(*cols)


def _customer_rows(b_customer: DataFrame, params: FeedParams) -> DataFrame:
    return b_customer.where(F.col("status").isin(*params.b_customer_status)
                            & (F.col("customer") != params.b_excluded_customer))


def load_b_customer(b_customer: DataFrame, hub_customer: DataFrame, params: FeedParams = DEFAULT,
                    repaired: bool = False) -> DataFrame:
    """Feed B customers not yet in the hub, names split and channels mapped; repeats kept.

    As always run, an id held by a hub customer of any group blocks the
    customer, and names split as ``split_contact`` does. ``repaired`` checks
    ids within the feed B group only and splits at the last space.
    """
    c = _customer_rows(b_customer, params).withColumn("__uid", F.lower("customer"))
    if repaired:
        hub = hub_customer.where(F.col("export_group_id") == params.feed_b_tag)
        c = anti_not_exists(c, ["__uid"], hub, ["customer_userid"])
        first, last = split_contact_trimmed("contact")
    else:
        c = anti_not_in(c, F.col("__uid"), hub_customer, "customer_userid")
        first, last = split_contact("contact")
    raw = [blank_to_null(x).alias(x) for x in
           ("address1", "address2", "city", "state", "country", "zip", "phone", "fax", "email")]
    return c.select(
        blank_to_null("__uid").alias("customer_userid"), F.lit(params.feed_b_tag).alias("export_group_id"),
        trim_blank("status").alias("status"), blank_to_null("name").alias("company"),
        first.alias("first_name"), last.alias("last_name"), *raw,
        map_codes(F.col("channel"), override_key=F.col("customer")).alias("id_channel"),
        blank_to_null("channel").alias("id_subchannel"), F.lit("n/a").alias("reseller"))


def feed_b_customers_blocked(b_customer: DataFrame, hub_customer: DataFrame,
                             params: FeedParams = DEFAULT) -> DataFrame:
    """Feed B customers skipped only because another group's hub customer holds their id."""
    c = _customer_rows(b_customer, params).select("customer", F.lower("customer").alias("customer_userid"))
    own = hub_customer.where(F.col("export_group_id") == params.feed_b_tag).select("customer_userid").distinct()
    others = hub_customer.select("customer_userid", F.col("export_group_id").alias("blocking_group"))
    return (c.join(own, on="customer_userid", how="left_anti")
            .join(others, on="customer_userid").select("customer", "blocking_group").distinct())


def load_b_product(gl_ref_remote: DataFrame, hub_product: DataFrame) -> DataFrame:
    """Products from the remote catalogue: code and description only."""
    return load_a_product(gl_ref_remote, hub_product, with_long_name=False)


def _live_domain_products(b_acctprod: DataFrame, b_customer: DataFrame, params: FeedParams,
                          codes: tuple[str, ...]) -> DataFrame:
    ap = b_acctprod.where(F.col("status").isin(*params.b_live_status) & F.col("product").isin(*codes))
    current = b_customer.where(F.col("status").isin(*params.b_customer_status)).select("customer").distinct()
    return ap.join(current, on="customer", how="left_semi")


def _catalogued(rows: DataFrame, gl_ref: DataFrame, params: FeedParams) -> DataFrame:
    g = (gl_ref.where((F.col("status_rec") == F.lit("A")) & (F.col("product_family_desc") == params.domain_family))
         .select(F.col("acct_code").alias("product")).distinct())
    return rows.join(g, on="product", how="left_semi")


def load_b_domain(b_acctprod: DataFrame, b_customer: DataFrame, gl_ref: DataFrame, hub_domain: DataFrame,
                  params: FeedParams = DEFAULT) -> DataFrame:
    """Domain names of live domain products of current customers, raw name NOT IN the hub.

    The guard compares the raw name while the insert lower-cases it, so a
    mixed-case name is inserted again on every run.
    """
    rows = _live_domain_products(b_acctprod, b_customer, params, params.b_domain_codes)
    rows = _catalogued(rows.where(blank_to_null("name").isNotNull()), gl_ref, params)
    names = rows.select("name").distinct()
    return anti_not_in(names, F.col("name"), hub_domain, "fqdn").select(F.lower("name").alias("fqdn")).distinct()


def load_b_domain_repaired(b_acctprod: DataFrame, b_customer: DataFrame, gl_ref: DataFrame,
                           hub_domain: DataFrame, params: FeedParams = DEFAULT) -> DataFrame:
    """As ``load_b_domain`` with trimmed lower-case names on both sides."""
    rows = _catalogued(_live_domain_products(b_acctprod, b_customer, params, params.b_domain_codes), gl_ref, params)
    cand = rows.select(norm_key("name").alias("fqdn")).where(F.col("fqdn").isNotNull()).distinct()
    return anti_not_exists(cand, ["fqdn"], hub_domain.select(norm_key("fqdn").alias("k")), ["k"])


def _feed_b_customers(hub_customer: DataFrame, params: FeedParams) -> DataFrame:
    return hub_customer.where(F.col("export_group_id") == params.feed_b_tag).select(
        "customer_id", F.col("customer_userid").alias("customer"))


def _norm_feed_b(b_acctprod: DataFrame, b_customer: DataFrame, hub_customer: DataFrame) -> tuple[DataFrame, ...]:
    """The link loads' inputs with keys in repaired form; product codes stay in capitals, as the code lists name them."""
    return (with_norm_keys(b_acctprod, "customer", "name").withColumn("product", F.upper(F.trim("product"))),
            with_norm_keys(b_customer, "customer"), with_norm_keys(hub_customer, "customer_userid", "export_group_id"))


def load_b_cust_prod(b_acctprod: DataFrame, b_account: DataFrame, b_acctprod_sh: DataFrame, b_product: DataFrame,
                     hub_customer: DataFrame, hub_product: DataFrame, hub_server: DataFrame, hub_cust_prod: DataFrame,
                     params: FeedParams = DEFAULT, repaired: bool = False) -> DataFrame:
    """Customer-product links for products sold on active or closed feed B accounts.

    A product row counts if its status history says that it was new once, the feed's own catalogue offers its code and
    version, and its segment is neither monitoring nor test (rows without a segment are left out). The account
    names the customer and, optionally, the server. Links already in the hub (by customer and product) are skipped.
    Histories, catalogue rows and repeated accounts only filter, so none of them multiplies a link; a server
    name that the hub holds twice links to its smallest id.
    """
    if repaired:
        b_acctprod = with_norm_keys(b_acctprod, "account", "product")
        b_account = with_norm_keys(b_account, "account", "customer", "server")
        b_product = with_norm_keys(b_product, "product")
        hub_customer = with_norm_keys(hub_customer, "customer_userid", "export_group_id")
        hub_product, hub_server = with_norm_keys(hub_product, "prod_name"), with_norm_keys(hub_server, "server_name")
    sold = b_acctprod.where(not_like_any("segment", params.b_skip_segments)).withColumn("prod_name", F.lower("product"))
    once_new = b_acctprod_sh.where(F.col("status") == F.lit("N")).select("recno").distinct()
    offered = b_product.select(F.lower("product").alias("prod_name"), "prod_version").distinct()
    sold = (sold.join(once_new, on="recno", how="left_semi").join(offered, on=["prod_name", "prod_version"], how="left_semi")
            .select("account", "prod_name").distinct())
    accounts = (b_account.where(F.col("status").isin(*params.b_customer_status))
                .select("account", F.lower("customer").alias("customer"), F.lower("server").alias("server_name")).distinct())
    servers = hub_server.groupBy("server_name").agg(F.min("server_id").alias("server_id"))
    links = (sold.join(accounts, on="account").select("customer", "prod_name", "server_name").distinct()
             .join(_feed_b_customers(hub_customer, params), on="customer")
             .join(hub_product.select("product_id", "prod_name"), on="prod_name")
             .join(servers, on="server_name", how="left")
             .select("customer_id", "product_id", "server_id").distinct())
    return anti_not_exists(links, ["customer_id", "product_id"], hub_cust_prod, ["customer_id", "product_id"])


def load_b_customer_domain(b_acctprod: DataFrame, b_customer: DataFrame, hub_customer: DataFrame,
                           hub_domain: DataFrame, hub_customer_domain: DataFrame,
                           params: FeedParams = DEFAULT, repaired: bool = False) -> DataFrame:
    """Customer-domain links for live domain products of current feed B customers in the hub."""
    if repaired:
        b_acctprod, b_customer, hub_customer = _norm_feed_b(b_acctprod, b_customer, hub_customer)
        hub_domain = with_norm_keys(hub_domain, "fqdn")
    rows = (_live_domain_products(b_acctprod, b_customer, params, params.b_domain_codes)
            .select("customer", F.col("name").alias("fqdn")))
    pairs = (rows.join(_feed_b_customers(hub_customer, params), on="customer")
             .join(hub_domain.select("domain_id", "fqdn"), on="fqdn")
             .select("customer_id", "domain_id").distinct())
    return anti_not_in_tuple(pairs, ["customer_id", "domain_id"], hub_customer_domain,
                             ["customer_id", "domain_id"], probe_not_null=True)


def load_b_cust_prod_domain(b_acctprod: DataFrame, b_customer: DataFrame, hub_customer: DataFrame,
                            hub_domain: DataFrame, hub_product: DataFrame, hub_cust_prod: DataFrame,
                            hub_customer_domain: DataFrame, hub_cust_prod_domain: DataFrame,
                            params: FeedParams = DEFAULT, repaired: bool = False) -> DataFrame:
    """Customer-product-domain links whose customer-product and customer-domain links both exist.

    Accepts the wider list of domain product codes, so a renewal or privacy
    product links only when its domain was linked through another product.
    """
    if repaired:
        b_acctprod, b_customer, hub_customer = _norm_feed_b(b_acctprod, b_customer, hub_customer)
        hub_domain = with_norm_keys(hub_domain, "fqdn")
        hub_product = with_norm_keys(hub_product, "prod_name")
    rows = (_live_domain_products(b_acctprod, b_customer, params, params.b_link_codes)
            .select("customer", F.col("name").alias("fqdn"), F.lower("product").alias("prod_name")))
    triples = (rows.join(_feed_b_customers(hub_customer, params), on="customer")
               .join(hub_domain.select("domain_id", "fqdn"), on="fqdn")
               .join(hub_product.select("product_id", "prod_name"), on="prod_name")
               .join(hub_cust_prod.select("customer_id", "product_id"), on=["customer_id", "product_id"],
                     how="left_semi")
               .join(hub_customer_domain.select("customer_id", "domain_id"), on=["customer_id", "domain_id"],
                     how="left_semi")
               .select("customer_id", "domain_id", "product_id").distinct())
    return anti_not_in_tuple(triples, ["customer_id", "domain_id", "product_id"], hub_cust_prod_domain,
                             ["customer_id", "domain_id", "product_id"], probe_not_null=True)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_HOST_SQL = ("CASE WHEN domain IS NULL OR domain IN ('shared.example.net', 'pool1.example.net', 'lb-07', 'na-host') "
             "THEN server ELSE domain END")


def _os_sql(rules) -> str:
    return "CASE " + " ".join(f"WHEN segment LIKE '%{n}%' THEN '{v}'" for n, v in rules) + " ELSE 'na' END"


LOAD_B_SERVER_SQL = f"""
SELECT export_group_id, server_name, host_name, p_function, os FROM (
  SELECT DISTINCT 'feed_b' AS export_group_id, lower(server) AS server_name, {_HOST_SQL} AS host_name,
         CAST(1 AS INTEGER) AS p_function, {_os_sql(OS_RULES)} AS os, ip
  FROM b_server) s
"""

LOAD_B_SERVER_REPAIRED_SQL = f"""
SELECT DISTINCT 'feed_b' AS export_group_id, lower(server) AS server_name, {_HOST_SQL} AS host_name,
       CAST(1 AS INTEGER) AS p_function, {_os_sql(OS_RULES_REPAIRED)} AS os
FROM b_server
"""

_CHANNEL_SQL = """CASE WHEN customer IN ('0000000003', '0000000004') THEN 'oem'
  WHEN channel IN ('web', 'web2') THEN 'retail' WHEN channel IN ('oemco', 'white') THEN 'oem'
  WHEN channel IN ('agency', 'partner', 'hostco', 'infoline', 'staff', 'resale') THEN 'reseller' ELSE 'na' END"""

_B_CUSTOMER_TAIL_SQL = f"""
       nullif(address1, '') AS address1, nullif(address2, '') AS address2, nullif(city, '') AS city,
       nullif(state, '') AS state, nullif(country, '') AS country, nullif(zip, '') AS zip, nullif(phone, '') AS phone,
       nullif(fax, '') AS fax, nullif(email, '') AS email, {_CHANNEL_SQL} AS id_channel,
       nullif(channel, '') AS id_subchannel, 'n/a' AS reseller"""

LOAD_B_CUSTOMER_SQL = f"""
WITH b AS (
  SELECT *, nullif(contact, '') AS c FROM b_customer
  WHERE status IN ('A', 'D') AND customer <> 'house01'
    AND lower(customer) NOT IN (SELECT customer_userid FROM hub_customer)),
p AS (SELECT *, strpos(c, ' ') AS fp,
        CASE WHEN strpos(c, ' ') > 0 THEN length(c) - strpos(reverse(c), ' ') + 1 ELSE 0 END AS lp FROM b)
SELECT nullif(lower(customer), '') AS customer_userid, 'feed_b' AS export_group_id,
       nullif(trim(status), '') AS status, nullif(name, '') AS company,
       nullif(CASE WHEN lp > 0 THEN substr(c, 1, lp) END, '') AS first_name,
       nullif(CASE WHEN fp > 0 THEN trim(substr(c, fp)) ELSE c END, '') AS last_name,
       {_B_CUSTOMER_TAIL_SQL}
FROM p
"""

LOAD_B_CUSTOMER_REPAIRED_SQL = f"""
WITH b AS (
  SELECT *, nullif(trim(contact), '') AS c FROM b_customer x
  WHERE status IN ('A', 'D') AND customer <> 'house01'
    AND NOT EXISTS (SELECT 1 FROM hub_customer h WHERE h.export_group_id = 'feed_b'
                    AND h.customer_userid = lower(x.customer))),
p AS (SELECT *, CASE WHEN strpos(c, ' ') > 0 THEN length(c) - strpos(reverse(c), ' ') + 1 ELSE 0 END AS lp FROM b)
SELECT nullif(lower(customer), '') AS customer_userid, 'feed_b' AS export_group_id,
       nullif(trim(status), '') AS status, nullif(name, '') AS company,
       nullif(CASE WHEN lp > 0 THEN trim(substr(c, 1, lp - 1)) END, '') AS first_name,
       nullif(CASE WHEN lp > 0 THEN substr(c, lp + 1) ELSE c END, '') AS last_name,
       {_B_CUSTOMER_TAIL_SQL}
FROM p
"""

FEED_B_CUSTOMERS_BLOCKED_SQL = """
SELECT DISTINCT b.customer, h.export_group_id AS blocking_group
FROM b_customer b JOIN hub_customer h ON h.customer_userid = lower(b.customer)
WHERE b.status IN ('A', 'D') AND b.customer <> 'house01'
  AND NOT EXISTS (SELECT 1 FROM hub_customer f WHERE f.export_group_id = 'feed_b'
                  AND f.customer_userid = lower(b.customer))
"""

LOAD_B_PRODUCT_SQL = """
SELECT DISTINCT 'null' AS prod_version, lower(acct_code) AS prod_name, lower(product_type_desc) AS prod_description,
       'null' AS prod_source
FROM gl_ref WHERE status_rec = 'A'
"""

_B_DOMAIN_ROWS_SQL = """
SELECT ap.* FROM b_acctprod ap
WHERE ap.status IN ('N', 'M', 'I') AND ap.product IN ('DNREG', 'DNXFR', 'DNNEW')
  AND EXISTS (SELECT 1 FROM b_customer c WHERE c.customer = ap.customer AND c.status IN ('A', 'D'))
  AND EXISTS (SELECT 1 FROM gl_ref g WHERE g.acct_code = ap.product AND g.status_rec = 'A'
              AND g.product_family_desc = 'Domain Products')
"""

LOAD_B_DOMAIN_SQL = f"""
SELECT DISTINCT lower(name) AS fqdn FROM ({_B_DOMAIN_ROWS_SQL}) r
WHERE nullif(name, '') IS NOT NULL AND name NOT IN (SELECT fqdn FROM hub_domain)
"""

LOAD_B_DOMAIN_REPAIRED_SQL = f"""
SELECT DISTINCT nullif(trim(lower(name)), '') AS fqdn FROM ({_B_DOMAIN_ROWS_SQL}) r
WHERE nullif(trim(lower(name)), '') IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hub_domain h WHERE nullif(trim(lower(h.fqdn)), '') = nullif(trim(lower(r.name)), ''))
"""

LOAD_B_CUST_PROD_SQL = f"""
SELECT DISTINCT c.customer_id, p.prod_name, p.prod_description, s.server_name
FROM b_acctprod ap
JOIN b_account a ON a.account = ap.account AND a.status IN ('A', 'D')
JOIN b_acctprod_sh sh ON sh.recno = ap.recno AND sh.status = 'N'
JOIN b_product np ON lower(np.product) = lower(ap.product) AND np.prod_version = ap.prod_version
JOIN hub_customer c ON c.customer_userid = lower(a.customer) AND c.export_group_id = 'feed_b'
JOIN ({LOAD_B_PRODUCT_SQL}) p ON p.prod_name = lower(ap.product)
LEFT JOIN ({LOAD_B_SERVER_SQL}) s ON s.server_name = lower(a.server)
WHERE ap.segment NOT LIKE '%mon' AND ap.segment NOT LIKE '%test%'
"""

LOAD_B_CUST_PROD_DOMAIN_SQL = f"""
SELECT DISTINCT h.customer_id, d.domain_id, l.prod_name
FROM b_acctprod ap
JOIN hub_customer h ON h.export_group_id = 'feed_b' AND h.customer_userid = ap.customer
JOIN hub_domain d ON d.fqdn = ap.name
JOIN ({LOAD_B_CUST_PROD_SQL}) l ON l.customer_id = h.customer_id AND l.prod_name = lower(ap.product)
WHERE ap.status IN ('N', 'M', 'I') AND ap.product IN ('DNREG', 'DNXFR', 'DNNEW', 'DNREN', 'DNPRV')
  AND EXISTS (SELECT 1 FROM b_customer c WHERE c.customer = ap.customer AND c.status IN ('A', 'D'))
  AND EXISTS (
    SELECT 1 FROM b_acctprod o WHERE o.customer = ap.customer AND o.name = ap.name
      AND o.status IN ('N', 'M', 'I') AND o.product IN ('DNREG', 'DNXFR', 'DNNEW'))
"""

LOAD_B_CUSTOMER_DOMAIN_SQL = """
SELECT DISTINCT h.customer_id, d.domain_id
FROM b_acctprod ap
JOIN hub_customer h ON h.export_group_id = 'feed_b' AND h.customer_userid = ap.customer
JOIN hub_domain d ON d.fqdn = ap.name
WHERE ap.status IN ('N', 'M', 'I') AND ap.product IN ('DNREG', 'DNXFR', 'DNNEW')
  AND EXISTS (SELECT 1 FROM b_customer c WHERE c.customer = ap.customer AND c.status IN ('A', 'D'))
"""
