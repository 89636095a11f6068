"""Declared schemas of the source feeds and the hub.

All text is STRING. Times carry no zone (TIMESTAMP_NTZ). Money is DECIMAL(12,2)
because prices are compared with exact zero.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


def _schema(*fields: T.StructField | list[T.StructField]) -> T.StructType:
    flat: list[T.StructField] = []
    for f in fields:
        flat.extend(f if isinstance(f, list) else [f])
    return T.StructType(flat)


LONG, INT, TS = T.LongType(), T.IntegerType(), T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)

# Feed A
USERFILE = _schema(
    _text("export_group_id", "userid", "acct_status", "status", "reseller", "plancode", "wserver",
          "domain", "company", "fname", "lname", "add1", "add2", "city", "state", "country", "zip",
          "phone", "fax", "email"),
    T.StructField("upd_stamp", TS),
)
USER_PRODUCT = _schema(_text("export_group_id", "userid", "acct_code", "virtkey", "status_rec"))
SERVERS = _schema(_text("export_group_id", "group_id", "server", "fqdn", "os", "status_rec"))
GL_REF = _schema(_text("export_group_id", "acct_code", "product_type_desc", "product_family_desc",
                       "product_name", "status_rec"))
DEALERS = _schema(_text("export_group_id", "dealerid"), T.StructField("ppid", LONG), _text("status_rec"))
SUBCHANNELS = _schema(_text("export_group_id"), T.StructField("ppid", LONG),
                      _text("id_channel", "id_subchannel", "pricecode", "status_rec"))
PLAN_PRICES = _schema(_text("export_group_id"), T.StructField("ppid", LONG), _text("pricecode", "plancode"),
                      T.StructField("pr_month", MONEY), _text("status_rec"))

# Feed B
B_SERVER = _schema(_text("server", "domain", "segment", "ip"))
B_CUSTOMER = _schema(_text("customer", "status", "name", "contact", "address1", "address2", "city", "state",
                           "country", "zip", "phone", "fax", "email", "channel"))
B_ACCTPROD = _schema(_text("customer", "account"), T.StructField("recno", LONG),
                     _text("product", "prod_version", "name", "segment", "status"))
B_ACCOUNT = _schema(_text("account", "customer", "server", "status"))
B_ACCTPROD_SH = _schema(T.StructField("recno", LONG), _text("status"))
B_PRODUCT = _schema(_text("product", "prod_version"))

# Hub
CUSTOMER_COLUMNS = ("customer_userid", "export_group_id", "status", "company", "first_name", "last_name",
                    "address1", "address2", "city", "state", "country", "zip", "phone", "fax", "email",
                    "id_channel", "id_subchannel", "reseller")
HUB_CUSTOMER = _schema(T.StructField("customer_id", LONG), _text(*CUSTOMER_COLUMNS), T.StructField("ins_dt", TS))
HUB_CUSTOMER_PRIOR = _schema(T.StructField("customer_id", LONG), _text("customer_userid", "export_group_id", "status", "company", "first_name",
                                                                       "last_name", "address1", "city", "zip", "phone"), T.StructField("ins_dt", TS))
HUB_DOMAIN = _schema(T.StructField("domain_id", LONG), _text("fqdn"))
HUB_SERVER = _schema(T.StructField("server_id", LONG), _text("export_group_id", "server_name", "host_name"),
                     T.StructField("p_function", INT), _text("os"))
HUB_PRODUCT = _schema(T.StructField("product_id", LONG),
                      _text("prod_version", "prod_name", "prod_description", "prod_source", "plan_long_name"))
HUB_CUST_PROD = _schema(T.StructField("customer_id", LONG), T.StructField("product_id", LONG),
                        T.StructField("server_id", LONG))
HUB_CUSTOMER_DOMAIN = _schema(T.StructField("customer_id", LONG), T.StructField("domain_id", LONG))
HUB_CUST_PROD_DOMAIN = _schema(T.StructField("customer_id", LONG), T.StructField("domain_id", LONG),
                               T.StructField("product_id", LONG))

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "userfile": USERFILE, "user_product": USER_PRODUCT, "servers": SERVERS, "gl_ref": GL_REF,
    "dealers": DEALERS, "subchannels": SUBCHANNELS, "plan_prices": PLAN_PRICES,
    "b_server": B_SERVER, "b_customer": B_CUSTOMER, "b_acctprod": B_ACCTPROD,
    "b_account": B_ACCOUNT, "b_acctprod_sh": B_ACCTPROD_SH, "b_product": B_PRODUCT,
}
HUB_SCHEMAS: dict[str, T.StructType] = {
    "hub_customer": HUB_CUSTOMER, "hub_domain": HUB_DOMAIN, "hub_server": HUB_SERVER,
    "hub_product": HUB_PRODUCT, "hub_cust_prod": HUB_CUST_PROD, "hub_customer_domain": HUB_CUSTOMER_DOMAIN,
    "hub_cust_prod_domain": HUB_CUST_PROD_DOMAIN,
}
ALL_SCHEMAS: dict[str, T.StructType] = {**SOURCE_SCHEMAS, **HUB_SCHEMAS, "hub_customer_prior": HUB_CUSTOMER_PRIOR}

# Which surrogate id column each dimension owns.
ID_COLUMNS = {"hub_customer": "customer_id", "hub_domain": "domain_id", "hub_server": "server_id",
              "hub_product": "product_id"}

# The three schemas a snapshot knows by name.
SCHEMA_TABLES: dict[str, tuple[str, ...]] = {
    "feed_a": ("userfile", "user_product", "servers", "gl_ref", "dealers", "subchannels", "plan_prices"),
    "feed_b": ("b_server", "b_customer", "b_acctprod"),
    "hub": ("hub_customer", "hub_domain"),
}
