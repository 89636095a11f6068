"""Plan-price and channel reports over feed A.

The price report joins each current account to its dealer, the dealer's
partner-program subchannel and the plan price of that subchannel's price
code. All joins are raw equality on small, fixed-size price tables; the
planner broadcasts them by their measured size and streams the account table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions import blank_to_null, concat_text, ntz
from tributary.operators import take_until
from tributary.plans.params import DEFAULT, FeedParams

A = "A"
REPORT_COLUMNS = ["export_group_id", "userid", "plancode", "reseller", "pr_month", "line"]


def _active(df: DataFrame) -> DataFrame:
    return df.where(F.col("status_rec") == A)


def priced_accounts(userfile: DataFrame, dealers: DataFrame, subchannels: DataFrame,
                    plan_prices: DataFrame) -> DataFrame:
    """Accounts with acct_status 'A' joined to active dealer, subchannel and price rows."""
    u = userfile.where(F.col("acct_status") == A).select("export_group_id", "userid", "plancode", "reseller")
    d = _active(dealers).select("export_group_id", F.col("dealerid").alias("reseller"), "ppid")
    s = _active(subchannels).select("export_group_id", "ppid", "pricecode", "id_channel")
    p = _active(plan_prices).select("export_group_id", "ppid", "pricecode", "plancode", "pr_month")
    return (u.join(d, on=["export_group_id", "reseller"]).join(s, on=["export_group_id", "ppid"])
            .join(p, on=["export_group_id", "ppid", "pricecode", "plancode"]))


def with_line(df: DataFrame) -> DataFrame:
    """The printable report line: 'group - userid,plancode,price'; a missing price prints empty."""
    line = concat_text("export_group_id", F.lit(" - "), "userid", F.lit(","), "plancode", F.lit(","),
                       F.col("pr_month").cast(T.DecimalType(12, 2)))
    return df.select("export_group_id", "userid", "plancode", "reseller", "pr_month", line.alias("line"))


def account_plan_prices(userfile: DataFrame, dealers: DataFrame, subchannels: DataFrame,
                        plan_prices: DataFrame) -> DataFrame:
    """The plan-price report over every group and account."""
    return with_line(priced_accounts(userfile, dealers, subchannels, plan_prices))


def report_plan_prices(userfile: DataFrame, dealers: DataFrame, subchannels: DataFrame, plan_prices: DataFrame,
                       params: FeedParams = DEFAULT) -> DataFrame:
    """The plan-price report for one group and a case-sensitive userid prefix."""
    u = userfile.where((F.col("export_group_id") == params.report_group)
                       & F.col("userid").startswith(params.report_prefix))
    return with_line(priced_accounts(u, dealers, subchannels, plan_prices))


def report_zero_revenue(report: DataFrame) -> DataFrame:
    """Report rows whose monthly price is exactly zero; a missing price is not flagged."""
    return report.where(F.col("pr_month") == F.lit(0).cast(T.DecimalType(12, 2)))


def first_zero_revenue_plan(report: DataFrame) -> DataFrame:
    """The report up to its first zero-price row in (userid, plancode, reseller, price) order."""
    order = [("userid", True), ("plancode", True), ("reseller", True), ("pr_month", True)]
    return take_until(report, F.col("pr_month") == F.lit(0).cast(T.DecimalType(12, 2)), order)


def revenue_by_channel(userfile: DataFrame, dealers: DataFrame, subchannels: DataFrame,
                       plan_prices: DataFrame) -> DataFrame:
    """Monthly revenue, accounts and free accounts per tenant group and sales channel.

    An account's plan counts once, however often its row is repeated. A missing price adds nothing.
    """
    channel = blank_to_null(F.lower("id_channel")).alias("id_channel")
    plans = (priced_accounts(userfile, dealers, subchannels, plan_prices)
             .groupBy("export_group_id", channel, "userid", "ppid", "plancode").agg(F.max("pr_month").alias("pr_month")))
    accounts = plans.groupBy("export_group_id", "id_channel", "userid").agg(
        F.sum("pr_month").alias("revenue"), F.coalesce(F.bool_or(F.col("pr_month") == 0), F.lit(False)).alias("free"))
    return accounts.groupBy("export_group_id", "id_channel").agg(
        F.count("userid").alias("accounts"), F.count_if(F.col("free") & F.col("userid").isNotNull()).alias("free_accounts"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(T.DecimalType(22, 2)).alias("monthly_revenue"))


def report_channels(subchannels: DataFrame, run_ts: dt.datetime = DEFAULT.run_ts) -> DataFrame:
    """Distinct sales channels of all subchannel rows, with the run date."""
    return subchannels.select("id_channel").distinct().select(
        "id_channel", ntz(run_ts).alias("run_date"))


def accounts_without_price(userfile: DataFrame, dealers: DataFrame, subchannels: DataFrame,
                           plan_prices: DataFrame) -> DataFrame:
    """Accounts with an active dealer and subchannel but no active price for their plan."""
    u = userfile.where(F.col("acct_status") == A).select("export_group_id", "userid", "plancode", "reseller")
    d = _active(dealers).select("export_group_id", F.col("dealerid").alias("reseller"), "ppid")
    s = _active(subchannels).select("export_group_id", "ppid", "pricecode")
    p = _active(plan_prices).select("export_group_id", "ppid", "pricecode", "plancode")
    reached = u.join(d, on=["export_group_id", "reseller"]).join(s, on=["export_group_id", "ppid"])
    keys = ["export_group_id", "ppid", "pricecode", "plancode"]
    cond = [reached[k] == p[k] for k in keys]
    return (reached.join(p, on=cond, how="left_anti")
            .select("export_group_id", "userid", "plancode", "ppid").distinct())


def _current_accounts(userfile: DataFrame) -> DataFrame:
    return userfile.where((F.col("acct_status") == A) & (F.col("status") == A))


def account_channels(userfile: DataFrame, dealers: DataFrame, subchannels: DataFrame) -> DataFrame:
    """Channel, subchannel and price code of every current account, via dealer and partner program."""
    u = _current_accounts(userfile).select("export_group_id", "userid", "reseller")
    d = _active(dealers).select("export_group_id", F.col("dealerid").alias("reseller"), "ppid")
    s = _active(subchannels).select("export_group_id", "ppid", "id_channel", "id_subchannel", "pricecode")
    return (u.join(d, on=["export_group_id", "reseller"]).join(s, on=["export_group_id", "ppid"])
            .select("export_group_id", "userid", "reseller", "ppid", "id_channel", "id_subchannel", "pricecode")
            .distinct())


def accounts_without_dealer(userfile: DataFrame, dealers: DataFrame, subchannels: DataFrame) -> DataFrame:
    """Current accounts with no path to an active subchannel, and why: no dealer, or no subchannel."""
    u = _current_accounts(userfile).select("export_group_id", "userid", "reseller").distinct()
    d = _active(dealers).select("export_group_id", F.col("dealerid").alias("reseller"), "ppid")
    s = _active(subchannels).select("export_group_id", "ppid").distinct()
    has_dealer = d.select("export_group_id", "reseller").distinct().withColumn("__d", F.lit(True))
    has_path = (d.join(s, on=["export_group_id", "ppid"], how="left_semi")
                .select("export_group_id", "reseller").distinct())
    missing = u.join(has_path, on=["export_group_id", "reseller"], how="left_anti")
    return (missing.join(has_dealer, on=["export_group_id", "reseller"], how="left")
            .select("export_group_id", "userid", "reseller",
                    F.when(F.col("__d"), F.lit("no_subchannel")).otherwise(F.lit("no_dealer")).alias("reason")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PRICED_SQL = """
SELECT u.export_group_id, u.userid, u.plancode, u.reseller, p.pr_month,
       concat_ws('', u.export_group_id, ' - ', u.userid, ',', u.plancode, ',', CAST(p.pr_month AS VARCHAR)) AS line
FROM userfile u
JOIN dealers d ON d.export_group_id = u.export_group_id AND d.dealerid = u.reseller AND d.status_rec = 'A'
JOIN subchannels s ON s.export_group_id = u.export_group_id AND s.ppid = d.ppid AND s.status_rec = 'A'
JOIN plan_prices p ON p.export_group_id = u.export_group_id AND p.ppid = d.ppid AND p.pricecode = s.pricecode
                  AND p.plancode = u.plancode AND p.status_rec = 'A'
WHERE u.acct_status = 'A'
"""

ACCOUNT_PLAN_PRICES_SQL = _PRICED_SQL

REVENUE_BY_CHANNEL_SQL = """
WITH plans AS (
  SELECT DISTINCT u.export_group_id, nullif(lower(s.id_channel), '') AS id_channel, u.userid, d.ppid, u.plancode, p.pr_month
  FROM userfile u
  JOIN dealers d ON d.export_group_id = u.export_group_id AND d.dealerid = u.reseller AND d.status_rec = 'A'
  JOIN subchannels s ON s.export_group_id = u.export_group_id AND s.ppid = d.ppid AND s.status_rec = 'A'
  JOIN plan_prices p ON p.export_group_id = u.export_group_id AND p.ppid = d.ppid AND p.pricecode = s.pricecode
                    AND p.plancode = u.plancode AND p.status_rec = 'A'
  WHERE u.acct_status = 'A')
SELECT export_group_id, id_channel, count(DISTINCT userid) AS accounts,
       count(DISTINCT userid) FILTER (WHERE pr_month = 0) AS free_accounts,
       CAST(coalesce(sum(pr_month), 0) AS DECIMAL(22, 2)) AS monthly_revenue
FROM plans GROUP BY export_group_id, id_channel
"""

REPORT_PLAN_PRICES_SQL = _PRICED_SQL + " AND u.export_group_id = 'eg101' AND u.userid LIKE 'w%'\n"

REPORT_ZERO_REVENUE_SQL = f"SELECT * FROM ({REPORT_PLAN_PRICES_SQL}) r WHERE pr_month = 0\n"

FIRST_ZERO_REVENUE_PLAN_SQL = f"""
WITH o AS (
  SELECT *, row_number() OVER (ORDER BY userid NULLS FIRST, plancode NULLS FIRST, reseller NULLS FIRST,
                                        pr_month NULLS FIRST) AS rn
  FROM ({REPORT_PLAN_PRICES_SQL}) r),
k AS (SELECT min(rn) AS k FROM o WHERE pr_month = 0)
SELECT export_group_id, userid, plancode, reseller, pr_month, line, coalesce(rn = k.k, false) AS is_offender
FROM o, k WHERE k.k IS NULL OR rn <= k.k
"""

REPORT_CHANNELS_SQL = """
SELECT DISTINCT id_channel, TIMESTAMP '2025-06-30 18:00:00' AS run_date FROM subchannels
"""

ACCOUNTS_WITHOUT_PRICE_SQL = """
SELECT DISTINCT u.export_group_id, u.userid, u.plancode, d.ppid
FROM userfile u
JOIN dealers d ON d.export_group_id = u.export_group_id AND d.dealerid = u.reseller AND d.status_rec = 'A'
JOIN subchannels s ON s.export_group_id = u.export_group_id AND s.ppid = d.ppid AND s.status_rec = 'A'
WHERE u.acct_status = 'A' AND NOT EXISTS (
  SELECT 1 FROM plan_prices p WHERE p.export_group_id = u.export_group_id AND p.ppid = d.ppid
    AND p.pricecode = s.pricecode AND p.plancode = u.plancode AND p.status_rec = 'A')
"""

ACCOUNT_CHANNELS_SQL = """
SELECT DISTINCT u.export_group_id, u.userid, u.reseller, d.ppid, s.id_channel, s.id_subchannel, s.pricecode
FROM userfile u
JOIN dealers d ON d.export_group_id = u.export_group_id AND d.dealerid = u.reseller AND d.status_rec = 'A'
JOIN subchannels s ON s.export_group_id = u.export_group_id AND s.ppid = d.ppid AND s.status_rec = 'A'
WHERE u.acct_status = 'A' AND u.status = 'A'
"""

ACCOUNTS_WITHOUT_DEALER_SQL = """
SELECT DISTINCT u.export_group_id, u.userid, u.reseller,
       CASE WHEN EXISTS (SELECT 1 FROM dealers d WHERE d.export_group_id = u.export_group_id
                         AND d.dealerid = u.reseller AND d.status_rec = 'A')
            THEN 'no_subchannel' ELSE 'no_dealer' END AS reason
FROM userfile u
WHERE u.acct_status = 'A' AND u.status = 'A' AND NOT EXISTS (
  SELECT 1 FROM dealers d JOIN subchannels s ON s.export_group_id = d.export_group_id AND s.ppid = d.ppid
  WHERE d.export_group_id = u.export_group_id AND d.dealerid = u.reseller AND d.status_rec = 'A'
    AND s.status_rec = 'A')
"""


def group_price_coverage(userfile: DataFrame, dealers: DataFrame, subchannels: DataFrame,
                         plan_prices: DataFrame) -> DataFrame:
    """Per tenant group: accounts with acct_status 'A', split into priced, unpriced and unreachable.

    An account is priced when any of its rows finds an active price, unpriced
    when none does but a row reaches an active subchannel, and without a path
    otherwise. All aggregates, so the result is one row per group.
    """
    u = userfile.where(F.col("acct_status") == A).select("export_group_id", "userid", "plancode", "reseller")
    d = _active(dealers).select("export_group_id", F.col("dealerid").alias("reseller"), "ppid")
    s = _active(subchannels).select("export_group_id", "ppid", "pricecode")
    p = _active(plan_prices).select("export_group_id", "ppid", "pricecode", "plancode").distinct() \
        .withColumn("__priced", F.lit(2))
    reached = (u.join(d, on=["export_group_id", "reseller"], how="left")
               .join(s.withColumn("__path", F.lit(1)), on=["export_group_id", "ppid"], how="left")
               .join(p, on=["export_group_id", "ppid", "pricecode", "plancode"], how="left"))
    level = F.greatest(F.coalesce("__priced", F.lit(0)), F.coalesce("__path", F.lit(0)))
    per_account = reached.groupBy("export_group_id", "userid").agg(F.max(level).alias("level"))
    return per_account.groupBy("export_group_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("level") == 2).alias("priced"),
        F.count_if(F.col("level") == 1).alias("unpriced"), F.count_if(F.col("level") == 0).alias("no_path"))


GROUP_PRICE_COVERAGE_SQL = """
WITH r AS (
  SELECT u.export_group_id, u.userid,
         CASE WHEN p.plancode IS NOT NULL THEN 2 WHEN s.ppid IS NOT NULL THEN 1 ELSE 0 END AS level
  FROM userfile u
  LEFT JOIN dealers d ON d.export_group_id = u.export_group_id AND d.dealerid = u.reseller AND d.status_rec = 'A'
  LEFT JOIN subchannels s ON s.export_group_id = u.export_group_id AND s.ppid = d.ppid AND s.status_rec = 'A'
  LEFT JOIN (SELECT DISTINCT export_group_id, ppid, pricecode, plancode FROM plan_prices WHERE status_rec = 'A') p
    ON p.export_group_id = u.export_group_id AND p.ppid = d.ppid AND p.pricecode = s.pricecode
   AND p.plancode = u.plancode
  WHERE u.acct_status = 'A'),
a AS (SELECT export_group_id, userid, max(level) AS level FROM r GROUP BY export_group_id, userid)
SELECT export_group_id, count(*) AS accounts, count(*) FILTER (WHERE level = 2) AS priced,
       count(*) FILTER (WHERE level = 1) AS unpriced, count(*) FILTER (WHERE level = 0) AS no_path
FROM a GROUP BY export_group_id
"""
