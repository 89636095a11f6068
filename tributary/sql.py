"""Reference SQL of the queries whose result plain SQL can state, by query name.

Each statement is DuckDB SQL over the source and hub tables registered as
views under their own names; the statements live beside the code they check.
Queries with open results (whole-feed runs, audits, matching, estimates,
models) or that fail by design (the literal customer merge on conflicting
rows) have none.
"""

from __future__ import annotations

from tributary.analytics.profile import TOP_ACCOUNTS_BY_PRODUCTS_SQL
from tributary.plans import checks, feed_a, feed_b, reports
from tributary.snapshots import jobs as snapshots
from tributary.sources.userfile import READ_USERFILE_SQL
from tributary.streaming import jobs as streaming


def reference_sql() -> dict[str, str]:
    return {
        "load_a_server": feed_a.LOAD_A_SERVER_SQL,
        "load_a_product": feed_a.LOAD_A_PRODUCT_SQL,
        "load_a_domain_addon": feed_a.LOAD_A_DOMAIN_ADDON_SQL,
        "load_a_domain_addon_repaired": feed_a.LOAD_A_DOMAIN_ADDON_REPAIRED_SQL,
        "load_a_domain_base": feed_a.LOAD_A_DOMAIN_BASE_SQL,
        "load_a_domain_base_repaired": feed_a.LOAD_A_DOMAIN_BASE_REPAIRED_SQL,
        "load_a_domains_chained": feed_a.LOAD_A_DOMAINS_CHAINED_SQL,
        "assign_domain_ids": feed_a.ASSIGN_DOMAIN_IDS_SQL,
        "load_a_customer": feed_a.LOAD_A_CUSTOMER_SQL,
        "customer_change_log": feed_a.CUSTOMER_CHANGE_LOG_SQL,
        "load_a_customer_repaired": feed_a.LOAD_A_CUSTOMER_REPAIRED_SQL,
        "load_a_customer_counts": checks.LOAD_A_CUSTOMER_COUNTS_SQL,
        "merge_key_conflicts": checks.MERGE_KEY_CONFLICTS_SQL,
        "load_a_cust_prod": feed_a.LOAD_A_CUST_PROD_SQL,
        "load_a_customer_domain": feed_a.LOAD_A_CUSTOMER_DOMAIN_SQL,
        "load_a_customer_domain_repaired": feed_a.LOAD_A_CUSTOMER_DOMAIN_REPAIRED_SQL,
        "load_a_cust_prod_domain": feed_a.LOAD_A_CUST_PROD_DOMAIN_SQL,
        "load_b_server": feed_b.LOAD_B_SERVER_SQL,
        "load_b_server_repaired": feed_b.LOAD_B_SERVER_REPAIRED_SQL,
        "load_b_customer": feed_b.LOAD_B_CUSTOMER_SQL,
        "load_b_customer_repaired": feed_b.LOAD_B_CUSTOMER_REPAIRED_SQL,
        "feed_b_customers_blocked": feed_b.FEED_B_CUSTOMERS_BLOCKED_SQL,
        "load_b_product": feed_b.LOAD_B_PRODUCT_SQL,
        "load_b_domain": feed_b.LOAD_B_DOMAIN_SQL,
        "load_b_domain_repaired": feed_b.LOAD_B_DOMAIN_REPAIRED_SQL,
        "load_b_cust_prod": feed_b.LOAD_B_CUST_PROD_SQL,
        "load_b_cust_prod_domain": feed_b.LOAD_B_CUST_PROD_DOMAIN_SQL,
        "load_b_customer_domain": feed_b.LOAD_B_CUSTOMER_DOMAIN_SQL,
        "report_plan_prices": reports.REPORT_PLAN_PRICES_SQL,
        "report_zero_revenue": reports.REPORT_ZERO_REVENUE_SQL,
        "first_zero_revenue_plan": reports.FIRST_ZERO_REVENUE_PLAN_SQL,
        "account_plan_prices": reports.ACCOUNT_PLAN_PRICES_SQL,
        "accounts_without_price": reports.ACCOUNTS_WITHOUT_PRICE_SQL,
        "revenue_by_channel": reports.REVENUE_BY_CHANNEL_SQL,
        "report_channels": reports.REPORT_CHANNELS_SQL,
        "account_channels": reports.ACCOUNT_CHANNELS_SQL,
        "accounts_without_dealer": reports.ACCOUNTS_WITHOUT_DEALER_SQL,
        "unlinked_products": checks.UNLINKED_PRODUCTS_SQL,
        "server_impact": checks.SERVER_IMPACT_SQL,
        "hub_status_drift": checks.HUB_STATUS_DRIFT_SQL,
        "new_accounts_not_in_hub": checks.NEW_ACCOUNTS_NOT_IN_HUB_SQL,
        "hub_domain_duplicates": checks.HUB_DOMAIN_DUPLICATES_SQL,
        "orphan_hub_domains": checks.ORPHAN_HUB_DOMAINS_SQL,
        "source_domain_inventory": checks.SOURCE_DOMAIN_INVENTORY_SQL,
        "read_userfile": READ_USERFILE_SQL,
        "export_snapshot": snapshots.EXPORT_SNAPSHOT_SQL,
        "export_as_of": snapshots.EXPORT_AS_OF_SQL,
        "import_snapshot": snapshots.IMPORT_SNAPSHOT_SQL,
        "import_schemas": snapshots.IMPORT_SCHEMAS_SQL,
        "import_remap": snapshots.IMPORT_REMAP_SQL,
        "restore_replace": snapshots.RESTORE_REPLACE_SQL,
        "expire_snapshots": snapshots.EXPIRE_SNAPSHOTS_SQL,
        "clone_empty": snapshots.CLONE_EMPTY_SQL,
        "stream_new_domains": feed_a.LOAD_A_DOMAIN_ADDON_REPAIRED_SQL,
        "stream_zero_price_alerts": streaming.STREAM_ZERO_PRICE_ALERTS_SQL,
        "stream_account_latest": streaming.STREAM_ACCOUNT_LATEST_SQL,
        "top_accounts_by_products": TOP_ACCOUNTS_BY_PRODUCTS_SQL,
        "group_price_coverage": reports.GROUP_PRICE_COVERAGE_SQL,
        "hub_customer_duplicate_keys": checks.HUB_CUSTOMER_DUPLICATE_KEYS_SQL,
        "missed_customer_updates": checks.MISSED_CUSTOMER_UPDATES_SQL,
    }
