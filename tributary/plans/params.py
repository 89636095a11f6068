"""Run parameters of the feed loads and reports.

Site-specific literals (tenant groups, feed tag, code lists) are parameters,
so one code base serves any deployment; the defaults describe the feeds this
library was built for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class FeedParams:
    run_ts: dt.datetime = dt.datetime(2025, 6, 30, 18, 0, 0)
    # Feed B rows live in the hub under this group name.
    feed_b_tag: str = "feed_b"
    # Tenant groups whose add-on products are linked.
    active_groups: tuple[str, ...] = ("eg101", "eg102", "eg103", "eg104", "eg105")
    # Catalogue family and hub description that mark domain products.
    domain_family: str = "Domain Products"
    domain_description: str = "domain name"
    # Feed B product codes of domain registrations; the three-way links also accept renewals and privacy.
    b_domain_codes: tuple[str, ...] = ("DNREG", "DNXFR", "DNNEW")
    b_link_codes: tuple[str, ...] = ("DNREG", "DNXFR", "DNNEW", "DNREN", "DNPRV")
    # Feed B product statuses that count as live, and customer statuses that count as current.
    b_live_status: tuple[str, ...] = ("N", "M", "I")
    b_customer_status: tuple[str, ...] = ("A", "D")
    # The feed B house account, never loaded as a customer.
    b_excluded_customer: str = "house01"
    # Feed B segments that are monitoring or test products.
    b_skip_segments: tuple[str, ...] = ("%mon", "%test%")
    # Plan-price report scope.
    report_group: str = "eg101"
    report_prefix: str = "w"


DEFAULT = FeedParams()
