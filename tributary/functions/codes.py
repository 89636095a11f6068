"""Code tables and classification rules of feed B, as ordered CASE chains.

Rules are plain data (ordered pairs); the functions turn them into one native
``CASE WHEN`` expression, so they run inside generated code, not in Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host names that stand for "no real host": the server's own name is used instead.
PLACEHOLDER_HOSTS = ("shared.example.net", "pool1.example.net", "lb-07", "na-host")

# Operating system from the segment text: first case-sensitive substring match wins,
# in the order the feed B load has always tested them. 'ss' comes first, so it also
# catches every 'mssql' segment.
OS_RULES = (("ss", "SS"), ("mssql", "W"), ("mysql", "L"), ("oracle", "L"), ("windows", "W"),
            ("freebsd", "F"), ("solaris", "S"), ("linux", "L"))
# The repaired order: the same rules with 'ss' tested last.
OS_RULES_REPAIRED = OS_RULES[1:] + OS_RULES[:1]

# Sales channel code of a feed B customer -> hub channel (case-sensitive).
CHANNEL_MAP = {
    "web": "retail", "web2": "retail",
    "oemco": "oem", "white": "oem",
    "agency": "reseller", "partner": "reseller", "hostco": "reseller",
    "infoline": "reseller", "staff": "reseller", "resale": "reseller",
}
# Customers whose channel is always 'oem', whatever their code.
OEM_CUSTOMERS = ("0000000003", "0000000004")


def host_fallback(domain: Column, server: Column, placeholders: Iterable[str] = PLACEHOLDER_HOSTS) -> Column:
    """The server's own name when the domain is missing or a placeholder, else the domain."""
    return F.when(domain.isNull() | domain.isin(*placeholders), server).otherwise(domain)


def classify_patterns(col: Column, rules: Sequence[tuple[str, str]] = OS_RULES, default: str = "na") -> Column:
    """Value of the first rule whose text occurs in ``col``; ``default`` for no match or NULL."""
    expr = None
    for needle, value in rules:
        cond = col.contains(needle)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def map_codes(col: Column, mapping: Mapping[str, str] = CHANNEL_MAP, default: str = "na",
              override_key: Column | None = None, overrides: Iterable[str] = OEM_CUSTOMERS,
              override_value: str = "oem") -> Column:
    """Nested code lookup: an override list first, then the code map, else ``default``."""
    expr = None
    if override_key is not None:
        expr = F.when(override_key.isin(*overrides), F.lit(override_value))
    for code, value in mapping.items():
        cond = col.eqNullSafe(F.lit(code))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
