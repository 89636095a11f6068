"""Structured Streaming forms of three loads.

Each stream reads arriving rows of one source table from a folder, keeps its
progress (and any per-key state) in a checkpoint, and writes idempotently:
either through the exactly-once file sink, or per micro-batch into a folder
named by the batch id, which a replayed batch overwrites. A stopped stream
restarted with the same checkpoint neither loses nor repeats output.
"""

from tributary.streaming.accounts import account_latest_state, start_account_latest
from tributary.streaming.alerts import start_zero_price_alerts
from tributary.streaming.domains import new_domain_rows, start_new_domains
from tributary.streaming.source import stored_table_stream, table_stream

__all__ = ["account_latest_state", "new_domain_rows", "start_account_latest", "start_new_domains",
           "start_zero_price_alerts", "stored_table_stream", "table_stream"]
