"""tributary: incremental integration of two source feeds into one hub, on Spark.

The library is a set of DataFrame functions:

* ``functions``  - column rules (key normalisation, name splitting, code maps).
* ``operators``  - relational building blocks Spark lacks as one call:
  NULL-aware anti joins, gated upserts, stable surrogate keys, early stop.
* ``sources``    - declared table schemas, table roots, a second (remote) source.
* ``plans``      - the feed loads, the whole-feed runner with its audit, reports
  and data-quality checks.
* ``snapshots``  - export, restore, remap and retention of whole schemas.
* ``streaming``  - Structured Streaming forms of three loads.
* ``analytics``  - profiling, clustering, matching and a deactivation model.
"""

__all__ = ["analytics", "functions", "operators", "plans", "snapshots", "sources", "streaming"]
