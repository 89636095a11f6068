"""Running totals within groups of any size, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window


def running_totals(rows: DataFrame, group: str, order: Sequence[str], totals: dict[str, Column],
                   buckets: int = 4096) -> DataFrame:
    """Add, for each new column of ``totals``, the sum of its expression over the rows before.

    Rows of one ``group`` (an id without NULLs) are ordered by a hash bucket of the
    ``order`` columns, then by these columns. A group is thus spread over ``buckets``
    windows; the buckets' own sums, at most ``buckets`` rows a group, give each window
    its start. The order is pseudorandom but the same in every run. Rows equal in all
    ``order`` columns follow each other in any order.
    """
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (bucketed.groupBy(group, "_bucket").agg(*(F.sum(e).alias(f"_sum_{c}") for c, e in totals.items()))
              .select(group, "_bucket",
                      *(F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_start_{c}") for c in totals)))
    inside = (Window.partitionBy(group, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    numbered = bucketed.select("*", *(F.coalesce(F.sum(e).over(inside), F.lit(0)).alias(f"_in_{c}")
                                      for c, e in totals.items()))
    return (numbered.join(starts, [group, "_bucket"])
            .select(*rows.columns, *((F.col(f"_start_{c}") + F.col(f"_in_{c}")).cast("long").alias(c) for c in totals)))
