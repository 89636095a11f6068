"""Early stop over an ordered result, without collecting it.

A cursor loop that stops at the first row meeting a condition returns the
rows before that row, and the row itself. As a set operation: find the
smallest sort key among rows meeting the condition (one aggregate, run once
as a scalar subquery), then keep rows whose key is smaller, plus one copy of
a row at that key. No global sort and no single-task window is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_key(order_by: Sequence[tuple[str, bool]]) -> Column:
    """A struct that compares like ``ORDER BY c1, c2, ...`` ascending.

    Each item is (column, nulls_first). A NULL rank field in front of each value
    places NULLs explicitly, so struct comparison never meets a NULL.
    """
    fields = []
    for i, (c, nulls_first) in enumerate(order_by):
        rank = F.when(F.col(c).isNull(), F.lit(0 if nulls_first else 2)).otherwise(F.lit(1))
        fields.append(F.struct(rank.alias("n"), F.col(c).alias("v")).alias(f"k{i}"))
    return F.struct(*fields)


def take_until(df: DataFrame, stop: Column, order_by: Sequence[tuple[str, bool]],
               flag: str = "is_offender") -> DataFrame:
    """Rows before the first row (by ``order_by``) where ``stop`` holds, plus that row flagged.

    A NULL ``stop`` does not stop. Without a stopping row every row is returned
    with ``flag`` false.
    """
    keyed = df.withColumn("__k", sort_key(order_by)).withColumn("__stop", F.coalesce(stop, F.lit(False)))
    first = keyed.where("__stop").select(F.min("__k")).scalar()
    before = keyed.where(first.isNull() | (F.col("__k") < first)).select(*df.columns, F.lit(False).alias(flag))
    at = (keyed.where(F.col("__stop") & (F.col("__k") == first)).select(*df.columns).limit(1)
          .select("*", F.lit(True).alias(flag)))
    return before.unionByName(at)
