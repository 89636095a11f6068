"""Stable surrogate keys for new dimension rows.

Parquet tables have no identity column, ``monotonically_increasing_id`` depends
on partitioning and a global ``row_number`` window runs in one task. Instead:

1. checkpoint the new rows, range-partition them on all their columns (a
   unique tie-breaker splits exact copies, so one hot row cannot fill one
   task) and sort each partition; checkpoint again, so the order is fixed;
2. count rows per partition (one small row per partition);
3. id = start + rows in earlier partitions + position in the partition + 1.

Ids follow the sort order of the row values, so the set of (row, id) pairs
does not depend on how the input was partitioned, and reruns give the same ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.session import scratch_root

_LOW_BITS = (1 << 33) - 1


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest id of a table, 0 for an empty one."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_keys(rows: DataFrame, id_col: str, start: int | Callable[[int], int], order_by: Sequence[str] | None = None,
                num_partitions: int | None = None) -> DataFrame:
    """``rows`` with a new first column ``id_col`` holding start+1, start+2, ... in value order.

    ``start`` may be a function that reserves ids: it gets their number and returns the one before the first.
    """
    spark = rows.sparkSession
    scratch_root(spark)
    cols = list(order_by or rows.columns)
    order = [F.col(c).asc_nulls_first() for c in cols] + [F.col("__tb")]
    # Materialise the rows once: range partitioning reads its input twice (a sampling
    # pass for the bounds, then the shuffle), which must not recompute the upstream plan.
    keyed = rows.checkpoint(eager=True).withColumn("__tb", F.monotonically_increasing_id())
    # Without an explicit count, adaptive execution may merge adjacent small ranges,
    # which keeps the global order that the offsets below rely on.
    ranged = keyed.repartitionByRange(num_partitions, *order) if num_partitions else keyed.repartitionByRange(*order)
    ordered = ranged.sortWithinPartitions(*order).checkpoint(eager=True)
    pos = ordered.withColumn("__pos", F.monotonically_increasing_id())
    part = F.shiftright(F.col("__pos"), 33)
    counts = dict(pos.groupBy(part.alias("p")).count().collect())
    if not counts:
        return rows.select(F.lit(None).cast(T.LongType()).alias(id_col), *rows.columns).limit(0)
    first = start(sum(counts.values())) if callable(start) else start
    last = max(counts)
    before = [0] + list(accumulate(counts.get(p, 0) for p in range(last)))
    offsets = F.array(*[F.lit(int(o)) for o in before])
    new_id = (F.lit(int(first)) + F.element_at(offsets, (part + 1).cast("int"))
              + F.col("__pos").bitwiseAND(F.lit(_LOW_BITS)) + 1)
    return pos.select(new_id.cast(T.LongType()).alias(id_col), *rows.columns)
