"""Anti joins with the NULL rules of SQL ``NOT EXISTS`` and ``NOT IN``.

Spark's own ``NOT IN`` subquery is correct but always runs as a broadcast
(null-aware hash join, or a nested loop for several columns), which does not
scale to a large target. These forms stay ordinary equi anti joins, so the
planner may sort-merge or broadcast them by measured size, and adaptive
execution can split skewed keys.

``exceptAll``/``subtract`` are not substitutes: they treat NULLs as equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(left: DataFrame, left_keys: Sequence[Column | str], right: DataFrame, right_keys: Sequence[str]):
    if len(left_keys) != len(right_keys) or not left_keys:
        raise ValueError("need the same number of left and right key columns")
    lnames = [f"__l{i}" for i in range(len(left_keys))]
    rnames = [f"__r{i}" for i in range(len(right_keys))]
    lk = left.select("*", *[(F.col(k) if isinstance(k, str) else k).alias(n) for k, n in zip(left_keys, lnames)])
    rk = right.select(*[F.col(k).alias(n) for k, n in zip(right_keys, rnames)])
    return lk, rk, lnames, rnames


def anti_not_exists(left: DataFrame, left_keys: Sequence[Column | str], right: DataFrame,
                    right_keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` with no equal row in ``right`` (correlated NOT EXISTS).

    A NULL key equals nothing, so a left row with a NULL key is always kept.
    """
    lk, rk, ln, rn = _keys(left, left_keys, right, right_keys)
    cond = [F.col(a) == F.col(b) for a, b in zip(ln, rn)]
    return lk.join(rk.distinct(), on=cond, how="left_anti").drop(*ln)


def anti_not_in(left: DataFrame, left_key: Column | str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key is ``NOT IN`` the right column, with SQL NULL rules.

    An empty right side keeps every row. Any NULL on the right keeps none.
    Otherwise a NULL probe is dropped and the rest is a plain anti join.
    Both facts about the right side come from one scalar subquery, evaluated
    once, so the plan has no cross join and no forced broadcast.
    """
    lk, rk, ln, rn = _keys(left, [left_key], right, [right_key])
    stats = rk.select(F.struct(F.count(F.lit(1)).alias("n"),
                               F.count_if(F.col(rn[0]).isNull()).alias("nulls")).alias("s")).scalar()
    kept = lk.join(rk.where(F.col(rn[0]).isNotNull()).distinct(), F.col(ln[0]) == F.col(rn[0]), "left_anti")
    keep = (stats["n"] == 0) | ((stats["nulls"] == 0) & F.col(ln[0]).isNotNull())
    return kept.where(keep).drop(*ln)


def anti_not_in_tuple(left: DataFrame, left_keys: Sequence[Column | str], right: DataFrame,
                      right_keys: Sequence[str], probe_not_null: bool = False) -> DataFrame:
    """Rows of ``left`` whose key tuple is ``NOT IN`` the right tuples, with SQL NULL rules.

    A left row survives only if it differs from every right row in some column
    that is non-NULL on both. The right side is split by which of its key
    columns are NULL (its "pattern"; a handful at most, read with one small
    aggregate). For a right pattern R and a probe whose non-NULL columns are P,
    only the columns C = P & R can differ: if C is empty that probe is
    rejected, else it is rejected when its C values occur among the R rows.
    All C of one R are checked in a single anti join keyed on (C, values),
    NULL-safe on the columns outside C. The right rows are copied only for the patterns that
    probes have, so keys without NULLs cost one copy.

    ``probe_not_null=True`` states that no probe key is NULL (for example ids
    produced by inner joins); then a NULL-free right side is one plain anti join.
    """
    k = len(right_keys)
    lk, rk, ln, rn = _keys(left, left_keys, right, right_keys)
    pattern = sum((F.col(c).isNotNull().cast("int") * (1 << i) for i, c in enumerate(rn)), F.lit(0))
    present = sorted(r[0] for r in rk.select(pattern.alias("p")).distinct().collect())
    out = lk
    if not present:
        return out.drop(*ln)
    probe_mask = sum((F.col(c).isNotNull().cast("int") * (1 << i) for i, c in enumerate(ln)), F.lit(0))
    probes = [(1 << k) - 1] if probe_not_null else [r[0] for r in lk.select(probe_mask.alias("p")).distinct().collect()]
    for r_mask in present:
        rows = rk.where(pattern == r_mask)
        subsets = sorted({p & r_mask for p in probes} - {0})
        # C empty: a probe NULL in every column of R cannot differ from those rows.
        out = out.where((probe_mask.bitwiseAND(F.lit(r_mask))) != 0)
        if not subsets:
            continue
        parts = []
        for c_mask in subsets:
            parts.append(rows.select(F.lit(c_mask).alias("__m"), *[
                (F.col(rn[i]) if c_mask >> i & 1 else F.lit(None).cast(rk.schema[rn[i]].dataType)).alias(rn[i])
                for i in range(k)]).distinct())
        expanded = parts[0]
        for p in parts[1:]:
            expanded = expanded.unionByName(p)
        c_of_probe = probe_mask.bitwiseAND(F.lit(r_mask))
        masked = [F.when(c_of_probe.bitwiseAND(F.lit(1 << i)) != 0, F.col(ln[i])) for i in range(k)]
        mcols = [f"__x{i}" for i in range(k)]
        probe = out.select("*", c_of_probe.alias("__pm"), *[m.alias(n) for m, n in zip(masked, mcols)])
        cond = [F.col("__pm") == F.col("__m")] + [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(mcols, rn)]
        out = probe.join(expanded, on=cond, how="left_anti").drop("__pm", *mcols)
    return out.drop(*ln)
