"""Set-shaped helpers used by the loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """SQL ``UNION``: positional union with duplicates removed (NULLs compare equal)."""
    return reduce(lambda a, b: a.union(b), dfs).distinct()


def append_rows(target_schema: T.StructType, rows: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rows shaped as the target: mapped columns by name, unlisted columns NULL."""
    mapping = mapping or {}
    cols = []
    for f in target_schema.fields:
        src = mapping.get(f.name, f.name)
        cols.append((F.col(src) if src in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name))
    return rows.select(*cols)




def insert_missing(target: DataFrame, candidates: DataFrame, keys: list[tuple[str, str]], id_col: str | None = None,
                   null_rule: str = "not_exists") -> DataFrame:
    """Distinct candidates whose key is absent from the target, with new ids when ``id_col`` is given.

    ``keys`` pairs candidate columns with target columns. ``null_rule`` picks
    the NULL semantics of the absence test: 'not_exists' (a NULL key is never
    found, so it is inserted) or 'not_in' (SQL NOT IN: a NULL in the target
    blocks everything, a NULL candidate is dropped unless the target is empty).
    """
    from tributary.operators.anti import anti_not_exists, anti_not_in_tuple
    from tributary.operators.keys import assign_keys, max_id

    cand_cols = [c for c, _ in keys]
    target_cols = [t for _, t in keys]
    rows = candidates.distinct()
    if null_rule == "not_in":
        rows = anti_not_in_tuple(rows, cand_cols, target, target_cols)
    elif null_rule == "not_exists":
        rows = anti_not_exists(rows, cand_cols, target, target_cols)
    else:
        raise ValueError(f"unknown null rule {null_rule!r}")
    if id_col is None:
        return rows
    return assign_keys(rows, id_col, max_id(target, id_col))
