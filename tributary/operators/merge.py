"""Gated upsert of a dimension without a transactional table format.

Parquet folders cannot be updated in place. The merge says what changes: new
values by id, and rows to add. The caller writes the next state of the target, or
only of those parts of it that hold changed rows, to a new location. Matching
is an equi join on the natural key; updated values replace the target's
columns wholesale (NULLs included); ids and insertion times of matched rows
stay. Unmatched source rows are inserted with new ids. A target row that several
source rows would update is a conflict: it stays as it is, the rest is merged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.keys import assign_keys, max_id
from tributary.session import written


@dataclass
class MergePlan:
    """The pieces of one merge."""

    matched: DataFrame      # (target id, source values) for every key match
    gated: DataFrame        # matches that pass the update gate
    inserts: DataFrame      # unmatched source rows, without ids


def plan_merge(target: DataFrame, source: DataFrame, keys: Sequence[str], id_col: str,
               value_cols: Sequence[str], gate: Callable[[], Column],
               target_gate_cols: Sequence[str] = (), resolve_latest: str | None = None, write: bool = False) -> MergePlan:
    """Match ``source`` to ``target`` on ``keys`` and pick the updates.

    ``gate()`` is evaluated on the joined row, so it may use source columns and
    the target columns named in ``target_gate_cols`` (prefixed ``t_``).
    With ``resolve_latest`` set, the gated row with the greatest value of that
    column applies, and a tie at the top is a conflict; otherwise any second
    gated row for one target row is a conflict.

    ``write`` is for a merge that will be applied: source and target meet once, and the rows that
    update or are new are written, so that no later step reads the whole source again.
    """
    tkeys = target.select(id_col, *keys, *[F.col(c).alias(f"t_{c}") for c in target_gate_cols])
    matched = source.join(tkeys, on=list(keys), how="inner")
    if write:
        met = source.join(tkeys.withColumn("t_held", F.lit(True)), on=list(keys), how="left")
        rows = written(met.where(F.col("t_held").isNull() | gate()), "merge-rows")
        gated, inserts = rows.where("t_held").drop("t_held"), rows.where("t_held is null").select(*source.columns)
    else:
        gated = matched.where(gate())
        inserts = source.join(target.select(*keys).distinct(), on=list(keys), how="left_anti")
    if resolve_latest:
        # Latest gated row per target row: aggregate the maximum, join back on (id, value).
        latest = gated.groupBy(id_col).agg(F.max(resolve_latest).alias(resolve_latest))
        gated = gated.join(latest, on=[id_col, resolve_latest], how="left_semi").select(*gated.columns)
    return MergePlan(matched=matched, gated=gated, inserts=inserts)


def updates_by_target(gated: DataFrame, id_col: str, value_cols: Sequence[str]) -> DataFrame:
    """One row per target row that ``gated`` would update: its id, ``source_rows`` and ``new``, the values of one of them."""
    return gated.groupBy(id_col).agg(F.count(F.lit(1)).alias("source_rows"), F.any_value(F.struct(*value_cols)).alias("new"))


@dataclass
class Changes:
    """What a merge does to its target."""

    updates: DataFrame      # target id, and ``new``: the values that replace the row's own
    inserts: DataFrame      # whole new rows, with ids


def merge_changes(target: DataFrame, plan: MergePlan, id_col: str, value_cols: Sequence[str],
                  insert_values: dict[str, Column], start: int | Callable[[int], int], report: str | None = None) -> Changes:
    """The updates where exactly one gated row applies and brings new values, and the inserts with new ids after ``start``.

    Into the new folder ``report`` go ``conflicts.parquet``, the source rows of all conflicts, and
    ``counts.parquet``, the inserted, updated and conflicting rows.
    """
    # The gated rows (the changes that apply) are written once: the report and the update join then
    # read them instead of re-joining source and target, and few changes need no shuffle of the target.
    gated = written(plan.gated, "gated-rows")
    per_target = updates_by_target(gated, id_col, value_cols)
    new_rows = plan.inserts.select(*[insert_values[c].alias(c) if c in insert_values else F.col(c) for c in target.columns if c != id_col])
    inserts = assign_keys(new_rows, id_col, start).select(*target.columns)
    if report:
        conflicting = per_target.where("source_rows > 1").select(id_col)
        gated.join(conflicting, on=id_col, how="left_semi").write.parquet(f"{report}/conflicts.parquet")
        actions = per_target.select(F.when(F.col("source_rows") == 1, "updated").otherwise("conflicting").alias("action")).unionByName(
            inserts.select(F.lit("inserted").alias("action")))
        counts = actions.agg(*[F.count_if(F.col("action") == a).alias(a) for a in ("inserted", "updated", "conflicting")])
        counts.unpivot([], list(counts.columns), "action", "row_count").write.parquet(f"{report}/counts.parquet")
    old = target.select(id_col, F.struct(*value_cols).alias("old"))
    updates = per_target.where("source_rows = 1").join(old, on=id_col).where(~F.col("new").eqNullSafe(F.col("old"))).select(id_col, "new")
    return Changes(written(updates, "updates"), inserts)


def apply_changes(target: DataFrame, changes: Changes, id_col: str, value_cols: Sequence[str]) -> DataFrame:
    """The next state of ``target``, or of a part of it that holds every row to update."""
    joined = target.join(changes.updates, on=id_col, how="left")
    kept = joined.select(*[
        F.when(F.col("new").isNotNull(), F.col("new")[c]).otherwise(F.col(c)).alias(c) if c in value_cols else F.col(c)
        for c in target.columns])
    return kept.unionByName(changes.inserts)


def apply_merge(target: DataFrame, plan: MergePlan, id_col: str, value_cols: Sequence[str],
                insert_values: dict[str, Column], report: str | None = None) -> DataFrame:
    """The whole next state: target rows, updated where exactly one gated row applies, plus inserts with new ids."""
    changes = merge_changes(target, plan, id_col, value_cols, insert_values, max_id(target, id_col), report)
    return apply_changes(target, changes, id_col, value_cols)
