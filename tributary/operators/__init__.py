from tributary.operators.anti import anti_not_exists, anti_not_in, anti_not_in_tuple
from tributary.operators.keys import assign_keys, max_id
from tributary.operators.merge import Changes, apply_changes, apply_merge, merge_changes, plan_merge, updates_by_target
from tributary.operators.ordered import sort_key, take_until
from tributary.operators.sets import append_rows, insert_missing, union_distinct

__all__ = [
    "Changes", "merge_changes",
    "anti_not_exists", "anti_not_in", "anti_not_in_tuple", "append_rows", "apply_changes", "apply_merge",
    "assign_keys", "insert_missing", "max_id", "plan_merge", "sort_key", "take_until", "union_distinct", "updates_by_target",
]
