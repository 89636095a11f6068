from tributary.functions.codes import classify_patterns, host_fallback, map_codes
from tributary.functions.text import (
    blank_to_null, bytes_to_gib, changed_on_run_day, concat_text, cut, find_position, first_space, format_date,
    last_space, norm_key, not_like_any, ntz, split_contact, split_contact_trimmed, trim_blank,
    with_norm_keys,
)

__all__ = [
    "blank_to_null", "bytes_to_gib", "changed_on_run_day", "classify_patterns", "concat_text", "cut", "find_position",
    "first_space", "format_date", "host_fallback", "last_space", "map_codes", "norm_key", "not_like_any", "ntz",
    "split_contact", "split_contact_trimmed", "trim_blank", "with_norm_keys",
]
