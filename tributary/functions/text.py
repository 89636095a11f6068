"""Text rules shared by the loads, as native Column expressions.

The source systems treat an empty string as a missing value, so every rule
that can produce ``''`` (trimming, cutting) turns it into NULL.
Spark's ``trim`` strips only the space character, like the source systems.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col: Column | str) -> Column:
    """``''`` becomes NULL; everything else, spaces included, is kept."""
    return F.nullif(_c(col), F.lit(""))


def trim_blank(col: Column | str) -> Column:
    """Outer spaces removed; an empty or all-space value becomes NULL."""
    return F.nullif(F.trim(_c(col)), F.lit(""))


def norm_key(col: Column | str) -> Column:
    """Lower case, outer spaces removed, empty or blank as NULL: the repaired key form."""
    return F.nullif(F.trim(F.lower(_c(col))), F.lit(""))


def with_norm_keys(df: DataFrame, *cols: str) -> DataFrame:
    """``df`` with these columns in the repaired key form, so that any comparison ignores case and outer spaces."""
    return df.withColumns({c: norm_key(c) for c in cols})


def cut(col: Column | str, length: int, start: int = 1) -> Column:
    """``length`` characters from ``start`` (1-based); an empty result is NULL."""
    return F.nullif(_c(col).substr(F.lit(max(start, 1)), F.lit(length)), F.lit(""))


def find_position(col: Column | str, sub: str = " ", from_end: bool = False) -> Column:
    """1-based position of the first (or last) occurrence of ``sub``, 0 when absent or NULL input."""
    c = _c(col)
    if not from_end:
        return F.instr(c, sub)
    back = F.instr(F.reverse(c), sub[::-1])
    return F.when(back > 0, F.length(c) - back - F.lit(len(sub)) + 2).otherwise(F.lit(0))


def first_space(col: Column | str) -> Column:
    """1-based position of the first space, 0 when there is none."""
    return find_position(col, " ")


def last_space(col: Column | str) -> Column:
    """1-based position of the last space, 0 when there is none."""
    return find_position(col, " ", from_end=True)


def not_like_any(col: Column | str, patterns) -> Column:
    """True when ``col`` matches none of the LIKE patterns; NULL (so the row is dropped) for a NULL value."""
    cond = None
    for p in patterns:
        part = ~_c(col).like(p)
        cond = part if cond is None else cond & part
    return F.lit(True) if cond is None else cond


def split_contact(col: Column | str) -> tuple[Column, Column]:
    """Feed B's name split as the load has always done it.

    First name: the contact up to and including its last space (NULL without a
    space). Last name: the contact from its first space, trimmed, or the whole
    contact when it has no space. So a middle name lands in both parts and the
    first name keeps a trailing space.
    """
    c = blank_to_null(col)
    lp, fp = last_space(c), first_space(c)
    first = F.when(lp > 0, c.substr(F.lit(1), lp))
    last = F.when(fp > 0, F.trim(c.substr(fp, F.length(c)))).otherwise(c)
    return blank_to_null(first), blank_to_null(last)


def split_contact_trimmed(col: Column | str) -> tuple[Column, Column]:
    """Name split at the last space of the trimmed contact, both parts trimmed."""
    c = trim_blank(col)
    lp = last_space(c)
    first = F.when(lp > 0, F.trim(c.substr(F.lit(1), lp - 1)))
    last = F.when(lp > 0, c.substr(lp + 1, F.length(c))).otherwise(c)
    return blank_to_null(first), blank_to_null(last)


def concat_text(*parts: Column | str) -> Column:
    """Concatenation where a NULL part counts as empty and numbers print as text."""
    return F.concat_ws("", *[_c(p).cast("string") for p in parts])


def format_date(col: Column | str, fmt: str = "MM/dd/yyyy") -> Column:
    """Calendar text of a timestamp; the pattern uses Spark letters (``MM`` month, ``mm`` minute)."""
    return F.date_format(_c(col), fmt)


def bytes_to_gib(col: Column | str) -> Column:
    """Bytes divided by 1024 three times."""
    return _c(col).cast("double") / F.lit(1024.0 ** 3)


def ntz(value) -> Column:
    """A zone-free timestamp literal from a Python datetime.

    Built from its text, so the session and process time zones cannot shift it
    (a plain ``lit(datetime)`` is zone-aware and depends on both).
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def changed_on_run_day(updated: Column | str, inserted: Column | str, run_ts) -> Column:
    """Changed after the row was inserted, and on the run's calendar day."""
    u = _c(updated)
    return (u > _c(inserted)) & (F.to_date(u) == F.to_date(ntz(run_ts)))
