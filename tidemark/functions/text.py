"""Text and id-list rules of the mirror tables."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Rich-text properties of the mirror hold at most this many characters.
TRUNCATE_LIMIT = 2000
_ELLIPSIS = "..."


def null_to_empty(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def truncate_text(col: Column, limit: int = TRUNCATE_LIMIT) -> Column:
    """Null becomes ''; text over ``limit`` code points keeps the first
    ``limit - 3`` code points followed by '...'."""
    text = null_to_empty(col)
    keep = limit - len(_ELLIPSIS)
    return F.when(F.length(text) > limit,
                  F.concat(F.substring(text, 1, keep), F.lit(_ELLIPSIS))).otherwise(text)


def join_ids(col: Column) -> Column:
    """An id list as one comma-joined string; an empty or missing list is ''."""
    return F.coalesce(F.array_join(col, ","), F.lit(""))


def split_ids(col: Column) -> Column:
    """Parse a typed comma list: split on ',', trim surrounding whitespace
    (tabs included), drop empty parts and re-join with ','.  Null gives ''."""
    parts = F.transform(F.split(F.coalesce(col, F.lit("")), ","),
                        lambda part: F.regexp_replace(part, r"^\s+|\s+$", ""))
    return F.array_join(F.filter(parts, lambda part: part != F.lit("")), ",")


def day_of(col: Column) -> Column:
    """The calendar day of an ISO-8601 instant: its first ten characters, with
    no time-zone conversion.  Text that is not a whole date gives null."""
    day = F.substring(col, 1, 10)
    return F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), day.try_cast("date"))
