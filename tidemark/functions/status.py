"""Status rules of raw board tasks and garbage-collected snapshot tasks."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Raw board statuses that the mirror folds into 'todo'; every other value,
# even an unknown spelling, passes through unchanged.
TODO_ALIASES = ("ready", "triage")

# Summary given to a garbage-collected task that carries none.
GC_SUMMARY = "tombstoned: kanban gc"


def map_raw_status(col: Column) -> Column:
    return F.when(col.isin(*TODO_ALIASES), F.lit("todo")).otherwise(col)


def gc_status(status: Column, gcd: Column) -> Column:
    """A task whose garbage-collected flag is exactly true is archived."""
    return F.when(gcd.eqNullSafe(True), F.lit("archived")).otherwise(status)


def gc_summary(summary: Column, gcd: Column) -> Column:
    empty = summary.isNull() | (summary == F.lit(""))
    return F.when(gcd.eqNullSafe(True) & empty, F.lit(GC_SUMMARY)).otherwise(summary)
