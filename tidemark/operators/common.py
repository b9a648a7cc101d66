"""Small building blocks shared by the operators.

Joins against dimensions (registry, projects, channel listings, per-board
counts) carry no broadcast hint: the planner broadcasts a side only when its
size estimate, an upper bound taken from the files it reads, is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-checks
the real size at run time.  Beyond the threshold the join is shuffled and
skewed keys are split.  Explicit broadcasts are kept for sides bounded by
construction, such as a capped top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str] = (), count_as: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Written as ``max(struct(...))``, an aggregate with a map-side partial
    step, so a key holding a large share of the rows never lands whole in one
    task.  Ties in ``order`` fall to the remaining value columns, which keeps
    the choice deterministic.
    """
    fields = list(dict.fromkeys([*order, *values]))
    aggs = [F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_best.{c}").alias(c) for c in fields]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def live(in_trash: Column | str = "in_trash") -> Column:
    """A mirror row is live while it is not in the trash."""
    col = F.col(in_trash) if isinstance(in_trash, str) else in_trash
    return col.eqNullSafe(False)


def not_archived(status: Column | str = "status") -> Column:
    """Null counts as not archived."""
    col = F.col(status) if isinstance(status, str) else status
    return ~col.eqNullSafe("archived")
