"""Skew-safe ordered scans.

A plain window ``partitionBy(key).orderBy(...)`` sends every row of a key to
one task.  When one key (a large board, an endpoint, a hot task id) holds a
large share of the rows, that task holds it whole.  The scans here split each
key's rows into buckets of the order column, scan each ``(key, bucket)``
locally, and carry the state across buckets through a small per-bucket
summary that is itself scanned by key.  The summary has one row per non-empty
bucket, so even a key holding a third of all rows contributes only
``rows / bucket_width`` summary rows.

With many short keys the summary is nearly as long as the input, so it is
merge-joined: the planner judges it by the size of compressed files and
would otherwise broadcast it.

``bucket`` is a Column giving each row's bucket; it must be non-decreasing in
the order, e.g. ``floor(seq / width)`` over a unique arrival sequence.  Keys
must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

_B = "_scan_bucket"


def bucket_of(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width))


def count_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], cond: Column,
                 out: str, bucket: Column) -> DataFrame:
    """Add ``out``: the number of earlier rows of the same key where ``cond``
    holds.  With ``cond = lit(True)`` it is the 0-based rank of the row."""
    return sum_before(df, keys, order, F.coalesce(cond, F.lit(False)), out, bucket)


def sum_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
               out: str, bucket: Column) -> DataFrame:
    """Add ``out``: the sum of a whole number ``value`` over the earlier rows of the same key."""
    keys = list(keys)
    flagged = df.withColumn(_B, bucket).withColumn("_scan_hit", value.cast("long"))
    local_w = (Window.partitionBy(*keys, _B).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = flagged.withColumn("_scan_local", F.coalesce(F.sum("_scan_hit").over(local_w), F.lit(0)))
    summary = flagged.groupBy(*keys, _B).agg(F.sum("_scan_hit").alias("_scan_total"))
    carry_w = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, _B, F.coalesce(F.sum("_scan_total").over(carry_w),
                                                   F.lit(0)).alias("_scan_carry"))
    return (local.join(summary.hint("merge"), [*keys, _B], "left")
            .withColumn(out, (F.col("_scan_local") + F.col("_scan_carry")).cast("long"))
            .drop(_B, "_scan_hit", "_scan_local", "_scan_carry"))


def last_value_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                      out: str, bucket: Column) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among earlier rows of the same
    key (null if none).  With a never-null value it is ``lag(value, 1)``."""
    keys = list(keys)
    marked = df.withColumn(_B, bucket).withColumn("_scan_v", value)
    local_w = (Window.partitionBy(*keys, _B).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = marked.withColumn("_scan_local", F.last("_scan_v", ignorenulls=True).over(local_w))
    ordering = F.struct(*[F.col(c) for c in order])
    # max_by skips rows whose ordering is null, so only non-null values count;
    # every bucket still gets a summary row.
    per_bucket = (marked.groupBy(*keys, _B)
                  .agg(F.max_by("_scan_v", F.when(F.col("_scan_v").isNotNull(), ordering))
                       .alias("_scan_blast")))
    carry_w = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, _B, F.last("_scan_blast", ignorenulls=True).over(carry_w)
                                .alias("_scan_carry"))
    return (local.join(carried.hint("merge"), [*keys, _B], "left")
            .withColumn(out, F.coalesce(F.col("_scan_local"), F.col("_scan_carry")))
            .drop(_B, "_scan_v", "_scan_local", "_scan_carry"))
