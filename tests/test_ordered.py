"""The bucketed scans equal plain per-key windows, on data where one key
holds most rows and buckets are small enough to cut every key many times."""

import random

import pytest
from pyspark.sql import Window, functions as F

from tests.conftest import rows
from tidemark.operators.audit import failure_streaks
from tidemark.operators.ordered import bucket_of, count_before, last_value_before


def _data(spark, seed, n=400):
    rnd = random.Random(seed)
    keys = ["hot"] * 6 + ["k1", "k2", "k3"]
    seqs = rnd.sample(range(n * 5), n)
    data = [(rnd.choice(keys), s, rnd.choice(["upsert", "tombstone", None]), rnd.random() < 0.6) for s in seqs]
    return spark.createDataFrame(data, "key string, seq long, op string, ok boolean")


@pytest.mark.parametrize("seed,width", [(1, 3), (2, 17), (3, 1000)])
def test_count_before_equals_window(spark, seed, width):
    df = _data(spark, seed)
    got = count_before(df, ["key"], ["seq"], F.col("op") == "tombstone", "n", bucket_of("seq", width))
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("n", F.coalesce(F.sum((F.col("op") == "tombstone").cast("long")).over(w), F.lit(0)))
    assert rows(got, "key", "seq", "n") == rows(want, "key", "seq", "n")


@pytest.mark.parametrize("seed,width", [(4, 2), (5, 13), (6, 5000)])
def test_last_value_before_equals_window(spark, seed, width):
    df = _data(spark, seed)
    got = last_value_before(df, ["key"], ["seq"], F.col("op"), "prev", bucket_of("seq", width))
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("prev", F.last("op", ignorenulls=True).over(w))
    assert rows(got, "key", "seq", "prev") == rows(want, "key", "seq", "prev")


def _brute_streaks(data, limit):
    out, state = {}, {}
    for key, seq, _, ok in sorted(data, key=lambda r: r[1]):
        streak, disabled = state.get(key, (0, False))
        streak = 0 if ok else streak + 1
        disabled = disabled or streak >= limit
        state[key] = (streak, disabled)
        out[seq] = (key, seq, streak, disabled)
    return sorted(out.values())


@pytest.mark.parametrize("seed,width", [(7, 3), (8, 11), (9, 4096)])
def test_failure_streaks_equal_a_sequential_fold(spark, seed, width):
    df = _data(spark, seed)
    got = failure_streaks(df.select(F.col("key").alias("endpoint"), "seq", "ok"), 3, bucket_width=width)
    data = [tuple(r) for r in df.collect()]
    assert rows(got, "endpoint", "seq", "streak", "disabled") == _brute_streaks(data, 3)
