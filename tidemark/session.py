"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


# Target bytes of one scan split and of one shuffle partition after adaptive
# coalescing: small enough for a task to sort or aggregate in memory.
PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = PARTITION_BYTES,
                           minimum: int = 8) -> int:
    """A shuffle partition count for jobs over ``input_bytes`` of input.

    It is an upper bound: adaptive execution coalesces small partitions at run
    time toward ``partition_bytes`` and splits skewed ones, so erring high
    costs little while erring low makes tasks spill.
    """
    return max(minimum, -(-int(input_bytes) // partition_bytes))


def build_session(master: str = "local[*]", app_name: str = "tidemark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job relies on.

    On a cluster pass ``shuffle_partitions_for(<input bytes>)``; without a count
    Spark's own setting stays.  Time values
    are rendered by arithmetic, so results do not depend on the session time
    zone, but UTC keeps displayed timestamps unambiguous.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.files.maxPartitionBytes", str(PARTITION_BYTES))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(PARTITION_BYTES))
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Jobs that cut lineage or stage intermediate tables write below it, so a
    lost executor never takes work with it.  The setting is read from the
    session; it is an error to run such a job without one.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
    return value.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tidemark-{label}-{uuid.uuid4().hex}"


def stage(df, label: str):
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    Used where one narrow intermediate feeds several branches of a plan, so
    it is computed once, and where a long lineage should be cut: a lost
    executor then costs only the work after the staged table.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def staged(df, label: str) -> Iterator:
    """``df`` written as by ``stage``, for as long as the block lasts.

    Everything computed from it must be written before the block ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_made(spark, path)
