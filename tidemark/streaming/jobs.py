"""The four streams: events, snapshots, both paths converged, and per-task
change suppression."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tidemark.operators.changes import ABSENT_SUMMARY
from tidemark.operators.ordered import bucket_of, count_before, last_value_before
from tidemark.operators.outbox import CLOSED
from tidemark.operators.snapshots import normalize_tasks
from tidemark.plans.events import replay_ops, shaped_ops
from tidemark.plans.sync import SnapshotInput, apply_change_set, delta_change_set
from tidemark.schemas import BOARD_TASKS, DELIVERIES, MIRROR_TASKS, PUSH_STATE, SNAPSHOTS
from tidemark.session import staged
from tidemark.settings import DEFAULT, Settings
from tidemark.streaming.versions import TableVersions, Version

# Versions written by one micro-batch are numbered batch_id * STEP + step, so
# a batch that applies several snapshot generations still commits in order.
STEP = 1_000_000


# A table a stream reads alongside its source: a DataFrame, whose file listing
# is fixed when it is created, or a callable that reads the table again, so
# each micro-batch sees the files landed since the stream started.
TableSource = DataFrame | Callable[[], DataFrame]


def _fresh(source: TableSource) -> DataFrame:
    return source() if callable(source) else source


@dataclass
class StreamPaths:
    """Where a stream keeps its state: committed table versions, side outputs
    and the streaming checkpoint.  All three belong on shared storage."""
    tables: str
    outputs: str
    checkpoint: str


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


def _start(versions: TableVersions, initial: DataFrame, batch_id: int, cursor: str | None = None) -> Version:
    """The version that a batch starts from; before the first batch, ``initial`` is written as version -1."""
    return versions.find(before=batch_id * STEP) or versions.commit(-1, initial, cursor)


def _apply_event_batch(batch: DataFrame, batch_id: int, versions: TableVersions, current: Version,
                       entries: TableSource, projects: TableSource, paths: StreamPaths,
                       settings: Settings) -> Version:
    """Replay a batch onto the buckets of the tasks that it names."""
    ops, rejects = shaped_ops(batch, _fresh(entries), _fresh(projects), settings)
    with staged(ops, "event-ops") as ops:
        buckets = versions.buckets_of(current, ops.where(F.col("task_id") != ""))
        res = replay_ops(versions.read(current, buckets), ops, rejects, settings)
        (res.actions.select("seq", "pos", "task_id", "op", "action")
         .write.mode("overwrite").parquet(f"{paths.outputs}/actions/batch={batch_id}"))
        res.rejects.write.mode("overwrite").parquet(f"{paths.outputs}/rejects/batch={batch_id}")
        return versions.commit(batch_id * STEP, res.table, current.cursor, base=current, buckets=buckets)


def stream_events(spark: SparkSession, deliveries: str, initial: DataFrame, entries: TableSource,
                  projects: TableSource, paths: StreamPaths, settings: Settings = DEFAULT,
                  available_now: bool = True, max_files_per_trigger: int | None = None,
                  interval: str | None = None):
    """Keep the tasks table current from the delivery log as it lands.

    Every micro-batch is replayed onto the last committed version with the
    batch job, so the final table equals one replay of the whole log however
    the files are batched, and across restarts.  Returns the started query.
    """
    reader = spark.readStream.schema(DELIVERIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = reader.parquet(deliveries)
    versions = TableVersions(spark, paths.tables, MIRROR_TASKS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = _start(versions, initial, batch_id)
        _apply_event_batch(batch, batch_id, versions, current, entries, projects, paths, settings)
        versions.forget(before=current.number)

    writer = log.writeStream.foreachBatch(apply).option("checkpointLocation", paths.checkpoint)
    return _trigger(writer, available_now, interval).start()


# What an absence tombstone overwrites, kept to undo it.
ARCHIVED_VALUES = ("status", "updated_at", "latest_summary")
# What tells whether a task is absent from a snapshot.
SOUGHT = ("task_id", "board_slug", "status", "in_trash")
ARCHIVED = T.StructType([T.StructField("task_id", T.StringType()), *[MIRROR_TASKS[c] for c in ARCHIVED_VALUES],
                         T.StructField("archived_on", T.DateType())])


def _without_archiving(current: DataFrame, archived: DataFrame) -> DataFrame:
    """``current`` with the tasks of ``archived`` as they were before, unless something has changed them since."""
    old = archived.select("task_id", F.col("archived_on"), *[F.col(c).alias(f"_old_{c}") for c in ARCHIVED_VALUES])
    untouched = (F.col("archived_on").isNotNull() & (F.col("status") == "archived")
                 & (F.col("updated_at") == F.col("archived_on")) & (F.col("latest_summary") == ABSENT_SUMMARY))
    restored = {c: F.when(untouched, F.col(f"_old_{c}")).otherwise(F.col(c)) for c in ARCHIVED_VALUES}
    joined = current.join(old, "task_id", "left")
    return joined.select(*[restored.get(c, F.col(c)).alias(c) for c in current.columns])


def _apply_generation(version: int, gen: int, snap: SnapshotInput, versions: TableVersions, current: Version,
                      cursor: str | None, undo: DataFrame | None, entries: DataFrame, projects: DataFrame,
                      record: str, today: dt.date) -> Version:
    """Apply one generation as an incremental sync, rewriting the buckets of the tasks that change.

    ``undo`` lists what an earlier, incomplete application of the generation archived. What this one archives is
    written to ``record`` first.
    """
    def before(buckets: list[int] | None = None) -> DataFrame:
        rows = versions.read(current, buckets)
        return rows if undo is None else _without_archiving(rows, undo)

    # Tombstones set three columns, so all other values of the table can stay out of the search for absent tasks.
    held = before().select(*[F.col(f.name) if f.name in SOUGHT else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in MIRROR_TASKS.fields])
    changes, new_cursor = delta_change_set(held, snap, entries, projects, cursor, today)
    if changes is None:
        return versions.commit(version, versions.read(current, []), cursor, gen, base=current, buckets=[])
    with staged(changes, "generation-changes") as changes:
        gone = changes.where(F.col("kind") == "tombstone").select("task_id", F.col("updated_at").alias("archived_on"))
        (before(versions.buckets_of(current, gone)).select("task_id", *ARCHIVED_VALUES).join(gone, "task_id")
         .write.mode("overwrite").parquet(record))
        buckets = versions.buckets_of(current, changes, *([] if undo is None else [undo]))
        table = apply_change_set(versions.dealt(current, before(buckets)), versions.dealt(current, changes))
        return versions.commit(version, table, new_cursor, gen, base=current, buckets=buckets, dealt=True)


def _apply_snapshot_headers(headers: DataFrame, landed: TableSource, paths: StreamPaths, batch_id: int,
                            versions: TableVersions, current: Version, snapshot_tasks: TableSource,
                            entries: TableSource, projects: TableSource, settings: Settings,
                            first_step: int = 0) -> Version:
    """Apply the generations that ``headers`` belong to, with all their shards
    that have ``landed``.

    When more shards of the newest generation arrive, it is applied again with
    the cursor that preceded it, after undoing what its first shards archived
    for want of the others; so tasks that only the later shards list stay
    alive.  Headers of older generations change nothing and are written to
    ``<outputs>/late``.
    """
    gens = [r.snap_seq for r in headers.select("snap_seq").distinct().orderBy("snap_seq").collect()]
    snapshot_tasks, entries, projects, landed = (_fresh(s) for s in (snapshot_tasks, entries, projects, landed))
    applied, preceding = versions.last_generation(before=batch_id * STEP + first_step)
    if applied is not None and gens and gens[0] < applied.snap_seq:
        late = headers.where(F.col("snap_seq") < applied.snap_seq)
        late.write.mode("overwrite").parquet(f"{paths.outputs}/late/batch={batch_id}")
        gens = [gen for gen in gens if gen >= applied.snap_seq]
    record = f"{paths.outputs}/archived/version="
    for step, gen in enumerate(gens, start=first_step):
        again = applied is not None and gen == applied.snap_seq
        undo = None
        if again and applied.cursor != preceding:  # an empty generation archives nothing and leaves the cursor
            undo = headers.sparkSession.read.schema(ARCHIVED).parquet(f"{record}{applied.number}")
        snap = SnapshotInput(landed.where(F.col("snap_seq") == gen), snapshot_tasks.where(F.col("snap_seq") == gen))
        version = batch_id * STEP + step
        current = _apply_generation(version, gen, snap, versions, current, preceding if again else current.cursor,
                                    undo, entries, projects, f"{record}{version}", settings.today)
    return current


def stream_snapshots(spark: SparkSession, snapshots: str, snapshot_tasks: TableSource, initial: DataFrame,
                     entries: TableSource, projects: TableSource, paths: StreamPaths,
                     initial_cursor: str | None, settings: Settings = DEFAULT,
                     available_now: bool = True, max_files_per_trigger: int | None = None,
                     interval: str | None = None):
    """Apply arriving snapshot generations, in ``snap_seq`` order, as
    incremental syncs.  The cursor is committed with each table version, so
    a restart continues from the last applied generation.  A generation may
    arrive in pieces; one that arrives after a newer one is set aside.

    Pass ``snapshot_tasks`` (and the registry and projects) as callables that
    read the table: they are read again for every micro-batch, so the tasks
    of a generation that lands after the stream started are found."""
    reader = spark.readStream.schema(SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    headers = reader.parquet(snapshots)
    versions = TableVersions(spark, paths.tables, MIRROR_TASKS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = _start(versions, initial, batch_id, initial_cursor)
        _apply_snapshot_headers(batch, lambda: spark.read.schema(SNAPSHOTS).parquet(snapshots), paths, batch_id,
                                versions, current, snapshot_tasks, entries, projects, settings)
        versions.forget(before=current.number)

    writer = headers.writeStream.foreachBatch(apply).option("checkpointLocation", paths.checkpoint)
    return _trigger(writer, available_now, interval).start()


def converge_paths(spark: SparkSession, deliveries: str, snapshots: str, snapshot_tasks: TableSource,
                   initial: DataFrame, entries: TableSource, projects: TableSource, paths: StreamPaths,
                   initial_cursor: str | None, settings: Settings = DEFAULT,
                   available_now: bool = True, max_files_per_trigger: int | None = None,
                   interval: str | None = None):
    """Feed the event log and snapshot generations into one tasks table.

    Both logs are read as one stream.  Within a micro-batch the events are
    replayed first, then each arriving generation is applied as an
    incremental sync: a snapshot is a barrier that archives what the events
    missed, against the state reached at that point.
    """
    def reader(schema):
        r = spark.readStream.schema(schema)
        return r.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else r

    ev = reader(DELIVERIES).parquet(deliveries).select(
        F.lit("delivery").alias("kind"), F.struct(*DELIVERIES.fieldNames()).alias("delivery"),
        F.lit(None).cast(SNAPSHOTS).alias("snapshot"))
    sn = reader(SNAPSHOTS).parquet(snapshots).select(
        F.lit("snapshot").alias("kind"), F.lit(None).cast(DELIVERIES).alias("delivery"),
        F.struct(*SNAPSHOTS.fieldNames()).alias("snapshot"))
    arrivals = ev.unionByName(sn)
    versions = TableVersions(spark, paths.tables, MIRROR_TASKS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            events = batch.where(F.col("kind") == "delivery").select("delivery.*")
            headers = batch.where(F.col("kind") == "snapshot").select("snapshot.*")
            start = current = _start(versions, initial, batch_id, initial_cursor)
            if not events.isEmpty():
                current = _apply_event_batch(events, batch_id, versions, current, entries, projects, paths, settings)
            if not headers.isEmpty():
                _apply_snapshot_headers(headers, lambda: spark.read.schema(SNAPSHOTS).parquet(snapshots), paths,
                                        batch_id, versions, current, snapshot_tasks, entries, projects, settings,
                                        first_step=1)
            versions.forget(before=start.number)
        finally:
            batch.unpersist()

    writer = arrivals.writeStream.foreachBatch(apply).option("checkpointLocation", paths.checkpoint)
    return _trigger(writer, available_now, interval).start()


CHANGE_OPS = T.StructType([
    T.StructField("task_id", T.StringType()), T.StructField("ord", T.LongType()),
    T.StructField("op", T.StringType()), T.StructField("updated_at", T.StringType()),
])

def change_ops(tasks: DataFrame, state: DataFrame, settings: Settings = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """The operations that a batch of raw board rows asks for, and the push state of its tasks after it.

    Rows of a task follow each other by ``ord``.  A closed one emits a tombstone
    unless one was sent before; any other emits an upsert when its
    ``updated_at`` differs from the value last pushed.  What was last pushed is
    the ``updated_at`` of the row before (none after a closed one), and the
    tombstoned flag is set by the first closed row for good, so no row needs
    the outcome of the one before it.  ``state`` has the push state of the
    tasks before the batch.
    """
    rows = normalize_tasks(tasks, settings.now).select(
        "task_id", "ord", F.col("status").isin(*CLOSED).alias("closed"), "updated_at").where(F.col("task_id").isNotNull())
    bucket = bucket_of("ord", settings.scan_bucket)
    previous = F.struct("closed", "updated_at")
    scanned = last_value_before(rows, ["task_id"], ["ord"], previous, "_before", bucket)
    scanned = count_before(scanned, ["task_id"], ["ord"], F.col("closed"), "_gone", bucket)
    old = state.select("task_id", F.col("updated_at").alias("_pushed"), F.coalesce("tombstoned", F.lit(False)).alias("_tombstoned"))
    known = scanned.join(old, "task_id", "left")
    pushed = F.when(F.col("_before").isNull(), F.col("_pushed")).when(~F.col("_before.closed"), F.col("_before.updated_at"))
    tombstoned = (F.col("_gone") > 0) | F.coalesce("_tombstoned", F.lit(False))
    due = F.when(F.col("closed"), ~tombstoned).otherwise(~F.col("updated_at").eqNullSafe(pushed) | pushed.isNull())
    ops = known.where(due).select("task_id", "ord", F.when(F.col("closed"), "tombstone").otherwise("upsert").alias("op"),
                                  F.when(~F.col("closed"), F.col("updated_at")).alias("updated_at"))
    last = rows.groupBy("task_id").agg(F.max(F.struct("ord", "closed", "updated_at")).alias("_last"), F.max("closed").alias("_any"))
    after = last.join(old, "task_id", "left").select(
        "task_id", F.when(~F.col("_last.closed"), F.col("_last.updated_at")).alias("updated_at"),
        (F.col("_any") | F.coalesce("_tombstoned", F.lit(False))).alias("tombstoned"))
    return ops, after


def stream_changes(spark: SparkSession, board_tasks: str, push_state: DataFrame, output: str,
                   checkpoint: str, settings: Settings = DEFAULT, available_now: bool = True,
                   max_files_per_trigger: int | None = None, interval: str | None = None):
    """Emit per-task upsert and tombstone ops from the raw board stream to
    ``<output>/batch=<id>``.

    The push state, seeded by ``push_state``, is a table in hash buckets below
    the checkpoint.  A batch rewrites only the buckets of its tasks, after its
    ops are written, and a replayed batch starts from the same state and writes
    the same ops again, so a restart neither loses nor repeats any.
    """
    reader = spark.readStream.schema(BOARD_TASKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    versions = TableVersions(spark, f"{checkpoint}/push_state", PUSH_STATE)

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = _start(versions, push_state, batch_id)
        buckets = versions.buckets_of(current, batch.select(F.col("id").alias("task_id")).where(F.col("id").isNotNull()))
        state = versions.read(current, buckets)
        ops, after = change_ops(batch, state, settings)
        ops.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        kept = state.join(after.select("task_id"), "task_id", "left_anti")
        versions.commit(batch_id * STEP, kept.unionByName(after), base=current, buckets=buckets)
        versions.forget(before=current.number)

    writer = reader.parquet(board_tasks).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()
