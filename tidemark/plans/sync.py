"""The three syncs of the mirror: full project refresh, full task refresh and
the incremental task sync.

Each sync is one lazy plan; only its guard (an emptiness check) and the
snapshot header reach the driver before the write.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from tidemark.operators.changes import changed_since, project_changes, tombstone_absent
from tidemark.operators.merge import SET_COLS, merge_replace, merge_upsert
from tidemark.operators.resolve import keep_mapped_tasks, resolve_boards, resolve_channel_slugs
from tidemark.operators.snapshots import (MIRROR_TASK_VALUES, active_boards, declared_boards,
                                          dedupe_snapshot_tasks, task_changes)
from tidemark.schemas import MIRROR_PROJECTS, MIRROR_TASKS
from tidemark.session import stage
from tidemark.settings import DEFAULT, Settings
from tidemark.sources.sinks import write_table

PROJECT_SYNC_COLS = ["Name", "discord_topic", "discord_category_id", "discord_archived", "status"]
TASK_SYNC_COLS = [*MIRROR_TASK_VALUES, "parent_project"]


class EmptyScopeError(RuntimeError):
    """No channel is in scope; syncing would delete every project row."""


def _ordered(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def sync_projects(projects: DataFrame, channels: DataFrame, entries: DataFrame,
                  snapshots: DataFrame | None, snapshot_tasks: DataFrame | None,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Full refresh of the projects table from the channel listing.

    Channels in the projects or archive category are in scope; rows of other
    channels are swept.  A channel's slug is its registry binding, else its
    name when that equals an active board of the snapshot.  The sync writes
    name, topic, category, archived flag and status on every run, and the
    slug only when one resolved; user-owned ``notes`` and ``kanban_task_ids``
    survive.  With no channel in scope the job fails and writes nothing.
    """
    scoped = channels.where(F.col("parent_id").isin(settings.projects_category,
                                                    settings.archive_category))
    if scoped.isEmpty():
        raise EmptyScopeError("no channel in the projects or archive category")
    active = None
    if snapshots is not None and snapshot_tasks is not None:
        gen = settings.sync_generation
        active = active_boards(snapshots.where(F.col("snap_seq") == gen),
                               snapshot_tasks.where(F.col("snap_seq") == gen))
    slugs = resolve_channel_slugs(scoped.select("channel_id", "name"), entries, active)
    changes = project_changes(scoped, slugs, settings)
    changes = changes.withColumn(SET_COLS, F.when(
        F.col("kanban_board_slug").isNotNull(),
        F.array(*[F.lit(c) for c in [*PROJECT_SYNC_COLS, "kanban_board_slug"]]))
        .otherwise(F.array(*[F.lit(c) for c in PROJECT_SYNC_COLS])))
    return _ordered(merge_replace(projects, changes, "discord_channel_id").table, MIRROR_PROJECTS)


@dataclass
class SnapshotInput:
    """One snapshot generation: its shard headers and its tasks."""
    headers: DataFrame
    tasks: DataFrame

    @classmethod
    def generation(cls, snapshots: DataFrame, snapshot_tasks: DataFrame, gen: int) -> "SnapshotInput":
        return cls(snapshots.where(F.col("snap_seq") == gen),
                   snapshot_tasks.where(F.col("snap_seq") == gen))


def board_map(snap: SnapshotInput, entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Registry entries plus active boards of the snapshot bound by project name."""
    return resolve_boards(active_boards(snap.headers, snap.tasks), entries, projects)


def mapped_changes(tasks: DataFrame, bmap: DataFrame) -> DataFrame:
    """Snapshot tasks whose board maps, one per task id (the greatest
    ``(board_slug, shard_id)`` wins), shaped as full mirror rows."""
    mapped = keep_mapped_tasks(tasks, bmap).where("mapped").drop("mapped")
    one = dedupe_snapshot_tasks(mapped, keys=("task_id",), count_as=None)
    return task_changes(one).select("task_id", *TASK_SYNC_COLS)


def backfill_tasks(target: DataFrame, snap: SnapshotInput, entries: DataFrame,
                   projects: DataFrame) -> tuple[DataFrame, bool]:
    """Full refresh of the tasks table from one snapshot.

    Every mapped task is rewritten and every other row is deleted; the sweep
    is not scoped by board.  When the snapshot is empty or nothing in it maps,
    the table is returned unchanged (replacing it with nothing would wipe
    it).  Returns the new table and whether the sync wrote.
    """
    bmap = board_map(snap, entries, projects)
    if snap.tasks.isEmpty():
        return target, False
    any_mapped = snap.tasks.join(bmap.select("board_slug").distinct(),
                                 "board_slug", "left_semi")
    if any_mapped.isEmpty():
        return target, False
    changes = mapped_changes(snap.tasks, bmap)
    merged = merge_replace(target, changes, "task_id", new_defaults={"in_trash": False})
    out = merged.table.withColumn("in_trash", F.lit(False))
    return _ordered(out, MIRROR_TASKS), True


@dataclass
class DeltaResult:
    table: DataFrame      # the whole new tasks table
    changes: DataFrame    # the change set: task_id, kind ('upsert' or 'tombstone'), set_cols, values
    cursor: str | None    # the cursor after this run
    ran: bool             # false when the snapshot was empty


def delta_change_set(target: DataFrame, snap: SnapshotInput, entries: DataFrame, projects: DataFrame,
                     cursor: str | None, today: dt.date,
                     compare: str = "text") -> tuple[DataFrame | None, str | None]:
    """The incremental sync's change set and the cursor after it.

    Upserts: snapshot tasks updated after ``cursor`` whose board maps (all
    values overwritten).  Tombstones: live, unarchived rows on declared
    boards that the snapshot no longer lists anywhere.  The cursor becomes the
    snapshot's ``generated_at``; an empty snapshot gives no change set and
    keeps the cursor.
    """
    if snap.tasks.isEmpty():
        return None, cursor
    header = snap.headers.agg(F.max("generated_at").alias("g")).first()
    bmap = board_map(snap, entries, projects)
    upserts = mapped_changes(changed_since(snap.tasks, cursor, compare), bmap) \
        .withColumn("kind", F.lit("upsert")) \
        .withColumn(SET_COLS, F.array(*[F.lit(c) for c in TASK_SYNC_COLS]))
    absent = tombstone_absent(target, declared_boards(snap.headers), snap.tasks, today)
    tombs = absent.select("task_id", *[F.col(c) for c in TASK_SYNC_COLS]) \
        .withColumn("kind", F.lit("tombstone")) \
        .withColumn(SET_COLS, F.array(F.lit("status"), F.lit("updated_at"), F.lit("latest_summary")))
    return upserts.unionByName(tombs), header.g if header is not None else cursor


def apply_change_set(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change set into the tasks table; new keys start outside the trash."""
    merged = merge_upsert(target, changes.drop("kind"), "task_id", new_defaults={"in_trash": False})
    return _ordered(merged.table, MIRROR_TASKS)


def delta_tasks(target: DataFrame, snap: SnapshotInput, entries: DataFrame, projects: DataFrame,
                cursor: str | None, today: dt.date, compare: str = "text") -> DeltaResult:
    """Incremental sync of the tasks table from one snapshot, as one lazy
    plan (see ``delta_change_set``)."""
    changes, new_cursor = delta_change_set(target, snap, entries, projects, cursor, today, compare)
    if changes is None:
        return DeltaResult(target, target.limit(0), cursor, False)
    return DeltaResult(apply_change_set(target, changes), changes, new_cursor, True)


REPORT_COLS = ["cursor", "upserts", "tombstones"]


@dataclass
class DeltaRun:
    table: DataFrame      # the tasks table after the run, read back from where it was written
    report: DataFrame     # one row: cursor, upserts, tombstones
    cursor: str | None
    wrote: bool


def run_delta_sync(target: DataFrame, snap: SnapshotInput, entries: DataFrame, projects: DataFrame,
                   cursor: str | None, today: dt.date, out: str, compare: str = "text") -> DeltaRun:
    """Run the incremental sync and write its results below ``out``.

    The change set is staged once, since both the merge and the counts read
    it.  The new table goes to ``<out>/tasks``; the report with the new cursor
    and the upsert and tombstone counts goes to ``<out>/report`` only after
    the table is complete, so a run that dies before its report is simply
    run again from the old cursor.  An empty snapshot writes no table and
    reports the cursor unchanged.
    """
    spark = target.sparkSession
    changes, new_cursor = delta_change_set(target, snap, entries, projects, cursor, today, compare)
    if changes is None:
        report = spark.createDataFrame([(cursor, 0, 0)], "cursor string, upserts long, tombstones long")
        write_table(report, f"{out}/report")
        return DeltaRun(target, report, cursor, False)
    staged = stage(changes, "delta-changes")
    write_table(apply_change_set(target, staged), f"{out}/tasks")
    counts = staged.agg(F.count_if(F.col("kind") == "upsert").alias("upserts"),
                        F.count_if(F.col("kind") == "tombstone").alias("tombstones"))
    write_table(counts.select(F.lit(new_cursor).cast("string").alias("cursor"), "upserts", "tombstones"),
                f"{out}/report")
    table = spark.read.schema(MIRROR_TASKS).parquet(f"{out}/tasks")
    return DeltaRun(table, spark.read.parquet(f"{out}/report"), new_cursor, True)
