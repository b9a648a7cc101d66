"""Streams equal their batch jobs however the input is split into files, and
a restart from the checkpoint neither loses nor repeats anything."""

import os
from dataclasses import replace

import duckdb
import pytest

from pyspark.sql import functions as F

from tests.builders import delivery, frame, mirror, mirror_row, projects, registry, task_payload
from tests.conftest import data_root, rows
from tidemark.compare import diff
from tidemark.plans import events as event_plans
from tidemark.reference_sql import reference_sql
from tidemark.schemas import DELIVERIES, MIRROR_TASKS, PUSH_STATE, SNAPSHOT_TASKS, SNAPSHOTS
from tidemark.sources.tables import read_table
from tidemark.streaming import jobs as streams
from tidemark.streaming.versions import TableVersions

ROOT = data_root("sf0.01")


def t(spark, name):
    return read_table(spark, ROOT, name)


def _land(df, folder, column, n_parts):
    """Write ``df`` as ``n_parts`` files in ``column`` order, one folder per part,
    the way a producer lands a log."""
    bounds = df.approxQuantile(column, [i / n_parts for i in range(1, n_parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(n_parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(column) >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(column) < edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))


def test_event_stream_equals_batch_replay_across_a_restart(spark, scratch):
    log, target = t(spark, "deliveries"), t(spark, "mirror_tasks")
    reg, projs = t(spark, "board_registry"), t(spark, "mirror_projects")
    landing = os.path.join(scratch, "landing")
    staged = os.path.join(scratch, "staged")
    _land(log, staged, "seq", 4)
    os.makedirs(landing)
    paths = streams.StreamPaths(os.path.join(scratch, "tables"), os.path.join(scratch, "out"),
                                os.path.join(scratch, "ckpt"))
    source = os.path.join(landing, "*")
    for upto in (2, 4):
        for i in range(upto):
            src, dst = os.path.join(staged, f"part-{i:03d}"), os.path.join(landing, f"part-{i:03d}")
            if not os.path.exists(dst):
                os.symlink(src, dst)
        query = streams.stream_events(spark, source, target, reg, projs, paths, max_files_per_trigger=1)
        query.awaitTermination()
    final, _ = TableVersions(spark, paths.tables, MIRROR_TASKS).latest()
    batch = event_plans.apply_events(target, log, reg, projs).table
    assert rows(final) == rows(batch)


def test_change_stream_emits_nothing_twice_across_a_restart(spark, scratch):
    tasks, state = t(spark, "board_tasks"), t(spark, "push_state")
    staged = os.path.join(scratch, "staged")
    landing = os.path.join(scratch, "landing")
    _land(tasks, staged, "ord", 3)
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "ops"), os.path.join(scratch, "ckpt")
    for upto in (1, 3):
        for i in range(upto):
            dst = os.path.join(landing, f"part-{i:03d}")
            if not os.path.exists(dst):
                os.symlink(os.path.join(staged, f"part-{i:03d}"), dst)
        streams.stream_changes(spark, os.path.join(landing, "*"), state, out, ckpt,
                               max_files_per_trigger=1).awaitTermination()
    got = spark.read.schema(streams.CHANGE_OPS).parquet(out)
    con = duckdb.connect()
    for name in ("board_tasks", "push_state"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{ROOT}/{name}.parquet')")
    want = con.sql(reference_sql("stream_changes")).df()
    problems = diff(got.toPandas(), want, list(streams.CHANGE_OPS.fieldNames()))
    assert not problems, "\n".join(problems)
    assert got.count() == got.select("ord").distinct().count()


def _sequential_deltas(spark, scratch, current, gens, cursor):
    """Apply generations one after another with the batch sync, staging each
    table so the plan stays short."""
    from tidemark.plans.sync import SnapshotInput, delta_tasks
    from tidemark.settings import DEFAULT
    headers, tasks = t(spark, "snapshots"), t(spark, "snapshot_tasks")
    reg, projs = t(spark, "board_registry"), t(spark, "mirror_projects")
    for gen in gens:
        res = delta_tasks(current, SnapshotInput.generation(headers, tasks, gen), reg, projs, cursor,
                          DEFAULT.today)
        path = os.path.join(scratch, f"seq-{gen}")
        res.table.write.parquet(path)
        current, cursor = spark.read.schema(MIRROR_TASKS).parquet(path), res.cursor
    return current, cursor


def _link_parts(staged, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for i in range(upto):
        dst = os.path.join(landing, f"part-{i:03d}")
        if not os.path.exists(dst):
            os.symlink(os.path.join(staged, f"part-{i:03d}"), dst)


def test_snapshot_stream_equals_sequential_deltas_across_a_restart(spark, scratch):
    from tidemark.settings import DEFAULT
    headers, target = t(spark, "snapshots"), t(spark, "mirror_tasks")
    staged, landing = os.path.join(scratch, "staged"), os.path.join(scratch, "landing")
    _land(headers, staged, "snap_seq", 3)
    paths = streams.StreamPaths(os.path.join(scratch, "tables"), os.path.join(scratch, "out"),
                                os.path.join(scratch, "ckpt"))
    for upto in (1, 3):
        _link_parts(staged, landing, upto)
        streams.stream_snapshots(spark, os.path.join(landing, "*"), t(spark, "snapshot_tasks"), target,
                                 t(spark, "board_registry"), t(spark, "mirror_projects"), paths,
                                 DEFAULT.delta_cursor, max_files_per_trigger=1).awaitTermination()
    final, cursor = TableVersions(spark, paths.tables, MIRROR_TASKS).latest()
    gens = sorted(r.snap_seq for r in headers.select("snap_seq").distinct().collect())
    want, want_cursor = _sequential_deltas(spark, scratch, target, gens, DEFAULT.delta_cursor)
    assert cursor == want_cursor
    assert rows(final) == rows(want)


def test_converged_stream_applies_events_then_generations_per_batch(spark, scratch):
    """Each micro-batch takes one file of each log: its events are replayed,
    then its generations act as barriers on the state reached."""
    from tidemark.settings import DEFAULT
    log, headers, target = t(spark, "deliveries"), t(spark, "snapshots"), t(spark, "mirror_tasks")
    reg, projs = t(spark, "board_registry"), t(spark, "mirror_projects")
    _land(log, os.path.join(scratch, "ev-staged"), "seq", 2)
    _land(headers, os.path.join(scratch, "sn-staged"), "snap_seq", 2)
    _link_parts(os.path.join(scratch, "ev-staged"), os.path.join(scratch, "ev"), 2)
    _link_parts(os.path.join(scratch, "sn-staged"), os.path.join(scratch, "sn"), 2)
    paths = streams.StreamPaths(os.path.join(scratch, "tables"), os.path.join(scratch, "out"),
                                os.path.join(scratch, "ckpt"))
    streams.converge_paths(spark, os.path.join(scratch, "ev", "*"), os.path.join(scratch, "sn", "*"),
                           t(spark, "snapshot_tasks"), target, reg, projs, paths, DEFAULT.delta_cursor,
                           max_files_per_trigger=1).awaitTermination()
    final, _ = TableVersions(spark, paths.tables, MIRROR_TASKS).latest()

    current, cursor = target, DEFAULT.delta_cursor
    for i in range(2):
        events = spark.read.parquet(os.path.join(scratch, "ev-staged", f"part-{i:03d}"))
        path = os.path.join(scratch, f"ev-applied-{i}")
        event_plans.apply_events(current, events, reg, projs).table.write.parquet(path)
        current = spark.read.schema(MIRROR_TASKS).parquet(path)
        part = spark.read.parquet(os.path.join(scratch, "sn-staged", f"part-{i:03d}"))
        gens = sorted(r.snap_seq for r in part.select("snap_seq").distinct().collect())
        current, cursor = _sequential_deltas(spark, os.path.join(scratch, f"b{i}"), current, gens, cursor)
    assert rows(final) == rows(current)


def test_table_versions_remember_the_last_commit_and_read_the_log_otherwise(spark, scratch):
    target = t(spark, "mirror_tasks")
    root = os.path.join(scratch, "versions")
    writer = TableVersions(spark, root, MIRROR_TASKS)
    writer.commit(1_000_000, target.limit(3), "c1")
    writer.commit(2_000_000, target.limit(5), "c2")
    table, cursor = writer.latest(before=3_000_000)
    assert (table.count(), cursor) == (5, "c2")
    older, older_cursor = writer.latest(before=2_000_000)
    assert (older.count(), older_cursor) == (3, "c1")
    restarted = TableVersions(spark, root, MIRROR_TASKS)
    table, cursor = restarted.latest()
    assert (table.count(), cursor) == (5, "c2")
    assert TableVersions(spark, os.path.join(scratch, "none"), MIRROR_TASKS).latest() == (None, None)


def test_snapshot_stream_finds_tasks_of_generations_landed_after_it_started(spark, scratch):
    from tidemark.schemas import SNAPSHOT_TASKS
    from tidemark.settings import DEFAULT
    headers, tasks, target = t(spark, "snapshots"), t(spark, "snapshot_tasks"), t(spark, "mirror_tasks")
    gens = sorted(r.snap_seq for r in headers.select("snap_seq").distinct().collect())
    early, late = gens[: len(gens) // 2], gens[len(gens) // 2:]
    tasks_dir = os.path.join(scratch, "snapshot_tasks")
    landing = os.path.join(scratch, "landing")
    paths = streams.StreamPaths(os.path.join(scratch, "tables"), os.path.join(scratch, "out"),
                                os.path.join(scratch, "ckpt"))
    read_tasks = lambda: spark.read.schema(SNAPSHOT_TASKS).parquet(tasks_dir)
    for i, part in enumerate((early, late)):
        tasks.where(F.col("snap_seq").isin(*part)).write.mode("append").parquet(tasks_dir)
        headers.where(F.col("snap_seq").isin(*part)).write.parquet(os.path.join(landing, f"part-{i}"))
        streams.stream_snapshots(spark, os.path.join(landing, "*"), read_tasks, target,
                                 t(spark, "board_registry"), t(spark, "mirror_projects"), paths,
                                 DEFAULT.delta_cursor).awaitTermination()
    final, cursor = TableVersions(spark, paths.tables, MIRROR_TASKS).latest()
    want, want_cursor = _sequential_deltas(spark, scratch, target, gens, DEFAULT.delta_cursor)
    assert cursor == want_cursor
    assert rows(final) == rows(want)


def test_generations_in_pieces_and_late_ones(spark, scratch):
    """A generation landed shard by shard gives the table of one landed whole,
    and an older generation that arrives afterwards changes nothing."""
    from tidemark.settings import DEFAULT
    headers, target = t(spark, "snapshots"), t(spark, "mirror_tasks")
    tasks = t(spark, "snapshot_tasks").where("snap_seq = 2")
    halves = [headers.where("snap_seq = 2"), headers.where("snap_seq = 2").withColumn("shard_id", F.lit("second"))]
    moved = F.when(F.crc32("task_id") % 2 == 0, F.lit("second")).otherwise(F.col("shard_id"))
    tasks = tasks.withColumn("shard_id", moved)
    first = tasks.where("shard_id <> 'second'")
    landing, tasks_dir = os.path.join(scratch, "landing"), os.path.join(scratch, "tasks")
    paths = streams.StreamPaths(*[os.path.join(scratch, p) for p in ("tables", "out", "ckpt")])
    steps = [(halves[0], first), (halves[1], tasks.where("shard_id = 'second'")),
             (headers.where("snap_seq = 1"), t(spark, "snapshot_tasks").where("snap_seq = 1"))]
    for i, (header, part) in enumerate(steps):
        part.write.mode("append").parquet(tasks_dir)
        header.write.parquet(os.path.join(landing, f"part-{i}"))
        streams.stream_snapshots(spark, os.path.join(landing, "*"), lambda: spark.read.parquet(tasks_dir), target,
                                 t(spark, "board_registry"), t(spark, "mirror_projects"), paths,
                                 DEFAULT.delta_cursor).awaitTermination()
    final, cursor = TableVersions(spark, paths.tables, MIRROR_TASKS).latest()
    want, want_cursor = _sequential_deltas(spark, scratch, target, [2], DEFAULT.delta_cursor)
    assert cursor == want_cursor
    assert rows(final) == rows(want)
    assert spark.read.parquet(os.path.join(paths.outputs, "late")).count() == headers.where("snap_seq = 1").count()


def test_a_commit_rewrites_only_touched_buckets_and_old_versions_go(spark, scratch):
    target = t(spark, "mirror_tasks")
    root = os.path.join(scratch, "versions")
    versions = TableVersions(spark, root, MIRROR_TASKS)
    first = versions.commit(1, target, "c1")
    few = target.orderBy("task_id").limit(3)
    buckets = versions.buckets_of(first, few)
    assert 1 <= len(buckets) <= 3 < len(first.homes)
    renamed = versions.read(first, buckets).join(few.select("task_id", F.lit("new").alias("_n")), "task_id", "left")
    changed = renamed.withColumn("Name", F.coalesce("_n", "Name")).drop("_n")
    second = versions.commit(2, changed, "c2", base=first, buckets=buckets)
    assert [b for b, (old, new) in enumerate(zip(first.homes, second.homes)) if old != new] == buckets
    assert len(os.listdir(os.path.join(root, "v=2"))) <= len(buckets) + 2  # and markers
    table, _ = versions.latest()
    assert table.count() == target.count() and table.where("Name = 'new'").count() == 3
    assert versions.forget(before=2) == len(buckets)
    assert rows(versions.read(second)) == rows(table)
    third = versions.commit(3, changed.limit(0), "c3", base=second, buckets=buckets)
    assert versions.read(third, buckets).count() == 0
    assert TableVersions(spark, root, MIRROR_TASKS).latest()[0].count() == versions.read(third).count()


def test_converged_generation_in_two_shards_keeps_tasks_alive(spark, scratch):
    """A task that only the second shard lists is not archived, also with events between the shards."""
    headers = [{"snap_seq": 1, "shard_id": s, "version": 2, "generated_at": "2026-06-01T00:00:00+00:00", "boards": ["alpha", "beta"]}
               for s in ("a", "b")]
    listed = {"name": "n", "status": "todo", "body": "", "parents": [], "children": [],
              "created_at": "2025-01-01T00:00:00+00:00", "updated_at": "2025-01-02T00:00:00+00:00"}
    tasks = [{"snap_seq": 1, "shard_id": "a", "task_id": "stays", "board_slug": "alpha", **listed},
             {"snap_seq": 1, "shard_id": "b", "task_id": "moved", "board_slug": "beta", **listed}]
    start = mirror(spark, [mirror_row(i) for i in ("stays", "moved", "gone", "trashed", "edited")])
    entries = registry(spark, [{"board_slug": b, "channel_id": "1", "required": False, "ord": 1} for b in ("alpha", "beta")])
    projs = projects(spark, [])
    log = [delivery(1, {"event_type": "tombstone", "kanban_id": "trashed"}),
           delivery(2, {"event_type": "upsert", "kanban_id": "edited", "task_payload": task_payload("edited", name="by event")})]
    folders = {n: os.path.join(scratch, n) for n in ("ev", "sn", "tasks")}
    finals = []
    for name, steps in {"pieces": [(0, [], [0]), (1, log, []), (2, [], [1])], "whole": [(0, log, []), (1, [], [0, 1])]}.items():
        here = {n: os.path.join(f, name) for n, f in folders.items()}
        paths = streams.StreamPaths(*[os.path.join(scratch, name, p) for p in ("tables", "out", "ckpt")])
        for step, events, shards in steps:
            frame(spark, DELIVERIES, events).write.parquet(os.path.join(here["ev"], f"part-{step}"))
            frame(spark, SNAPSHOTS, [headers[i] for i in shards]).write.parquet(os.path.join(here["sn"], f"part-{step}"))
            frame(spark, SNAPSHOT_TASKS, [tasks[i] for i in shards]).write.mode("append").parquet(here["tasks"])
            streams.converge_paths(spark, os.path.join(here["ev"], "*"), os.path.join(here["sn"], "*"),
                                   lambda: spark.read.schema(SNAPSHOT_TASKS).parquet(here["tasks"]), start, entries, projs,
                                   paths, "2026-01-01T00:00:00+00:00").awaitTermination()
        finals.append(rows(TableVersions(spark, paths.tables, MIRROR_TASKS).latest()[0]))
    assert finals[0] == finals[1]
    state = {r[0]: (r[3], r[12]) for r in finals[0]}
    assert state == {"stays": ("todo", False), "moved": ("todo", False), "gone": ("archived", False),
                     "trashed": ("todo", True), "edited": ("archived", False)}
