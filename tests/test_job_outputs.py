"""Jobs that produce new table versions write them where they are told, and
write their reports only after the tables."""

import os

from pyspark.sql import functions as F

from tests import builders as b
from tests.conftest import data_root, rows
from tidemark import schemas
from tidemark.plans import jobs, sync
from tidemark.plans.events import apply_events
from tidemark.settings import DEFAULT

ROOT = data_root("sf0.01")


def test_delta_run_writes_table_then_cursor_and_counts(spark, scratch):
    out = os.path.join(scratch, "delta")
    table = jobs.delta_tasks(spark, ROOT, out)
    report = spark.read.parquet(os.path.join(out, "report")).collect()
    header = spark.read.parquet(os.path.join(ROOT, "snapshots.parquet")) \
        .where(F.col("snap_seq") == DEFAULT.sync_generation).agg(F.max("generated_at")).first()[0]
    kinds = dict(jobs.delta_changes(spark, ROOT).groupBy("kind").count().collect())
    assert len(report) == 1
    assert report[0].cursor == header
    assert (report[0].upserts, report[0].tombstones) == (kinds.get("upsert", 0), kinds.get("tombstone", 0))
    assert rows(table) == rows(spark.read.parquet(os.path.join(out, "tasks")))
    assert table.select("task_id").distinct().count() == table.count()


def test_delta_run_on_an_empty_snapshot_writes_only_the_unchanged_cursor(spark, scratch):
    target = b.mirror(spark, [b.mirror_row("t1")])
    empty = sync.SnapshotInput(b.frame(spark, schemas.SNAPSHOTS, []), b.frame(spark, schemas.SNAPSHOT_TASKS, []))
    out = os.path.join(scratch, "delta")
    run = sync.run_delta_sync(target, empty, b.registry(spark, []), b.projects(spark, []),
                              "2026-01-01T00:00:00+00:00", DEFAULT.today, out)
    assert not run.wrote and run.cursor == "2026-01-01T00:00:00+00:00"
    assert not os.path.exists(os.path.join(out, "tasks"))
    assert rows(spark.read.parquet(os.path.join(out, "report"))) == [("2026-01-01T00:00:00+00:00", 0, 0)]


def test_corrections_and_provisioning_write_their_tables(spark, scratch):
    jobs.bind_boards(spark, ROOT, os.path.join(scratch, "bind"))
    assert spark.read.parquet(os.path.join(scratch, "bind", "tasks")).count() == \
        spark.read.parquet(os.path.join(ROOT, "mirror_tasks.parquet")).count()
    actions = jobs.provision_boards(spark, ROOT, os.path.join(scratch, "prov"))
    registry = spark.read.parquet(os.path.join(scratch, "prov", "registry"))
    entries = spark.read.parquet(os.path.join(ROOT, "board_registry.parquet"))
    appended = actions.where(F.col("action") == "append_binding").count()
    assert registry.count() == entries.count() + appended
    assert registry.select("ord").distinct().count() == registry.count()
    report = spark.read.parquet(os.path.join(scratch, "prov", "report")).first()
    assert report.bindings_appended == appended
    assert report.boards_created == actions.where(F.col("action") == "create_board").count()


def test_registry_gate_fails_only_after_writing_the_whole_report(spark, scratch):
    import pytest

    from tidemark.operators.resolve import RegistryError
    out = os.path.join(scratch, "gate")
    report = jobs.validate_registry(spark, ROOT)
    with pytest.raises(RegistryError):
        jobs.enforce_registry(spark, ROOT, out)
    assert rows(spark.read.parquet(out)) == rows(report)


def test_channel_read_quarantines_invalid_rows(spark, scratch):
    # Made-up listing: a good id, an id with a letter, a 21-digit id and a row without a type.
    root = os.path.join(scratch, "tables")
    b.channels(spark, [
        {"channel_id": "0012", "name": " keep ", "type": 0, "ord": 0},
        {"channel_id": "12a", "name": "bad id", "type": 0, "ord": 1},
        {"channel_id": "1" * 21, "name": "too long", "type": 0, "ord": 2},
        {"channel_id": "77", "name": "no type", "type": None, "ord": 3},
    ]).write.parquet(os.path.join(root, "channels.parquet"))
    out = os.path.join(scratch, "channels")
    read = jobs.read_channels(spark, root, out)
    assert rows(read, "channel_id", "name", "valid") == [
        ("0012", " keep ", True), ("1" * 21, "too long", False), ("12a", "bad id", False), ("77", "no type", False)]
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert rows(quarantine, "channel_id") == [("1" * 21,), ("12a",), ("77",)]


def test_shuffle_partitions_grow_with_the_input():
    from tidemark.session import PARTITION_BYTES, shuffle_partitions_for
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * PARTITION_BYTES + 1) == 101
    assert shuffle_partitions_for(100 * 1024 ** 4) == 100 * 1024 ** 4 // PARTITION_BYTES


def test_event_replay_writes_actions_and_every_reject(spark, scratch):
    table = jobs.apply_events(spark, ROOT, os.path.join(scratch, "events"))
    written = {name: spark.read.parquet(os.path.join(scratch, "events", name)) for name in ("tasks", "actions", "rejects")}
    assert written["tasks"].count() == table.count()
    deliveries = spark.read.parquet(os.path.join(ROOT, "deliveries.parquet")).select("seq")
    told = written["actions"].select("seq").union(written["rejects"].select("seq"))
    assert deliveries.join(told, "seq", "left_anti").isEmpty()
    jobs.parse_deliveries(spark, ROOT, os.path.join(scratch, "parsed"))
    unusable = spark.read.parquet(os.path.join(scratch, "parsed", "rejects"))
    assert unusable.where("reason is null").isEmpty()
    assert unusable.exceptAll(written["rejects"]).isEmpty()


def test_an_operation_without_a_task_id_is_rejected(spark):
    deliveries = b.frame(spark, schemas.DELIVERIES, [b.delivery(1, {"event_type": "upsert", "task_payload": {"name": "no id"}})])
    done = apply_events(b.mirror(spark, []), deliveries, b.registry(spark, []), b.projects(spark, []))
    assert rows(done.rejects) == [(1, "missing_task_id")]
    assert done.actions.isEmpty() and done.table.isEmpty()
