"""Laws of the jobs over the test tables: re-running a sync changes nothing,
keys stay unique, signed output verifies, replay does not depend on how the
log is split, and exports read back to what was written."""

import json

from pyspark.sql import functions as F

from tests.conftest import data_root, rows
from tidemark.operators import events, outbox, resolve, snapshots
from tidemark.plans import events as event_plans
from tidemark.plans import jobs, publish, sync
from tidemark.settings import DEFAULT
from tidemark.sources.tables import read_table

ROOT = data_root("sf0.01")


def t(spark, name):
    return read_table(spark, ROOT, name)


def _freeze(spark, df):
    return spark.createDataFrame(df.collect(), df.schema)


def test_sync_projects_is_idempotent(spark):
    args = [t(spark, n) for n in ("channels", "board_registry", "snapshots", "snapshot_tasks")]
    once = _freeze(spark, sync.sync_projects(t(spark, "mirror_projects"), *args))
    twice = sync.sync_projects(once, *args)
    assert rows(once) == rows(twice)
    assert once.count() == once.select("discord_channel_id").distinct().count()


def test_backfill_is_idempotent_and_keys_unique(spark):
    snap = sync.SnapshotInput.generation(t(spark, "snapshots"), t(spark, "snapshot_tasks"), 1)
    reg, projs = t(spark, "board_registry"), t(spark, "mirror_projects")
    once, wrote = sync.backfill_tasks(t(spark, "mirror_tasks"), snap, reg, projs)
    once = _freeze(spark, once)
    twice, _ = sync.backfill_tasks(once, snap, reg, projs)
    assert wrote and rows(once) == rows(twice)
    assert once.count() == once.select("task_id").distinct().count()


def test_delta_rerun_from_its_cursor_changes_nothing(spark):
    snap = sync.SnapshotInput.generation(t(spark, "snapshots"), t(spark, "snapshot_tasks"), 1)
    reg, projs = t(spark, "board_registry"), t(spark, "mirror_projects")
    first = sync.delta_tasks(t(spark, "mirror_tasks"), snap, reg, projs, DEFAULT.delta_cursor, DEFAULT.today)
    table = _freeze(spark, first.table)
    second = sync.delta_tasks(table, snap, reg, projs, first.cursor, DEFAULT.today)
    # Tasks stamped after the snapshot's own time pass the cursor again; they
    # rewrite the values they already hold, and nothing is archived twice.
    assert second.changes.where(F.col("kind") == "tombstone").count() == 0
    assert rows(second.table) == rows(table)
    assert table.count() == table.select("task_id").distinct().count()


def test_user_owned_project_columns_survive(spark):
    projs = t(spark, "mirror_projects")
    out = jobs.sync_projects(spark, ROOT)
    kept = out.join(projs.select("discord_channel_id", F.col("notes").alias("_n"),
                                 F.col("kanban_task_ids").alias("_k")), "discord_channel_id")
    assert kept.where(~F.col("notes").eqNullSafe(F.col("_n")) | ~F.col("kanban_task_ids").eqNullSafe(F.col("_k"))).count() == 0


def test_mapped_plus_unmapped_is_the_input(spark):
    out = jobs.keep_mapped_tasks(spark, ROOT)
    assert out.count() == t(spark, "snapshot_tasks").count()
    assert out.where("mapped").where(F.col("parent_project").isNull()).count() == 0


def test_signed_outbox_verifies_and_parses_back(spark):
    signed = jobs.sign_outbox(spark, ROOT)
    as_log = signed.select(F.lit("outbox").alias("endpoint"), F.col("ord").alias("seq"),
                           F.col("kanban_id").alias("delivery_id"),
                           F.create_map(F.lit(DEFAULT.signature_header), F.col("signature")).alias("headers"),
                           "raw_body")
    verified = events.verify_deliveries(as_log)
    assert verified.where(F.col("auth_error").isNotNull()).count() == 0
    parsed = events.parse_deliveries(verified)
    assert parsed.rejects.count() == 0
    back = parsed.ops.select("seq", "task_id", "board_slug", "op")
    want = signed.select(F.col("ord").alias("seq"), F.col("kanban_id").alias("task_id"), "board_slug",
                         F.lit("tombstone").alias("op"))
    assert rows(back) == rows(want)
    for r in signed.limit(20).collect():
        body = json.loads(bytes(r.raw_body))
        assert body == {"event_type": "tombstone", "kanban_id": r.kanban_id, "board_slug": r.board_slug}


def test_publisher_bulk_envelopes_are_accepted_by_the_replay(spark):
    tasks = jobs.build_snapshot(spark, ROOT)
    box = publish.publish_changes(tasks, t(spark, "push_state"))
    log = box.envelopes.select(F.lit("outbox").alias("endpoint"),
                               F.monotonically_increasing_id().alias("seq"),
                               "delivery_id", "headers", "raw_body")
    verified = events.verify_deliveries(log)
    assert verified.where(F.col("auth_error").isNotNull()).count() == 0
    parsed = events.parse_deliveries(verified)
    assert parsed.rejects.count() == 0
    sent = box.envelopes.select(F.explode("task_ids")).count()
    assert parsed.ops.count() == sent


def test_replay_does_not_depend_on_how_the_log_is_split(spark):
    target, log = t(spark, "mirror_tasks"), t(spark, "deliveries")
    reg, projs = t(spark, "board_registry"), t(spark, "mirror_projects")
    whole = event_plans.apply_events(target, log, reg, projs)
    seqs = sorted(r.seq for r in log.select("seq").collect())
    cuts = [seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3]]
    current = target
    for lo, hi in [(None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None)]:
        part = log
        if lo is not None:
            part = part.where(F.col("seq") >= lo)
        if hi is not None:
            part = part.where(F.col("seq") < hi)
        current = _freeze(spark, event_plans.apply_events(current, part, reg, projs).table)
    assert rows(current) == rows(whole.table)


def test_snapshot_export_round_trips(spark, scratch):
    built = publish.build_snapshot(t(spark, "board_tasks"), t(spark, "task_links"), t(spark, "task_runs"))
    path = publish.write_snapshot(built, f"{scratch}/export")
    docs, tasks = publish.read_exported_snapshot(spark, path)
    fields = publish.SNAPSHOT_TASK_FIELDS
    assert rows(tasks, *fields) == rows(built.tasks, *fields)
    assert docs.where(F.size("tasks") > 1).count() == 0
    declared = docs.select(F.explode("boards").alias("board_slug")).distinct()
    assert rows(declared) == rows(built.boards)
    assert docs.select("generated_at").distinct().count() == 1



def test_an_export_without_its_marker_is_refused(spark, scratch):
    import os

    import pytest
    # A made-up export whose writer never committed: one document, no _SUCCESS marker.
    folder = os.path.join(scratch, "partial")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000.json"), "w") as handle:
        handle.write(json.dumps({"version": 2, "boards": ["alpha"], "board": None,
                                 "generated_at": "2026-11-20T06:00:00+00:00", "tasks": []}) + "\n")
    with pytest.raises(publish.IncompleteExportError):
        publish.read_exported_snapshot(spark, folder)

def test_guarded_write_refuses_its_own_input(spark, scratch):
    import pytest
    from tidemark.sources.sinks import UnsafeWriteError, write_table
    path = f"{scratch}/table"
    t(spark, "push_state").write.parquet(path)
    again = spark.read.parquet(path)
    with pytest.raises(UnsafeWriteError):
        write_table(again, path, mode="overwrite")
    write_table(again, f"{scratch}/table-v2")
    assert spark.read.parquet(f"{scratch}/table-v2").count() == again.count()


def test_outbox_roundtrip_accepts_every_envelope_and_flags_tampering(spark):
    got = jobs.outbox_roundtrip(spark, ROOT)
    assert got.count() == jobs.publish_changes(spark, ROOT).count() > 0
    bad = got.where(F.col("auth_error").isNotNull() | F.col("reason").isNotNull()
                    | ~F.col("tasks_match") | (F.col("n_ops") != F.col("n_tasks")))
    assert bad.count() == 0
    # Made-up tampering: one body gains a byte after signing, one loses its signature header.
    tasks = publish.build_snapshot(
        read_table(spark, data_root("odd"), "board_tasks"), read_table(spark, data_root("odd"), "task_links"),
        read_table(spark, data_root("odd"), "task_runs")).tasks
    env = publish.publish_changes(tasks, read_table(spark, data_root("odd"), "push_state")).envelopes
    first, second = [r.delivery_id for r in env.orderBy("delivery_id").limit(2).collect()]
    tampered = (env.withColumn("raw_body", F.when(F.col("delivery_id") == first,
                                                  F.concat("raw_body", F.lit(b" "))).otherwise(F.col("raw_body")))
                .withColumn("headers", F.when(F.col("delivery_id") == second,
                                              F.map_filter("headers", lambda k, v: ~k.startswith("x-kanban")))
                            .otherwise(F.col("headers"))))
    out = {r.delivery_id: r for r in publish.outbox_roundtrip(tampered).collect()}
    assert out[first].auth_error == "mismatch" and out[first].tasks_match
    assert out[second].auth_error == "malformed"
    assert sum(r.auth_error is None for r in out.values()) == len(out) - 2
