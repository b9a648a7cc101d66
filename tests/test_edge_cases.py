"""Behaviours at the edges, each on a few hand-built rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from tests.conftest import rows
from tidemark import schemas
from tidemark.operators import audit, events, outbox, resolve, snapshots
from tidemark.operators.outbox import advance_cursors
from tidemark.plans import events as event_plans
from tidemark.plans import publish, sync
from tidemark.settings import Settings
from tidemark.sources import registry as reg_source

TODAY = dt.date(2026, 12, 1)


def test_declared_boards_v1_and_empty_v2(spark):
    heads = b.frame(spark, schemas.SNAPSHOTS, [
        {"snap_seq": 1, "shard_id": "s1", "version": 1, "generated_at": "g", "board": "a"},
        {"snap_seq": 2, "shard_id": "s2", "version": 2, "generated_at": "g", "board": "a", "boards": []},
        {"snap_seq": 3, "shard_id": "s3", "version": 1, "generated_at": "g", "board": ""},
    ])
    assert rows(snapshots.declared_boards(heads)) == [(1, "a")]


def test_registry_inverse_takes_the_last_entry(spark):
    entries = b.registry(spark, [
        {"board_slug": "a", "channel_id": "1", "required": True, "ord": 0},
        {"board_slug": "b", "channel_id": "1", "required": False, "ord": 1},
        {"board_slug": "c", "channel_id": "", "required": False, "ord": 2},
        {"board_slug": "d", "channel_id": None, "required": False, "ord": 3},
    ])
    out = reg_source.build_registry(entries)
    assert rows(out, "board_slug", "channel_id", "inverse_winner") == [("a", "1", False), ("b", "1", True)]
    with pytest.raises(reg_source.EmptyRegistryError):
        reg_source.build_registry(entries.where(F.col("ord") >= 2))


def test_normalize_tasks_times_and_statuses(spark):
    raw = b.frame(spark, schemas.BOARD_TASKS, [
        {"board_slug": "a", "id": "1", "title": "x", "status": "ready", "created_at": 1600000000,
         "started_at": 1700000000, "completed_at": 0, "ord": 1},
        {"board_slug": "a", "id": "2", "title": "y", "status": "triage", "ord": 2},
        {"board_slug": "a", "id": "3", "title": "z", "status": "odd", "body": "keep", "created_at": 0, "ord": 3},
    ])
    out = snapshots.normalize_tasks(raw, "2026-12-01T00:00:00+00:00")
    assert rows(out, "task_id", "status", "body", "created_at", "updated_at") == [
        ("1", "todo", "", "2020-09-13T12:26:40+00:00", "2023-11-14T22:13:20+00:00"),
        ("2", "todo", "", "2026-12-01T00:00:00+00:00", "2026-12-01T00:00:00+00:00"),
        ("3", "odd", "keep", "2026-12-01T00:00:00+00:00", "2026-12-01T00:00:00+00:00"),
    ]


def test_task_changes_truncation_and_gc(spark):
    wide = "😀" * 2001  # characters above U+FFFF count once each
    st = b.frame(spark, schemas.SNAPSHOT_TASKS, [
        {"snap_seq": 1, "shard_id": "s", "task_id": "1", "board_slug": "a", "name": "n", "status": "todo",
         "body": "x" * 2000, "parents": [], "children": ["c1", "c2"], "created_at": "2026-05-16T23:30:00-05:00",
         "updated_at": "bad", "latest_summary": "", "gcd": True},
        {"snap_seq": 1, "shard_id": "s", "task_id": "2", "board_slug": "a", "name": "n", "status": "todo",
         "body": "y" * 2001, "parents": ["p"], "children": [], "created_at": "2026-01-01", "updated_at": "2026-01-01",
         "latest_summary": "x", "gcd": True},
        {"snap_seq": 1, "shard_id": "s", "task_id": "3", "board_slug": "a", "name": "n", "status": "done",
         "body": wide, "parents": [], "children": [], "created_at": "2026-01-01", "updated_at": "2026-01-01",
         "latest_summary": None, "gcd": None},
    ])
    out = {r.task_id: r for r in snapshots.task_changes(st).collect()}
    assert out["1"].body == "x" * 2000 and out["1"].status == "archived"
    assert out["1"].latest_summary == "tombstoned: kanban gc" and out["1"].children == "c1,c2"
    assert out["1"].created_at == dt.date(2026, 5, 16) and out["1"].updated_at is None
    assert out["2"].body == "y" * 1997 + "..." and out["2"].latest_summary == "x" and out["2"].parents == "p"
    assert out["3"].body == "😀" * 1997 + "..." and out["3"].latest_summary == "" and out["3"].status == "done"
    assert out["3"].assignee == ""


def test_verify_deliveries_error_classes(spark):
    body = json.dumps({"event_type": "tombstone", "kanban_id": "t1", "signature": "ignored"}).encode()
    good = b.sign(body)
    dl = b.frame(spark, schemas.DELIVERIES, [
        b.delivery(1, None, raw=body),
        b.delivery(2, None, raw=body, signature=None),
        b.delivery(3, None, raw=body, signature="sha256=" + good[7:].upper()),
        b.delivery(4, None, raw=body + b"\n", signature=good),
        b.delivery(5, None, raw=body, signature=good[7:]),
    ])
    out = dict(rows(events.verify_deliveries(dl), "seq", "auth_error"))
    assert out == {1: None, 2: "malformed", 3: "mismatch", 4: "mismatch", 5: "malformed"}
    none = events.verify_deliveries(dl, secret="")
    assert {r.auth_error for r in none.collect()} == {"no_secret"}


def test_parse_deliveries_rejects_and_keys(spark):
    dl = b.frame(spark, schemas.DELIVERIES, [
        b.delivery(1, {"event_type": "bulk_upsert", "tasks": []}),
        b.delivery(2, {"event_type": "tombstone", "kanban_id": ""}),
        b.delivery(3, None, raw=b'{"event_type": "upsert", "kanban_id": "x"'),
        b.delivery(4, {"event_type": "rename"}),
        b.delivery(5, {"kanban_id": "x"}),
        b.delivery(6, {"event_type": "upsert", "kanban_id": "other", "task_payload": b.task_payload("real")}),
        b.delivery(7, {"event_type": "bulk_upsert", "tasks": [b.task_payload("a"), b.task_payload("b")]}),
        b.delivery(8, {"event_type": "upsert", "task_payload": "not an object"}),
        b.delivery(9, None, raw=b"[1, 2]"),
    ])
    parsed = events.parse_deliveries(dl)
    assert rows(parsed.rejects) == [(1, "empty_tasks"), (2, "missing_kanban_id"), (3, "not_json_object"),
                                    (4, "unknown_event_type"), (5, "missing_event_type"),
                                    (8, "missing_task_payload"), (9, "not_json_object")]
    assert rows(parsed.ops, "seq", "pos", "op", "task_id") == [(6, 0, "upsert", "real"), (7, 0, "upsert", "a"),
                                                               (7, 1, "upsert", "b")]


def _snapshot(spark, tasks, boards=("alpha",), gen=1, generated_at="2026-11-20T06:00:00+00:00"):
    heads = b.frame(spark, schemas.SNAPSHOTS, [
        {"snap_seq": gen, "shard_id": "s", "version": 2, "generated_at": generated_at, "boards": list(boards)}])
    st = b.frame(spark, schemas.SNAPSHOT_TASKS, [
        dict({"snap_seq": gen, "shard_id": "s", "name": "n", "status": "todo", "body": "", "parents": [],
              "children": [], "created_at": "2026-01-01T00:00:00+00:00",
              "updated_at": "2026-11-01T00:00:00+00:00"}, **t) for t in tasks])
    return sync.SnapshotInput(heads, st)


def test_resolve_boards_registry_wins_over_name(spark):
    snap = _snapshot(spark, [{"task_id": "1", "board_slug": "alpha"}, {"task_id": "2", "board_slug": "beta"}],
                     boards=("alpha",))
    entries = b.registry(spark, [{"board_slug": "alpha", "channel_id": "10", "required": False, "ord": 0}])
    projs = b.projects(spark, [{"discord_channel_id": "20", "Name": "alpha"},
                               {"discord_channel_id": "31", "Name": "beta"},
                               {"discord_channel_id": "30", "Name": "beta"},
                               {"discord_channel_id": "40", "Name": "Beta"}])
    out = sync.board_map(snap, entries, projs)
    assert rows(out, "board_slug", "channel_id", "source") == [("alpha", "10", "registry"), ("beta", "30", "name")]


def test_validate_registry_reports_then_fails(spark):
    entries = b.registry(spark, [
        {"board_slug": "a", "channel_id": "1", "required": True, "ord": 0},
        {"board_slug": "b", "channel_id": "404", "required": False, "ord": 1},
        {"board_slug": "c", "channel_id": " 1", "required": True, "ord": 2}])
    ch = b.channels(spark, [{"channel_id": "1", "name": "a", "type": 0, "ord": 0}])
    report = resolve.validate_registry(entries, ch)
    assert rows(report, "board_slug", "ok", "error") == [("a", True, None), ("b", False, "channel_not_found"),
                                                        ("c", False, "channel_not_found")]
    with pytest.raises(resolve.RegistryError):
        resolve.enforce_registry(report)
    resolve.enforce_registry(report.where(F.col("board_slug") != "c"))


def test_match_boards_last_duplicate_wins(spark):
    boards = b.frame(spark, schemas.BOARD_TASKS, [{"board_slug": "Alpha", "id": "1", "ord": 0},
                                                  {"board_slug": "none", "id": "2", "ord": 1}])
    ch = b.channels(spark, [{"channel_id": "1", "name": "alpha", "type": 0, "ord": 1},
                            {"channel_id": "2", "name": "ALPHA", "type": 0, "ord": 2},
                            {"channel_id": "3", "name": "alpha", "type": 2, "ord": 3}])
    assert rows(resolve.match_boards(boards, ch), "board_slug", "channel_id", "matched") == [
        ("Alpha", "2", True), ("none", None, False)]


def test_append_bindings_never_rebinds_a_channel(spark):
    entries = b.registry(spark, [{"board_slug": "old", "channel_id": "1", "required": True, "ord": 0}])
    ch = b.channels(spark, [
        {"channel_id": "1", "name": "new-name", "type": 0, "parent_id": b.PROJECTS, "ord": 1},
        {"channel_id": "2", "name": "old", "type": 0, "parent_id": b.PROJECTS, "ord": 2},
        {"channel_id": "3", "name": "fresh", "type": 0, "parent_id": b.PROJECTS, "ord": 4},
        {"channel_id": "4", "name": "fresh", "type": 0, "parent_id": b.PROJECTS, "ord": 3},
        {"channel_id": "5", "name": "elsewhere", "type": 0, "parent_id": b.ARCHIVE, "ord": 5}])
    assert rows(resolve.append_bindings(entries, ch)) == [("fresh", "4", False, 3)]


def test_pending_upserts_older_value_is_pending(spark):
    tasks = spark.createDataFrame([(1, "t1", "a", "todo", "2026-01-01T00:00:00+00:00"),
                                   (2, "t2", "a", "todo", "2026-01-02T00:00:00+00:00"),
                                   (3, "t3", "a", "archived", "2026-01-02T00:00:00+00:00"),
                                   (4, "t4", "a", "todo", "2026-01-02T00:00:00+00:00")],
                                  "ord long, task_id string, board_slug string, status string, updated_at string")
    state = b.frame(spark, schemas.PUSH_STATE, [
        {"task_id": "t1", "updated_at": "2026-02-01T00:00:00+00:00", "tombstoned": False},
        {"task_id": "t2", "updated_at": "2026-01-02T00:00:00+00:00", "tombstoned": False},
        {"task_id": "t4", "updated_at": None, "tombstoned": True}])
    assert rows(outbox.pending_upserts(tasks, state), "task_id") == [("t1",), ("t4",)]


def test_latest_summary_skips_failed_and_null(spark):
    runs = b.frame(spark, schemas.TASK_RUNS, [
        {"board_slug": "a", "task_id": "1", "summary": "fail", "outcome": "failed", "ended_at": 30},
        {"board_slug": "a", "task_id": "1", "summary": None, "outcome": "completed", "ended_at": 20},
        {"board_slug": "a", "task_id": "1", "summary": "x", "outcome": "completed", "ended_at": 10},
        {"board_slug": "a", "task_id": "1", "summary": "late", "outcome": "completed", "ended_at": None},
        {"board_slug": "a", "task_id": "2", "summary": "b", "outcome": "completed", "ended_at": 5},
        {"board_slug": "a", "task_id": "2", "summary": "c", "outcome": "completed", "ended_at": 5},
        {"board_slug": "a", "task_id": "3", "summary": "", "outcome": "completed", "ended_at": None}])
    assert rows(snapshots.latest_summary(runs)) == [("a", "1", "x"), ("a", "2", "c"), ("a", "3", "")]


def test_chunks_of_fifty_never_span_boards(spark):
    data = [(i, f"t{i}", "big") for i in range(101)] + [(1000 + i, f"s{i}", "small") for i in range(3)]
    pending = spark.createDataFrame(data, "ord long, task_id string, board_slug string")
    out = outbox.chunk_upserts(pending, 50, bucket_width=7)
    got = rows(out, "board_slug", "chunk_no", "n_tasks")
    assert got == [("big", 0, 50), ("big", 1, 50), ("big", 2, 1), ("small", 0, 3)]
    first = [r.task_ids for r in out.where("board_slug = 'big' AND chunk_no = 0").collect()][0]
    assert first == [f"t{i}" for i in range(50)]


def test_failure_streaks_disable_from_fifth(spark):
    oks = [False] * 4 + [True] + [False] * 5 + [True]
    outcomes = spark.createDataFrame([("e", i, ok) for i, ok in enumerate(oks)], "endpoint string, seq long, ok boolean")
    got = rows(audit.failure_streaks(outcomes, 5, bucket_width=3), "seq", "streak", "disabled")
    assert [g[1] for g in got] == [1, 2, 3, 4, 0, 1, 2, 3, 4, 5, 0]
    assert [g[2] for g in got] == [False] * 9 + [True, True]


def test_tombstone_backlog_drains_in_cycles_of_the_cap(spark):
    raw = b.frame(spark, schemas.BOARD_TASKS, [
        {"board_slug": f"b{i % 3}", "id": f"t{i}", "title": "x", "status": "archived", "ord": i,
         "created_at": 1700000000} for i in range(215)])
    tasks = publish.build_snapshot(raw, raw.limit(0).select("board_slug", F.lit("p").alias("parent_id"),
                                                            F.lit("c").alias("child_id")),
                                   b.frame(spark, schemas.TASK_RUNS, [])).tasks
    state = b.frame(spark, schemas.PUSH_STATE, [])
    sizes = []
    for _ in range(4):
        box = publish.publish_changes(tasks, state)
        env = box.envelopes.cache()
        sizes.append(env.count())
        acks = env.select("delivery_id", F.lit(202).alias("http_status"))
        state = spark.createDataFrame(advance_cursors(state, env, acks).collect(), schemas.PUSH_STATE)
    assert sizes == [100, 100, 15, 0]


def test_only_2xx_acks_advance(spark):
    raw = b.frame(spark, schemas.BOARD_TASKS, [
        {"board_slug": "a", "id": f"t{i}", "title": "x", "status": "todo", "ord": i, "created_at": 1700000000 + i}
        for i in range(60)])
    tasks = publish.build_snapshot(raw, b.frame(spark, schemas.TASK_LINKS, []),
                                   b.frame(spark, schemas.TASK_RUNS, [])).tasks
    state = b.frame(spark, schemas.PUSH_STATE, [])
    env = publish.publish_changes(tasks, state).envelopes
    acks = env.select("delivery_id", F.when(F.col("chunk_no") == 0, 202).otherwise(429).alias("http_status"))
    new = advance_cursors(state, env, acks)
    assert new.count() == 50 and new.where("updated_at IS NULL").count() == 0



def test_acks_commit_a_new_push_state_and_never_overwrite_the_old(spark, scratch):
    import os

    from tidemark.sources.sinks import UnsafeWriteError
    old_path = os.path.join(scratch, "push_state-v1")
    b.frame(spark, schemas.PUSH_STATE, [
        {"task_id": "t1", "updated_at": "2026-01-01T00:00:00+00:00", "tombstoned": False},
        {"task_id": "t2", "updated_at": None, "tombstoned": True}]).write.parquet(old_path)
    state = spark.read.schema(schemas.PUSH_STATE).parquet(old_path)
    env = spark.createDataFrame(
        [("d1", "bulk_upsert", (1, "a", 0), [("t1", "2026-02-01T00:00:00+00:00")]),
         ("d2", "tombstone", (0, "a", 3), [("t3", None)])],
        "delivery_id string, kind string, send_order struct<k:int, board_slug:string, n:long>, "
        "tasks array<struct<task_id:string, updated_at:string>>")
    acks = spark.createDataFrame([("d1", 200), ("d2", 503)], "delivery_id string, http_status int")
    with pytest.raises(UnsafeWriteError):
        publish.commit_acks(state, env, acks, old_path)
    new = publish.commit_acks(state, env, acks, os.path.join(scratch, "push_state-v2"))
    assert rows(new) == [("t1", "2026-02-01T00:00:00+00:00", False), ("t2", None, True)]
    assert rows(state) == [("t1", "2026-01-01T00:00:00+00:00", False), ("t2", None, True)]

def test_archive_twice_then_wrong_category(spark):
    from tidemark.operators import commands
    ch = b.channels(spark, [{"channel_id": "1", "name": "a", "type": 0, "parent_id": b.PROJECTS, "ord": 0},
                            {"channel_id": "2", "name": "b", "type": 0, "parent_id": None, "ord": 1}])
    cmds = b.frame(spark, schemas.TOOL_CALLS, [
        {"seq": 1, "tool": "archive_project", "discord_channel_id": "1"},
        {"seq": 2, "tool": "archive_project", "discord_channel_id": "1"},
        {"seq": 3, "tool": "archive_project", "discord_channel_id": "2"},
        {"seq": 4, "tool": "archive_project", "discord_channel_id": "9"}])
    res = commands.archive_projects(ch, cmds, Settings())
    assert rows(res.results) == [
        (1, True, None, b.PROJECTS, b.ARCHIVE),
        (2, False, "channel_not_in_expected_category", b.ARCHIVE, None),
        (3, False, "channel_not_in_expected_category", "none", None),
        (4, False, "channel_not_found", None, None)]
    assert rows(res.table, "channel_id", "parent_id") == [("1", b.ARCHIVE), ("2", None)]


def test_rebind_empty_name(spark):
    from tidemark.operators import commands
    ch = b.channels(spark, [{"channel_id": "1", "name": "", "type": 0, "parent_id": b.ARCHIVE, "topic": None, "ord": 0}])
    projs = b.projects(spark, [{"discord_channel_id": "1", "Name": "old", "discord_topic": "t", "status": "Paused",
                                "discord_archived": False, "discord_category_id": b.PROJECTS}])
    cmds = b.frame(spark, schemas.TOOL_CALLS, [{"seq": 1, "tool": "rebind_by_channel_id", "discord_channel_id": "1"},
                                               {"seq": 2, "tool": "rebind_by_channel_id", "discord_channel_id": "1"},
                                               {"seq": 3, "tool": "rebind_by_channel_id", "discord_channel_id": "7"}])
    res = commands.rebind_projects(projs, ch, cmds)
    r = {x.seq: x for x in res.results.collect()}
    assert r[1].after.Name is None and r[1].before.Name == "old" and r[1].after.discord_archived is True
    assert r[2].before.Name == "(unnamed)" and r[2].before.discord_topic is None
    assert r[3].error == "channel_not_found"
    row = res.table.collect()[0]
    assert (row.Name, row.discord_topic, row.status, row.discord_archived) == ("(unnamed)", "", "Paused", True)


def test_upsert_task_parses_lists_and_resets_dates(spark):
    from tidemark.operators import commands
    target = b.mirror(spark, [b.mirror_row("t1", parent="P")])
    cmds = b.frame(spark, schemas.TOOL_CALLS, [
        {"seq": 1, "tool": "upsert_task", "task_id": "t1", "name": "n", "board_slug": "alpha", "status": "done",
         "parents": " a, ,b ", "children": "\tc\t"},
        {"seq": 2, "tool": "upsert_task", "task_id": "t2", "name": "n", "board_slug": "alpha", "status": "todo"},
        {"seq": 3, "tool": "upsert_task", "task_id": "t2", "name": "m", "board_slug": "alpha", "status": "done"},
        {"seq": 4, "tool": "upsert_task", "task_id": "t3", "status": "ready"},
        {"seq": 5, "tool": "upsert_task", "task_id": "", "status": "todo"}])
    res = commands.upsert_tasks(target, cmds, b.registry(spark, []), b.projects(spark, []), TODAY)
    assert rows(res.results, "seq", "ok", "action", "error") == [
        (1, True, "updated", None), (2, True, "created", None), (3, True, "updated", None),
        (4, False, None, "invalid_status"), (5, False, None, "invalid_task_id")]
    t = {r.task_id: r for r in res.table.collect()}
    assert t["t1"].parents == "a,b" and t["t1"].children == "c" and t["t1"].created_at == TODAY
    assert t["t1"].parent_project == "P" and t["t2"].Name == "m" and t["t2"].in_trash is False


def test_sync_projects_scope_and_user_columns(spark):
    ch = b.channels(spark, [{"channel_id": "1", "name": "alpha", "type": 0, "parent_id": b.PROJECTS, "ord": 0}])
    projs = b.projects(spark, [
        {"discord_channel_id": "1", "Name": "stale", "status": "Paused", "notes": "keep me",
         "kanban_board_slug": "old-slug", "kanban_task_ids": "x"},
        {"discord_channel_id": "2", "Name": "gone", "status": "Done"}])
    out = sync.sync_projects(projs, ch, b.registry(spark, []), None, None)
    assert rows(out, "discord_channel_id", "Name", "status", "notes", "kanban_board_slug", "kanban_task_ids") == [
        ("1", "alpha", "Backlog", "keep me", "old-slug", "x")]
    with pytest.raises(sync.EmptyScopeError):
        sync.sync_projects(projs, ch.where("1 = 0"), b.registry(spark, []), None, None)


def test_backfill_keeps_table_when_nothing_maps(spark):
    target = b.mirror(spark, [b.mirror_row("t1")])
    snap = _snapshot(spark, [{"task_id": "x", "board_slug": "unmapped"}])
    table, wrote = sync.backfill_tasks(target, snap, b.registry(spark, []), b.projects(spark, []))
    assert not wrote and rows(table, "task_id") == [("t1",)]


def test_delta_empty_snapshot_keeps_cursor(spark):
    target = b.mirror(spark, [b.mirror_row("t1")])
    snap = _snapshot(spark, [{"task_id": "x", "board_slug": "alpha"}]).tasks.limit(0)
    heads = b.frame(spark, schemas.SNAPSHOTS, [{"snap_seq": 1, "shard_id": "s", "version": 2,
                                                "generated_at": "2027", "boards": []}])
    res = sync.delta_tasks(target, sync.SnapshotInput(heads, snap), b.registry(spark, []), b.projects(spark, []),
                           "2026-01-01", TODAY)
    assert not res.ran and res.cursor == "2026-01-01" and res.changes.count() == 0


def test_replay_on_a_new_key(spark):
    def body(task_id, updated_at):
        return {"event_type": "upsert", "task_payload": b.task_payload(task_id, updated_at=updated_at)}

    tomb = {"event_type": "tombstone", "kanban_id": "k", "board_slug": "alpha"}
    dl = b.frame(spark, schemas.DELIVERIES, [
        b.delivery(1, body("k", "2026-03-01T00:00:00+00:00")), b.delivery(2, body("k", "2026-02-01T00:00:00+00:00")),
        b.delivery(3, tomb), b.delivery(4, tomb), b.delivery(5, body("k", "2026-01-01T00:00:00+00:00")),
        b.delivery(6, body("old", "2020-01-01T00:00:00+00:00"))])
    target = b.mirror(spark, [b.mirror_row("old", board="unregistered", parent="P1")])
    res = event_plans.apply_events(target, dl, b.registry(spark, []), b.projects(spark, []))
    assert rows(res.actions, "seq", "action") == [(1, "created"), (2, "updated"), (3, "tombstoned"),
                                                  (4, "not_found"), (5, "created"), (6, "updated")]
    t = {r.task_id: r for r in res.table.collect()}
    assert t["k"].updated_at == dt.date(2026, 1, 1) and t["k"].in_trash is False
    assert t["old"].parent_project == "P1" and t["old"].updated_at == dt.date(2020, 1, 1)


def test_unmapped_boards_counts_drops_and_hints_a_case_match(spark):
    snaps = b.frame(spark, schemas.SNAPSHOTS, [
        {"snap_seq": 1, "shard_id": "s1", "version": 2, "boards": ["alpha", "Beta-Board", "ghost"],
         "generated_at": "2026-11-20T06:00:00+00:00"}])
    tasks = b.frame(spark, schemas.SNAPSHOT_TASKS, [
        {"snap_seq": 1, "shard_id": "s1", "task_id": "t1", "board_slug": "alpha"},
        {"snap_seq": 1, "shard_id": "s1", "task_id": "t2", "board_slug": "Beta-Board"},
        {"snap_seq": 1, "shard_id": "s1", "task_id": "t2", "board_slug": "Beta-Board"},
        {"snap_seq": 1, "shard_id": "s1", "task_id": "t3", "board_slug": "Beta-Board"},
        {"snap_seq": 1, "shard_id": "s1", "task_id": "t4", "board_slug": "stray"}])
    entries = b.registry(spark, [{"board_slug": "alpha", "channel_id": "11", "required": True, "ord": 0}])
    projs = b.projects(spark, [{"discord_channel_id": "22", "Name": "beta-board"},
                               {"discord_channel_id": "21", "Name": "BETA-BOARD"},
                               {"discord_channel_id": "33", "Name": "other"}])
    got = audit.unmapped_boards(snaps, tasks, entries, projs)
    assert rows(got) == [(1, "Beta-Board", 3, 2, True, "21"), (1, "stray", 1, 1, False, None)]


def test_orphan_tasks_keep_trashed_rows_and_skip_unlinked(spark):
    tasks = b.mirror(spark, [b.mirror_row("t1", parent="22"), b.mirror_row("t2", parent="99", in_trash=True),
                             b.mirror_row("t3", parent=None), b.mirror_row("t4", parent="98")])
    projs = b.projects(spark, [{"discord_channel_id": "22", "Name": "p"}])
    assert rows(audit.orphan_tasks(tasks, projs)) == [("t2", "alpha", "99", True), ("t4", "alpha", "98", False)]


def test_bodies_must_be_whole_json_with_typed_fields(spark):
    """Made-up bodies that lenient parsers accept."""
    from tidemark.operators.events import classify_bodies

    task = '{"task_id": "t"}'
    bodies = {
        f'{{"event_type": "upsert", "task_payload": {task}}}': None,
        f' {{"event_type": "bulk_upsert", "tasks": [{task}]}} \n': None,
        f'{{"event_type": "upsert", "task_payload": {task}}} junk': "not_json_object",
        f'{{"event_type": "upsert", "task_payload": {task}}}]': "not_json_object",
        f'{{"event_type": "upsert", "task_payload": {task}}}}}': "not_json_object",
        f'{{"event_type": "upsert", "task_payload": {task}}}, {{}}': "not_json_object",
        "{'event_type': 'tombstone', 'kanban_id': 't'}": "not_json_object",
        "NaN": "not_json_object",
        '{"event_type": "upsert", "task_payload": "{\\"task_id\\": 1}"}': "missing_task_payload",
        '{"event_type": "bulk_upsert", "tasks": "[{}]"}': "empty_tasks",
    }
    rows = spark.createDataFrame([(i, bytearray(b, "utf-8")) for i, b in enumerate(bodies)], "seq long, raw_body binary")
    got = [r.reason for r in classify_bodies(rows).orderBy("seq").collect()]
    assert got == list(bodies.values())


def test_partial_dates_and_ids_with_line_ends_are_refused(spark):
    from tidemark.functions.text import day_of
    from tidemark.sources.channels import validate_channels

    days = spark.createDataFrame([("2026",), ("2026-05",), ("2026-05-04T01:00Z",), ("2026-13-01",)], "t string")
    assert [str(r[0]) for r in days.select(day_of(F.col("t"))).collect()] == ["None", "None", "2026-05-04", "None"]
    ids = spark.createDataFrame([("123\n", 0), ("123", 0)], "channel_id string, type int")
    assert [r.valid for r in validate_channels(ids).channels.collect()] == [False, True]
