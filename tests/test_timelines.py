"""Histories, trees, flows and delivery outcomes against plain loops over made-up rows."""

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from tests.builders import PROJECTS, channels, delivery, frame, mirror, mirror_row, registry, task_payload
from tests.conftest import rows
from tidemark import schemas
from tidemark.operators import audit, outcomes, resolve, timelines, trees
from tidemark.operators.snapshots import normalize_tasks


def test_history_equals_a_fold_over_generations(spark):
    rng = random.Random(2)
    boards, gens = ["a", "b", "c"], list(range(1, 13))
    heads = {g: [b for b in boards if rng.random() < 0.6] for g in gens}
    rows = [{"snap_seq": g, "shard_id": "s", "task_id": f"t{i}", "board_slug": rng.choice(boards), "status": rng.choice(["todo", "done"]),
             "gcd": rng.choice([None, False, False, True]), "updated_at": rng.choice("12")}
            for g in gens if g != 5 for i in range(25) for _ in range(rng.choice([0, 1, 1, 1, 2]))]
    versions, still = [], {}
    for g in gens:
        listed = defaultdict(list)
        for r in rows:
            if r["snap_seq"] == g:
                status = "archived" if r["gcd"] else r["status"]
                listed[r["task_id"]].append((r["board_slug"], r["shard_id"], r["updated_at"], status))
        if not listed:
            continue
        for task in {*listed, *still}:
            now = (max(listed[task])[0], max(listed[task])[3]) if task in listed else None
            if task in still and (now is None and still[task][2] in heads[g] or now is not None and now != tuple(still[task][2:4])):
                still[task][5:] = [g, "absent" if now is None else "changed"]
                versions.append(tuple(still.pop(task)))
            if now is not None and task not in still:
                number = 1 + sum(v[0] == task for v in versions)
                still[task] = [task, number, *now, g, None, None]
    want = sorted(versions + [tuple(v) for v in still.values()], key=str)
    got = timelines.task_history(
        frame(spark, schemas.SNAPSHOTS, [{"snap_seq": g, "shard_id": "s", "version": 2, "boards": b} for g, b in heads.items()]),
        frame(spark, schemas.SNAPSHOT_TASKS, rows))
    cols = ["task_id", "version", "board_slug", "status", "first_seq", "end_seq", "end_reason"]
    assert sorted([tuple(r) for r in got.select(*cols).collect()], key=str) == want and len(want) > 60


def test_tree_progress_counts_each_descendant_once(spark):
    rng = random.Random(3)
    tasks = [{"board_slug": b, "id": f"t{i}", "ord": i, "title": "t", "status": rng.choice(["done", "archived", "cancelled", "todo", "Done"])}
             for b in "xy" for i in range(40)]
    tasks.append({"board_slug": "x", "id": "t3", "ord": 99, "title": "t", "status": "done"})
    links = [{"board_slug": b, "parent_id": f"t{i}", "child_id": f"t{min(i + rng.randrange(0, 9), 43)}"} for b in "xy" for i in range(40) for _ in range(2)]
    links += [{"board_slug": "x", "parent_id": "t30", "child_id": "t22"}, {"board_slug": "x", "parent_id": "t22", "child_id": "t30"}]  # a cycle
    status = {(t["board_slug"], t["id"]): t["status"] for t in tasks}
    below, parents = defaultdict(set), defaultdict(set)
    for link in links:
        parent, child = [(link["board_slug"], link[k]) for k in ("parent_id", "child_id")]
        if parent != child and parent in status and child in status:
            below[parent].add(child)
            parents[child].add(parent)
    want = []
    for root in [n for n in below if not parents[n]]:
        distance, level = {root: 0}, [root]
        while level:
            level = sorted({c for n in level for c in below[n]} - set(distance))
            distance.update({c: max(distance.values()) + 1 for c in level})
        found = [status[n] for n in distance if n != root]
        done, dropped = found.count("done"), found.count("archived") + found.count("cancelled")
        want.append((*root, len(found), done, dropped, len(found) - done - dropped, max(distance.values())))
    got = trees.task_tree_progress(frame(spark, schemas.BOARD_TASKS, tasks), frame(spark, schemas.TASK_LINKS, links))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want) and len(want) > 5


def test_board_flow_keeps_quiet_weeks(spark):
    day = 86400
    rows = [("a", "todo", 4 * day, None, None), ("a", "done", 0, 3 * day, 25 * day), ("a", "cancelled", 18 * day, 0, 0), ("a", "done", None, None, 0),
            ("b", "Done", -1, None, 40 * day)]  # day 4 is a Monday, second -1 a Wednesday
    tasks = frame(spark, schemas.BOARD_TASKS, [dict(zip(("board_slug", "status", "created_at", "started_at", "completed_at"), r)) for r in rows])
    weeks = [dt.date(1969, 12, 29) + dt.timedelta(7 * i) for i in range(5)]
    assert sorted(tuple(r) for r in timelines.board_flow(tasks).collect()) == [
        ("a", weeks[0], 1, 0, 1), ("a", weeks[1], 1, 0, 2), ("a", weeks[2], 0, 0, 2), ("a", weeks[3], 1, 1, 2),
        ("a", weeks[4], 0, 1, 1), ("b", weeks[0], 1, 0, 1)]


def test_cursor_misorders(spark):
    polls = [(1, "2026-01-01T00:00:00Z"), (2, "2026-01-01T00:01:00+00:00"), (3, "2026-01-01T00:02:00.5Z"), (4, "soon"), (5, "2026-01-02T00:00:00Z")]
    tasks = [(1, "a", "2020-01-01T00:00:00Z"),                # no cursor yet
             (3, "b", "2026-01-01T01:00:00+01:00"),           # the same instant as poll 1, and later as text; poll 2 has no tasks
             (3, "b", "2026-01-01T01:00:00+01:00"), (3, "c", "2026-01-01T00:00:00.000001Z"), (3, "d", "2026-01-01T00:00:01Z"),
             (3, "e", "2026-01-01 00:00:01"), (4, "f", "2026-01-01T00:02:00Z"), (4, "g", "2026-01-01T00:02:00.500000+00:00"),
             (5, "h", "2026-01-01T00:00:00Z"), (9, "i", "2026-01-01T00:00:00Z")]
    got = timelines.cursor_misorders(frame(spark, schemas.POLLS, [dict(zip(("poll_seq", "generated_at"), p)) for p in polls]),
                                     frame(spark, schemas.POLL_TASKS, [dict(zip(("poll_seq", "task_id", "updated_at"), r)) for r in tasks]))
    assert sorted((r["poll_seq"], r["task_id"], r["fault"]) for r in got.collect()) == [
        (3, "b", "resent"), (3, "b", "resent"), (3, "c", "skipped"), (4, "f", "resent")]


def test_replay_of_polls_equals_a_loop(spark):
    rng = random.Random(4)
    stamp = lambda: f"2026-01-01T0{rng.randrange(6)}:00:00" + rng.choice(["Z", "+00:00", ".5Z"])
    polls = [{"poll_seq": i, "generated_at": f"2026-01-01T0{i // 4}:00:00" + rng.choice(["Z", "+00:00"])} for i in range(24)]
    rows = [{"poll_seq": p, "task_id": f"t{i}", "board_slug": rng.choice("ab"), "updated_at": stamp()}
            for p in range(25) if p % 5 for i in range(12) for _ in range(rng.choice([0, 1, 1, 2]))]
    cursor, held, out = None, {}, {}
    for poll in polls:
        listed = defaultdict(list)
        for r in rows:
            if r["poll_seq"] == poll["poll_seq"]:
                listed[r["task_id"]].append((r["updated_at"], r["board_slug"]))
        for task, found in listed.items():
            row = out.setdefault(task, [0, 0, None, None])
            if cursor is None or max(found)[0] > cursor:
                row[0], row[1] = row[0] + 1, row[1] + (held.get(task) == max(found))
                held[task] = max(found)
            row[2] = held[task][0] if task in held else None
            row[3] = None if held.get(task) == max(found) else row[3] if row[3] is not None else poll["poll_seq"]
        cursor = poll["generated_at"] if listed else cursor
    got = timelines.replay_polls(frame(spark, schemas.POLLS, polls), frame(spark, schemas.POLL_TASKS, rows))
    cols = ["n_sent", "n_repeated", "mirror_updated_at", "behind_since"]
    assert {r["task_id"]: [r[c] for c in cols] for r in got.collect()} == out


def test_polled_tasks_are_not_broadcast(spark, scratch):
    polls = frame(spark, schemas.POLLS, [{"poll_seq": i, "generated_at": f"2026-01-01T{i:02}:00:00Z"} for i in range(20)])
    rows = [{"poll_seq": i % 20, "task_id": f"t{i}", "board_slug": "a", "updated_at": "2026-01-01T05:00:00Z"} for i in range(2000)]
    frame(spark, schemas.POLL_TASKS, rows).write.parquet(f"{scratch}/tasks")  # files small enough to be broadcast
    tasks = spark.read.schema(schemas.POLL_TASKS).parquet(f"{scratch}/tasks")
    for job in (timelines.replay_polls, timelines.cursor_misorders):
        plan = job(polls, tasks)._jdf.queryExecution().sparkPlan()
        sides = re.findall(r"BroadcastHashJoin .*?(?:BuildLeft|BuildRight)", plan.toString())
        assert not [s for s in sides if "BuildLeft" in s or "task_id" in s], plan.toString()


def test_drift_watchdog_queues_lost_pushes(spark):
    day = dt.date(2026, 1, 2)
    held = [mirror_row("ok", updated_at=day), mirror_row("old", updated_at=dt.date(2026, 1, 1)), mirror_row("left", updated_at=day),
            mirror_row("done", status="archived"), mirror_row("trashed", in_trash=True), mirror_row("odd", updated_at=day)]
    pushed = "2026-01-02T23:00:00-05:00"
    state = frame(spark, schemas.PUSH_STATE, [
        {"task_id": i, "updated_at": u, "tombstoned": t} for i, u, t in [
            ("ok", pushed, True), ("old", pushed, False), ("left", None, True), ("done", None, True), ("trashed", pushed, False),
            ("odd", "soon", False), ("none", None, False), ("gone", None, True)]])
    faults = audit.drift_watchdog(state, mirror(spark, held))
    assert sorted((r["task_id"], r["fault"]) for r in faults.collect()) == [("left", "not_removed"), ("old", "outdated"), ("trashed", "missing")]
    after = {r["task_id"]: (r["updated_at"], r["tombstoned"]) for r in audit.requeue(state, faults).collect()}
    assert after == {"ok": (pushed, True), "old": (None, False), "left": (None, False), "done": (None, True), "trashed": (None, False),
                     "odd": ("soon", False), "none": (None, False), "gone": (None, True)}


BODIES = [  # made-up deliveries: body, reason, and counts of created, updated, tombstoned, not found, skipped
    ({"event_type": "upsert", "task_payload": task_payload("new")}, None, (1, 0, 0, 0, 0)),
    ({"event_type": "bulk_upsert", "tasks": [task_payload("new"), task_payload("old"), 5, {"task_id": 7}, {"task_id": ""}, "{}"]}, None, (0, 2, 0, 0, 4)),
    ({"event_type": "tombstone", "kanban_id": "old"}, None, (0, 0, 1, 0, 0)),
    ({"event_type": "tombstone", "kanban_id": "old"}, None, (0, 0, 0, 1, 0)),
    ({"event_type": "tombstone", "kanban_id": 7}, "missing_kanban_id", (0,) * 5),
    ({"event_type": "upsert", "task_payload": "{\"task_id\": \"new\"}"}, "missing_task_payload", (0,) * 5),
    ({"event_type": "bulk_upsert", "tasks": "[1]"}, "missing_tasks", (0,) * 5),
    ({"event_type": "bulk_upsert", "tasks": []}, "missing_tasks", (0,) * 5),
    ({"event_type": None}, "missing_event_type", (0,) * 5),
    ({"event_type": 5}, "unknown_event_type", (0,) * 5),
    *[(raw, "not_json_object", (0,) * 5) for raw in (b"", b"[1]", b"{", b'{"event_type":"x"} x', b'{"event_type":"x"}}', b'{"event_type":"x"},"y":{}', b"{'a':1}")],
    (b' {"event_type": ""}\n', "missing_event_type", (0,) * 5),
]


def test_delivery_outcomes_keep_json_types(spark):
    rows = [delivery(i, b if isinstance(b, dict) else None, raw=b if isinstance(b, bytes) else None) for i, (b, _, _) in enumerate(BODIES)]
    rows.append(delivery(99, {"event_type": "tombstone", "kanban_id": "new"}, signature=None))
    items = outcomes.delivery_items(frame(spark, schemas.DELIVERIES, rows))
    actions = outcomes.delivery_actions(items, mirror(spark, [mirror_row("old")]))
    got = sorted(tuple(r) for r in outcomes.delivery_outcomes(items, actions).collect())
    assert got == [(i, reason, *counts) for i, (_, reason, counts) in enumerate(BODIES)] + [(99, "malformed", 0, 0, 0, 0, 0)]
    assert outcomes.delivery_quarantine(items).count() == 4 + sum(r is not None for _, r, _ in BODIES) + 1


def test_missed_events(spark):
    at = 1_767_225_600  # 2026-01-01T00:00:00+00:00
    tasks = [("never", "todo"), ("same", "todo"), ("stale", "todo"), ("none", "todo"), ("gone", "archived"), ("kept", "cancelled"), ("back", "Archived")]
    board = frame(spark, schemas.BOARD_TASKS, [{"board_slug": "b", "id": i, "status": s, "created_at": at, "ord": 1, "title": ""} for i, s in tasks])
    send = lambda i, at: {"event_type": "upsert", "task_payload": task_payload(i, updated_at=at)}
    log = [send("same", "2026-01-01T01:00:00+01:00"), send("stale", "2026-01-01T00:00:01Z"), send("none", None), send("kept", "2026-01-01T00:00:00Z"),
           {"event_type": "tombstone", "kanban_id": "gone"}, {"event_type": "tombstone", "kanban_id": "back"}, send("other", None)]
    items = outcomes.delivery_items(frame(spark, schemas.DELIVERIES, [delivery(i, b) for i, b in enumerate(log)]))
    got = {r["task_id"]: (r["due_op"], r["state"], r["last_seq"]) for r in outcomes.missed_events(normalize_tasks(board, "now"), items).collect()}
    assert got == {"never": ("upsert", "never_sent", None), "same": ("upsert", "current", 0), "stale": ("upsert", "stale", 1), "none": ("upsert", "stale", 2),
                   "kept": ("tombstone", "wrong_op", 3), "gone": ("tombstone", "current", 4), "back": ("upsert", "wrong_op", 5)}


def test_registry_gate_and_report(spark):
    chans = channels(spark, [{"channel_id": c, "name": n, "type": 0 if c != "3" else 5, "parent_id": p, "ord": 1}
                             for c, n, p in [("1", "Alpha", "100000000000000001"), ("2", "new", "100000000000000001"), ("3", "beta", None), ("4", "new", "100000000000000001")]])
    entries = registry(spark, [{"board_slug": "alpha", "channel_id": "1", "required": True, "ord": 1}, {"board_slug": "x", "channel_id": "9", "required": False, "ord": 2},
                               {"board_slug": "y", "channel_id": "", "required": True, "ord": 3}])
    report = resolve.validate_registry(entries, chans)
    assert tuple(resolve.enforce_registry(report).first()) == ("passed", 2, 1, 0)
    with pytest.raises(resolve.RegistryError) as nothing:
        resolve.enforce_registry(report.limit(0))
    assert tuple(nothing.value.run.first()) == ("refused", 0, 0, 0)
    boards = frame(spark, schemas.BOARD_TASKS, [{"board_slug": b} for b in ("alpha", "alpha", "beta")])
    assert dict(tuple(r) for r in resolve.registry_report(boards, chans, entries).collect()) == {
        "boards_scanned": 2, "matched": 1, "unmatched": 1, "boards_created": 2, "channels_bound": 1}
