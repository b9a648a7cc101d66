"""The replay of the whole tool log against a plain loop over random calls."""

import datetime as dt
import random
import re
from dataclasses import replace

from tests.builders import ARCHIVE, PROJECTS, channels, frame, mirror, mirror_row, projects, registry
from tidemark.operators import tool_log
from tidemark.schemas import TOOL_CALLS
from tidemark.settings import DEFAULT

STATUSES = ("todo", "running", "blocked", "done", "cancelled", "archived")


def _fold(calls, chans, projs, tasks, entries):
    """Each call applied to dictionaries, one after another."""
    out = []
    for c in calls:
        tool, key = c["tool"], c.get("discord_channel_id")
        ok, error, action, relinked, name, archived = True, None, None, None, None, None
        chan, proj, task = chans.get(key), projs.get(key), tasks.get(c.get("task_id"))
        if tool in ("rename_project_channel", "archive_project", "unarchive_project", "rebind_by_channel_id") and chan is None:
            error = "channel_not_found"
        elif tool == "rename_project_channel":
            if not re.fullmatch("[a-z0-9-]{1,100}", c.get("new_name") or ""):
                error = "invalid_name"
            else:
                chan["name"], chan["n"] = c["new_name"], chan["n"] + 1
        elif tool in ("archive_project", "unarchive_project"):
            source, target = (PROJECTS, ARCHIVE) if tool == "archive_project" else (ARCHIVE, PROJECTS)
            if chan["parent_id"] != source:
                error = "channel_not_in_expected_category"
            else:
                chan["parent_id"], chan["n"] = target, chan["n"] + 1
        elif tool == "rebind_by_channel_id":
            if proj is None:
                error = "no_notion_row_matches"
            else:
                action, name, archived = "rebound", chan["name"] or "(unnamed)", chan["parent_id"] == ARCHIVE
                proj.update(Name=name, discord_archived=archived, discord_category_id=chan["parent_id"], discord_topic=chan["topic"] or "")
        elif tool == "bind_project_to_board":
            relinked = 0
            if proj is None:
                error = "project_not_found"
            else:
                proj["kanban_board_slug"] = c["board_slug"]
                for t in tasks.values():
                    if t["board_slug"] == c["board_slug"] and not t["in_trash"]:
                        relinked, t["parent_project"] = relinked + 1, key
        elif tool == "upsert_task":
            if not c.get("task_id"):
                error = "invalid_task_id"
            elif c.get("status") not in STATUSES:
                error = "invalid_status"
            else:
                live = task is not None and not task["in_trash"]
                action = "updated" if live else "created"
                owner = entries.get(c["board_slug"])
                owner = owner if owner in projs else None
                tasks[c["task_id"]] = {"board_slug": c["board_slug"], "in_trash": False, "status": c["status"],
                                       "parent_project": owner or (task["parent_project"] if live else None)}
        elif tool == "tombstone_task":
            action = "tombstoned" if task is not None and not task["in_trash"] else "not_found"
            if task is not None:
                task["in_trash"] = True
        else:
            error = "unknown_tool"
        out.append((c["seq"], tool, error is None, error, action, relinked, name, archived))
    return out


def test_replay_equals_a_loop_over_the_calls(spark):
    rng = random.Random(11)
    # Made-up channels, boards, tasks and calls.
    ids, boards, task_ids = [f"c{i}" for i in range(6)], ["alpha", "beta", "gamma"], [f"t{i}" for i in range(8)]
    chan_rows = [{"channel_id": i, "name": rng.choice(["one", ""]), "type": 0, "parent_id": rng.choice([PROJECTS, ARCHIVE, "other", None]),
                  "topic": rng.choice([None, "about"]), "ord": k} for k, i in enumerate(ids[:5])]
    proj_rows = [{"discord_channel_id": i, "Name": "old", "discord_topic": "old", "discord_archived": False, "discord_category_id": "old",
                  "status": "Backlog", "kanban_board_slug": None} for i in ids[1:]]
    task_rows = [mirror_row(t, board=rng.choice(boards), in_trash=rng.random() < 0.3, parent=rng.choice([None, "c9"])) for t in task_ids[:5]]
    entries = {"alpha": "c1", "beta": "c0"}  # c0 has no project row
    calls = []
    for seq in range(400):
        tool = rng.choice(["rename_project_channel", "archive_project", "unarchive_project", "rebind_by_channel_id", "bind_project_to_board",
                           "upsert_task", "upsert_task", "tombstone_task", "no_such_tool" if seq % 50 == 0 else "upsert_task"])
        call = {"seq": seq * 3, "tool": tool}
        if tool in ("upsert_task", "tombstone_task"):
            call["task_id"] = rng.choice([*task_ids, "", None] if seq % 9 == 0 else task_ids)
        else:
            call["discord_channel_id"] = rng.choice([*ids, "nowhere"])
        if tool == "rename_project_channel":
            call["new_name"] = rng.choice(["new-1", "new-2", "Not Valid", None])
        if tool in ("upsert_task", "bind_project_to_board"):
            call["board_slug"] = rng.choice(boards)
        if tool == "upsert_task":
            call |= {"status": rng.choice([*STATUSES, "odd"]), "name": "n"}
        calls.append(call)
    inputs = (frame(spark, TOOL_CALLS, calls), channels(spark, chan_rows),
              registry(spark, [{"board_slug": b, "channel_id": c, "required": False, "ord": 1} for b, c in entries.items()]),
              projects(spark, proj_rows), mirror(spark, task_rows))

    chans = {r["channel_id"]: dict(r, n=0) for r in chan_rows}
    projs = {r["discord_channel_id"]: dict(r) for r in proj_rows}
    tasks = {r["task_id"]: {k: r[k] for k in ("board_slug", "in_trash", "status", "parent_project")} for r in task_rows}
    want = _fold(calls, chans, projs, tasks, entries)

    settings = replace(DEFAULT, scan_bucket=64, today=dt.date(2026, 12, 1))
    got = tool_log.replay_tool_log(*inputs, settings)
    assert sorted(tuple(r) for r in got.results.select(*tool_log.RESULT_COLS).collect()) == want
    assert {r["task_id"]: {k: r[k] for k in ("board_slug", "in_trash", "status", "parent_project")} for r in got.tasks.collect()} == tasks
    columns = ("Name", "discord_topic", "discord_archived", "discord_category_id", "kanban_board_slug")
    assert {r["discord_channel_id"]: [r[c] for c in columns] for r in got.projects.collect()} == {k: [p[c] for c in columns] for k, p in projs.items()}
    states = tool_log.channel_states(inputs[1], inputs[0], settings)
    corrected = tool_log.correct_channels(inputs[1], states, settings).collect()
    assert {r["channel_id"]: (r["name"], r["parent_id"], r["n_applied"]) for r in corrected} == {k: (c["name"], c["parent_id"], c["n"]) for k, c in chans.items()}
