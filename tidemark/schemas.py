"""Declared schemas of every input, target and result table.

Readers always pass one of these, so a file whose columns drift fails or is
cast the same way on every run instead of being re-inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, D = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DateType()
STRINGS = T.ArrayType(S)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


CHANNELS = _struct(("channel_id", S), ("name", S), ("type", I), ("parent_id", S),
                   ("topic", S), ("ord", L))

BOARD_REGISTRY = _struct(("board_slug", S), ("channel_id", S), ("required", B), ("ord", L))

BOARD_TASKS = _struct(("board_slug", S), ("id", S), ("title", S), ("body", S),
                      ("assignee", S), ("status", S), ("priority", S),
                      ("created_at", L), ("started_at", L), ("completed_at", L),
                      ("result", S), ("ord", L))

TASK_LINKS = _struct(("board_slug", S), ("parent_id", S), ("child_id", S))

TASK_RUNS = _struct(("board_slug", S), ("task_id", S), ("summary", S), ("outcome", S),
                    ("ended_at", L))

SNAPSHOTS = _struct(("snap_seq", L), ("shard_id", S), ("version", I), ("generated_at", S),
                    ("board", S), ("boards", STRINGS))

SNAPSHOT_TASKS = _struct(("snap_seq", L), ("shard_id", S), ("task_id", S), ("board_slug", S),
                         ("name", S), ("status", S), ("assignee", S), ("body", S),
                         ("parents", STRINGS), ("children", STRINGS),
                         ("created_at", S), ("updated_at", S), ("latest_summary", S),
                         ("gcd", B))

DELIVERIES = _struct(("endpoint", S), ("seq", L), ("delivery_id", S),
                     ("headers", T.MapType(S, S)), ("raw_body", T.BinaryType()))

MIRROR_TASKS = _struct(("task_id", S), ("Name", S), ("board_slug", S), ("status", S),
                       ("assignee", S), ("body", S), ("parents", S), ("children", S),
                       ("created_at", D), ("updated_at", D), ("latest_summary", S),
                       ("parent_project", S), ("in_trash", B))

MIRROR_PROJECTS = _struct(("discord_channel_id", S), ("Name", S), ("discord_topic", S),
                          ("kanban_board_slug", S), ("kanban_task_ids", S), ("status", S),
                          ("discord_archived", B), ("discord_category_id", S),
                          ("last_discord_edit", D), ("notes", S))

PUSH_STATE = _struct(("task_id", S), ("updated_at", S), ("tombstoned", B))

TOOL_CALLS = _struct(("seq", L), ("tool", S), ("discord_channel_id", S), ("new_name", S),
                     ("board_slug", S), ("task_id", S), ("name", S), ("status", S),
                     ("assignee", S), ("body", S), ("parents", S), ("children", S),
                     ("latest_summary", S))

POLLS = _struct(("poll_seq", L), ("generated_at", S))

POLL_TASKS = _struct(("poll_seq", L), ("task_id", S), ("board_slug", S), ("updated_at", S))

TABLES: dict[str, T.StructType] = {
    "channels": CHANNELS,
    "board_registry": BOARD_REGISTRY,
    "board_tasks": BOARD_TASKS,
    "task_links": TASK_LINKS,
    "task_runs": TASK_RUNS,
    "snapshots": SNAPSHOTS,
    "snapshot_tasks": SNAPSHOT_TASKS,
    "deliveries": DELIVERIES,
    "mirror_tasks": MIRROR_TASKS,
    "mirror_projects": MIRROR_PROJECTS,
    "push_state": PUSH_STATE,
    "tool_calls": TOOL_CALLS,
    "polls": POLLS,
    "poll_tasks": POLL_TASKS,
}

# One task as it travels inside a snapshot document or a webhook body.  In
# JSON the garbage-collected flag is spelled ``gc'd`` and may be absent.
TASK_JSON = _struct(("task_id", S), ("board_slug", S), ("name", S), ("status", S),
                    ("assignee", S), ("body", S), ("parents", STRINGS), ("children", STRINGS),
                    ("created_at", S), ("updated_at", S), ("latest_summary", S),
                    ("gc'd", B))

# A snapshot document (v1 names one board, v2 lists the declared boards).
SNAPSHOT_JSON = _struct(("version", I), ("boards", STRINGS), ("board", S),
                        ("generated_at", S), ("tasks", T.ArrayType(TASK_JSON)))

# Top level of a webhook body.  Every field is read as raw JSON text so a
# mistyped field never blanks the others; payloads are parsed in a second step.
EVENT_ENVELOPE = _struct(("event_type", S), ("kanban_id", S), ("board_slug", S),
                         ("task_payload", S), ("tasks", S))

# One exported chat channel, as listed by the chat service.
CHANNEL_JSON = _struct(("id", S), ("name", S), ("type", I), ("parent_id", S), ("topic", S))

PROJECT_SNAPSHOT = _struct(("Name", S), ("discord_topic", S), ("discord_category_id", S),
                           ("discord_archived", B))

ACKS = _struct(("delivery_id", S), ("http_status", I))
