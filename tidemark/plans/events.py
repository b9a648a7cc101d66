"""Replaying the signed webhook log onto the tasks table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from tidemark.operators.events import (parse_deliveries, payload_fields, replay,
                                       verify_deliveries)
from tidemark.operators.resolve import link_projects
from tidemark.operators.snapshots import task_changes
from tidemark.settings import DEFAULT, Settings


@dataclass
class EventsResult:
    table: DataFrame     # the whole new tasks table
    actions: DataFrame   # seq, pos, task_id, op, action
    rejects: DataFrame   # seq, reason: failed authentication, an unusable body or an op without a task id


def shaped_ops(deliveries: DataFrame, entries: DataFrame, projects: DataFrame,
               settings: Settings = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Authenticate, parse and shape the log into replayable ops, and collect
    every rejected delivery with its reason."""
    verified = verify_deliveries(deliveries, settings)
    authentic = verified.where(F.col("auth_error").isNull())
    parsed = parse_deliveries(authentic)
    ops = task_changes(payload_fields(parsed.ops))
    ops = link_projects(ops, entries, projects)
    auth_rejects = verified.where(F.col("auth_error").isNotNull()) \
        .select("seq", F.concat(F.lit("auth_"), F.col("auth_error")).alias("reason"))
    return ops, auth_rejects.unionByName(parsed.rejects)


def apply_events(target: DataFrame, deliveries: DataFrame, entries: DataFrame, projects: DataFrame,
                 settings: Settings = DEFAULT) -> EventsResult:
    """Replay the whole delivery log in arrival order onto the tasks table.

    Deliveries that fail authentication or carry an unusable body are
    quarantined instead of stopping the replay, so the result does not depend
    on how the log is split into batches.  The last arrival wins; delivery
    ids are not used to drop redeliveries.
    """
    return replay_ops(target, *shaped_ops(deliveries, entries, projects, settings), settings)


def replay_ops(target: DataFrame, ops: DataFrame, rejects: DataFrame, settings: Settings = DEFAULT) -> EventsResult:
    """Replay shaped ops; ``target`` must hold the rows of all tasks that they name, if there are any."""
    done = replay(ops, target, settings.scan_bucket)
    no_task = done.skipped.select("seq", F.lit("missing_task_id").alias("reason")).distinct()
    return EventsResult(done.table, done.actions, rejects.unionByName(no_task))
