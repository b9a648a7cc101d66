"""The board publisher: building, exporting and reading snapshots, and
turning board state into the signed outbox of change events."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators.events import classify_bodies, parse_deliveries, verify_deliveries
from tidemark.operators.outbox import (advance_cursors, cap_tombstones, chunk_upserts,
                                       pending_tombstones, pending_upserts, sign_outbox,
                                       tombstone_envelope)
from tidemark.operators.snapshots import latest_summary, link_adjacency, normalize_tasks
from tidemark.schemas import PUSH_STATE, SNAPSHOT_JSON
from tidemark.settings import DEFAULT, Settings
from tidemark.sources.sinks import write_table

SNAPSHOT_TASK_FIELDS = ["task_id", "board_slug", "name", "status", "assignee", "body", "parents",
                        "children", "created_at", "updated_at", "latest_summary"]


@dataclass
class BuiltSnapshot:
    tasks: DataFrame     # one row per raw task row, with ord
    boards: DataFrame    # declared boards: every slug seen in tasks, links or runs
    generated_at: str


def build_snapshot(raw_tasks: DataFrame, links: DataFrame, runs: DataFrame,
                   settings: Settings = DEFAULT) -> BuiltSnapshot:
    """Denormalise every board's tasks, links and runs into one task set.

    A union of all boards with no deduplication: mapped status, derived
    timestamps, adjacency lists and the latest completed run summary, joined
    on ``(board_slug, task_id)``.
    """
    tasks = normalize_tasks(raw_tasks, settings.now)
    tasks = link_adjacency(tasks, links)
    tasks = tasks.join(latest_summary(runs), ["board_slug", "task_id"], "left")
    tasks = tasks.select(*SNAPSHOT_TASK_FIELDS, "ord")
    boards = (raw_tasks.select("board_slug").unionByName(links.select("board_slug"))
              .unionByName(runs.select("board_slug")).distinct())
    return BuiltSnapshot(tasks, boards, settings.now)


def snapshot_header(snapshot: BuiltSnapshot) -> DataFrame:
    """The snapshot's header in long form: version, ``generated_at`` and one
    row per declared board, so no row has to list every board."""
    return snapshot.boards.select(F.lit(2).alias("version"),
                                  F.lit(snapshot.generated_at).alias("generated_at"), "board_slug")

def write_snapshot(snapshot: BuiltSnapshot, path: str) -> str:
    """Export as v2 JSON documents, one line each.

    Every document holds one task and declares its board; a board without
    tasks has one document with ``tasks = []``.  All share the snapshot's
    ``generated_at``.  So no row grows with a board, whatever its size.  Spark
    writes ``_SUCCESS`` only after every shard is committed.
    """
    task = F.struct(*[F.col(c) for c in SNAPSHOT_TASK_FIELDS])
    docs = snapshot.tasks.select("board_slug", F.array(task).alias("tasks"))
    empty = (snapshot.boards.join(snapshot.tasks.select("board_slug").distinct(), "board_slug", "left_anti")
             .select("board_slug", F.array().cast(docs.schema["tasks"].dataType).alias("tasks")))
    out = docs.unionByName(empty).select(
        F.lit(2).alias("version"), F.array("board_slug").alias("boards"),
        F.lit(None).cast("string").alias("board"), F.lit(snapshot.generated_at).alias("generated_at"),
        "tasks")
    out.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


class IncompleteExportError(RuntimeError):
    """A snapshot export whose writing job has not committed."""


def read_exported_snapshot(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read an export written by ``write_snapshot`` (or any folder of
    snapshot documents) as ``(documents, tasks)``.  Only a complete export is
    read: without its ``_SUCCESS`` marker, ``IncompleteExportError`` is raised,
    since syncing from a partial export would archive the missing tasks."""
    marker = f"{path.rstrip('/')}/_SUCCESS"
    try:
        spark.read.text(marker)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        raise IncompleteExportError(f"{path} has no _SUCCESS marker; the export is incomplete") from err
    docs = spark.read.schema(SNAPSHOT_JSON).json(path)
    tasks = docs.select(F.explode("tasks").alias("t")).select(
        *[F.col(f"t.{c}").alias(c) for c in SNAPSHOT_TASK_FIELDS], F.col("t.`gc'd`").alias("gcd"))
    return docs, tasks


def publish_tasks(raw_tasks: DataFrame, links: DataFrame, runs: DataFrame,
                  settings: Settings = DEFAULT) -> DataFrame:
    return build_snapshot(raw_tasks, links, runs, settings).tasks


@dataclass
class Outbox:
    envelopes: DataFrame   # kind, board_slug, chunk_no, n_tasks, task_ids, tasks, send_order, ord,
                           # raw_body, signature, delivery_id, headers
    deferred: DataFrame    # pending tombstones left for the next cycle


def publish_changes(tasks: DataFrame, push_state: DataFrame, settings: Settings = DEFAULT) -> Outbox:
    """Turn built tasks and the push state into the signed outbox.

    Tombstones go first: archived or cancelled tasks not yet acknowledged,
    the first ``tombstone_cap`` by ``(board_slug, ord)``.  Then upserts:
    other tasks whose ``updated_at`` differs from the pushed value, packed per
    board in ``ord`` order into ``bulk_upsert`` envelopes of at most
    ``chunk_size`` tasks.  Each body is compact JSON with nulls kept, signed
    with the webhook secret.
    """
    tombs = cap_tombstones(pending_tombstones(tasks, push_state), settings.tombstone_cap)
    due = tombs.where("due")
    tomb_env = sign_outbox(
        due.select(F.lit("tombstone").alias("kind"), "board_slug",
                   F.lit(None).cast("int").alias("chunk_no"), F.lit(1).alias("n_tasks"),
                   F.array("task_id").alias("task_ids"),
                   F.array(F.struct("task_id", F.lit(None).cast("string").alias("updated_at")))
                   .alias("tasks"),
                   F.struct(F.lit(0).alias("k"), "board_slug", F.col("ord").cast("long").alias("n"))
                   .alias("send_order"), F.col("ord").cast("long").alias("ord"), "task_id"),
        tombstone_envelope(), settings).drop("task_id")
    chunks = chunk_upserts(pending_upserts(tasks, push_state), settings.chunk_size,
                           settings.scan_bucket)
    bulk_body = F.struct(
        F.lit("bulk_upsert").alias("event_type"), F.col("board_slug"),
        F.transform("_items", lambda x: F.struct(*[x[c].alias(c) for c in SNAPSHOT_TASK_FIELDS]))
        .alias("tasks"))
    bulk_env = sign_outbox(
        chunks.select(F.lit("bulk_upsert").alias("kind"), "board_slug", "chunk_no", "n_tasks",
                      "task_ids",
                      F.transform("_items", lambda x: F.struct(x["task_id"].alias("task_id"),
                                                               x["updated_at"].alias("updated_at")))
                      .alias("tasks"),
                      F.struct(F.lit(1).alias("k"), "board_slug",
                               F.col("chunk_no").cast("long").alias("n")).alias("send_order"),
                      F.lit(None).cast("long").alias("ord"), "_items"),
        bulk_body, settings).drop("_items")
    return Outbox(tomb_env.unionByName(bulk_env), tombs.where(~F.col("due")))


def outbox_roundtrip(envelopes: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Receive the outbox as the webhook would: each envelope's signature is
    verified against its exact bytes and its body parsed back into ops.

    One row per envelope: ``auth_error`` and the body's reject ``reason``
    (both null when accepted), ``n_ops`` parsed and ``tasks_match``: whether
    the parsed task ids, sorted, equal the ids the envelope was built from.
    An envelope holds at most one chunk of tasks, so the per-envelope id
    lists stay small.
    """
    deliveries = envelopes.select(F.lit("publisher").alias("endpoint"), F.lit(0).cast("long").alias("seq"),
                                  "delivery_id", "headers", "raw_body")
    checked = classify_bodies(verify_deliveries(deliveries, settings)).select(
        "delivery_id", "auth_error", "reason")
    ops = parse_deliveries(deliveries).ops.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("n_ops"), F.sort_array(F.collect_list("task_id")).alias("_parsed"))
    out = (envelopes.select("delivery_id", "kind", "board_slug", "chunk_no", "n_tasks", "task_ids")
           .join(checked, "delivery_id", "left").join(ops, "delivery_id", "left"))
    return out.select("delivery_id", "kind", "board_slug", "chunk_no", "n_tasks", "auth_error", "reason",
                      F.coalesce("n_ops", F.lit(0)).alias("n_ops"),
                      F.coalesce(F.col("_parsed") == F.sort_array("task_ids"), F.lit(False))
                      .alias("tasks_match"))

def commit_acks(push_state: DataFrame, outbox: DataFrame, acks: DataFrame, path: str,
                rearm: bool = False) -> DataFrame:
    """Apply a cycle's acknowledgements and write the new push state to ``path``.

    The new state is a new table version: the commit protocol publishes the
    folder only once every task has written, so a reader sees the old state
    or the whole new one, and a lost executor only repeats its own task.
    Writing over the push state being read is refused.  Returns the written
    table, read back.
    """
    new_state = advance_cursors(push_state, outbox, acks, rearm)
    write_table(new_state, path)
    return push_state.sparkSession.read.schema(PUSH_STATE).parquet(path)


def run_summary(tasks: DataFrame, push_state: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The counts a publish run reports, one row per metric: boards, tasks,
    pending tombstones, tombstones due this cycle, pending upserts and the
    number of upsert envelopes."""
    done = push_state.where(F.col("tombstoned").eqNullSafe(True)).select(
        "task_id", F.lit(True).alias("_acked"))
    pushed = push_state.select("task_id", F.col("updated_at").alias("_pushed"))
    closed = F.col("status").isin("archived", "cancelled")
    flagged = tasks.join(done, "task_id", "left").join(pushed, "task_id", "left")
    per_board = flagged.groupBy("board_slug").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(closed & F.col("_acked").isNull()).alias("tomb"),
        F.count_if(~closed & ~F.col("updated_at").eqNullSafe(F.col("_pushed"))).alias("up"))
    totals = per_board.agg(
        F.count(F.lit(1)).alias("boards"), F.sum("n").alias("tasks"),
        F.sum("tomb").alias("pending_tombstones"), F.sum("up").alias("pending_upserts"),
        F.sum(F.ceil(F.col("up") / settings.chunk_size)).alias("upsert_chunks"))
    totals = totals.withColumn("tombstones_due",
                               F.least(F.col("pending_tombstones"), F.lit(settings.tombstone_cap)))
    metrics = ["boards", "tasks", "pending_tombstones", "tombstones_due", "pending_upserts",
               "upsert_chunks"]
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0)).cast("long").alias("n"))
        for m in metrics])).alias("m")).select("m.metric", "m.n")
