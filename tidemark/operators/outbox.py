"""The publisher's side: which tasks to push, envelopes, signatures and the
per-task push state that acknowledgements advance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from tidemark.functions import compact_json, signature_from_key_file, signature_of
from tidemark.operators.ordered import bucket_of, count_before
from tidemark.settings import DEFAULT, Settings

# Statuses whose tasks the publisher tombstones instead of upserting.
CLOSED = ("archived", "cancelled")


def pending_upserts(tasks: DataFrame, push_state: DataFrame) -> DataFrame:
    """Tasks neither archived nor cancelled whose ``updated_at`` differs, as
    text, from the value last pushed, or that were never pushed.  An older
    value is pending too: the cursor records what was sent, not a maximum."""
    pushed = push_state.select("task_id", F.col("updated_at").alias("_pushed"))
    out = tasks.where(~F.col("status").isin(*CLOSED)).join(pushed, "task_id", "left")
    return out.where(~F.col("updated_at").eqNullSafe(F.col("_pushed"))).drop("_pushed")


def pending_tombstones(tasks: DataFrame, push_state: DataFrame) -> DataFrame:
    """Archived or cancelled tasks whose tombstone has not been acknowledged.
    The acknowledged set only grows, so a task archived again after a
    restore sends no second tombstone."""
    done = push_state.where(F.col("tombstoned").eqNullSafe(True)).select("task_id")
    return tasks.where(F.col("status").isin(*CLOSED)).join(done, "task_id", "left_anti")


def cap_tombstones(pending: DataFrame, cap: int = DEFAULT.tombstone_cap) -> DataFrame:
    """Flag ``due`` on the first ``cap`` pending tombstones by
    ``(board_slug, ord)``; the rest wait for the next cycle.

    The first ``cap`` rows are a top-k (each task keeps its best ``cap``
    rows, one task merges them), and the resulting ``cap`` rows are joined
    back as a broadcast: its size is bounded by ``cap``.
    """
    first = (pending.orderBy("board_slug", "ord").limit(cap)
             .select("ord", F.lit(True).alias("_due")))
    return (pending.join(F.broadcast(first), "ord", "left")
            .withColumn("due", F.coalesce("_due", F.lit(False))).drop("_due"))


def chunk_upserts(pending: DataFrame, size: int = DEFAULT.chunk_size,
                  bucket_width: int = DEFAULT.scan_bucket) -> DataFrame:
    """Pack each board's pending tasks, in ``ord`` order, into chunks of at
    most ``size`` that never span boards.

    The rank within a board is a skew-safe scan, so one board holding most
    tasks is still ranked by many tasks; each chunk then gathers at most
    ``size`` rows.
    """
    ranked = count_before(pending, ["board_slug"], ["ord"], F.lit(True), "_rank",
                          bucket_of("ord", bucket_width))
    chunked = ranked.withColumn("chunk_no", F.floor(F.col("_rank") / size).cast("int"))
    extra = [c for c in pending.columns if c not in ("board_slug", "ord", "task_id")]
    item = F.struct("ord", "task_id", "board_slug", *extra)
    grouped = chunked.groupBy("board_slug", "chunk_no").agg(
        F.sort_array(F.collect_list(item)).alias("_items"))
    return grouped.select(
        "board_slug", "chunk_no", F.size("_items").cast("int").alias("n_tasks"),
        F.transform("_items", lambda x: x["task_id"]).alias("task_ids"), "_items")


def tombstone_envelope(task_id: str = "task_id", board: str = "board_slug") -> F.Column:
    return F.struct(F.lit("tombstone").alias("event_type"), F.col(task_id).alias("kanban_id"),
                    F.col(board).alias("board_slug"))


def sign_outbox(envelopes: DataFrame, envelope: F.Column, settings: Settings = DEFAULT,
                delivery_id: F.Column | None = None) -> DataFrame:
    """Serialise each envelope as compact JSON (nulls kept), sign the exact
    bytes, and add the headers a verifier reads.  Non-ASCII text is written
    as UTF-8, and the signature covers those bytes."""
    body = F.encode(compact_json(envelope), "UTF-8")
    out = envelopes.withColumn("raw_body", body)
    signature = (signature_from_key_file(F.col("raw_body"), settings.webhook_secret_file)
                 if settings.webhook_secret_file else signature_of(F.col("raw_body"), settings.webhook_secret))
    out = out.withColumn("signature", signature)
    if delivery_id is None:
        # One id per envelope: its body bytes plus its place in the send order.
        delivery_id = F.sha2(F.concat(F.encode(F.to_json(F.struct(*[F.col(c) for c in envelopes.columns
                                                                    if c in ("kind", "send_order")])),
                                               "UTF-8"), F.col("raw_body")), 256)
    out = out.withColumn("delivery_id", delivery_id)
    return out.withColumn("headers", F.create_map(
        F.lit(settings.signature_header), F.col("signature"),
        F.lit("content-type"), F.lit("application/json"),
        F.lit("x-delivery-id"), F.col("delivery_id")))


@dataclass
class CursorUpdate:
    push_state: DataFrame


def advance_cursors(push_state: DataFrame, outbox: DataFrame, acks: DataFrame,
                    rearm: bool = False) -> DataFrame:
    """Apply acknowledgements to the push state.

    ``outbox`` has one row per sent envelope: ``delivery_id``, ``kind``
    ('tombstone' or 'bulk_upsert'), ``send_order`` and ``tasks``
    (array<struct<task_id, updated_at>>).  Only a 2xx ack moves state: an
    acked tombstone marks the task tombstoned and clears its pushed value; an
    acked chunk records the pushed ``updated_at`` of each of its tasks (the
    last one sent wins).  With ``rearm`` an acked upsert clears the tombstoned
    flag so a later archive is tombstoned again.  Everything else is kept.
    """
    ok = acks.where((F.col("http_status") >= 200) & (F.col("http_status") < 300)) \
        .select("delivery_id").distinct()
    sent = outbox.join(ok, "delivery_id", "left_semi")
    items = sent.select("kind", "send_order", F.explode("tasks").alias("t"))
    effects = items.groupBy(F.col("t.task_id").alias("task_id")).agg(
        F.max(F.col("kind") == "tombstone").alias("_tomb"),
        F.max_by(F.col("t.updated_at"), F.when(F.col("kind") == "bulk_upsert",
                                                F.col("send_order"))).alias("_pushed"),
        F.max(F.col("kind") == "bulk_upsert").alias("_up"))
    joined = push_state.join(effects, "task_id", "full_outer")
    up = F.coalesce("_up", F.lit(False))
    tomb = F.coalesce("_tomb", F.lit(False))
    updated = F.when(up, F.col("_pushed")).when(tomb, F.lit(None)).otherwise(F.col("updated_at"))
    tombstoned = F.coalesce("tombstoned", F.lit(False)) | tomb
    if rearm:
        tombstoned = F.when(up & ~tomb, F.lit(False)).otherwise(tombstoned)
    return joined.select("task_id", updated.cast("string").alias("updated_at"),
                         tombstoned.alias("tombstoned"))
