"""What became of webhook deliveries, from bodies parsed once with the types that their JSON has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.functions.time import iso_instant
from tidemark.operators.common import keep_greatest
from tidemark.operators.events import EVENT_TYPES, replay_actions, verify_deliveries
from tidemark.operators.outbox import CLOSED
from tidemark.settings import DEFAULT, Settings

ACTIONS = ("created", "updated", "tombstoned", "not_found")


def _is_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()


def _text(value: Column, path: str) -> Column:
    """The field if it is a non-empty string itself; numbers and nested values give null."""
    field = F.try_variant_get(value, path, "variant")
    text = F.try_variant_get(value, path, "string")
    return F.when((F.schema_of_variant(field) == "STRING") & (text != ""), text)


def parsed_body(raw_body: Column) -> Column:
    """The body as one strict JSON value with its types, null if it is not one.

    The parser ignores what follows a value, so the body is parsed inside an object, before a field named by the
    body's own digest: only a body that is a single value leaves that field in its place.
    """
    text, last = raw_body.cast("string"), F.md5(raw_body)
    whole = F.try_parse_json(F.concat(F.lit('{"body":'), text, F.lit(',"'), last, F.lit('":0}')))
    fields = F.map_keys(F.try_variant_get(whole, "$", "map<string,variant>"))
    return F.when((F.size(fields) == 2) & F.array_contains(fields, last), F.try_variant_get(whole, "$.body", "variant"))


def delivery_items(deliveries: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per operation that a delivery asks for, or a single one for a rejected delivery.

    Columns: ``seq``, ``reason`` (why the delivery is rejected, else null), ``pos``, ``op``, ``task_id`` (null for an
    item that names no task: it is no object, or its id is no non-empty string) and ``updated_at``.
    """
    checked = verify_deliveries(deliveries, settings).select("seq", "auth_error", parsed_body(F.col("raw_body")).alias("b"))
    body = F.col("b")
    kind = F.try_variant_get(body, "$.event_type", "string")
    payload = F.try_variant_get(body, "$.task_payload", "variant")
    tasks = F.try_variant_get(body, "$.tasks", "array<variant>")
    reason = (F.when(F.col("auth_error").isNotNull(), F.col("auth_error"))
              .when(body.isNull() | ~_is_object(body), "not_json_object")
              .when(F.coalesce(kind, F.lit("")) == "", "missing_event_type")
              .when(~kind.isin(*EVENT_TYPES), "unknown_event_type")
              .when((kind == "upsert") & ~_is_object(payload), "missing_task_payload")
              .when((kind == "tombstone") & _text(body, "$.kanban_id").isNull(), "missing_kanban_id")
              .when((kind == "bulk_upsert") & (F.coalesce(F.size(tasks), F.lit(0)) <= 0), "missing_tasks"))
    items = F.when(F.col("reason").isNull() & (F.col("kind") == "bulk_upsert"), tasks) \
        .when(F.col("reason").isNull() & (F.col("kind") == "upsert"), F.array(payload)).otherwise(F.array(body))
    fanned = (checked.select("seq", "b", reason.alias("reason"), kind.alias("kind"))
              .select("seq", "reason", "kind", F.posexplode(items).alias("pos", "item")))
    item, gone = F.col("item"), F.col("kind") == "tombstone"
    taken = F.col("reason").isNull()
    return fanned.select(
        "seq", "reason", F.col("pos").cast("int").alias("pos"),
        F.when(taken, F.when(gone, "tombstone").otherwise("upsert")).alias("op"),
        F.when(taken, F.when(gone, _text(item, "$.kanban_id")).otherwise(_text(item, "$.task_id"))).alias("task_id"),
        F.when(taken & ~gone, _text(item, "$.updated_at")).alias("updated_at"))


def delivery_actions(items: DataFrame, target: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The action of every operation that names a task, in the order of arrival."""
    return replay_actions(items.where(F.col("task_id").isNotNull()).drop("reason"), target, settings.scan_bucket)


def delivery_quarantine(items: DataFrame) -> DataFrame:
    """Rejected deliveries and the items of others that name no task: ``seq``, ``pos`` (null for a whole delivery)
    and ``reason``."""
    whole = F.col("reason").isNotNull()
    return items.where(whole | F.col("task_id").isNull()).select(
        "seq", F.when(~whole, F.col("pos")).alias("pos"), F.coalesce("reason", F.lit("missing_task_id")).alias("reason"))


def delivery_outcomes(items: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per delivery: why it was rejected, or how often each action came of it and how many items were skipped."""
    skipped = F.col("reason").isNull() & F.col("task_id").isNull()
    received = items.groupBy("seq").agg(F.max("reason").alias("reason"), F.count_if(skipped).alias("n_skipped"))
    done = actions.groupBy("seq").agg(*[F.count_if(F.col("action") == a).alias(f"n_{a}") for a in ACTIONS])
    counts = [F.coalesce(f"n_{a}", F.lit(0)).cast("long").alias(f"n_{a}") for a in ACTIONS]
    return received.join(done, "seq", "left").select("seq", "reason", *counts, "n_skipped")


def missed_events(tasks: DataFrame, items: DataFrame) -> DataFrame:
    """Whether the last operation sent about each board task matches its state.

    ``tasks`` are normalised board tasks; of an id that repeats, the row with the greatest ``(board_slug, ord)`` counts.  ``state`` is 'never_sent', 'wrong_op' (the last operation is not the one
    due), 'stale' (an upsert that carries another instant than the task, or none) or 'current'.
    """
    one = keep_greatest(tasks, ["task_id"], ["board_slug", "ord"], ["status", "updated_at"])
    last = keep_greatest(items.where(F.col("task_id").isNotNull()), ["task_id"], ["seq", "pos"], ["op", "updated_at"]) \
        .select("task_id", F.col("seq").alias("last_seq"), F.col("op").alias("last_op"), F.col("updated_at").alias("sent_at"))
    due = F.when(F.col("status").isin(*CLOSED), "tombstone").otherwise("upsert")
    same = F.coalesce(iso_instant("sent_at") == iso_instant("updated_at"), F.lit(False))
    state = (F.when(F.col("last_op").isNull(), "never_sent").when(F.col("last_op") != due, "wrong_op")
             .when((due == "upsert") & ~same, "stale").otherwise("current"))
    return one.join(last, "task_id", "left").select("task_id", "board_slug", due.alias("due_op"), state.alias("state"), "last_seq")
