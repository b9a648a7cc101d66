"""Signed webhook deliveries: authentication, parsing and ordered replay.

The log is processed as a whole table instead of one request at a time:
signatures are checked with column expressions, bodies are parsed with
``from_json`` and fanned out with ``posexplode``, and the ordered replay is a
scan per task id followed by one aggregation and one merge join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F, types as T

from tidemark.functions import is_json_object, signature_from_key_file, signature_of
from tidemark.functions.json import STRICT_JSON, is_single_value
from tidemark.functions.signing import SIGNATURE_PREFIX
from tidemark.operators.common import live
from tidemark.operators.ordered import bucket_of, count_before, last_value_before
from tidemark.operators.snapshots import MIRROR_TASK_VALUES
from tidemark.schemas import EVENT_ENVELOPE, MIRROR_TASKS, TASK_JSON
from tidemark.settings import DEFAULT, Settings

# The envelope read with a column for bodies that are not JSON objects.
EVENT_ENVELOPE_CHECKED = T.StructType(EVENT_ENVELOPE.fields + [T.StructField("_corrupt", T.StringType())])
EVENT_TYPES = ("upsert", "tombstone", "bulk_upsert")


def verify_deliveries(deliveries: DataFrame, settings: Settings = DEFAULT,
                      secret: str | None = None) -> DataFrame:
    """Add ``signature`` and ``auth_error`` to every delivery.

    The header must equal 'sha256=' plus the lowercase hex HMAC-SHA256 of the
    stored body bytes, compared exactly.  ``auth_error`` is 'no_secret' when no
    secret is configured, 'malformed' when the header is missing or lacks the
    prefix, 'mismatch' when any byte differs, else null.  A ``signature``
    field inside the body plays no part.  With ``settings.webhook_secret_file``
    (and no ``secret`` argument) the expected signature is computed on the
    executors from the key file.
    """
    key_file = settings.webhook_secret_file if secret is None else None
    secret = settings.webhook_secret if secret is None else secret
    sig = F.try_element_at("headers", F.lit(settings.signature_header))
    expected = None
    if key_file:
        expected = signature_from_key_file(F.col("raw_body"), key_file)
    elif secret:
        expected = signature_of(F.col("raw_body"), secret)
    if expected is None:
        error = F.lit("no_secret")
    else:
        error = (F.when(sig.isNull() | ~sig.startswith(SIGNATURE_PREFIX), "malformed")
                 .when(sig != expected, "mismatch"))
    return deliveries.withColumn("signature", sig).withColumn("auth_error", error)


@dataclass
class ParsedEvents:
    ops: DataFrame      # seq, delivery_id, pos, op, task_id, board_slug, updated_at, payload
    rejects: DataFrame  # seq, reason


# Fields that must be an object and an array themselves: read with these types,
# a string that merely contains one gives null.
TYPED_FIELDS = "task_payload map<string,string>, tasks array<string>"


def classify_bodies(deliveries: DataFrame) -> DataFrame:
    """Add the parsed envelope ``e``, the bulk items ``_items`` and the
    ``reason`` a body is rejected for (null when it is usable).

    A body is rejected when it is not a JSON object, its ``event_type`` is
    missing or unknown, an upsert has no object ``task_payload``, a tombstone
    has no non-empty ``kanban_id``, or a bulk upsert has no non-empty ``tasks``
    array.  The body is parsed once: every envelope field is read as raw
    JSON text, so only a body that is not an object fills the corrupt-record
    field.
    """
    text = F.col("raw_body").cast("string")
    env = F.from_json(text, EVENT_ENVELOPE_CHECKED, STRICT_JSON | {"columnNameOfCorruptRecord": "_corrupt"})
    out = deliveries.withColumn("e", env).withColumn("_typed", F.from_json(text, TYPED_FIELDS, STRICT_JSON))
    is_obj = F.col("e").isNotNull() & F.col("e._corrupt").isNull() & is_single_value(text)
    et = F.col("e.event_type")
    items = F.from_json(F.col("e.tasks"), T.ArrayType(T.StringType()))
    reason = (F.when(~is_obj, "not_json_object")
              .when(et.isNull(), "missing_event_type")
              .when(~et.isin(*EVENT_TYPES), "unknown_event_type")
              .when((et == "upsert")
                    & ~F.coalesce(is_json_object(F.col("e.task_payload"))
                                  & F.col("_typed.task_payload").isNotNull(), F.lit(False)),
                    "missing_task_payload")
              .when((et == "tombstone") & (F.coalesce(F.col("e.kanban_id"), F.lit("")) == ""),
                    "missing_kanban_id")
              .when((et == "bulk_upsert")
                    & ((F.coalesce(F.size(items), F.lit(0)) <= 0) | F.col("_typed.tasks").isNull()),
                    "empty_tasks"))
    return (out.withColumn("_items", F.when(et == "bulk_upsert", items)).withColumn("reason", reason)
            .drop("_typed"))


def parse_deliveries(deliveries: DataFrame) -> ParsedEvents:
    """Parse bodies into one operation per task (see ``classify_bodies`` for
    what is rejected).  An upsert is keyed on its payload's ``task_id``, never
    on ``kanban_id``; each bulk element becomes one upsert with its index as
    ``pos``.  Callers pass only authenticated deliveries."""
    checked = classify_bodies(deliveries.select("seq", "endpoint", "delivery_id", "raw_body"))
    rejects = checked.where(F.col("reason").isNotNull()).select("seq", "reason")
    good = checked.where(F.col("reason").isNull())
    fanned = good.select(
        "seq", "endpoint", "delivery_id", F.col("e.event_type").alias("_et"),
        F.col("e.kanban_id").alias("_kanban_id"), F.col("e.board_slug").alias("_board"),
        F.posexplode(F.when(F.col("e.event_type") == "upsert", F.array(F.col("e.task_payload")))
                     .when(F.col("e.event_type") == "bulk_upsert", F.col("_items"))
                     .otherwise(F.array(F.lit(None).cast("string")))).alias("pos", "_item"))
    payload = F.from_json(F.col("_item"), TASK_JSON)
    is_tomb = F.col("_et") == "tombstone"
    ops = fanned.select(
        "seq", "delivery_id", F.col("pos").cast("int").alias("pos"),
        F.when(is_tomb, "tombstone").otherwise("upsert").alias("op"),
        F.when(is_tomb, F.col("_kanban_id")).otherwise(payload["task_id"]).alias("task_id"),
        F.when(is_tomb, F.col("_board")).otherwise(payload["board_slug"]).alias("board_slug"),
        F.when(~is_tomb, payload["updated_at"]).alias("updated_at"),
        F.when(~is_tomb, payload).alias("payload"),
    )
    return ParsedEvents(ops, rejects)


def delivery_success(deliveries: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each delivery's ``endpoint``, ``seq`` and ``ok``: authentic and carrying
    a usable body.  One pass over the log: one signature and one parse per
    delivery."""
    checked = classify_bodies(verify_deliveries(deliveries, settings))
    ok = F.col("auth_error").isNull() & F.col("reason").isNull()
    return checked.select("endpoint", "seq", ok.alias("ok"))


def payload_fields(ops: DataFrame) -> DataFrame:
    """Flatten an op's payload into snapshot task columns (``gc'd`` → ``gcd``)."""
    p = F.col("payload")
    return ops.select(
        "seq", "pos", "op", "task_id", "board_slug",
        p["name"].alias("name"), p["status"].alias("status"), p["assignee"].alias("assignee"),
        p["body"].alias("body"), p["parents"].alias("parents"), p["children"].alias("children"),
        p["created_at"].alias("created_at"), p["updated_at"].alias("updated_at"),
        p["latest_summary"].alias("latest_summary"), p["gc'd"].alias("gcd"),
    )


@dataclass
class ReplayResult:
    actions: DataFrame   # seq, pos, task_id, op, action
    table: DataFrame     # the whole new mirror table
    skipped: DataFrame   # ops without a task id, which no row can hold


def replay_actions(ops: DataFrame, target: DataFrame, bucket_width: int = DEFAULT.scan_bucket) -> DataFrame:
    """The action each op reports when the ops are applied in ``(seq, pos)``
    order: a key is live before an op if the previous op on it was an
    upsert, or, for its first op, if the target holds it outside the trash.
    Upserts report 'created' or 'updated'; tombstones 'tombstoned' or
    'not_found'."""
    bucket = bucket_of("seq", bucket_width)
    scanned = last_value_before(ops, ["task_id"], ["seq", "pos"], F.col("op"), "_prev_op", bucket)
    start = target.select("task_id", live().alias("_target_live"))
    with_start = scanned.join(start, "task_id", "left")
    live_before = F.when(F.col("_prev_op").isNull(), F.coalesce("_target_live", F.lit(False))) \
        .otherwise(F.col("_prev_op") == "upsert")
    action = (F.when(F.col("op") == "upsert", F.when(live_before, "updated").otherwise("created"))
              .otherwise(F.when(live_before, "tombstoned").otherwise("not_found")))
    return with_start.withColumn("action", action).drop("_prev_op", "_target_live")


def replay(ops: DataFrame, target: DataFrame, bucket_width: int = DEFAULT.scan_bucket) -> ReplayResult:
    """Replay shaped ops onto the mirror in arrival order, last arrival winning.

    ``ops`` carries ``seq``, ``pos``, ``op``, ``task_id``, the shaped mirror
    values of an upsert and ``parent_project`` (null when it did not resolve).
    The final row of a key comes from its last upsert; ``parent_project`` is
    the last resolved value since the last tombstone before that upsert, and
    falls back to the target's only when no tombstone came first and the
    target row was live.  A key whose last op is a tombstone ends in the
    trash; a key with only tombstones and no target row gives no row.  An
    upsert on a trashed key starts afresh and inherits nothing.
    """
    keyed = ops.where(F.col("task_id").isNotNull() & (F.col("task_id") != ""))
    skipped = ops.where(F.col("task_id").isNull() | (F.col("task_id") == ""))
    actions = replay_actions(keyed, target, bucket_width)
    bucket = bucket_of("seq", bucket_width)
    lived = count_before(keyed, ["task_id"], ["seq", "pos"], F.col("op") == "tombstone", "_life", bucket)
    is_up = F.col("op") == "upsert"
    finals = lived.groupBy("task_id").agg(
        F.max(F.struct("seq", "pos", "op")).alias("_last"),
        F.max(F.when(is_up, F.struct("seq", "pos", "_life", *MIRROR_TASK_VALUES))).alias("_up"),
        F.max(F.when(is_up & F.col("parent_project").isNotNull(),
                     F.struct("_life", "seq", "pos", "parent_project"))).alias("_par"),
    )
    old = target.select("task_id", *[F.col(c).alias(f"_old_{c}") for c in target.columns
                                     if c != "task_id"], F.lit(True).alias("_in_target"))
    joined = old.join(finals, "task_id", "full_outer")
    has_ops = F.col("_last").isNotNull()
    has_up = F.col("_up").isNotNull()
    target_live = F.coalesce(F.col("_in_target"), F.lit(False)) & live("_old_in_trash")
    parent = (F.when(F.col("_par._life") == F.col("_up._life"), F.col("_par.parent_project"))
              .when((F.col("_up._life") == 0) & target_live, F.col("_old_parent_project")))
    cols = [F.col("task_id")]
    for c in MIRROR_TASK_VALUES:
        cols.append(F.when(has_up, F.col(f"_up.{c}")).otherwise(F.col(f"_old_{c}")).alias(c))
    cols.append(F.when(has_up, parent).otherwise(F.col("_old_parent_project")).alias("parent_project"))
    cols.append(F.when(has_ops, F.col("_last.op") == "tombstone")
                .otherwise(F.col("_old_in_trash")).alias("in_trash"))
    keep = F.coalesce(F.col("_in_target"), F.lit(False)) | has_up
    table = joined.where(keep).select(*cols)
    table = table.select(*[F.col(f.name).cast(f.dataType) for f in MIRROR_TASKS.fields])
    return ReplayResult(actions, table, skipped)
