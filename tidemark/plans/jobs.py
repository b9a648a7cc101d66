"""One callable per job, taking ``(spark, root)`` where ``root`` is a folder
holding the input tables as ``<name>.parquet``.

Each callable reads what its job needs with declared schemas, runs the job
with the deployment's ``Settings`` and returns the job's main result as a
DataFrame.  Jobs that produce a new version of a table, an export or an
outbox write it to ``out`` (by default a fresh folder below the session's
checkpoint folder) with ``write_table``, which never writes over one of the
job's inputs, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import (audit, changes, commands, events, moves, outbox, outcomes, resolve, snapshots, timelines,
                                tool_log, trees)
from tidemark.operators.merge import merge_replace as _merge_replace
from tidemark.operators.merge import merge_upsert as _merge_upsert
from tidemark.plans import events as event_plans
from tidemark.plans import cycle, publish, provision, sync
from tidemark.session import scratch_path, stage
from tidemark.settings import DEFAULT, Settings
from tidemark.sources import boards as board_sources
from tidemark.sources import channels as channel_sources
from tidemark.sources import deliveries as delivery_sources
from tidemark.sources import registry as registry_sources
from tidemark.sources.sinks import write_table
from tidemark.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _out(spark: SparkSession, out: str | None, label: str) -> str:
    """Where a job writes: ``out`` when given, else a fresh folder below the
    checkpoint folder."""
    return out.rstrip("/") if out else scratch_path(spark, label)


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table at ``path`` and read it back."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _raw_tasks(spark, root):
    return _t(spark, root, "board_tasks")


def _built_tasks(spark, root, settings: Settings = DEFAULT) -> DataFrame:
    """Board tasks with status mapping and derived timestamps (no lists)."""
    return snapshots.normalize_tasks(_raw_tasks(spark, root), settings.now)


def _generation(spark, root, settings: Settings = DEFAULT) -> sync.SnapshotInput:
    return sync.SnapshotInput.generation(_t(spark, root, "snapshots"), _t(spark, root, "snapshot_tasks"),
                                         settings.sync_generation)


# --- sources ---------------------------------------------------------------

def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    flat = snapshots.read_snapshot(_t(spark, root, "snapshots"), _t(spark, root, "snapshot_tasks"),
                                   DEFAULT.sync_generation)
    return flat.select("shard_id", "task_id", "board_slug", "name", "status", "updated_at", "gcd",
                       "generated_at", "declared")


def declared_boards(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.declared_boards(_t(spark, root, "snapshots"))


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    log = delivery_sources.read_deliveries(spark, f"{root.rstrip('/')}/deliveries.parquet")
    return (delivery_sources.with_signature(log, DEFAULT.signature_header)
            .select("seq", "endpoint", "delivery_id", "signature", "raw_body").orderBy("seq"))


def build_registry(spark: SparkSession, root: str) -> DataFrame:
    return registry_sources.build_registry(_t(spark, root, "board_registry"))


def read_channels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every channel row with ``valid``; the invalid rows are also written to
    ``<out>/quarantine``."""
    read = channel_sources.validate_channels(_t(spark, root, "channels"))
    write_table(read.quarantine, f"{_out(spark, out, 'channels')}/quarantine")
    return read.channels.select("channel_id", "name", "type", "parent_id", "topic", "valid")


def read_boards(spark: SparkSession, root: str) -> DataFrame:
    src = board_sources.read_boards(_raw_tasks(spark, root), _t(spark, root, "task_links"),
                                    _t(spark, root, "task_runs"))
    return board_sources.board_counts(src)


def write_snapshot(spark: SparkSession, root: str) -> DataFrame:
    built = publish.build_snapshot(_raw_tasks(spark, root), _t(spark, root, "task_links"),
                                   _t(spark, root, "task_runs"))
    path = publish.write_snapshot(built, scratch_path(spark, "snapshot-export"))
    docs, _ = publish.read_exported_snapshot(spark, path)
    return (docs.select(F.explode("boards").alias("board_slug"), "version", "generated_at",
                        F.size("tasks").alias("_n"))
            .groupBy("board_slug", "version").agg(F.sum("_n").cast("long").alias("n_tasks")))


def merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    st = _t(spark, root, "snapshot_tasks").where((F.col("snap_seq") == 2) & (F.col("task_id") != ""))
    one = snapshots.dedupe_snapshot_tasks(st, keys=("task_id",), count_as=None)
    ch = one.select("task_id", F.col("name").alias("Name"), "status", "board_slug")
    res = _merge_upsert(_t(spark, root, "mirror_tasks"), ch, "task_id",
                        new_defaults={"in_trash": False})
    return res.actions.select("task_id", "action", "Name", "status", "board_slug", "assignee", "in_trash")


def merge_replace(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Mark-and-sweep merge of the projects-category channels into the projects
    table; the new table and the swept keys are written below ``out``."""
    ch = (_t(spark, root, "channels").where(F.col("parent_id") == DEFAULT.projects_category)
          .select(F.col("channel_id").alias("discord_channel_id"), F.col("name").alias("Name"),
                  F.col("topic").alias("discord_topic")))
    res = _merge_replace(_t(spark, root, "mirror_projects"), ch, "discord_channel_id")
    base = _out(spark, out, "merge-replace")
    write_table(res.swept, f"{base}/swept")
    table = _written(res.table, f"{base}/table")
    return table.select("discord_channel_id", "Name", "discord_topic", "status", "notes")


# --- projections, filters, predicates -------------------------------------

def filter_channels(spark: SparkSession, root: str) -> DataFrame:
    return resolve.filter_channels(_t(spark, root, "channels"))


def normalize_tasks(spark: SparkSession, root: str) -> DataFrame:
    return _built_tasks(spark, root)


def task_changes(spark: SparkSession, root: str) -> DataFrame:
    out = snapshots.task_changes(_t(spark, root, "snapshot_tasks"))
    return out.select("snap_seq", "shard_id", "task_id", "board_slug", "Name", "status", "assignee",
                      "body", "parents", "children", "created_at", "updated_at", "latest_summary")


def project_changes(spark: SparkSession, root: str) -> DataFrame:
    channels = _t(spark, root, "channels")
    slugs = resolve.resolve_channel_slugs(channels.select("channel_id", "name"),
                                          _t(spark, root, "board_registry"), None)
    return changes.project_changes(channels, slugs)


def changed_since(spark: SparkSession, root: str) -> DataFrame:
    return changes.changed_since(_t(spark, root, "snapshot_tasks"), DEFAULT.change_cursor) \
        .select("snap_seq", "shard_id", "task_id", "updated_at")


def guard_source(spark: SparkSession, root: str) -> DataFrame:
    return changes.guard_source(_t(spark, root, "snapshots"), _t(spark, root, "snapshot_tasks"),
                                _t(spark, root, "board_registry"))


def verify_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return events.verify_deliveries(_t(spark, root, "deliveries")).select("seq", "delivery_id", "auth_error")


def parse_deliveries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The operations of all authentic deliveries and a row per rejected one;
    the rejects are written below ``out`` with their reasons."""
    verified = events.verify_deliveries(_t(spark, root, "deliveries"))
    parsed = events.parse_deliveries(verified.where(F.col("auth_error").isNull()))
    ops = parsed.ops.select("seq", "pos", "op", "task_id", "board_slug", "updated_at")
    quarantine = _written(parsed.rejects, f"{_out(spark, out, 'parsed-deliveries')}/rejects")
    rejects = quarantine.select("seq", F.lit(None).cast("int").alias("pos"), F.lit("reject").alias("op"),
                                    *[F.lit(None).cast("string").alias(c)
                                      for c in ("task_id", "board_slug", "updated_at")])
    return ops.unionByName(rejects)


def sign_outbox(spark: SparkSession, root: str) -> DataFrame:
    archived = _raw_tasks(spark, root).where(F.col("status") == "archived") \
        .select("ord", F.col("id").alias("kanban_id"), "board_slug")
    signed = outbox.sign_outbox(archived, outbox.tombstone_envelope("kanban_id"))
    return signed.select("ord", "kanban_id", "board_slug", "signature", "raw_body")


# --- joins -----------------------------------------------------------------

def resolve_boards(spark: SparkSession, root: str) -> DataFrame:
    snap = _generation(spark, root)
    return sync.board_map(snap, _t(spark, root, "board_registry"), _t(spark, root, "mirror_projects"))


def resolve_channel_slugs(spark: SparkSession, root: str) -> DataFrame:
    snap = _generation(spark, root)
    active = snapshots.active_boards(snap.headers, snap.tasks)
    out = resolve.resolve_channel_slugs(_t(spark, root, "channels"), _t(spark, root, "board_registry"), active)
    return out.select("channel_id", "slug")


def keep_mapped_tasks(spark: SparkSession, root: str) -> DataFrame:
    st = _t(spark, root, "snapshot_tasks")
    active = snapshots.active_boards(_t(spark, root, "snapshots"), st)
    bmap = resolve.resolve_boards(active, _t(spark, root, "board_registry"),
                                  _t(spark, root, "mirror_projects"), by=("snap_seq",))
    out = resolve.keep_mapped_tasks(st, bmap, by=("snap_seq",))
    return out.select("snap_seq", "shard_id", "task_id", "board_slug", "mapped", "parent_project")


def link_projects(spark: SparkSession, root: str) -> DataFrame:
    parsed = events.parse_deliveries(_t(spark, root, "deliveries"))
    ups = parsed.ops.where(F.col("op") == "upsert").select("seq", "pos", "task_id", "board_slug")
    out = resolve.link_projects(ups, _t(spark, root, "board_registry"), _t(spark, root, "mirror_projects"))
    return out.select("seq", "pos", "task_id", "board_slug", "parent_project")


def tombstone_absent(spark: SparkSession, root: str) -> DataFrame:
    snap = _generation(spark, root)
    out = changes.tombstone_absent(_t(spark, root, "mirror_tasks"), snapshots.declared_boards(snap.headers),
                                   snap.tasks, DEFAULT.today)
    return out.select("task_id", "status", "updated_at", "latest_summary")


def validate_registry(spark: SparkSession, root: str) -> DataFrame:
    """The check of every usable registry entry against the channel listing."""
    return resolve.validate_registry(_t(spark, root, "board_registry"), _t(spark, root, "channels"))


def enforce_registry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the registry check as a gate: the whole report is written to ``out`` first, then the run fails with
    ``RegistryError`` when a required entry points at no channel or there is none to check."""
    place = _out(spark, out, "registry-check")
    return resolve.enforce_registry(_written(validate_registry(spark, root), place), place)


def registry_gate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How the gate decided: one row with the outcome and its counts, also when it refused the run."""
    try:
        return enforce_registry(spark, root, out)
    except resolve.RegistryError as refused:
        return refused.run


def registry_report(spark: SparkSession, root: str) -> DataFrame:
    """The counts of registry seeding and board provisioning."""
    return resolve.registry_report(_raw_tasks(spark, root), _t(spark, root, "channels"), _t(spark, root, "board_registry"))


def match_boards(spark: SparkSession, root: str) -> DataFrame:
    return resolve.match_boards(_raw_tasks(spark, root), _t(spark, root, "channels"))


def missing_boards(spark: SparkSession, root: str) -> DataFrame:
    return resolve.missing_boards(_t(spark, root, "channels"), _raw_tasks(spark, root))


def append_bindings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The appended registry entries; the extended registry is written below ``out``."""
    entries = _t(spark, root, "board_registry")
    base = _out(spark, out, "append-bindings")
    appended = _written(resolve.append_bindings(entries, _t(spark, root, "channels")), f"{base}/appended")
    write_table(provision.extend_registry(entries, appended), f"{base}/registry")
    return appended


def pending_upserts(spark: SparkSession, root: str) -> DataFrame:
    return outbox.pending_upserts(_built_tasks(spark, root), _t(spark, root, "push_state")) \
        .select("ord", "task_id", "board_slug", "updated_at")


def pending_tombstones(spark: SparkSession, root: str) -> DataFrame:
    return outbox.pending_tombstones(_built_tasks(spark, root), _t(spark, root, "push_state")) \
        .select("ord", "task_id", "board_slug")


# --- aggregations, windows, limits, sets -------------------------------------

def link_adjacency(spark: SparkSession, root: str) -> DataFrame:
    tasks = _raw_tasks(spark, root).select("ord", F.col("id").alias("task_id"), "board_slug")
    return snapshots.link_adjacency(tasks, _t(spark, root, "task_links")) \
        .select("ord", "task_id", "parents", "children")


def project_task_lists(spark: SparkSession, root: str) -> DataFrame:
    return audit.project_task_lists(_t(spark, root, "mirror_projects"), _t(spark, root, "mirror_tasks"))


def project_task_links(spark: SparkSession, root: str) -> DataFrame:
    return audit.project_task_links(_t(spark, root, "mirror_tasks"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return publish.run_summary(_built_tasks(spark, root), _t(spark, root, "push_state"))


def latest_summary(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.latest_summary(_t(spark, root, "task_runs"))


def chunk_upserts(spark: SparkSession, root: str) -> DataFrame:
    pending = outbox.pending_upserts(_built_tasks(spark, root), _t(spark, root, "push_state")) \
        .select("ord", "task_id", "board_slug")
    return outbox.chunk_upserts(pending).select("board_slug", "chunk_no", "n_tasks", "task_ids")


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    # The outcomes (three narrow columns) feed both levels of the streak scan;
    # staging them signs and parses every body once.
    received = stage(events.delivery_success(_t(spark, root, "deliveries")), "delivery-success")
    return audit.failure_streaks(received).select("seq", "endpoint", "ok", "streak", "disabled")


def endpoint_health(spark: SparkSession, root: str) -> DataFrame:
    received = stage(events.delivery_success(_t(spark, root, "deliveries")), "delivery-success")
    return audit.endpoint_health(audit.failure_streaks(received))


def cap_tombstones(spark: SparkSession, root: str) -> DataFrame:
    pending = outbox.pending_tombstones(_built_tasks(spark, root), _t(spark, root, "push_state"))
    return outbox.cap_tombstones(pending.select("ord", "task_id", "board_slug")) \
        .select("ord", "task_id", "board_slug", "due")


def active_boards(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.active_boards(_t(spark, root, "snapshots"), _t(spark, root, "snapshot_tasks"))


def dedupe_snapshot_tasks(spark: SparkSession, root: str) -> DataFrame:
    tasks = _t(spark, root, "snapshot_tasks").select("snap_seq", "task_id", "board_slug", "shard_id", "updated_at")
    return snapshots.dedupe_snapshot_tasks(tasks) \
        .select("snap_seq", "task_id", "board_slug", "updated_at", "n_rows")


def duplicate_task_ids(spark: SparkSession, root: str) -> DataFrame:
    return audit.duplicate_task_ids(_raw_tasks(spark, root))


def redelivery_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.redelivery_audit(_t(spark, root, "deliveries"))


def reconcile_mirror(spark: SparkSession, root: str) -> DataFrame:
    return audit.reconcile_mirror(_t(spark, root, "mirror_tasks"), _t(spark, root, "snapshot_tasks"),
                                  DEFAULT.sync_generation)


def project_drift(spark: SparkSession, root: str) -> DataFrame:
    return audit.project_drift(_t(spark, root, "mirror_projects"), _t(spark, root, "channels"),
                               DEFAULT.archive_category)


def board_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return audit.board_status_counts(_raw_tasks(spark, root))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return audit.snapshot_diff(_t(spark, root, "snapshot_tasks"), _t(spark, root, "snapshots"))


def dangling_links(spark: SparkSession, root: str) -> DataFrame:
    return audit.dangling_links(_t(spark, root, "task_links"), _raw_tasks(spark, root))


def stale_mirror_rows(spark: SparkSession, root: str) -> DataFrame:
    return audit.stale_mirror_rows(_t(spark, root, "mirror_tasks"), _t(spark, root, "snapshots"),
                                   _t(spark, root, "snapshot_tasks"))


def unmapped_boards(spark: SparkSession, root: str) -> DataFrame:
    """Per generation, the boards whose tasks the syncs drop for want of a channel."""
    return audit.unmapped_boards(_t(spark, root, "snapshots"), _t(spark, root, "snapshot_tasks"),
                                 _t(spark, root, "board_registry"), _t(spark, root, "mirror_projects"))


def orphan_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Mirror tasks linked to a project row that does not exist."""
    return audit.orphan_tasks(_t(spark, root, "mirror_tasks"), _t(spark, root, "mirror_projects"))

# --- corrections -------------------------------------------------------------

def _cmds(spark, root, tool):
    return commands.commands_of(_t(spark, root, "tool_calls"), tool)


def _corrected(res: commands.CommandResult, spark: SparkSession, out: str | None, label: str,
               names: tuple[str, ...] = ("table",)) -> DataFrame:
    """Write a command run's corrected table(s) below ``out`` and return its
    per-command results."""
    base = _out(spark, out, label)
    for name, table in zip(names, (res.table, res.extra)):
        write_table(table, f"{base}/{name}")
    return res.results


def rename_channels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    res = commands.rename_channels(_t(spark, root, "channels"), _cmds(spark, root, "rename_project_channel"))
    return _corrected(res, spark, out, "rename-channels", ("channels",))


def archive_projects(spark: SparkSession, root: str) -> DataFrame:
    return commands.archive_projects(_t(spark, root, "channels"), _cmds(spark, root, "archive_project")).results


def unarchive_projects(spark: SparkSession, root: str) -> DataFrame:
    return commands.unarchive_projects(_t(spark, root, "channels"),
                                       _cmds(spark, root, "unarchive_project")).results


def rebind_projects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    res = commands.rebind_projects(_t(spark, root, "mirror_projects"), _t(spark, root, "channels"),
                                   _cmds(spark, root, "rebind_by_channel_id"))
    return _corrected(res, spark, out, "rebind-projects", ("projects",))


def bind_boards(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    res = commands.bind_boards(_t(spark, root, "mirror_projects"), _t(spark, root, "mirror_tasks"),
                               _cmds(spark, root, "bind_project_to_board"))
    return _corrected(res, spark, out, "bind-boards", ("projects", "tasks"))


def upsert_tasks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    res = commands.upsert_tasks(_t(spark, root, "mirror_tasks"), _cmds(spark, root, "upsert_task"),
                                _t(spark, root, "board_registry"), _t(spark, root, "mirror_projects"),
                                DEFAULT.today)
    return _corrected(res, spark, out, "upsert-tasks", ("tasks",))


def trash_tasks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    res = commands.trash_tasks(_t(spark, root, "mirror_tasks"), _cmds(spark, root, "tombstone_task"))
    return _corrected(res, spark, out, "trash-tasks", ("tasks",))


def replay_tool_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A result per call of the whole tool log; the three tables that it leaves are written below ``out``."""
    calls = _t(spark, root, "tool_calls")
    res = tool_log.replay_tool_log(calls, _t(spark, root, "channels"), _t(spark, root, "board_registry"),
                                   _t(spark, root, "mirror_projects"), _t(spark, root, "mirror_tasks"))
    base = _out(spark, out, "tool-log")
    for name, table in (("channels", res.channels), ("projects", res.projects), ("tasks", res.tasks)):
        write_table(table, f"{base}/{name}")
    return _written(res.results, f"{base}/results")


def corrected_channels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The new channels table after all renames and moves of the tool log, written to ``out``."""
    channels = _t(spark, root, "channels")
    states = tool_log.channel_states(channels, _t(spark, root, "tool_calls"))
    return _written(tool_log.correct_channels(channels, states), _out(spark, out, "corrected-channels"))


def move_boards(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What becomes of each board whose channel was renamed.  The tasks, links, runs and registry with the moved
    boards under their new names are written below ``out``."""
    entries = _t(spark, root, "board_registry")
    tables = [_t(spark, root, name) for name in ("board_tasks", "task_links", "task_runs")]
    base = _out(spark, out, "move-boards")
    found = _written(moves.board_moves(_t(spark, root, "channels"), _cmds(spark, root, "rename_project_channel"), entries,
                                       *tables), f"{base}/moves")
    after = moves.apply_moves(found, entries, *tables)
    for name, table in (("tasks", after.tasks), ("links", after.links), ("runs", after.runs), ("registry", after.registry)):
        write_table(table, f"{base}/{name}")
    return found.drop("channel_id", "place")


# --- over time -----------------------------------------------------------------

def task_tree_progress(spark: SparkSession, root: str) -> DataFrame:
    """Progress of every top-level task over all tasks below it."""
    return trees.task_tree_progress(_raw_tasks(spark, root), _t(spark, root, "task_links"))


def task_history(spark: SparkSession, root: str) -> DataFrame:
    """Board and status of each task through the snapshot generations."""
    return timelines.task_history(_t(spark, root, "snapshots"), _t(spark, root, "snapshot_tasks"))


def board_flow(spark: SparkSession, root: str) -> DataFrame:
    """Tasks opened, closed and open per board and week."""
    return timelines.board_flow(_raw_tasks(spark, root))


def cursor_misorders(spark: SparkSession, root: str) -> DataFrame:
    """Changes that the incremental sync skips or sends again because it compares timestamps as text."""
    return timelines.cursor_misorders(_t(spark, root, "polls"), _t(spark, root, "poll_tasks"))


def replay_polls(spark: SparkSession, root: str) -> DataFrame:
    """What the incremental sync, chained over all fetched snapshots, leaves behind."""
    return timelines.replay_polls(_t(spark, root, "polls"), _t(spark, root, "poll_tasks"))


def drift_watchdog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tasks whose delivered push the mirror does not show; the push state that sends them again is written below ``out``."""
    state, base = _t(spark, root, "push_state"), _out(spark, out, "drift-watchdog")
    faults = _written(audit.drift_watchdog(state, _t(spark, root, "mirror_tasks")), f"{base}/faults")
    write_table(audit.requeue(state, faults), f"{base}/push_state")
    return faults


def delivery_outcomes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What became of every delivery; the action log and the quarantine are written below ``out``."""
    base = _out(spark, out, "delivery-outcomes")
    items = stage(outcomes.delivery_items(_t(spark, root, "deliveries")), "delivery-items")
    actions = outcomes.delivery_actions(items, _t(spark, root, "mirror_tasks"))
    actions = _written(actions.select("seq", "pos", "task_id", "op", "action"), f"{base}/actions")
    write_table(outcomes.delivery_quarantine(items), f"{base}/quarantine")
    return outcomes.delivery_outcomes(items, actions)


def missed_events(spark: SparkSession, root: str) -> DataFrame:
    """Whether the last event sent about each board task matches its state."""
    return outcomes.missed_events(_built_tasks(spark, root), outcomes.delivery_items(_t(spark, root, "deliveries")))


# --- end-to-end batch jobs ---------------------------------------------------

def sync_projects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The new projects table, written to ``out``; nothing is written when no
    channel is in scope."""
    table = sync.sync_projects(_t(spark, root, "mirror_projects"), _t(spark, root, "channels"),
                               _t(spark, root, "board_registry"), _t(spark, root, "snapshots"),
                               _t(spark, root, "snapshot_tasks"))
    return _written(table, _out(spark, out, "sync-projects"))


def backfill_tasks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The new tasks table, written to ``out``; when the snapshot is empty or
    nothing maps, nothing is written and the current table is returned."""
    table, wrote = sync.backfill_tasks(_t(spark, root, "mirror_tasks"), _generation(spark, root),
                                       _t(spark, root, "board_registry"), _t(spark, root, "mirror_projects"))
    return _written(table, _out(spark, out, "backfill-tasks")) if wrote else table


def delta_tasks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The new tasks table; it and the run report (new cursor, upsert and
    tombstone counts) are written below ``out``."""
    run = sync.run_delta_sync(_t(spark, root, "mirror_tasks"), _generation(spark, root),
                              _t(spark, root, "board_registry"), _t(spark, root, "mirror_projects"),
                              DEFAULT.delta_cursor, DEFAULT.today, _out(spark, out, "delta-sync"))
    return run.table


def delta_changes(spark: SparkSession, root: str) -> DataFrame:
    """The incremental sync's change set: which tasks it upserts and which it
    archives."""
    res = sync.delta_tasks(_t(spark, root, "mirror_tasks"), _generation(spark, root),
                           _t(spark, root, "board_registry"), _t(spark, root, "mirror_projects"),
                           DEFAULT.delta_cursor, DEFAULT.today)
    return res.changes.select("task_id", "kind", "status", "updated_at", "parent_project")


def apply_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The tasks table after the whole delivery log; it, the action of every
    operation and the rejected deliveries are written below ``out``."""
    res = event_plans.apply_events(_t(spark, root, "mirror_tasks"), _t(spark, root, "deliveries"),
                                   _t(spark, root, "board_registry"), _t(spark, root, "mirror_projects"))
    base = _out(spark, out, "events")
    write_table(res.rejects, f"{base}/rejects")
    write_table(res.actions.select("seq", "pos", "task_id", "op", "action"), f"{base}/actions")
    return _written(res.table, f"{base}/tasks")


def replay_actions(spark: SparkSession, root: str) -> DataFrame:
    verified = events.verify_deliveries(_t(spark, root, "deliveries"))
    parsed = events.parse_deliveries(verified.where(F.col("auth_error").isNull()))
    ops = parsed.ops.select("seq", "pos", "op", "task_id")
    return events.replay_actions(ops, _t(spark, root, "mirror_tasks")).select("seq", "pos", "task_id", "action")


def build_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The built task set; it and its header (version, declared boards,
    generated_at) are written below ``out``."""
    built = publish.build_snapshot(_raw_tasks(spark, root), _t(spark, root, "task_links"),
                                   _t(spark, root, "task_runs"))
    base = _out(spark, out, "snapshot")
    tasks = _written(built.tasks, f"{base}/tasks")
    write_table(publish.snapshot_header(built), f"{base}/header")
    return tasks


def publish_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The signed outbox, written below ``out`` with the tombstones deferred to
    a later cycle."""
    tasks = publish.build_snapshot(_raw_tasks(spark, root), _t(spark, root, "task_links"),
                                   _t(spark, root, "task_runs")).tasks
    box = publish.publish_changes(tasks, _t(spark, root, "push_state"))
    base = _out(spark, out, "outbox")
    outbox_table = _written(box.envelopes, f"{base}/outbox")
    write_table(box.deferred, f"{base}/deferred")
    return outbox_table.select("kind", "board_slug", "chunk_no", "n_tasks", "task_ids")


def outbox_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The publisher's outbox received back: every envelope verified and parsed."""
    tasks = publish.build_snapshot(_raw_tasks(spark, root), _t(spark, root, "task_links"),
                                   _t(spark, root, "task_runs")).tasks
    envelopes = stage(publish.publish_changes(tasks, _t(spark, root, "push_state")).envelopes, "outbox")
    return publish.outbox_roundtrip(envelopes)

def provision_boards(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The proposed actions; they, the extended registry and a report of boards
    created and bound are written below ``out``."""
    entries, channels = _t(spark, root, "board_registry"), _t(spark, root, "channels")
    base = _out(spark, out, "provision")
    appended = _written(resolve.append_bindings(entries, channels), f"{base}/appended")
    actions = _written(provision.provision_boards(channels, _raw_tasks(spark, root), entries, appended=appended),
                       f"{base}/actions")
    write_table(provision.extend_registry(entries, appended), f"{base}/registry")
    write_table(provision.provision_report(actions), f"{base}/report")
    return actions


def run_cycle(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each project after one whole sync, with its tasks; registry, snapshot and both tables are written below ``out``."""
    names = ("channels", "board_registry", "board_tasks", "task_links", "task_runs", "mirror_projects", "mirror_tasks")
    return cycle.project_progress(*cycle.run_cycle(*[_t(spark, root, n) for n in names], _out(spark, out, "cycle")))


# --- streams -------------------------------------------------------------------

def _stream_source(root: str, name: str) -> str:
    """A file-stream path for a table: a glob, since the stream source lists a
    pattern and the table may be a single file or a folder of files."""
    return f"{root.rstrip('/')}/{name}.parquet*"


def _reader(spark: SparkSession, root: str, name: str):
    """A callable that reads a table anew, for tables a stream reads each micro-batch."""
    return lambda: _t(spark, root, name)


def _stream_paths(spark: SparkSession, label: str):
    from tidemark.streaming.jobs import StreamPaths
    base = scratch_path(spark, label)
    return StreamPaths(f"{base}/tables", f"{base}/outputs", f"{base}/checkpoint")


def _final_table(spark: SparkSession, paths, initial: DataFrame) -> DataFrame:
    from tidemark.schemas import MIRROR_TASKS
    from tidemark.streaming.versions import TableVersions
    table, _ = TableVersions(spark, paths.tables, MIRROR_TASKS).latest()
    return initial if table is None else table


def stream_events(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.streaming import jobs as streams
    paths = _stream_paths(spark, "stream-events")
    initial = _t(spark, root, "mirror_tasks")
    query = streams.stream_events(spark, _stream_source(root, "deliveries"), initial,
                                  _reader(spark, root, "board_registry"), _reader(spark, root, "mirror_projects"),
                                  paths)
    query.awaitTermination()
    return _final_table(spark, paths, initial)


def stream_snapshots(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.streaming import jobs as streams
    paths = _stream_paths(spark, "stream-snapshots")
    initial = _t(spark, root, "mirror_tasks")
    query = streams.stream_snapshots(spark, _stream_source(root, "snapshots"),
                                     _reader(spark, root, "snapshot_tasks"), initial,
                                     _reader(spark, root, "board_registry"),
                                     _reader(spark, root, "mirror_projects"), paths, DEFAULT.delta_cursor)
    query.awaitTermination()
    return _final_table(spark, paths, initial)


def converge_paths(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.streaming import jobs as streams
    paths = _stream_paths(spark, "converge")
    initial = _t(spark, root, "mirror_tasks")
    query = streams.converge_paths(spark, _stream_source(root, "deliveries"), _stream_source(root, "snapshots"),
                                   _reader(spark, root, "snapshot_tasks"), initial,
                                   _reader(spark, root, "board_registry"),
                                   _reader(spark, root, "mirror_projects"), paths, DEFAULT.delta_cursor)
    query.awaitTermination()
    return _final_table(spark, paths, initial)


def stream_changes(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.streaming import jobs as streams
    from tidemark.streaming.jobs import CHANGE_OPS
    base = scratch_path(spark, "stream-changes")
    query = streams.stream_changes(spark, _stream_source(root, "board_tasks"),
                                   _t(spark, root, "push_state"), f"{base}/ops", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(CHANGE_OPS).parquet(f"{base}/ops").select(*CHANGE_OPS.fieldNames())
