"""The whole log of manual tool calls, replayed in order on one shared state.

Each call sees what every earlier call of any tool left.  The states that calls share are followed by skew-safe
scans over the log: a channel's name and category, whether a task is live and on which board, and how many live
tasks a board holds.  Nothing loops over calls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.operators.commands import CHANNEL_NAME_PATTERN, TASK_STATUSES, UNNAMED, upsert_ops, trash_ops
from tidemark.operators.common import live
from tidemark.operators.events import replay
from tidemark.operators.ordered import bucket_of, last_value_before, sum_before
from tidemark.session import stage
from tidemark.settings import DEFAULT, Settings

RENAME, ARCHIVE, UNARCHIVE = "rename_project_channel", "archive_project", "unarchive_project"
REBIND, BIND = "rebind_by_channel_id", "bind_project_to_board"
UPSERT, TRASH = "upsert_task", "tombstone_task"

RESULT_COLS = ["seq", "tool", "ok", "error", "action", "tasks_relinked", "project_name", "project_archived"]


def _results(calls: DataFrame, **given: Column) -> DataFrame:
    """Result rows; columns that are not given are null."""
    kinds = {"ok": "boolean", "error": "string", "action": "string", "tasks_relinked": "long",
             "project_name": "string", "project_archived": "boolean"}
    return calls.select("seq", "tool", *[given.get(c, F.lit(None)).cast(k).alias(c) for c, k in kinds.items()])


def channel_states(channels: DataFrame, calls: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The calls on channels with the state each one finds: ``exists``, ``name_now`` and ``parent_now``, and for
    renames and moves whether they succeed (``ok``).

    A move between the two categories leaves a channel of either in its target, whether it succeeds or finds it
    there already, and never touches a channel elsewhere.  So the last earlier move tells the category.
    """
    known = channels.select(F.col("channel_id").alias("discord_channel_id"), F.col("name").alias("name_now"),
                            F.col("parent_id").alias("parent_now"), F.lit(True).alias("exists"))
    c = (calls.where(F.col("tool").isin(RENAME, ARCHIVE, UNARCHIVE, REBIND))
         .join(known, "discord_channel_id", "left")
         .withColumn("exists", F.coalesce("exists", F.lit(False)))
         .withColumn("_key", F.coalesce("discord_channel_id", F.lit(""))))
    valid = F.coalesce(F.col("new_name").rlike(CHANNEL_NAME_PATTERN), F.lit(False))
    renamed = F.when((F.col("tool") == RENAME) & F.col("exists") & valid, F.col("new_name"))
    movable = F.col("parent_now").isin(settings.projects_category, settings.archive_category)
    moved = F.when(movable & (F.col("tool") == ARCHIVE), settings.archive_category) \
        .when(movable & (F.col("tool") == UNARCHIVE), settings.projects_category)
    bucket = bucket_of("seq", settings.scan_bucket)
    c = last_value_before(c, ["_key"], ["seq"], renamed, "_name", bucket)
    c = last_value_before(c, ["_key"], ["seq"], moved, "_parent", bucket)
    c = c.withColumns({"name_now": F.coalesce("_name", "name_now"), "parent_now": F.coalesce("_parent", "parent_now")})
    ok = (F.when(F.col("tool") == RENAME, F.col("exists") & valid)
          .when(F.col("tool") == ARCHIVE, F.col("parent_now").eqNullSafe(settings.projects_category))
          .when(F.col("tool") == UNARCHIVE, F.col("parent_now").eqNullSafe(settings.archive_category)))
    return c.withColumn("ok", ok).drop("_key", "_name", "_parent")


def correct_channels(channels: DataFrame, states: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The channels as the log leaves them, with ``n_applied``, the number of successful calls on each."""
    target = F.when(F.col("tool") == ARCHIVE, settings.archive_category).when(F.col("tool") == UNARCHIVE, settings.projects_category)
    done = states.where("ok").groupBy(F.col("discord_channel_id").alias("channel_id")).agg(
        F.max_by("new_name", F.when(F.col("tool") == RENAME, F.col("seq"))).alias("_name"),
        F.max_by(target, F.when(F.col("tool") != RENAME, F.col("seq"))).alias("_parent"),
        F.count(F.lit(1)).alias("n_applied"))
    out = channels.join(done, "channel_id", "left").withColumns({
        "name": F.coalesce("_name", "name"), "parent_id": F.coalesce("_parent", "parent_id"),
        "n_applied": F.coalesce("n_applied", F.lit(0)).cast("long")})
    return out.select(*channels.columns, "n_applied")


def _channel_results(states: DataFrame) -> DataFrame:
    renames = F.col("tool") == RENAME
    error = F.when(~F.col("exists"), "channel_not_found").when(
        ~F.col("ok"), F.when(renames, "invalid_name").otherwise("channel_not_in_expected_category"))
    return _results(states.where(F.col("tool") != REBIND), ok=F.col("ok"), error=error)


def _rebind(projects: DataFrame, states: DataFrame, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """The projects with the values that their channels had at their last rebind, and the rebinds' results."""
    rows = projects.select("discord_channel_id", F.lit(True).alias("_row"))
    c = states.where(F.col("tool") == REBIND).join(rows, "discord_channel_id", "left")
    has_row = F.coalesce("_row", F.lit(False))
    c = c.withColumns({
        "ok": F.col("exists") & has_row,
        "_n": F.when(F.col("name_now") == "", UNNAMED).otherwise(F.col("name_now")),
        "_a": F.coalesce(F.col("parent_now") == settings.archive_category, F.lit(False))})
    results = _results(
        c, ok=F.col("ok"), action=F.when(F.col("ok"), "rebound"),
        error=F.when(~F.col("exists"), "channel_not_found").when(~has_row, "no_notion_row_matches"),
        project_name=F.when(F.col("ok"), F.col("_n")), project_archived=F.when(F.col("ok"), F.col("_a")))
    last = c.where("ok").groupBy("discord_channel_id").agg(
        F.max(F.struct("seq", "_n", F.col("parent_now").alias("_p"), "_a")).alias("_new"))
    return projects.join(last, "discord_channel_id", "left").withColumns({
        "Name": F.when(F.col("_new").isNotNull(), F.col("_new._n")).otherwise(F.col("Name")),
        "discord_category_id": F.when(F.col("_new").isNotNull(), F.col("_new._p")).otherwise(F.col("discord_category_id")),
        "discord_archived": F.when(F.col("_new").isNotNull(), F.col("_new._a")).otherwise(F.col("discord_archived")),
    }).withColumn("_rebound", F.col("_new").isNotNull()).drop("_new"), results


def _stays(tasks: DataFrame, ops: DataFrame, settings: Settings) -> DataFrame:
    """Every stretch that a task spent live on a board: ``task_id``, ``board_slug``, ``since`` and ``until`` (the
    calls that began and ended it; -1 for the state before the log, null for what still holds)."""
    after = ops.select("seq", "task_id", F.when(F.col("op") == "upsert", F.col("board_slug")).alias("board_slug"),
                       (F.col("op") == "upsert").alias("live"))
    # The next op on a task is the previous one in falling order.
    falling = after.withColumn("_back", -F.col("seq"))
    closed = last_value_before(falling, ["task_id"], ["_back"], F.col("seq"), "until", bucket_of("_back", settings.scan_bucket))
    first = ops.groupBy("task_id").agg(F.min("seq").alias("until"))
    before = tasks.where(live()).join(first, "task_id", "left").select("task_id", "board_slug", F.lit(-1).cast("long").alias("since"), "until")
    return before.unionByName(closed.where("live").select("task_id", "board_slug", F.col("seq").alias("since"), "until"))


def _relinked(stays: DataFrame, binds: DataFrame, settings: Settings) -> DataFrame:
    """For each bind, how many live tasks its board holds at that moment."""
    start = stays.where("since = -1").groupBy("board_slug").agg(F.count(F.lit(1)).alias("_start"))
    arrived = stays.where("since >= 0").select("board_slug", F.col("since").alias("seq"), F.lit(1).alias("change"))
    left = stays.where("until is not null").select("board_slug", F.col("until").alias("seq"), F.lit(-1).alias("change"))
    asked = binds.select("board_slug", "seq", F.lit(None).cast("int").alias("change"))
    moves = arrived.unionByName(left).unionByName(asked).where("board_slug is not null")
    counted = sum_before(moves, ["board_slug"], ["seq"], F.coalesce("change", F.lit(0)), "_moved", bucket_of("seq", settings.scan_bucket))
    return (counted.where("change is null").join(start, "board_slug", "left")
            .select("seq", (F.coalesce("_start", F.lit(0)) + F.col("_moved")).alias("tasks_relinked")))


def _parents(tasks: DataFrame, ops: DataFrame, actions: DataFrame, stays: DataFrame, binds: DataFrame,
             settings: Settings) -> DataFrame:
    """The project that each task ends with: of its last bound board or resolved upsert since it was last created."""
    bind = F.struct("seq", "discord_channel_id")
    last = binds.groupBy("board_slug").agg(F.max(bind).alias("bind"))
    still = stays.where("until is null").join(last, "board_slug")
    ends = stays.where("until is not null and board_slug is not null") \
        .select("task_id", "board_slug", "since", F.col("until").alias("seq"), F.lit(None).cast("string").alias("discord_channel_id"))
    marks = ends.unionByName(binds.where("board_slug is not null").select("board_slug", "seq", "discord_channel_id"), allowMissingColumns=True)
    ended = last_value_before(marks, ["board_slug"], ["seq"], F.when(F.col("task_id").isNull(), bind), "bind",
                              bucket_of("seq", settings.scan_bucket)).where("task_id is not null")
    cols = ["task_id", "since", "bind"]
    bound = still.select(*cols).unionByName(ended.select(*cols)).where("bind.seq > since") \
        .select("task_id", F.col("bind.seq").alias("seq"), F.col("bind.discord_channel_id").alias("parent"))
    given = tasks.select("task_id", F.lit(-1).cast("long").alias("seq"), F.col("parent_project").alias("parent"))
    resolved = ops.where("op = 'upsert'").select("task_id", "seq", F.col("parent_project").alias("parent"))
    born = actions.where("action = 'created'").groupBy("task_id").agg(F.max("seq").alias("_born"))
    events = given.unionByName(resolved).unionByName(bound).where("parent is not null")
    return (events.join(born, "task_id", "left").where(F.col("seq") >= F.coalesce("_born", F.lit(-1)))
            .groupBy("task_id").agg(F.max_by("parent", "seq").alias("_parent")))


@dataclass
class ToolLogResult:
    results: DataFrame    # one row per call
    channels: DataFrame   # the three tables as the log leaves them
    projects: DataFrame
    tasks: DataFrame


def replay_tool_log(calls: DataFrame, channels: DataFrame, entries: DataFrame, projects: DataFrame,
                    tasks: DataFrame, settings: Settings = DEFAULT) -> ToolLogResult:
    """Replay all calls by ``seq``.  Failed calls change nothing; a call of an unknown tool fails with 'unknown_tool'.

    ``tasks_relinked`` counts, for a bind, the live tasks on its board at that moment.  ``project_name`` and
    ``project_archived`` are what a successful rebind leaves in the project row.
    """
    states = stage(channel_states(channels, calls, settings), "tool-channel-states")
    table, rebinds = _rebind(projects, states, settings)

    binds = calls.where(F.col("tool") == BIND).join(
        projects.select("discord_channel_id", F.lit(True).alias("_row")), "discord_channel_id", "left")
    good = binds.where("_row")
    slugs = good.groupBy("discord_channel_id").agg(F.max_by("board_slug", "seq").alias("_slug"))
    topics = channels.select(F.col("channel_id").alias("discord_channel_id"), F.coalesce("topic", F.lit("")).alias("_t"))
    table = table.join(slugs, "discord_channel_id", "left").join(topics, "discord_channel_id", "left").withColumns({
        "kanban_board_slug": F.coalesce("_slug", "kanban_board_slug"),
        "discord_topic": F.when(F.col("_rebound"), F.col("_t")).otherwise(F.col("discord_topic"))})

    valid = F.col("task_id").isNotNull() & (F.col("task_id") != "")
    good_status = F.coalesce(F.col("status").isin(*TASK_STATUSES), F.lit(False))
    upserts, trashes = calls.where(F.col("tool") == UPSERT), calls.where(F.col("tool") == TRASH)
    ops = stage(upsert_ops(upserts.where(valid & good_status), entries, projects, settings.today)
                .unionByName(trash_ops(trashes.where(valid))), "tool-ops")
    done = replay(ops, tasks, settings.scan_bucket)
    acted = stage(done.actions.select("seq", "task_id", "action"), "tool-actions")
    stays = stage(_stays(tasks, ops, settings), "tool-stays")
    parents = _parents(tasks, ops, acted, stays, good, settings)
    new_tasks = done.table.join(parents, "task_id", "left").withColumn("parent_project", F.col("_parent")).select(*tasks.columns)

    relinked = _relinked(stays, good, settings)
    results = [
        _channel_results(states),
        rebinds,
        _results(binds.join(relinked, "seq", "left"), ok=F.coalesce("_row", F.lit(False)),
                 error=F.when(F.col("_row").isNull(), "project_not_found"), tasks_relinked=F.coalesce("tasks_relinked", F.lit(0))),
        _results(upserts.join(acted.drop("task_id"), "seq", "left"), ok=valid & good_status, action=F.col("action"),
                 error=F.when(~valid, "invalid_task_id").when(~good_status, "invalid_status")),
        _results(trashes.join(acted.drop("task_id"), "seq", "left"), ok=F.lit(True), action=F.coalesce("action", F.lit("not_found"))),
        _results(calls.where(~F.col("tool").isin(RENAME, ARCHIVE, UNARCHIVE, REBIND, BIND, UPSERT, TRASH)),
                 ok=F.lit(False), error=F.lit("unknown_tool")),
    ]
    every = results[0]
    for part in results[1:]:
        every = every.unionByName(part)
    return ToolLogResult(every, correct_channels(channels, states, settings).drop("n_applied"),
                         table.select(*projects.columns), new_tasks)
