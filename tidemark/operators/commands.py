"""Bulk corrections: tables of manual tool calls applied in call order.

Each tool changes one entity per call and reports errors as values.  Here a
tool takes a table of commands ordered by ``seq`` and returns the corrected
table plus one result row per command.  Per-key order is resolved with
aggregates (first or last command of a key) and skew-safe scans, never with
a loop over commands.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from tidemark.functions import null_to_empty, split_ids, truncate_text
from tidemark.operators.common import live
from tidemark.operators.events import replay
from tidemark.operators.ordered import bucket_of, last_value_before
from tidemark.operators.resolve import link_projects
from tidemark.schemas import PROJECT_SNAPSHOT
from tidemark.settings import DEFAULT, Settings

# Valid channel names: lowercase letters, digits and '-', 1 to 100 of them.
CHANNEL_NAME_PATTERN = r"^[a-z0-9-]{1,100}\z"
# Statuses a manual task upsert may set.
TASK_STATUSES = ("todo", "running", "blocked", "done", "cancelled", "archived")
UNNAMED = "(unnamed)"


@dataclass
class CommandResult:
    table: DataFrame          # the corrected table
    results: DataFrame        # one row per command
    extra: DataFrame | None = None   # a second corrected table, where a tool writes two


def commands_of(tool_calls: DataFrame, tool: str) -> DataFrame:
    return tool_calls.where(F.col("tool") == tool)


def _known_channels(channels: DataFrame) -> DataFrame:
    return channels.select(F.col("channel_id").alias("discord_channel_id"),
                           F.col("name").alias("_ch_name"), F.col("topic").alias("_ch_topic"),
                           F.col("parent_id").alias("_ch_parent"), F.lit(True).alias("_ch_known"))


def rename_channels(channels: DataFrame, cmds: DataFrame,
                    bucket_width: int = DEFAULT.scan_bucket) -> CommandResult:
    """Rename channels.  An unknown id fails with ``old_name = 'unknown'``; a
    name not matching ``^[a-z0-9-]{1,100}$`` fails with 'invalid_name'.
    ``old_name`` is the name after every earlier successful rename of the
    channel.  The project row follows at the next project sync."""
    known = _known_channels(channels)
    c = cmds.withColumn("_key", F.coalesce("discord_channel_id", F.lit(""))) \
        .join(known, "discord_channel_id", "left")
    exists = F.coalesce("_ch_known", F.lit(False))
    valid = F.coalesce(F.col("new_name").rlike(CHANNEL_NAME_PATTERN), F.lit(False))
    c = c.withColumn("_ok", exists & valid)
    c = last_value_before(c, ["_key"], ["seq"], F.when(F.col("_ok"), F.col("new_name")), "_prev",
                          bucket_of("seq", bucket_width))
    results = c.select(
        "seq", F.col("_ok").alias("ok"),
        F.when(~exists, "unknown").otherwise(F.coalesce("_prev", "_ch_name")).alias("old_name"),
        "new_name", F.col("discord_channel_id").alias("channel_id"),
        F.when(~exists, "channel_not_found").when(~valid, "invalid_name").alias("error"))
    final = (c.where("_ok").groupBy(F.col("discord_channel_id").alias("channel_id"))
             .agg(F.max_by("new_name", "seq").alias("_renamed")))
    table = (channels.join(final, "channel_id", "left")
             .withColumn("name", F.coalesce("_renamed", "name")).drop("_renamed")
             .select(*channels.columns))
    return CommandResult(table, results)


def move_channels(channels: DataFrame, cmds: DataFrame, source: str, dest: str) -> CommandResult:
    """Move channels from category ``source`` to ``dest``, one command at a
    time.  Only a channel's first command can succeed: afterwards the channel
    sits in ``dest`` (or stayed where the first command found it), so every
    later command fails with 'channel_not_in_expected_category'."""
    known = _known_channels(channels)
    first = cmds.groupBy("discord_channel_id").agg(F.min("seq").alias("_first"))
    c = (cmds.join(known, "discord_channel_id", "left")
         .join(first, "discord_channel_id", "left"))
    exists = F.coalesce("_ch_known", F.lit(False))
    moved_by_first = F.col("_ch_parent").eqNullSafe(source)
    current = F.when(F.col("seq") == F.col("_first"), F.col("_ch_parent")) \
        .otherwise(F.when(moved_by_first, F.lit(dest)).otherwise(F.col("_ch_parent")))
    ok = exists & current.eqNullSafe(source)
    results = c.select(
        "seq", ok.alias("ok"),
        F.when(~exists, "channel_not_found").when(~ok, "channel_not_in_expected_category").alias("error"),
        F.when(ok, F.lit(source)).when(exists, F.coalesce(current, F.lit("none"))).alias("from_category"),
        F.when(ok, F.lit(dest)).alias("to_category"))
    moved = c.where(exists & (F.col("seq") == F.col("_first")) & moved_by_first) \
        .select(F.col("discord_channel_id").alias("channel_id"), F.lit(True).alias("_moved")).distinct()
    table = (channels.join(moved, "channel_id", "left")
             .withColumn("parent_id", F.when(F.col("_moved"), F.lit(dest)).otherwise(F.col("parent_id")))
             .select(*channels.columns))
    return CommandResult(table, results)


def archive_projects(channels: DataFrame, cmds: DataFrame, settings: Settings = DEFAULT) -> CommandResult:
    return move_channels(channels, cmds, settings.projects_category, settings.archive_category)


def unarchive_projects(channels: DataFrame, cmds: DataFrame, settings: Settings = DEFAULT) -> CommandResult:
    return move_channels(channels, cmds, settings.archive_category, settings.projects_category)


def _shown(name: F.Column, topic: F.Column, category: F.Column, archived: F.Column) -> F.Column:
    """The four drift-prone values with empty text shown as null."""
    return F.struct(F.nullif(name, F.lit("")).alias("Name"),
                    F.nullif(topic, F.lit("")).alias("discord_topic"),
                    F.nullif(category, F.lit("")).alias("discord_category_id"),
                    archived.alias("discord_archived")).cast(PROJECT_SNAPSHOT)


def rebind_projects(projects: DataFrame, channels: DataFrame, cmds: DataFrame,
                    settings: Settings = DEFAULT) -> CommandResult:
    """Copy a channel's name, topic, category and archived flag onto its
    project row.  The channel is checked first ('channel_not_found'), then
    the row ('no_notion_row_matches').  An empty name is stored as
    '(unnamed)'.  Status is untouched.  ``before`` and ``after`` show the
    four values with '' as null; a repeated rebind sees the first one's
    result as its ``before``."""
    known = _known_channels(channels)
    rows = projects.select("discord_channel_id", F.lit(True).alias("_row"),
                           F.struct("Name", "discord_topic", "discord_category_id",
                                    "discord_archived").alias("_old"))
    c = (cmds.join(known, "discord_channel_id", "left")
         .join(rows, "discord_channel_id", "left"))
    exists = F.coalesce("_ch_known", F.lit(False))
    has_row = F.coalesce("_row", F.lit(False))
    ok = exists & has_row
    c = c.withColumn("_okc", ok)
    first_ok = c.where("_okc").groupBy("discord_channel_id").agg(F.min("seq").alias("_first_ok"))
    c = c.join(first_ok, "discord_channel_id", "left")
    archived = F.coalesce(F.col("_ch_parent") == settings.archive_category, F.lit(False))
    stored_name = F.when(F.col("_ch_name") == "", F.lit(UNNAMED)).otherwise(F.col("_ch_name"))
    stored_topic = F.coalesce("_ch_topic", F.lit(""))
    before_first = _shown(F.col("_old.Name"), F.col("_old.discord_topic"),
                          F.col("_old.discord_category_id"), F.col("_old.discord_archived"))
    before_later = _shown(stored_name, stored_topic, F.col("_ch_parent"), archived)
    after = _shown(F.col("_ch_name"), stored_topic, F.col("_ch_parent"), archived)
    results = c.select(
        "seq", ok.alias("ok"), F.when(ok, "rebound").alias("action"),
        F.when(~exists, "channel_not_found").when(~has_row, "no_notion_row_matches").alias("error"),
        F.when(ok, F.when(F.col("seq") > F.col("_first_ok"), before_later).otherwise(before_first))
        .alias("before"),
        F.when(ok, after).alias("after"))
    fixes = (c.where("_okc").select("discord_channel_id", stored_name.alias("_n"),
                                    stored_topic.alias("_t"), F.col("_ch_parent").alias("_p"),
                                    archived.alias("_a")).distinct())
    table = projects.join(fixes, "discord_channel_id", "left")
    hit = F.col("_n").isNotNull()
    table = table.withColumns({
        "Name": F.when(hit, F.col("_n")).otherwise(F.col("Name")),
        "discord_topic": F.when(hit, F.col("_t")).otherwise(F.col("discord_topic")),
        "discord_category_id": F.when(hit, F.col("_p")).otherwise(F.col("discord_category_id")),
        "discord_archived": F.when(hit, F.col("_a")).otherwise(F.col("discord_archived")),
    }).select(*projects.columns)
    return CommandResult(table, results)


def bind_boards(projects: DataFrame, tasks: DataFrame, cmds: DataFrame) -> CommandResult:
    """Bind a project to a board and point all the board's live tasks at it.

    A missing project fails with 'project_not_found'.  ``tasks_relinked``
    counts the board's live tasks, already linked ones included.  When a
    project or a board is bound twice, the last command wins.  Status and
    the registry are untouched.  ``extra`` is the updated tasks table.
    """
    rows = projects.select("discord_channel_id", F.lit(True).alias("_row"))
    counts = tasks.where(live()).groupBy("board_slug").agg(F.count(F.lit(1)).alias("_live"))
    c = cmds.join(rows, "discord_channel_id", "left")
    ok = F.coalesce("_row", F.lit(False))
    c = c.withColumn("_okc", ok).join(counts, "board_slug", "left")
    results = c.select(
        "seq", ok.alias("ok"), F.when(ok, F.col("discord_channel_id")).alias("project_page_id"),
        F.when(ok, F.coalesce("_live", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("tasks_relinked"),
        F.when(~ok, "project_not_found").alias("error"))
    good = c.where("_okc")
    slug_of = good.groupBy("discord_channel_id").agg(F.max_by("board_slug", "seq").alias("_slug"))
    owner_of = (good.where(F.col("board_slug").isNotNull()).groupBy("board_slug")
                .agg(F.max_by("discord_channel_id", "seq").alias("_owner")))
    new_projects = (projects.join(slug_of, "discord_channel_id", "left")
                    .withColumn("kanban_board_slug",
                                F.when(F.col("_slug").isNotNull(), F.col("_slug"))
                                .otherwise(F.col("kanban_board_slug")))
                    .select(*projects.columns))
    new_tasks = (tasks.join(owner_of, "board_slug", "left")
                 .withColumn("parent_project",
                             F.when(F.col("_owner").isNotNull() & live(), F.col("_owner"))
                             .otherwise(F.col("parent_project")))
                 .select(*tasks.columns))
    return CommandResult(new_projects, results, new_tasks)


def upsert_ops(valid: DataFrame, entries: DataFrame, projects: DataFrame, today: dt.date) -> DataFrame:
    """Valid upsert commands as ops that can be replayed onto the tasks table."""
    shaped = valid.select(
        "seq", F.lit(0).alias("pos"), F.lit("upsert").alias("op"), "task_id",
        F.col("name").alias("Name"), "board_slug", "status",
        null_to_empty(F.col("assignee")).alias("assignee"),
        truncate_text(F.col("body")).alias("body"),
        split_ids(F.col("parents")).alias("parents"), split_ids(F.col("children")).alias("children"),
        F.lit(today).alias("created_at"), F.lit(today).alias("updated_at"),
        truncate_text(F.col("latest_summary")).alias("latest_summary"))
    return link_projects(shaped, entries, projects)


def upsert_tasks(tasks: DataFrame, cmds: DataFrame, entries: DataFrame, projects: DataFrame,
                 today: dt.date, bucket_width: int = DEFAULT.scan_bucket) -> CommandResult:
    """Manual create or update of tasks.

    A command needs a task id and one of the six statuses; otherwise it fails
    with 'invalid_task_id' or 'invalid_status'.  Id lists are parsed from
    comma lists.  Both dates become ``today``, even on update.  The project
    is resolved through the registry only, and valid commands are replayed
    in ``seq`` order: 'created' when no live row exists, else 'updated'.
    """
    missing_id = F.col("task_id").isNull() | (F.col("task_id") == "")
    bad_status = ~F.coalesce(F.col("status").isin(*TASK_STATUSES), F.lit(False))
    error = F.when(missing_id, "invalid_task_id").when(bad_status, "invalid_status")
    checked = cmds.withColumn("error", error)
    valid = checked.where(F.col("error").isNull())
    ops = upsert_ops(valid, entries, projects, today)
    done = replay(ops, tasks, bucket_width)
    acted = done.actions.select("seq", "action")
    results = (checked.join(acted, "seq", "left")
               .select("seq", F.col("error").isNull().alias("ok"),
                       F.when(F.col("error").isNull(), F.col("action")).alias("action"),
                       "task_id", "error"))
    return CommandResult(done.table, results)


def trash_ops(cmds: DataFrame) -> DataFrame:
    """Trash commands as ops that can be replayed onto the tasks table."""
    return cmds.select("seq", F.lit(0).alias("pos"), F.lit("tombstone").alias("op"), "task_id",
                       *[F.lit(None).cast("string").alias(c) for c in
                         ("Name", "board_slug", "status", "assignee", "body", "parents", "children")],
                       F.lit(None).cast("date").alias("created_at"),
                       F.lit(None).cast("date").alias("updated_at"),
                       F.lit(None).cast("string").alias("latest_summary"),
                       F.lit(None).cast("string").alias("parent_project"))


def trash_tasks(tasks: DataFrame, cmds: DataFrame, bucket_width: int = DEFAULT.scan_bucket) -> CommandResult:
    """Move tasks to the trash, setting ``in_trash`` and nothing else.

    A live task reports 'tombstoned'; a task already trashed (by the table
    or an earlier command), unknown or with an empty id reports
    'not_found'.  Both are ``ok``.
    """
    ops = trash_ops(cmds)
    done = replay(ops, tasks, bucket_width)
    acted = done.actions.select("seq", "action")
    results = (cmds.join(acted, "seq", "left")
               .select("seq", F.lit(True).alias("ok"),
                       F.coalesce("action", F.lit("not_found")).alias("action"),
                       "task_id", F.lit(None).cast("string").alias("error")))
    return CommandResult(done.table, results)
