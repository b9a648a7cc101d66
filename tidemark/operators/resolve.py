"""Key resolution between boards, channels and projects, and the registry
checks and seeding jobs built on it.

All joins are equi-joins on a board slug or a channel id.  The registry, the
project table and the channel listing are dimensions; the planner broadcasts
them while their size estimate is under the broadcast threshold and shuffles
them beyond it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from tidemark.sources.registry import channel_to_board, usable_entries
from tidemark.settings import DEFAULT, Settings


def projects_by_name(projects: DataFrame) -> DataFrame:
    """Project rows keyed by their exact ``Name``; with duplicate names the
    lowest channel id wins."""
    return (projects.groupBy(F.col("Name").alias("_project_name"))
            .agg(F.min("discord_channel_id").alias("_name_channel")))


def resolve_boards(active: DataFrame, entries: DataFrame, projects: DataFrame | None,
                   by: tuple[str, ...] = ()) -> DataFrame:
    """Map board slugs to channels.

    Every usable registry entry comes first (``source = 'registry'``).  Each
    other active board whose slug equals, case-sensitively, a project's Name
    is bound to that project (``source = 'name'``).  ``by`` names extra key
    columns of ``active`` (such as ``snap_seq``) to resolve per group; registry
    rows then carry null there.  Without ``projects`` only the registry is used.
    """
    registry = usable_entries(entries).select("board_slug", "channel_id",
                                              F.lit("registry").alias("source"))
    for col in by:
        registry = registry.withColumn(col, F.lit(None).cast(active.schema[col].dataType))
    if projects is None:
        return registry
    candidates = (active.select(*by, "board_slug").distinct()
                  .join(registry.select("board_slug"), "board_slug", "left_anti"))
    named = (candidates.join(projects_by_name(projects),
                             F.col("board_slug") == F.col("_project_name"), "inner")
             .select(*by, "board_slug", F.col("_name_channel").alias("channel_id"),
                     F.lit("name").alias("source")))
    return registry.unionByName(named)


def resolve_channel_slugs(channels: DataFrame, entries: DataFrame,
                          active: DataFrame | None) -> DataFrame:
    """Give each channel a board slug: its registry binding (the entry with the
    greatest ord when several share the channel), else its own name when that
    equals exactly an active board, else null."""
    inverse = channel_to_board(entries).withColumnRenamed("board_slug", "_reg_slug")
    out = channels.join(inverse, "channel_id", "left")
    if active is None:
        return out.withColumn("slug", F.col("_reg_slug")).drop("_reg_slug")
    boards = active.select(F.col("board_slug").alias("_active")).distinct()
    out = out.join(boards, F.col("name") == F.col("_active"), "left")
    return (out.withColumn("slug", F.coalesce("_reg_slug", "_active"))
            .drop("_reg_slug", "_active"))


def keep_mapped_tasks(tasks: DataFrame, board_map: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Mark each task ``mapped`` when its board resolves to a channel and set
    ``parent_project`` to that channel.  Registry rows of ``board_map`` (null
    in the ``by`` columns) apply to every group.  Whether the project row
    exists is not checked here.  Every input row is returned."""
    reg = (board_map.where(F.col("source") == "registry")
           .select("board_slug", F.col("channel_id").alias("_reg_channel")))
    named = (board_map.where(F.col("source") == "name")
             .select(*by, "board_slug", F.col("channel_id").alias("_name_channel")))
    out = (tasks.join(reg, "board_slug", "left")
           .join(named, [*by, "board_slug"], "left"))
    return (out.withColumn("parent_project", F.coalesce("_reg_channel", "_name_channel"))
            .withColumn("mapped", F.col("parent_project").isNotNull())
            .drop("_reg_channel", "_name_channel"))


def link_projects(tasks: DataFrame, entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Direct path: resolve a task's project through the registry only, then
    keep it only when a project row has that channel id.  Unresolved tasks
    keep a null ``parent_project``, meaning 'not supplied'."""
    reg = usable_entries(entries).select("board_slug", F.col("channel_id").alias("_reg_channel"))
    existing = projects.select(F.col("discord_channel_id").alias("_reg_channel"),
                               F.lit(True).alias("_project_exists")).distinct()
    out = (tasks.join(reg, "board_slug", "left")
           .join(existing, "_reg_channel", "left"))
    return (out.withColumn("parent_project",
                           F.when(F.col("_project_exists"), F.col("_reg_channel")))
            .drop("_reg_channel", "_project_exists"))


class RegistryError(RuntimeError):
    """A required registry entry points at no channel, or there is none to check.  ``run`` tells about the run."""

    def __init__(self, message: str, run: DataFrame):
        super().__init__(message)
        self.run = run


def validate_registry(entries: DataFrame, channels: DataFrame) -> DataFrame:
    """Check each usable entry against the listing (exact id, no trimming)."""
    known = channels.select("channel_id", F.lit(True).alias("_known")).distinct()
    checked = usable_entries(entries).join(known, "channel_id", "left")
    ok = F.coalesce(F.col("_known"), F.lit(False))
    return checked.select("board_slug", "channel_id", "required", ok.alias("ok"),
                          F.when(~ok, F.lit("channel_not_found")).alias("error"))


def gate_registry(report: DataFrame) -> DataFrame:
    """What the gate decides on a written report: one row with its ``outcome``, 'refused' if a required entry dangles or
    there is no entry at all, else 'passed', and the counts behind it."""
    counts = report.agg(F.count(F.lit(1)).alias("n_checked"), F.count_if(~F.col("ok")).alias("n_dangling"),
                        F.count_if(~F.col("ok") & F.col("required")).alias("n_required_dangling"))
    refused = (F.col("n_required_dangling") > 0) | (F.col("n_checked") == 0)
    return counts.select(F.when(refused, "refused").otherwise("passed").alias("outcome"), "*")


def enforce_registry(report: DataFrame, place: str = "not written") -> DataFrame:
    """The row of ``gate_registry``, or a ``RegistryError`` if the run is refused.  ``place`` is where the report lies."""
    gate = gate_registry(report)
    run = gate.first()
    if run.outcome == "refused":
        raise RegistryError(f"{run.n_required_dangling} required registry entries of {run.n_checked} checked point at no "
                            f"channel; report: {place}", gate)
    return gate


def match_boards(boards: DataFrame, channels: DataFrame) -> DataFrame:
    """Seed registry entries by case-insensitive name match between board
    slugs and text channels (type 0); the matching channel with the greatest
    ord wins.  Unmatched boards are listed with a null channel."""
    text = (channels.where(F.col("type") == 0)
            .groupBy(F.lower("name").alias("_lname"))
            .agg(F.max_by("channel_id", "ord").alias("channel_id")))
    slugs = boards.select("board_slug").distinct()
    out = slugs.join(text, F.lower(F.col("board_slug")) == F.col("_lname"), "left")
    return out.select("board_slug", "channel_id", F.col("channel_id").isNotNull().alias("matched"),
                      F.lit(False).alias("required"))


def missing_boards(channels: DataFrame, boards: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Project-category channels with no board of exactly their name."""
    slugs = boards.select(F.col("board_slug").alias("_slug")).distinct()
    active = channels.where(F.col("parent_id") == settings.projects_category)
    return (active.join(slugs, F.col("name") == F.col("_slug"), "left_anti")
            .select("channel_id", F.col("name").alias("slug")))


def append_bindings(entries: DataFrame, channels: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Registry entries to append for project channels.

    A channel is appended as ``(name, channel_id, required = false)`` unless its
    name is already a registered slug or its id already a registered channel
    id (verbatim).  Channel ids are unique, so within one run only names can
    collide: the candidate with the least ord keeps the name.  Existing entries
    are never edited.
    """
    slugs = entries.select(F.col("board_slug").alias("_slug")).distinct()
    ids = entries.select(F.col("channel_id").alias("_cid")).where(F.col("_cid").isNotNull()).distinct()
    candidates = (channels.where(F.col("parent_id") == settings.projects_category)
                  .join(slugs, F.col("name") == F.col("_slug"), "left_anti")
                  .join(ids, F.col("channel_id") == F.col("_cid"), "left_anti"))
    first = (candidates.groupBy("name")
             .agg(F.min(F.struct("ord", "channel_id")).alias("_first")))
    return first.select(F.col("name").alias("board_slug"), F.col("_first.channel_id").alias("channel_id"),
                        F.lit(False).alias("required"), F.col("_first.ord").alias("ord"))


def filter_channels(channels: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Channels in scope for each use, one row per ``(scope, channel_id)``:
    'sync' (projects or archive category, any type), 'provision' (projects
    category, any type) and 'seed' (text channels in any category)."""
    scopes = [
        ("sync", F.col("parent_id").isin(settings.projects_category, settings.archive_category)),
        ("provision", F.col("parent_id") == settings.projects_category),
        ("seed", F.col("type") == 0),
    ]
    parts = [channels.where(F.coalesce(cond, F.lit(False)))
             .select(F.lit(name).alias("scope"), "channel_id", "name") for name, cond in scopes]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def registry_report(boards: DataFrame, channels: DataFrame, entries: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """What seeding the registry and provisioning boards would report: one row per metric, 0 included."""
    slugs = boards.select("board_slug").distinct()
    text = channels.where(F.col("type") == 0).select(F.lower("name").alias("_lower")).distinct()
    known = slugs.join(text, F.lower("board_slug") == F.col("_lower"), "left")
    active = channels.where(F.col("parent_id") == settings.projects_category).select("name", "channel_id")
    created = active.select("name").distinct().join(slugs, F.col("name") == F.col("board_slug"), "left_anti")
    named = entries.select(F.col("board_slug").alias("name"))
    bound = active.join(named, "name", "left_anti").join(entries.select("channel_id"), "channel_id", "left_anti")
    matched = F.col("_lower").isNotNull()
    counts = [("boards_scanned", known, F.count(F.lit(1))), ("matched", known, F.count_if(matched)), ("unmatched", known, F.count_if(~matched)),
              ("boards_created", created, F.count(F.lit(1))), ("channels_bound", bound, F.count_distinct("name"))]
    rows = [df.agg(n.alias("n")).select(F.lit(metric).alias("metric"), "n") for metric, df, n in counts]
    return reduce(DataFrame.union, rows)
