"""Snapshot-side operators: declared and active boards, task shaping,
adjacency lists, latest run summaries and per-id deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.functions import (day_of, derived_created_at, derived_updated_at, gc_status,
                                gc_summary, join_ids, map_raw_status, null_to_empty,
                                truncate_text)
from tidemark.operators.common import keep_greatest

MIRROR_TASK_VALUES = ["Name", "board_slug", "status", "assignee", "body", "parents", "children",
                      "created_at", "updated_at", "latest_summary"]


def declared_list(boards: str = "boards", board: str = "board") -> F.Column:
    """The boards one header declares: ``boards`` when not null (even when
    empty), else ``[board]`` when it is non-empty, else nothing."""
    boards, board = F.col(boards), F.col(board)
    return (F.when(boards.isNotNull(), boards)
            .when(board.isNotNull() & (board != ""), F.array(board))
            .otherwise(F.array().cast("array<string>")))


def declared_boards(snapshots: DataFrame) -> DataFrame:
    """One row per distinct ``(snap_seq, board_slug)`` declared by any shard of
    the generation; null and empty slugs never appear."""
    return (snapshots.select("snap_seq", F.explode(declared_list()).alias("board_slug"))
            .where(F.col("board_slug").isNotNull() & (F.col("board_slug") != ""))
            .distinct())


def active_boards(snapshots: DataFrame, snapshot_tasks: DataFrame) -> DataFrame:
    """Declared boards together with the boards seen on each generation's
    tasks; ``declared`` tells whether the header lists the board."""
    declared = declared_boards(snapshots).withColumn("declared", F.lit(True))
    seen = (snapshot_tasks.where(F.col("board_slug").isNotNull() & (F.col("board_slug") != ""))
            .select("snap_seq", "board_slug", F.lit(False).alias("declared")))
    return (declared.unionByName(seen).groupBy("snap_seq", "board_slug")
            .agg(F.max("declared").alias("declared")))


def normalize_tasks(raw_tasks: DataFrame, now: str) -> DataFrame:
    """Raw board rows as snapshot task fields.

    ``id`` and ``title`` become ``task_id`` and ``name``, 'ready' and 'triage'
    become 'todo', a null body becomes '', and both timestamps are derived
    from the epoch columns (0 counts as unset); ``priority`` and ``result``
    are dropped.
    """
    return raw_tasks.select(
        "ord",
        F.col("id").alias("task_id"),
        "board_slug",
        F.col("title").alias("name"),
        map_raw_status(F.col("status")).alias("status"),
        "assignee",
        null_to_empty(F.col("body")).alias("body"),
        derived_created_at(F.col("created_at"), now).alias("created_at"),
        derived_updated_at(F.col("completed_at"), F.col("started_at"), F.col("created_at"),
                           now).alias("updated_at"),
    )


def link_adjacency(tasks: DataFrame, links: DataFrame, id_col: str = "task_id") -> DataFrame:
    """Add the direct ``parents`` and ``children`` of each task within its board.

    Repeated edges repeat, dangling ids are kept, and a self-edge counts both
    ways; lists are sorted, and ``[]`` when there is none.  The lists are
    built by aggregation (with a map-side partial step) and joined on
    ``(board_slug, id)``.
    """
    parents = (links.groupBy("board_slug", F.col("child_id").alias(id_col))
               .agg(F.sort_array(F.collect_list("parent_id")).alias("parents")))
    children = (links.groupBy("board_slug", F.col("parent_id").alias(id_col))
                .agg(F.sort_array(F.collect_list("child_id")).alias("children")))
    empty = F.array().cast("array<string>")
    return (tasks.join(parents, ["board_slug", id_col], "left")
            .join(children, ["board_slug", id_col], "left")
            .withColumn("parents", F.coalesce("parents", empty))
            .withColumn("children", F.coalesce("children", empty)))


def latest_summary(runs: DataFrame) -> DataFrame:
    """Newest completed run summary per ``(board_slug, task_id)``.

    Only runs with outcome exactly 'completed' and a non-null summary ('' is
    fine) count.  The newest ``ended_at`` wins with nulls last, ties go to the
    greatest summary, so repeated run rows change nothing.
    """
    completed = runs.where((F.col("outcome") == "completed") & F.col("summary").isNotNull())
    ranked = F.struct(F.col("ended_at").isNotNull().alias("has_end"),
                      F.col("ended_at"), F.col("summary"))
    return (completed.groupBy("board_slug", "task_id").agg(F.max(ranked).alias("_best"))
            .select("board_slug", "task_id", F.col("_best.summary").alias("latest_summary")))


def dedupe_snapshot_tasks(snapshot_tasks: DataFrame, keys: tuple[str, ...] = ("snap_seq", "task_id"),
                          count_as: str | None = "n_rows") -> DataFrame:
    """One snapshot row per task id per generation: the greatest
    ``(board_slug, shard_id)`` wins; ``n_rows`` counts the rows that shared it."""
    others = [c for c in snapshot_tasks.columns if c not in (*keys, "board_slug", "shard_id")]
    return keep_greatest(snapshot_tasks, list(keys), ["board_slug", "shard_id"], others,
                         count_as=count_as)


def task_changes(snapshot_tasks: DataFrame) -> DataFrame:
    """Snapshot tasks shaped as mirror task rows.

    The garbage-collected flag forces 'archived' and fills an empty summary;
    body and summary are cut to the mirror's text limit; id lists are joined
    with ','; dates are the first ten characters of the timestamps.  ``Name``
    is not truncated.  Extra input columns are kept.
    """
    gcd = F.col("gcd")
    shaped = {
        "Name": F.col("name"),
        "status": gc_status(F.col("status"), gcd),
        "assignee": null_to_empty(F.col("assignee")),
        "body": truncate_text(F.col("body")),
        "parents": join_ids(F.col("parents")),
        "children": join_ids(F.col("children")),
        "created_at": day_of(F.col("created_at")),
        "updated_at": day_of(F.col("updated_at")),
        "latest_summary": truncate_text(gc_summary(F.col("latest_summary"), gcd)),
    }
    # Column names resolve case-insensitively, so 'name' and 'Name' cannot
    # coexist: build the output in one select.
    replaced = {c.lower() for c in shaped} | {"name", "gcd"}
    kept = [F.col(c) for c in snapshot_tasks.columns if c.lower() not in replaced]
    return snapshot_tasks.select(*kept, *[value.alias(c) for c, value in shaped.items()])


def read_snapshot(snapshots: DataFrame, snapshot_tasks: DataFrame, generation: int) -> DataFrame:
    """One generation as a flat task set with its header.

    Only tasks of shards whose header is present are kept (a shard without a
    header is incomplete).  Each row carries its shard's ``generated_at`` and
    ``declared``: whether the generation declares the task's board.
    """
    headers = snapshots.where(F.col("snap_seq") == generation)
    tasks = snapshot_tasks.where(F.col("snap_seq") == generation)
    shard_time = headers.select("snap_seq", "shard_id", "generated_at").distinct()
    declared = declared_boards(headers).withColumn("declared", F.lit(True))
    return (tasks.join(shard_time, ["snap_seq", "shard_id"], "inner")
            .join(declared, ["snap_seq", "board_slug"], "left")
            .withColumn("declared", F.coalesce("declared", F.lit(False))))
