"""Audits and reports over the source tables, the mirror and the delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions import day_of, gc_status, map_raw_status
from tidemark.operators.common import live, not_archived
from tidemark.operators.resolve import keep_mapped_tasks, resolve_boards
from tidemark.operators.snapshots import active_boards, declared_boards, dedupe_snapshot_tasks
from tidemark.settings import DEFAULT


def failure_streaks(outcomes: DataFrame, limit: int = DEFAULT.failure_limit,
                    bucket_width: int = DEFAULT.scan_bucket) -> DataFrame:
    """Consecutive failed deliveries per endpoint, in ``seq`` order.

    ``outcomes`` has ``endpoint``, ``seq`` and ``ok``.  ``streak`` counts the
    failures since the last success (0 on a success); ``disabled`` is true
    from the first delivery whose streak reaches ``limit`` and for every later
    delivery of that endpoint.

    Endpoints are few and each holds a large share of the log, so a window
    per endpoint would put a whole endpoint in one task.  The log is cut into
    buckets of ``seq``; each ``(endpoint, bucket)`` is scanned locally and a
    per-bucket summary, scanned by endpoint, carries the streak and the
    running maximum across bucket boundaries.
    """
    d = outcomes.withColumn("_b", F.floor(F.col("seq") / F.lit(bucket_width)))
    w = Window.partitionBy("endpoint", "_b").orderBy("seq")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_idx", F.row_number().over(w))
    d = d.withColumn("_last_ok", F.max(F.when(F.col("ok"), F.col("_idx"))).over(upto))
    summary = d.groupBy("endpoint", "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("ok"), F.col("_idx"))).alias("_lok"),
        F.min(F.when(F.col("ok"), F.col("_idx"))).alias("_fok"),
        F.max(F.col("_idx") - F.col("_last_ok")).alias("_inner"))
    before = Window.partitionBy("endpoint").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    through = Window.partitionBy("endpoint").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    summary = (summary
               .withColumn("_cum", F.sum("_n").over(through))
               .withColumn("_trail", F.col("_n") - F.col("_lok"))
               .withColumn("_lead", F.coalesce(F.col("_fok") - 1, F.col("_n"))))
    # Failures since the last success before this bucket: the trailing
    # failures of the last earlier bucket holding a success, plus every
    # delivery of the buckets after it.
    last_ok_bucket = F.last(F.when(F.col("_lok").isNotNull(), F.struct("_trail", "_cum")),
                            ignorenulls=True).over(before)
    cum_before = F.col("_cum") - F.col("_n")
    summary = summary.withColumn("_lb", last_ok_bucket).withColumn(
        "_carry", F.when(F.col("_lb").isNull(), cum_before)
        .otherwise(F.col("_lb._trail") + cum_before - F.col("_lb._cum")))
    summary = summary.withColumn(
        "_bmax", F.greatest(F.coalesce("_inner", F.lit(0)), F.col("_carry") + F.col("_lead")))
    summary = summary.withColumn("_prior_max", F.coalesce(F.max("_bmax").over(before), F.lit(0)))
    joined = d.join(summary.select("endpoint", "_b", "_carry", "_prior_max"), ["endpoint", "_b"], "left")
    streak = F.when(F.col("_last_ok").isNull(), F.col("_idx") + F.col("_carry")) \
        .otherwise(F.col("_idx") - F.col("_last_ok"))
    joined = joined.withColumn("streak", streak.cast("int"))
    running = F.max("streak").over(upto)
    return (joined.withColumn("disabled", F.greatest(F.col("_prior_max"), running) >= limit)
            .drop("_b", "_idx", "_last_ok", "_carry", "_prior_max"))


def endpoint_health(streaks: DataFrame, limit: int = DEFAULT.failure_limit) -> DataFrame:
    """Per endpoint: deliveries, failures, the longest failure streak and
    whether the endpoint ends disabled."""
    return (streaks.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("ok")).alias("n_failed"),
        F.max("streak").cast("long").alias("max_streak"))
        .withColumn("disabled", F.col("max_streak") >= limit))


def redelivery_audit(deliveries: DataFrame) -> DataFrame:
    """Delivery ids received more than once, their first and last ``seq`` and
    whether every copy carried the same body bytes, compared by their hashes."""
    hashed = deliveries.select("delivery_id", "seq", F.sha2("raw_body", 256).alias("body_hash"))
    return (hashed.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        (F.min("body_hash") == F.max("body_hash")).alias("same_body"))
        .where(F.col("n") >= 2))


def duplicate_task_ids(raw_tasks: DataFrame) -> DataFrame:
    """Task ids found on two or more boards, with the boards and row count."""
    return (raw_tasks.groupBy(F.col("id").alias("task_id")).agg(
        F.sort_array(F.collect_set("board_slug")).alias("boards"),
        F.count(F.lit(1)).alias("n_rows"))
        .where(F.size("boards") >= 2))


def board_status_counts(raw_tasks: DataFrame) -> DataFrame:
    """Rows per board and mapped status (case and spaces kept)."""
    return (raw_tasks.groupBy("board_slug", map_raw_status(F.col("status")).alias("status"))
            .agg(F.count(F.lit(1)).alias("n")))


def dangling_links(links: DataFrame, raw_tasks: DataFrame) -> DataFrame:
    """Distinct edges that are self-links or whose parent or child is no task
    of the same board; ``n`` counts the copies of the edge."""
    edges = links.groupBy("board_slug", "parent_id", "child_id").agg(F.count(F.lit(1)).alias("n"))
    ids = raw_tasks.select("board_slug", F.col("id").alias("_id")).distinct()
    parents = ids.select("board_slug", F.col("_id").alias("parent_id"), F.lit(True).alias("_p"))
    children = ids.select("board_slug", F.col("_id").alias("child_id"), F.lit(True).alias("_c"))
    out = (edges.join(parents, ["board_slug", "parent_id"], "left")
           .join(children, ["board_slug", "child_id"], "left"))
    has_p = F.coalesce("_p", F.lit(False))
    has_c = F.coalesce("_c", F.lit(False))
    problem = (F.when(F.col("parent_id") == F.col("child_id"), "self")
               .when(~has_p & ~has_c, "missing_both")
               .when(~has_p, "missing_parent")
               .when(~has_c, "missing_child"))
    return (out.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("board_slug", "parent_id", "child_id", "problem", "n"))


def reconcile_mirror(mirror: DataFrame, snapshot_tasks: DataFrame, generation: int) -> DataFrame:
    """Compare live mirror rows with one snapshot row per task id: 'missing'
    (snapshot only), 'extra' (mirror only), 'differs' (status, board or day of
    ``updated_at`` differ, null equal to null) or 'same'."""
    rows = snapshot_tasks.where(F.col("snap_seq") == generation).select(
        "snap_seq", "task_id", "board_slug", "shard_id", "status", "gcd", "updated_at")
    gen = dedupe_snapshot_tasks(rows, count_as=None)
    src = gen.select("task_id", gc_status(F.col("status"), F.col("gcd")).alias("_s_status"),
                     F.col("board_slug").alias("_s_board"), day_of(F.col("updated_at")).alias("_s_day"),
                     F.lit(True).alias("_in_src"))
    mine = mirror.where(live()).select("task_id", F.col("status").alias("_m_status"),
                                       F.col("board_slug").alias("_m_board"),
                                       F.col("updated_at").alias("_m_day"), F.lit(True).alias("_in_m"))
    out = src.join(mine, "task_id", "full_outer")
    same = (F.col("_s_status").eqNullSafe(F.col("_m_status"))
            & F.col("_s_board").eqNullSafe(F.col("_m_board"))
            & F.col("_s_day").eqNullSafe(F.col("_m_day")))
    state = (F.when(F.col("_in_m").isNull(), "missing").when(F.col("_in_src").isNull(), "extra")
             .when(same, "same").otherwise("differs"))
    return out.select("task_id", state.alias("state"))


def snapshot_diff(snapshot_tasks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Between each generation and its predecessor: task ids 'added',
    'removed' or 'changed' (status, board or ``updated_at`` text differ),
    comparing one row per task id per generation."""
    one = dedupe_snapshot_tasks(snapshot_tasks.select(
        "snap_seq", "task_id", "board_slug", "shard_id", "status", "updated_at"), count_as=None)
    gens = snapshots.select("snap_seq").distinct()
    pairs = gens.join(gens.select((F.col("snap_seq") + 1).alias("snap_seq")), "snap_seq", "inner")
    cur = one.select("snap_seq", "task_id", F.struct("status", "board_slug", "updated_at").alias("_cur"))
    prev = one.select((F.col("snap_seq") + 1).alias("snap_seq"), "task_id",
                      F.struct("status", "board_slug", "updated_at").alias("_prev"))
    out = cur.join(prev, ["snap_seq", "task_id"], "full_outer") \
        .join(F.broadcast(pairs), "snap_seq", "left_semi")
    change = (F.when(F.col("_prev").isNull(), "added").when(F.col("_cur").isNull(), "removed")
              .when(~F.col("_cur").eqNullSafe(F.col("_prev")), "changed"))
    return out.select("snap_seq", "task_id", change.alias("change")).where(F.col("change").isNotNull())


def latest_generation_with_tasks(snapshot_tasks: DataFrame) -> int | None:
    """The greatest generation that holds any task (one scalar to the driver)."""
    row = snapshot_tasks.agg(F.max("snap_seq").alias("g")).first()
    return None if row is None else row.g


def stale_mirror_rows(mirror: DataFrame, snapshots: DataFrame, snapshot_tasks: DataFrame) -> DataFrame:
    """Per board declared by the latest generation that has tasks: live,
    unarchived mirror rows, and how many of them that generation no longer
    lists anywhere.  Boards without mirror rows are omitted."""
    gen = latest_generation_with_tasks(snapshot_tasks)
    if gen is None:
        return mirror.sparkSession.createDataFrame([], "board_slug string, n_live bigint, n_absent bigint")
    boards = declared_boards(snapshots.where(F.col("snap_seq") == gen)).select("board_slug")
    ids = (snapshot_tasks.where(F.col("snap_seq") == gen).select("task_id").distinct()
           .withColumn("_listed", F.lit(True)))
    rows = (mirror.where(live() & not_archived())
            .join(boards, "board_slug", "left_semi")
            .join(ids, "task_id", "left"))
    return rows.groupBy("board_slug").agg(
        F.count(F.lit(1)).alias("n_live"),
        F.count_if(F.col("_listed").isNull()).alias("n_absent"))


def project_drift(projects: DataFrame, channels: DataFrame, archive_category: str) -> DataFrame:
    """Project rows whose name, topic, category or archived flag no longer
    match their channel ('drift'), whose channel is gone ('no_channel'), or
    that match ('none')."""
    ch = channels.select(F.col("channel_id").alias("discord_channel_id"),
                         F.when(F.col("name") == "", "(unnamed)").otherwise(F.col("name")).alias("_name"),
                         F.coalesce("topic", F.lit("")).alias("_topic"),
                         F.col("parent_id").alias("_parent"),
                         F.coalesce(F.col("parent_id") == archive_category, F.lit(False)).alias("_arch"),
                         F.lit(True).alias("_has"))
    out = projects.join(ch, "discord_channel_id", "left")
    same = (F.col("Name").eqNullSafe(F.col("_name")) & F.col("discord_topic").eqNullSafe(F.col("_topic"))
            & F.col("discord_category_id").eqNullSafe(F.col("_parent"))
            & F.col("discord_archived").eqNullSafe(F.col("_arch")))
    drift = F.when(F.col("_has").isNull(), "no_channel").when(same, "none").otherwise("drift")
    return out.select("discord_channel_id", drift.alias("drift"))


def project_task_links(tasks: DataFrame) -> DataFrame:
    """The task → project relation in long form: one row per live task with
    a project.  This is the form to join on; it never gathers a project's
    tasks into one value."""
    return tasks.where(live() & F.col("parent_project").isNotNull()) \
        .select(F.col("parent_project").alias("discord_channel_id"), "task_id").distinct()


def project_task_lists(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each project's live task ids as a sorted list, next to the user-owned
    ``kanban_task_ids``; ``[]`` when it has none.  The list of one project
    is gathered in one row by definition; the distinct step runs map-side."""
    lists = (project_task_links(tasks).groupBy("discord_channel_id")
             .agg(F.sort_array(F.collect_list("task_id")).alias("kanban_tasks")))
    return (projects.select("discord_channel_id", "kanban_task_ids")
            .join(lists, "discord_channel_id", "left")
            .withColumn("kanban_tasks", F.coalesce("kanban_tasks", F.array().cast("array<string>"))))


def unmapped_boards(snapshots: DataFrame, snapshot_tasks: DataFrame, entries: DataFrame,
                    projects: DataFrame) -> DataFrame:
    """Per snapshot generation, every board whose tasks the syncs drop because
    the board resolves to no channel (neither a registry entry nor a project
    of exactly its name).

    ``n_rows`` counts the dropped snapshot rows and ``n_task_ids`` their
    distinct ids; ``declared`` tells whether the generation's header lists
    the board; ``case_match_channel`` is the channel of a project whose name
    equals the slug ignoring case (the lowest id when several do), the usual
    reason a board the operator meant to bind stays unmapped.

    The distinct count is a two-level aggregation keyed first on the task
    id, so a board holding most of a generation is still spread over many
    tasks; the project table is a dimension.
    """
    active = active_boards(snapshots, snapshot_tasks)
    bmap = resolve_boards(active, entries, projects, by=("snap_seq",))
    marked = keep_mapped_tasks(snapshot_tasks.select("snap_seq", "board_slug", "task_id"), bmap,
                               by=("snap_seq",))
    dropped = (marked.where(~F.col("mapped")).groupBy("snap_seq", "board_slug")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("task_id").alias("n_task_ids")))
    declared = declared_boards(snapshots).withColumn("_declared", F.lit(True))
    by_lower_name = (projects.groupBy(F.lower("Name").alias("_lower_name"))
                     .agg(F.min("discord_channel_id").alias("case_match_channel")))
    out = (dropped.join(declared, ["snap_seq", "board_slug"], "left")
           .join(by_lower_name, F.lower(F.col("board_slug")) == F.col("_lower_name"), "left"))
    return out.select("snap_seq", "board_slug", "n_rows", "n_task_ids",
                      F.coalesce("_declared", F.lit(False)).alias("declared"), "case_match_channel")


def orphan_tasks(tasks: DataFrame, projects: DataFrame) -> DataFrame:
    """Mirror tasks whose ``parent_project`` names no row of the projects table:
    the relation dangles, typically after a project sync swept a channel that
    left its category.  Trashed tasks are included with their flag."""
    known = projects.select(F.col("discord_channel_id").alias("parent_project")).distinct()
    return (tasks.where(F.col("parent_project").isNotNull())
            .join(known, "parent_project", "left_anti")
            .select("task_id", "board_slug", "parent_project", "in_trash"))


def drift_watchdog(push_state: DataFrame, mirror: DataFrame) -> DataFrame:
    """Tasks whose delivered push the mirror does not show.

    'missing' has a delivered upsert and no live row, 'outdated' a live row from before the pushed day, and
    'not_removed' a delivered tombstone and a live row that is neither archived nor cancelled.
    """
    rows = mirror.where(live()).select("task_id", "status", F.col("updated_at").alias("mirror_updated_at"), F.lit(True).alias("_live"))
    pushed = F.col("updated_at").isNotNull()
    day = F.substring("updated_at", 1, 10).try_cast("date")
    fault = (F.when(pushed & F.col("_live").isNull(), "missing")
             .when(pushed & (F.col("mirror_updated_at") < day), "outdated")
             .when(~pushed & F.col("tombstoned") & F.col("_live") & ~F.coalesce(F.col("status").isin("archived", "cancelled"), F.lit(False)),
                   "not_removed"))
    return (push_state.join(rows, "task_id", "left").withColumn("fault", fault).where(F.col("fault").isNotNull())
            .select("task_id", "fault", F.col("updated_at").alias("pushed_at"), "mirror_updated_at"))


def requeue(push_state: DataFrame, faults: DataFrame) -> DataFrame:
    """The push state with the faulty tasks of ``drift_watchdog`` due again."""
    known = push_state.join(faults.select("task_id", "fault"), "task_id", "left")
    return known.select(
        "task_id", F.when(~F.coalesce(F.col("fault").isin("missing", "outdated"), F.lit(False)), F.col("updated_at")).alias("updated_at"),
        F.when(F.col("fault") == "not_removed", F.lit(False)).otherwise(F.col("tombstoned")).alias("tombstoned"))
