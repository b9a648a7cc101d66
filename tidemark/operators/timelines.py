"""Tasks over time: their history through snapshot generations, the weekly flow of boards, and changes that a
cursor compared as text gets wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.functions.time import iso_instant
from tidemark.operators.common import keep_greatest
from tidemark.operators.ordered import bucket_of, last_value_before
from tidemark.operators.snapshots import declared_boards
from tidemark.settings import DEFAULT, Settings

DAY_SECONDS = 86400


def task_history(snapshots: DataFrame, snapshot_tasks: DataFrame) -> DataFrame:
    """The versions of each task: which board and status it had, from which generation until which.

    Generations without tasks are ignored.  A version is closed by a generation that lists the task with another
    board or status ('changed'), or by one that declares its board and does not list it ('absent').  Rows of one
    task are as many as the generations that list it, so a window over them stays small.
    """
    status = F.when(F.col("gcd").eqNullSafe(True), "archived").otherwise(F.col("status"))
    listed = keep_greatest(snapshot_tasks.withColumn("status", status), ["task_id", "snap_seq"],
                           ["board_slug", "shard_id", "updated_at", "status"]).drop("shard_id", "updated_at")
    # For each board and generation that lists one of its tasks: the next generation that declares the board.
    full = snapshot_tasks.select("snap_seq").distinct()
    declared = declared_boards(snapshots).join(full, "snap_seq").select("board_slug", "snap_seq", F.lit(True).alias("declares"))
    asked = listed.select("board_slug", "snap_seq").distinct().withColumn("declares", F.lit(False))
    later = Window.partitionBy("board_slug").orderBy("snap_seq").rangeBetween(1, Window.unboundedFollowing)
    following = (declared.unionByName(asked)
                 .withColumn("_gone", F.min(F.when(F.col("declares"), F.col("snap_seq"))).over(later))
                 .where(~F.col("declares")).drop("declares"))

    by_task = Window.partitionBy("task_id").orderBy("snap_seq")
    state = F.struct("board_slug", "status")
    rows = listed.join(following, ["board_slug", "snap_seq"]).withColumns({
        "_next": F.lead("snap_seq").over(by_task), "_next_state": F.lead(state).over(by_task)})
    absent = F.col("_gone").isNotNull() & (F.col("_next").isNull() | (F.col("_gone") < F.col("_next")))
    changed = F.col("_next").isNotNull() & (F.col("_next_state") != state)
    rows = rows.withColumns({"_end": F.when(absent, F.col("_gone")).when(changed, F.col("_next")),
                             "_why": F.when(absent, "absent").when(changed, "changed")})
    closed_before = Window.partitionBy("task_id").orderBy("snap_seq").rowsBetween(Window.unboundedPreceding, -1)
    numbered = rows.withColumn("version", (F.count("_end").over(closed_before) + 1).cast("int"))
    return numbered.groupBy("task_id", "version").agg(
        F.first("board_slug").alias("board_slug"), F.first("status").alias("status"), F.min("snap_seq").alias("first_seq"),
        F.max("_end").alias("end_seq"), F.max("_why").alias("end_reason"))


def _monday(seconds: Column) -> Column:
    """Days since 1970-01-01, a Thursday, of the Monday that begins the week in UTC."""
    day = F.floor(seconds / F.lit(DAY_SECONDS))
    return (day - F.pmod(day + 3, F.lit(7))).cast("int")


def board_flow(tasks: DataFrame, closed: tuple[str, ...] = ("done", "cancelled", "archived")) -> DataFrame:
    """Tasks opened, closed and still open for every board and week, from its first event to its last.

    A task opens when it was created, else started, else completed; one in a ``closed`` status closes when it was
    completed, else started, else created.  Times that are null or 0 are missing; a task without any is left out.
    """
    created, started, completed = [F.nullif(F.col(c), F.lit(0)) for c in ("created_at", "started_at", "completed_at")]
    opens, closes = F.coalesce(created, started, completed), F.coalesce(completed, started, created)
    moves = F.array(F.struct(_monday(opens).alias("week"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                    F.struct(_monday(F.when(F.col("status").isin(*closed), closes)).alias("week"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    weekly = (tasks.where(opens.isNotNull()).select("board_slug", F.inline(moves)).where(F.col("week").isNotNull())
              .groupBy("board_slug", "week").agg(F.sum("opened").alias("n_opened"), F.sum("closed").alias("n_closed")))
    spans = weekly.groupBy("board_slug").agg(F.min("week").alias("first"), F.max("week").alias("last"))
    calendar = spans.select("board_slug", F.explode(F.sequence("first", "last", F.lit(7))).alias("week"))
    so_far = Window.partitionBy("board_slug").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(weekly, ["board_slug", "week"], "left").fillna(0, ["n_opened", "n_closed"])
            .select("board_slug", F.date_from_unix_date("week").alias("week_start"), "n_opened", "n_closed",
                    F.sum(F.col("n_opened") - F.col("n_closed")).over(so_far).alias("n_open")))


def poll_cursors(polls: DataFrame, poll_tasks: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """``poll_seq`` and ``cursor_at``, the ``generated_at`` of the latest earlier snapshot that has tasks, null before that.

    Joins with it are merge joins: the planner takes well compressed tasks for small and would broadcast them all.
    """
    full = poll_tasks.select("poll_seq").distinct().withColumn("_full", F.lit(True))
    headers = polls.join(full, "poll_seq", "left").withColumn("_all", F.lit(0))
    return last_value_before(headers, ["_all"], ["poll_seq"], F.when(F.col("_full"), F.col("generated_at")), "cursor_at",
                             bucket_of("poll_seq", settings.scan_bucket)).select("poll_seq", "cursor_at").hint("merge")


def cursor_misorders(polls: DataFrame, poll_tasks: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Tasks of fetched snapshots that the incremental sync judges wrongly, as it compares timestamps as text.

    'skipped' tasks changed after the cursor but compare as older, 'resent' ones did not and compare as newer.  Values
    that are no ISO-8601 instants with an offset give no row.
    """
    taken = F.col("updated_at") > F.col("cursor_at")
    changed = iso_instant("updated_at") > iso_instant("cursor_at")
    return (poll_tasks.join(poll_cursors(polls, poll_tasks, settings), "poll_seq").where(taken != changed)
            .select("poll_seq", "task_id", "board_slug", "updated_at", "cursor_at",
                    F.when(taken, "resent").otherwise("skipped").alias("fault")))


def replay_polls(polls: DataFrame, poll_tasks: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """What the incremental sync, chained over all fetched snapshots, leaves in a mirror that starts empty.

    A snapshot sends a task whose ``updated_at`` compares as newer than the cursor, and the mirror then holds that
    version, ``(updated_at, board_slug)``.  One row per task: how often it was sent, how often in vain, what the mirror
    holds in the end, and since which snapshot it has been behind what the snapshots list.
    """
    version = F.struct("updated_at", "board_slug")
    listed = (poll_tasks.groupBy("task_id", "poll_seq").agg(F.max(version).alias("version"))
              .join(poll_cursors(polls, poll_tasks, settings), "poll_seq"))
    sent = F.col("cursor_at").isNull() | (F.col("version.updated_at") > F.col("cursor_at"))
    # Rows of one task are as many as the snapshots that list it, so windows over them stay small.
    of_task = Window.partitionBy("task_id")
    earlier = of_task.orderBy("poll_seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = listed.withColumn("sent", sent).withColumn(
        "held", F.last(F.when(F.col("sent"), F.col("version")), ignorenulls=True).over(earlier))
    same = F.col("version").eqNullSafe(F.col("held"))
    rows = rows.withColumns({"again": F.col("sent") & same, "good": F.col("sent") | same})
    rows = rows.withColumn("last_good", F.max(F.when(F.col("good"), F.col("poll_seq"))).over(of_task))
    behind = F.col("task_id").isNotNull() & (F.col("last_good").isNull() | (F.col("poll_seq") > F.col("last_good")))
    return rows.groupBy("task_id").agg(
        F.count_if("sent").alias("n_sent"), F.count_if("again").alias("n_repeated"),
        F.max_by("version", F.when(F.col("sent"), F.col("poll_seq"))).getField("updated_at").alias("mirror_updated_at"),
        F.min(F.when(behind, F.col("poll_seq"))).alias("behind_since"))
