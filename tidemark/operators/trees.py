"""Progress of top-level tasks over everything below them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.operators.common import keep_greatest
from tidemark.session import stage

DROPPED = ("archived", "cancelled")


def descendants(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Every task that a root reaches over links, with its ``distance``, the fewest links from the root.

    ``links`` are distinct ``(board_slug, parent_id, child_id)``, ``roots`` are ``(board_slug, root_id)``.  One round finds
    the tasks one link farther from all roots at once, and leaves out those already found, so cycles end and several
    paths to a task count once.  Rounds are as many as the longest distance; each is written before the next.
    """
    found = reached = stage(roots.withColumn("task_id", F.col("root_id")).withColumn("distance", F.lit(0)), "tree-level")
    edges = links.select("board_slug", F.col("parent_id").alias("task_id"), "child_id")
    while True:
        farther = (reached.join(edges, ["board_slug", "task_id"])
                   .select("board_slug", "root_id", F.col("child_id").alias("task_id"), (F.col("distance") + 1).alias("distance"))
                   .distinct().join(found, ["board_slug", "root_id", "task_id"], "left_anti"))
        reached = stage(farther, "tree-level")
        if reached.isEmpty():
            return found.where("distance > 0")
        found = found.unionByName(reached)


def task_tree_progress(tasks: DataFrame, links: DataFrame) -> DataFrame:
    """For every task with children and no parent: how many tasks lie below it at any depth, how many of these are
    done, dropped or open, and how deep they go.

    Of an id that repeats on a board, the row with the greatest ``ord`` counts.  Repeated links count once; self-links and
    links to tasks that the board lacks are ignored.
    """
    one = stage(keep_greatest(tasks.withColumnRenamed("id", "task_id"), ["board_slug", "task_id"], ["ord"], ["status"]).drop("ord"), "tree-tasks")
    ids = one.select("board_slug", "task_id")
    good = stage(links.where("parent_id <> child_id").select("board_slug", "parent_id", "child_id").distinct()
                 .join(ids.withColumnRenamed("task_id", "parent_id"), ["board_slug", "parent_id"], "left_semi")
                 .join(ids.withColumnRenamed("task_id", "child_id"), ["board_slug", "child_id"], "left_semi")
                 .select("board_slug", "parent_id", "child_id"), "tree-links")
    children = good.select("board_slug", F.col("child_id").alias("root_id"))
    roots = good.select("board_slug", F.col("parent_id").alias("root_id")).distinct().join(children, ["board_slug", "root_id"], "left_anti")
    done, dropped = F.col("status") == "done", F.col("status").isin(*DROPPED)
    return (descendants(good, roots).join(one, ["board_slug", "task_id"]).groupBy("board_slug", "root_id")
            .agg(F.count(F.lit(1)).alias("n_tasks"), F.count_if(done).alias("n_done"), F.count_if(dropped).alias("n_dropped"),
                 F.count_if(~done & ~dropped).alias("n_open"), F.max("distance").cast("int").alias("depth")))
