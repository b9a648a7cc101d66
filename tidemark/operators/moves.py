"""Boards that follow their renamed channels.

A board carries its channel's name.  When the channel is renamed, the board's tasks, links and runs move to
the new name, unless a task id would then stand twice on one board.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from tidemark.operators.commands import rename_channels
from tidemark.sources.registry import usable_entries


@dataclass
class BoardMoves:
    moves: DataFrame      # one row per board whose channel has a new name, moved or kept
    tasks: DataFrame      # the tables with moved boards under their new slugs
    links: DataFrame
    runs: DataFrame
    registry: DataFrame   # with each moved board's new slug bound to its channel


def _followers(boards: DataFrame, channels: DataFrame, cmds: DataFrame, entries: DataFrame) -> DataFrame:
    """``boards`` whose channel's new name differs from its old one and from the slug, with ``new_slug`` and the
    channel's ``channel_id`` and ``place`` in the listing.

    A usable registry entry decides the channel, even one that names no known channel; other boards belong to
    the channel of exactly their name, the lowest id among several.
    """
    renamed = rename_channels(channels.withColumn("old_name", F.col("name")), cmds).table.select(
        "channel_id", "old_name", F.col("name").alias("new_slug"), F.col("ord").alias("place"))
    by_name = renamed.groupBy(F.col("old_name").alias("board_slug")).agg(F.min("channel_id").alias("_named"))
    bound = usable_entries(entries).select("board_slug", F.col("channel_id").alias("_bound"))
    return (boards.join(bound, "board_slug", "left").join(by_name, "board_slug", "left")
            .withColumn("channel_id", F.coalesce("_bound", "_named")).drop("_bound", "_named")
            .join(renamed, "channel_id")
            .where((F.col("new_slug") != F.col("old_name")) & (F.col("new_slug") != F.col("board_slug")))
            .drop("old_name"))


def _colliding(followers: DataFrame, tasks: DataFrame) -> DataFrame:
    """Slugs of the followers with a task id that their new slug's board, or another board bound for it, has too."""
    ids = tasks.select("board_slug", "id")
    arriving = ids.join(followers.select("board_slug", "new_slug"), "board_slug")
    there = ids.join(followers.select(F.col("new_slug").alias("board_slug")).distinct(), "board_slug", "left_semi")
    shared = (arriving.unionByName(there.withColumn("new_slug", F.col("board_slug")))
              .groupBy("new_slug", "id").agg(F.min("board_slug").alias("_a"), F.max("board_slug").alias("_b"))
              .where("_a <> _b"))
    return arriving.join(shared, ["new_slug", "id"], "left_semi").select("board_slug").distinct()


def board_moves(channels: DataFrame, cmds: DataFrame, entries: DataFrame, tasks: DataFrame, links: DataFrame,
                runs: DataFrame) -> DataFrame:
    """Which boards follow the rename commands ``cmds``: ``outcome`` 'moved', or 'kept' where task ids collide,
    with the board's rows in each table.  All boards are judged on the tables as given."""
    counts = [t.groupBy("board_slug").agg(F.count("*").alias("n")).select(
        "board_slug", *[(F.col("n") if i == k else F.lit(0)).alias(name) for k, name in enumerate(("n_tasks", "n_links", "n_runs"))])
        for i, t in enumerate((tasks, links, runs))]
    boards = reduce(DataFrame.unionByName, counts).groupBy("board_slug").agg(
        *[F.sum(n).alias(n) for n in ("n_tasks", "n_links", "n_runs")])
    followers = _followers(boards, channels, cmds, entries)
    kept = _colliding(followers, tasks).withColumn("_kept", F.lit(True))
    return followers.join(kept, "board_slug", "left").select(
        "board_slug", "new_slug", F.when(F.col("_kept"), "kept").otherwise("moved").alias("outcome"),
        "n_tasks", "n_links", "n_runs", "channel_id", "place")


def apply_moves(moves: DataFrame, entries: DataFrame, tasks: DataFrame, links: DataFrame, runs: DataFrame) -> BoardMoves:
    """The tables after ``moves`` (rows of ``board_moves``); no row is lost.

    A moved board's registry entry moves with it and replaces one that its new slug had.  If boards of several
    channels arrive at one slug, the lowest channel id is bound.  Boards without an entry get one after the last.
    """
    moved = moves.where("outcome = 'moved'").select("board_slug", "new_slug", "channel_id", "place")

    def under_new_slug(table: DataFrame) -> DataFrame:
        return (table.join(moved.select("board_slug", "new_slug"), "board_slug", "left")
                .withColumn("board_slug", F.coalesce("new_slug", "board_slug")).select(*table.columns))

    last = entries.agg(F.max("ord").alias("m")).first().m
    own = entries.select("board_slug", "required", "ord")
    bindings = (moved.join(own, "board_slug", "left")
                .withColumn("ord", F.coalesce("ord", F.lit(-1 if last is None else last) + 1 + F.col("place")))
                .groupBy(F.col("new_slug").alias("board_slug"))
                .agg(F.min(F.struct("channel_id", "ord")).alias("first"),
                     F.coalesce(F.bool_or("required"), F.lit(False)).alias("required"))
                .select("board_slug", "first.channel_id", "required", "first.ord"))
    replaced = moved.select("board_slug").union(moved.select("new_slug"))
    registry = entries.join(replaced, "board_slug", "left_anti").select(*bindings.columns).unionByName(bindings)
    return BoardMoves(moves, under_new_slug(tasks), under_new_slug(links), under_new_slug(runs),
                      registry.select(*entries.columns))
