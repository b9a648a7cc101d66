"""The board -> channel registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


class EmptyRegistryError(RuntimeError):
    """No registry entry carries a channel id."""


def usable_entries(entries: DataFrame) -> DataFrame:
    """Entries whose channel id is neither null nor ''; ids are taken verbatim,
    so a leading space makes a different id."""
    return entries.where(F.col("channel_id").isNotNull() & (F.col("channel_id") != ""))


def build_registry(entries: DataFrame, check: bool = True) -> DataFrame:
    """The board-to-channel map with its inverse marked.

    One row per usable entry: ``board_slug``, ``channel_id``, ``required`` and
    ``inverse_winner``, true for the entry with the greatest ``ord`` among
    those sharing its channel (the slug that channel maps back to).  Fails when
    no usable entry remains.
    """
    usable = usable_entries(entries)
    if check and usable.isEmpty():
        raise EmptyRegistryError("no registry entry has a channel id")
    last = usable.groupBy("channel_id").agg(F.max("ord").alias("_last_ord"))
    return (usable.join(last, "channel_id", "left")
            .select("board_slug", "channel_id", "required",
                    (F.col("ord") == F.col("_last_ord")).alias("inverse_winner")))


def channel_to_board(entries: DataFrame) -> DataFrame:
    """The inverse map: one row per channel id with the slug of its latest entry."""
    return (usable_entries(entries).groupBy("channel_id")
            .agg(F.max_by("board_slug", "ord").alias("board_slug")))
