"""Raw board sources: each board's tasks, links and runs, tagged with its slug."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F


class NoBoardsError(RuntimeError):
    """The source holds no board at all."""


@dataclass
class BoardSource:
    boards: DataFrame   # board_slug: every board with at least one task
    tasks: DataFrame
    links: DataFrame
    runs: DataFrame


def read_boards(tasks: DataFrame, links: DataFrame, runs: DataFrame,
                exclude: Iterable[str] = (), check: bool = True) -> BoardSource:
    """The three raw tables without the excluded boards.

    A board with no link or run rows simply contributes none.  The filter on
    ``board_slug`` is pushed into the Parquet scans.  Fails when no board
    remains.
    """
    excluded = list(exclude)

    def keep(df: DataFrame) -> DataFrame:
        return df.where(~F.col("board_slug").isin(*excluded)) if excluded else df

    t, l, r = keep(tasks), keep(links), keep(runs)
    boards = t.select("board_slug").distinct()
    if check and t.isEmpty():
        raise NoBoardsError("no board found")
    return BoardSource(boards, t, l, r)


def board_counts(source: BoardSource) -> DataFrame:
    """Per board with tasks: rows of tasks, links and runs (repeats counted)."""
    n_tasks = source.tasks.groupBy("board_slug").agg(F.count(F.lit(1)).alias("n_tasks"))
    n_links = source.links.groupBy("board_slug").agg(F.count(F.lit(1)).alias("n_links"))
    n_runs = source.runs.groupBy("board_slug").agg(F.count(F.lit(1)).alias("n_runs"))
    return (n_tasks.join(n_links, "board_slug", "left").join(n_runs, "board_slug", "left")
            .fillna(0, ["n_links", "n_runs"]))
