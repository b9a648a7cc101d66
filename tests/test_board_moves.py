"""Boards that follow renamed channels, on small made-up tables."""

from tests.builders import channels, frame, registry
from tests.conftest import data_root, rows
from tidemark import schemas
from tidemark.operators.moves import apply_moves, board_moves
from tidemark.plans import jobs

NAMES = {"1": "alpha", "2": "beta", "3": "gamma", "4": "delta", "5": "same", "6": "alpha"}
RENAMES = [("1", "first"), ("1", "one"), ("2", "shared"), ("3", "shared"), ("4", "taken"), ("5", "Not Valid"), ("9", "nobody")]
TASKS = [("alpha", "a1"), ("alpha", "a1"), ("beta", "b1"), ("gamma", "b1"), ("gamma", "g1"), ("delta", "d1"), ("taken", "t1"),
         ("bound", "x1"), ("astray", "y1"), ("same", "s1")]


def tables(spark):
    chans = channels(spark, [{"channel_id": i, "name": n, "type": 0, "ord": int(i)} for i, n in NAMES.items()])
    cmds = frame(spark, schemas.TOOL_CALLS, [{"seq": k, "tool": "rename_project_channel", "discord_channel_id": i, "new_name": n}
                                             for k, (i, n) in enumerate(RENAMES)])
    entries = registry(spark, [
        {"board_slug": "bound", "channel_id": "1", "required": True, "ord": 0},
        {"board_slug": "delta", "channel_id": "", "required": True, "ord": 1},    # not usable: the name decides
        {"board_slug": "astray", "channel_id": "77", "required": False, "ord": 2},  # of no channel
        {"board_slug": "taken", "channel_id": "8", "required": False, "ord": 3}])
    tasks = frame(spark, schemas.BOARD_TASKS, [{"board_slug": b, "id": i, "title": "t", "status": "todo", "ord": k}
                                               for k, (b, i) in enumerate(TASKS)])
    links = frame(spark, schemas.TASK_LINKS, [{"board_slug": b, "parent_id": "p", "child_id": "c"} for b in ("alpha", "linked", "beta")])
    runs = frame(spark, schemas.TASK_RUNS, [{"board_slug": "delta", "task_id": "d1"}] * 2)
    return chans, cmds, entries, tasks, links, runs


def test_boards_follow_unless_ids_collide(spark):
    chans, cmds, entries, tasks, links, runs = tables(spark)
    moves = board_moves(chans, cmds, entries, tasks, links, runs)
    assert rows(moves, "board_slug", "new_slug", "outcome", "n_tasks", "n_links", "n_runs") == [
        ("alpha", "one", "moved", 2, 1, 0), ("beta", "shared", "kept", 1, 1, 0), ("bound", "one", "moved", 1, 0, 0),
        ("delta", "taken", "moved", 1, 0, 2), ("gamma", "shared", "kept", 2, 0, 0)]
    after = apply_moves(moves, entries, tasks, links, runs)
    new = {"alpha": "one", "bound": "one", "delta": "taken"}
    assert rows(after.tasks, "board_slug", "id") == sorted((new.get(b, b), i) for b, i in TASKS)
    assert rows(after.links, "board_slug") == [("beta",), ("linked",), ("one",)]
    assert rows(after.runs, "board_slug") == [("taken",), ("taken",)]
    assert rows(after.registry, "board_slug", "channel_id", "required") == [
        ("astray", "77", False), ("one", "1", True), ("taken", "4", True)]


def test_no_row_is_lost(spark, scratch):
    root = data_root("sf0.01")
    moves = jobs.move_boards(spark, root, scratch + "/out")
    assert moves.select("board_slug").distinct().count() == moves.count() > 0
    for new, old in (("tasks", "board_tasks"), ("links", "task_links"), ("runs", "task_runs")):
        assert spark.read.parquet(f"{scratch}/out/{new}").count() == spark.read.parquet(f"{root}/{old}.parquet").count()
