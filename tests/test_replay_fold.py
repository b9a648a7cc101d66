"""The replay of shaped ops (a bucketed scan, one aggregation and one merge
join) equals applying the ops one at a time, in arrival order, to a dict.

The inputs are random op logs over a few keys, one of them hot, with
repeated arrivals at the same ``seq``, ops without a key, tombstones of
unknown keys, trashed and live target rows, and upserts whose project did not
resolve.  Every value is made up for the test.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import types as T

from tests.builders import mirror, mirror_row
from tests.conftest import rows
from tidemark.operators.events import replay
from tidemark.operators.snapshots import MIRROR_TASK_VALUES
from tidemark.schemas import MIRROR_TASKS

_VALUE_TYPES = {f.name: f.dataType for f in MIRROR_TASKS.fields}
OPS = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()),
     T.StructField("op", T.StringType()), T.StructField("task_id", T.StringType())]
    + [T.StructField(c, _VALUE_TYPES[c]) for c in MIRROR_TASK_VALUES]
    + [T.StructField("parent_project", T.StringType())])


def _target(rnd):
    out = []
    for key in ("hot", "k1", "k2", "k3"):
        if rnd.random() < 0.7:
            out.append(mirror_row(key, in_trash=rnd.choice([False, True, None]),
                                  parent=rnd.choice([None, "p-old"])))
    return out


def _ops(rnd, n):
    keys = ["hot"] * 5 + ["k1", "k2", "k3", "k4", None, ""]
    out, seq = [], 0
    while len(out) < n:
        seq += rnd.choice([1, 1, 2])
        for pos in range(rnd.choice([1, 1, 1, 3])):
            op = rnd.choice(["upsert", "upsert", "tombstone"])
            row = {"seq": seq, "pos": pos, "op": op, "task_id": rnd.choice(keys)}
            if op == "upsert":
                day = dt.date(2026, 1, 1) + dt.timedelta(days=len(out))
                row.update({"Name": f"n{len(out)}", "board_slug": rnd.choice(["alpha", "beta"]),
                            "status": rnd.choice(["todo", "done"]), "assignee": "", "body": "",
                            "parents": "", "children": "", "created_at": dt.date(2026, 1, 1),
                            "updated_at": day, "latest_summary": "",
                            "parent_project": rnd.choice([None, "p1", "p2"])})
            out.append(row)
    return out


def _fold(target_rows, ops):
    """Apply ops one at a time: an upsert on a live row overwrites its values
    and keeps its project unless a new one resolved; on any other key it
    starts a fresh live row; a tombstone trashes a live row."""
    table = {r["task_id"]: dict(r) for r in target_rows}
    actions = []
    for op in sorted(ops, key=lambda o: (o["seq"], o["pos"])):
        key = op["task_id"]
        if not key:
            continue
        row = table.get(key)
        alive = row is not None and row["in_trash"] is False
        if op["op"] == "upsert":
            new = {"task_id": key, **{c: op[c] for c in MIRROR_TASK_VALUES}, "in_trash": False,
                   "parent_project": op["parent_project"]}
            if alive and new["parent_project"] is None:
                new["parent_project"] = row["parent_project"]
            table[key] = new
            actions.append((op["seq"], op["pos"], key, "updated" if alive else "created"))
        else:
            if alive:
                row["in_trash"] = True
            actions.append((op["seq"], op["pos"], key, "tombstoned" if alive else "not_found"))
    return list(table.values()), actions


@pytest.mark.parametrize("seed,width", [(11, 2), (12, 5), (13, 1 << 16), (14, 3)])
def test_replay_equals_a_sequential_fold(spark, seed, width):
    rnd = random.Random(seed)
    target_rows, ops = _target(rnd), _ops(rnd, 60)
    target = mirror(spark, target_rows)
    names = OPS.fieldNames()
    ops_df = spark.createDataFrame([tuple(o.get(n) for n in names) for o in ops], OPS)
    done = replay(ops_df, target, width)
    want_rows, want_actions = _fold(target_rows, ops)
    assert rows(done.table) == rows(mirror(spark, want_rows))
    assert rows(done.actions, "seq", "pos", "task_id", "action") == sorted(want_actions)
