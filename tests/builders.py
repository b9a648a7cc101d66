"""Small hand-built inputs for the tests.  Every name, id and text below is
made up for the tests."""

import datetime as dt
import hashlib
import hmac
import json

from tidemark import schemas

SECRET = "demo-hook-secret-5c1f"
PROJECTS = "100000000000000001"
ARCHIVE = "100000000000000002"


def frame(spark, schema, rows):
    """Rows as dicts; missing fields are null."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def sign(body: bytes, secret: str = SECRET) -> str:
    return "sha256=" + hmac.new(secret.encode(), body, hashlib.sha256).hexdigest()


def delivery(seq, body, endpoint="hook-a", delivery_id=None, signature="auto", raw=None):
    """A delivery row; ``body`` is a dict serialised to JSON unless ``raw`` bytes are given."""
    data = raw if raw is not None else json.dumps(body).encode()
    headers = {"content-type": "application/json"}
    if signature == "auto":
        headers["x-kanban-signature-256"] = sign(data)
    elif signature is not None:
        headers["x-kanban-signature-256"] = signature
    return {"endpoint": endpoint, "seq": seq, "delivery_id": delivery_id or f"d-{seq}",
            "headers": headers, "raw_body": bytearray(data)}


def task_payload(task_id, board="alpha", name="t", status="todo", updated_at="2026-01-02T00:00:00+00:00",
                 **extra):
    out = {"task_id": task_id, "board_slug": board, "name": name, "status": status, "assignee": None,
           "body": "b", "parents": [], "children": [], "created_at": "2026-01-01T00:00:00+00:00",
           "updated_at": updated_at, "latest_summary": None}
    out.update(extra)
    return out


def mirror_row(task_id, board="alpha", status="todo", in_trash=False, parent=None, **extra):
    out = {"task_id": task_id, "Name": f"name {task_id}", "board_slug": board, "status": status,
           "assignee": "", "body": "", "parents": "", "children": "", "created_at": dt.date(2025, 1, 1),
           "updated_at": dt.date(2025, 1, 2), "latest_summary": "", "parent_project": parent,
           "in_trash": in_trash}
    out.update(extra)
    return out


def mirror(spark, rows):
    return frame(spark, schemas.MIRROR_TASKS, rows)


def registry(spark, rows):
    return frame(spark, schemas.BOARD_REGISTRY, rows)


def projects(spark, rows):
    return frame(spark, schemas.MIRROR_PROJECTS, rows)


def channels(spark, rows):
    return frame(spark, schemas.CHANNELS, rows)
