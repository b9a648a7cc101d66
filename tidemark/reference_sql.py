"""Reference SQL: an independent statement of what a job returns.

Some jobs have a ``<job>.sql`` file beside their code, written for DuckDB over
the input tables registered as views under their own names.  The tests run
both and compare the results; the SQL is never used to compute anything.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("operators", "plans", "sources", "streaming")


def reference_sql(name: str) -> str | None:
    for folder in _FOLDERS:
        path = _ROOT / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None


def all_reference_sql() -> dict[str, str]:
    out = {}
    for folder in _FOLDERS:
        for path in sorted((_ROOT / folder).glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
