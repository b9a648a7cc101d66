"""Writing new versions of tables.

Parquet has no row-level MERGE, so a merge writes the whole new table to a new
folder and readers switch to it.  A job must never overwrite a folder it is
reading from: the write would truncate its own input halfway through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


class UnsafeWriteError(RuntimeError):
    """Raised when a job would overwrite one of its own inputs."""


def _norm(path: str) -> str:
    path = path.rstrip("/")
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
    return path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path`` after checking it reads nothing there.

    Spark's commit protocol writes ``_SUCCESS`` only once every task has
    committed, so readers that require the marker never see half a table.
    """
    target = _norm(path)
    for source in df.inputFiles():
        src = _norm(source)
        if src == target or src.startswith(target + "/"):
            raise UnsafeWriteError(f"{path} is an input of the DataFrame being written")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
