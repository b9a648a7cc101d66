"""Dense vectors of sums over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries of a vector that are summed together.
PIECE = 1 << 16


def dense_sums(rows: DataFrame, size: int, add: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """A vector of ``size`` whole numbers: the sum of what ``add`` adds to it for each batch of ``rows``.

    Every task fills a vector of its own. The vectors are summed piece by piece, first within branches, then over
    them, so only one vector reaches the driver.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            add(total, batch)
        pieces = [total[at : at + PIECE].tobytes() for at in range(0, size, PIECE)]
        yield _rows(range(len(pieces)), TaskContext.get().partitionId(), pieces)

    def merge(rows: pa.Table) -> pa.Table:
        total = np.zeros(len(rows["sums"][0].as_py()) // 8, np.int64)
        for sums in rows["sums"]:
            total += np.frombuffer(sums.as_py(), np.int64)
        return pa.Table.from_batches([_rows(rows["piece"][:1].to_pylist(), rows["branch"][0].as_py(), [total.tobytes()])])

    schema = "piece int, branch int, sums binary"
    vectors = rows.mapInArrow(fill, schema)
    for branches in (32, 1):
        vectors = vectors.withColumn("branch", F.col("branch") % branches).groupBy("piece", "branch").applyInArrow(merge, schema)
    found = vectors.select("piece", "sums").toArrow().sort_by("piece")
    return np.frombuffer(b"".join(found["sums"].to_pylist()), np.int64) if found.num_rows else np.zeros(size, np.int64)


def _rows(pieces: range | list[int], branch: int, sums: list[bytes]) -> pa.RecordBatch:
    columns = [pa.array(pieces, pa.int32()), pa.array([branch] * len(sums), pa.int32()), pa.array(sums, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["piece", "branch", "sums"])
