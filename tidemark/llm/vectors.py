"""Helpers for searches over a table of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of vectors and of a chunk of queries that meet in one task.
BLOCK_ROWS = 4096
CHUNK_ROWS = 4096
RESULT = "query_id long, vec_id long, score {}"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows that a search may use.

    Rows without an id or a vector, and vectors with null or non-finite components, take no part; of
    rows that repeat an id one stays, the smallest vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def dealt(rows: int, size: int) -> Column:
    """A number for each ``vec_id`` that deals ``rows`` rows into parts of about ``size``."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-rows // size)))).cast("int")


def every(parts: int) -> Column:
    """A copy of the row for each of ``parts`` part numbers."""
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def matrix(table: pa.Table, column: str, width: int = 0) -> np.ndarray:
    """The vectors of a column as rows; shorter ones are filled up with zeros."""
    values = table.column(column).combine_chunks()
    sizes = values.value_lengths().to_numpy(zero_copy_only=False)
    width = max(width, int(sizes.max(initial=0)))
    out = np.zeros((len(values), width), values.type.value_type.to_pandas_dtype())
    out[np.arange(width) < sizes[:, None]] = values.flatten().to_numpy(zero_copy_only=False)
    return out


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
