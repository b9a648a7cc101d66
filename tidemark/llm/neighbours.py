"""Approximate nearest neighbours by an adaptive scan of dimensions within probed lists.

Vectors get one more component that makes them equally long, so the largest inner product is the
smallest distance. Each row belongs to the list of its nearest centroid, and a query probes the lists
nearest to it. Within a list, randomly rotated vectors are read in blocks of columns: after each block
the partial distance tells, by a hypothesis test, whether a candidate can still be among the nearest,
and most are given up early. Scores of those that remain are computed on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vectors import BLOCK_ROWS, CHUNK_ROWS, RESULT, matrix, ranked, usable
from tidemark.session import stage

#: Rows that the centroids are fitted on, those with the smallest hashes; all rows are indexed.
SAMPLE_ROWS = 8192
#: Columns read between two tests, and how many standard errors a candidate gets.
COLUMNS = 16
ERRORS = 2.5
#: Queries that read a list together.
TOGETHER = 64
#: Distances this close, as a share of the longest row's square, count as equal.
ROUNDING = 1e-9
GROUP = ["list", "part", "chunk"]


def _levelled(rows: np.ndarray, longest: float) -> np.ndarray:
    """Rows with the component that makes each of them ``longest`` long."""
    rest = np.maximum(longest**2 - (rows**2).sum(axis=1), 0)
    return np.column_stack([rows, np.sqrt(rest)])


def centroids(rows: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``n`` lists of about equal spread, by k-means."""
    centres = rows[np.linspace(0, len(rows) - 1, n).astype(int)]
    for _ in range(rounds):
        nearest = (rows @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        for i in np.unique(nearest):
            centres[i] = rows[nearest == i].mean(axis=0)
    return centres


def nearest_rows(queries: np.ndarray, rows: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Yields for each query the positions of its ``k`` nearest rows among those not given up, and of all as near as the last.

    The queries read a block of columns together, as one matrix product. Rows that all of them have given up are
    read no further.
    """
    width, squares = rows.shape[1], queries**2
    rounding = ROUNDING * (rows**2).sum(axis=1).max(initial=0)
    limit = np.full(len(queries), np.inf)
    if len(rows) >= k:
        first = rows[: 4 * k]
        distances = squares.sum(axis=1)[:, None] + (first**2).sum(axis=1) - 2 * queries @ first.T
        limit = np.partition(distances, k - 1, axis=1)[:, k - 1]
    left, partial = np.arange(len(rows)), np.zeros((len(queries), len(rows)))
    for at in range(0, width, COLUMNS):
        upto = min(at + COLUMNS, width)
        block = rows[left, at:upto]
        partial += (block**2).sum(axis=1)  # the query's own squares are taken off the limit instead
        partial -= 2 * queries[:, at:upto] @ block.T
        slack = 1 + ERRORS / np.sqrt(upto) if upto < width else 1
        most = limit * slack**2 * upto / width - squares[:, :upto].sum(axis=1) + rounding
        given_up = partial > most[:, None]
        partial[given_up] = np.inf
        needed = ~given_up.all(axis=0)
        if not needed.all():
            left, partial = left[needed], partial[:, needed]
    near = partial < np.inf
    if len(left) > k:
        near &= partial <= np.partition(partial, k - 1, axis=1)[:, k - 1 : k] + rounding
    for row in near:
        yield left[row]


def meetings(indexed: DataFrame, probing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of each ``list`` and the queries that probe it, dealt so that each pair meets in one group.

    A group holds a part of the rows and a chunk of the queries, both of bounded size.
    """
    parts = indexed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    chunks = probing.groupBy("list").agg(F.ceil(F.count("*") / CHUNK_ROWS).cast("int").alias("chunks"))
    sizes = F.broadcast(parts.join(chunks, "list"))  # a row per centroid

    def dealt(rows: DataFrame, own: str, n_own: str, other: str, n_other: str) -> DataFrame:
        placed = rows.join(sizes, "list").withColumn(own, F.pmod(F.xxhash64("vec_id"), n_own).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(n_other) - 1))).select(*GROUP, "vec_id", "embedding")

    return dealt(indexed, "part", "parts", "chunk", "chunks"), dealt(probing, "chunk", "chunks", "part", "parts")


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int, lists: int = 64, probes: int = 44
) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query among ``vectors`` (``vec_id``, ``embedding``).

    ``is_query`` marks the query rows by ``vec_id``; a query is not its own candidate. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``. Lists are cut into parts of bounded size, so one that holds
    most rows is scanned by many tasks, and the queries that probe a list come to it in chunks of bounded size. With the default ``probes`` nine in ten true neighbours are found even
    where vectors point in all directions alike; clustered vectors need fewer. Zero vectors take no part, nor do the rows that
    :func:`tidemark.llm.vectors.usable` leaves out.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    rows = stage(usable(vectors).withColumn("length", length).where("length > 0"), "vectors")
    longest, width = rows.agg(F.max("length"), F.max(F.size("embedding"))).first()
    if longest is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.col("length").alias("score"))
    sample = rows.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toArrow()
    centres = centroids(_levelled(matrix(sample, "embedding", width), longest), min(lists, sample.num_rows))
    rotation = np.linalg.qr(np.random.default_rng(11).normal(size=(width + 1, width + 1)))[0]

    def assign(most: int, length: float):
        def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                table = pa.Table.from_batches([batch])
                levelled = _levelled(matrix(table, "embedding", width), length)
                near = np.argsort((centres**2).sum(axis=1) / 2 - levelled @ centres.T, axis=1, kind="stable")[:, :most]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(near.astype(np.int32).tolist(), pa.list_(pa.int32()))],
                    names=["vec_id", "embedding", "lists"],
                )

        return assigned

    schema = "vec_id long, embedding array<double>, lists array<int>"
    plain = rows.select("vec_id", "embedding")
    indexed = stage(plain.mapInArrow(assign(1, longest), schema).withColumn("list", F.col("lists")[0]), "lists")
    probing = stage(plain.where(is_query).mapInArrow(assign(probes, 0), schema), "queries").withColumn("list", F.explode("lists"))
    candidates, asked = meetings(indexed, probing)

    def search(held: pa.Table, queries: pa.Table) -> pa.Table:
        own, original = queries["vec_id"].to_numpy(), matrix(queries, "embedding", width)
        ids, stored = held["vec_id"].to_numpy(), matrix(held, "embedding", width)
        rotated = _levelled(stored, longest) @ rotation
        turned = _levelled(original, 0) @ rotation
        near = [n for at in range(0, len(own), TOGETHER) for n in nearest_rows(turned[at : at + TOGETHER], rotated, k + 1)]
        scores = [(stored[n] * vector).sum(axis=1) for n, vector in zip(near, original)]
        query_ids = np.repeat(own, [len(n) for n in near])
        vec_ids = ids[np.concatenate([*near, np.zeros(0, np.int64)])]
        pairs = pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": np.concatenate([*scores, np.zeros(0)])})
        return pairs.filter(pa.array(query_ids != vec_ids))

    found = candidates.groupBy(*GROUP).cogroup(asked.groupBy(*GROUP))
    return ranked(found.applyInArrow(search, RESULT.format("double")), k)
