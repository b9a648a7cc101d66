"""Exact top-k search by block-at-a-time pruning.

A vector is a document whose terms are its dimensions, with whole-number weights. Blocks of documents
keep each term's largest and smallest weight, which bound the score of any document in the block. A
query visits blocks by falling bound, scores them through their forward index (the rows of weights),
and stops when the next bound is below its k-th score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vectors import BLOCK_ROWS, CHUNK_ROWS, RESULT, dealt, every, matrix, ranked, usable
from tidemark.session import stage

#: Documents that share one set of term bounds.
RANGE = 128
#: Queries that score a block together at most.
TOGETHER = 256
#: Stands for a score that is missing, and is below all others.
NONE = -(2**63 - 1)


def _fastest(queries: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as floats, whose products are found much faster, if every sum stays a whole number without rounding."""
    largest = [max(float(x.max(initial=0)), -float(x.min(initial=0))) for x in (queries, rows)]
    exact = rows.shape[1] * largest[0] * largest[1] < 2**53
    return (queries.astype(float), rows.astype(float)) if exact else (queries, rows)


def best_rows(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's ``k`` best rows other than itself; where there are fewer, scores are ``NONE``.

    Each query visits blocks by its own falling bound. Those that come to a block at the same time score it together.
    """
    queries, rows = _fastest(queries, rows)
    order = np.lexsort((ids, rows.argmax(axis=1)))  # alike documents in one range make its bounds tight
    rows, ids = rows[order], ids[order]
    starts = np.arange(0, len(rows), RANGE)
    highest, lowest = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best_ids = np.zeros((len(queries), k), np.int64)
    best_scores = np.full((len(queries), k), NONE, rows.dtype)

    def score(here: np.ndarray, at: slice) -> None:
        scores = queries[here] @ rows[at].T
        better = scores.max(axis=1) >= best_scores[here, -1]
        here, scores = here[better], scores[better]
        scores[query_ids[here][:, None] == ids[at]] = NONE
        scores = np.hstack([best_scores[here], scores])
        row_ids = np.hstack([best_ids[here], np.broadcast_to(ids[at], (len(here), len(ids[at])))])
        top = np.lexsort((row_ids, -scores), axis=1)[:, :k]
        best_ids[here] = np.take_along_axis(row_ids, top, axis=1)
        best_scores[here] = np.take_along_axis(scores, top, axis=1)

    asking = np.arange(len(queries))
    for nth in range(len(starts)):
        block = visits[asking, nth]
        going = bounds[asking, block] >= best_scores[asking, -1]
        asking, block = asking[going], block[going]
        for b in np.unique(block):
            here = asking[block == b]
            for first in range(0, len(here), TOGETHER):
                score(here[first : first + TOGETHER], slice(starts[b], starts[b] + RANGE))
    return best_ids, best_scores


def top_products(vectors: DataFrame, is_query: Column, k: int, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query among ``vectors`` (``vec_id``, ``embedding``).

    Weights are ``floor(scale * x)``. ``is_query`` marks the query rows by ``vec_id``; a query is not its own
    candidate. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; all candidates if there are
    fewer than ``k``. See :func:`tidemark.llm.vectors.usable` for rows that take no part.
    """
    weights = F.transform("embedding", lambda x: F.floor(x * scale).cast("long"))
    rows = stage(usable(vectors).select("vec_id", weights.alias("weights")), "weights")
    queries = rows.where(is_query)
    n_rows, n_queries = rows.count(), queries.count()
    blocks, chunks = max(1, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_queries // CHUNK_ROWS))

    def search(documents: pa.Table, asked: pa.Table) -> pa.Table:
        width = max(matrix(documents, "weights").shape[1], matrix(asked, "weights").shape[1])
        own = asked["vec_id"].to_numpy()
        ids, scores = best_rows(
            matrix(asked, "weights", width), own, matrix(documents, "weights", width), documents["vec_id"].to_numpy(), k
        )
        found = scores > NONE
        return pa.table({
            "query_id": np.repeat(own, found.sum(axis=1)),
            "vec_id": ids[found],
            "score": scores[found].astype(np.int64),
        })

    documents = rows.withColumn("block", dealt(n_rows, BLOCK_ROWS)).withColumn("chunk", every(chunks))
    asked = queries.withColumn("chunk", dealt(n_queries, CHUNK_ROWS)).withColumn("block", every(blocks))
    found = documents.groupBy("block", "chunk").cogroup(asked.groupBy("block", "chunk"))
    return ranked(found.applyInArrow(search, RESULT.format("long")), k)
