"""Ranked lexical search by the best position algorithm.

Each term has a list of its documents by falling impact. A query reads its terms' lists from the top. Every
document it meets is looked up in the other lists at once, which gives its whole score and its positions
there. A list's best position is the last one down to which all have been seen; the impacts at the lists'
best positions add up to the most that an unseen document can score. The query ends when that is strictly
below the k-th best score, so documents that tie with it are still found.

Documents are dealt into shards of bounded size, which the tasks search one after the other. Each shard starts
from the k-th score that the task has reached before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import ASCII_LOWER, TextBlock, run_hashes, run_starts, text_blocks
from tidemark.session import stage

#: Bytes of terms: digits, letters, and everything beyond ASCII.
TERM_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Queries whose terms are looked for in one pass over the documents.
QUERIES_AT_ONCE = 10_000
#: Postings that make a shard.
SHARD_POSTINGS = 2_000_000
#: Positions that a query first reads in each list; later reads double.
FIRST_READ = 16


def _terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms, and where each row's begin among them."""
    kinds = TERM_BYTES[block.data]
    starts = run_starts(kinds, block.bounds)
    return run_hashes(ASCII_LOWER[block.data], kinds, starts), np.searchsorted(starts, block.bounds)


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id`` and the hashes of its text's ``terms``, repeats included."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes, bounds = _terms(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").slice(block.first_row, block.rows), pa.ListArray.from_arrays(bounds.astype(np.int32), hashes.view(np.int64))],
                    names=["item_id", "terms"],
                )

    return queries.select(F.col("item_id").cast("long"), "text").where("item_id is not null").mapInArrow(hashed, "item_id long, terms array<long>")


def postings(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """For each document its number ``n`` of terms, which ``terms`` of the sorted ``vocabulary`` it holds, and how often."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(shared.value)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes, bounds = _terms(block)
                place = np.minimum(np.searchsorted(shared.value, hashes), size - 1)
                known = np.flatnonzero(shared.value[place] == hashes)
                row = np.searchsorted(bounds, known, side="right") - 1
                found, times = np.unique(row * size + place[known], return_counts=True)
                cuts = np.searchsorted(found, np.arange(block.rows + 1) * size).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first_row, block.rows),
                        pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(cuts, (found % size).astype(np.int32)),
                        pa.ListArray.from_arrays(cuts, times.astype(np.int32)),
                    ],
                    names=["doc_id", "n", "terms", "times"],
                )

    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return texts.mapInArrow(index, "doc_id long, n long, terms array<int>, times array<int>")


@dataclass(frozen=True)
class Scoring:
    """Whole-number weights of the terms, and the corpus figures that scale a document's length."""

    weights: np.ndarray
    n_documents: int
    n_terms: int

    @classmethod
    def of(cls, index: DataFrame, vocabulary: np.ndarray) -> Scoring:
        """From all documents that hold a term of any kind."""
        total = index.where("n > 0").agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
        held = index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        holders = np.zeros(len(vocabulary))
        holders[held["term"].to_numpy()] = held["count"].to_numpy()
        weights = np.floor(1000 * np.log((2 * total["documents"] + 2) / (2 * holders + 1)))
        return cls(weights.astype(np.int64), total["documents"], total["terms"])

    def impacts(self, times: np.ndarray, lengths: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """What each term adds to the score of a document of so many terms that holds it so many times."""
        scale = 10 + 90 * lengths * self.n_documents // max(self.n_terms, 1)
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * scale))


class Shard:
    """Postings of some documents, by document and by term with falling impact."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int) -> None:
        self.ids, self.bounds, self.terms, self.impacts = ids, bounds, terms, impacts
        rows = np.repeat(np.arange(len(ids)), np.diff(bounds))
        order = np.lexsort((-impacts, terms))
        self.rows, self.falling = rows[order], impacts[order]
        self.lists = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.places = np.empty_like(order)  # of each posting in its term's list
        self.places[order] = np.arange(len(order))

    def look_up(self, rows: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whole scores of documents for the terms ``asked``, and their places in these terms' lists."""
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        at = np.repeat(self.bounds[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        at, owner = at[hit := asked[self.terms[at]]], np.repeat(np.arange(len(rows)), sizes)[hit]
        scores = np.zeros(len(rows), np.int64)
        np.add.at(scores, owner, self.impacts[at])
        return scores, self.places[at]

    def best(self, terms: np.ndarray, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for a query's distinct ``terms`` that score at least ``floor``."""
        asked = np.zeros(len(self.lists) - 1, bool)
        asked[terms] = True
        ends = self.lists[terms + 1]
        reached = self.lists[terms].copy()  # the first place of each list that has not been seen
        seen, met = np.zeros(len(self.rows) + 1, bool), np.zeros(len(self.ids), bool)
        ids, scores, read = np.zeros(0, np.int64), np.zeros(0, np.int64), FIRST_READ
        while (reached < ends).any():
            spans = [self.rows[a : min(a + read, b)] for a, b in zip(reached.tolist(), ends.tolist())]
            rows = np.unique(np.concatenate(spans))
            rows = rows[~met[rows]]
            met[rows] = True
            found, places = self.look_up(rows, asked)
            seen[places] = True
            ids, scores = np.concatenate([ids, self.ids[rows]]), np.concatenate([scores, found])
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
            for i, (a, b) in enumerate(zip(reached.tolist(), ends.tolist())):
                while a < b and seen[a]:  # whole stretches at a time
                    ahead = seen[a : min(a + 2 * read, b)]
                    a += len(ahead) if ahead.all() else int(ahead.argmin())
                reached[i] = a
            # An unseen document can at most have the impact of each list's last place before the first unseen one.
            unread = reached < ends
            unseen = int(self.falling[np.maximum(reached - 1, self.lists[terms])[unread]].sum())
            if unseen < max(floor, scores[k - 1] if len(scores) == k else 0):
                break
            read *= 2
        good = scores >= max(floor, 1)
        return ids[good], scores[good]


def _shards(batches: Iterator[pa.RecordBatch], scoring: Scoring) -> Iterator[Shard]:
    """Shards of the postings in ``batches``."""
    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            held.append(batch.slice(at, 1000))
            size += len(held[-1].column("terms").flatten())
            if size >= SHARD_POSTINGS:
                yield _shard(pa.Table.from_batches(held), scoring)
                held, size = [], 0
    if held:
        yield _shard(pa.Table.from_batches(held), scoring)


def _shard(rows: pa.Table, scoring: Scoring) -> Shard:
    terms, times = (rows[c].combine_chunks() for c in ("terms", "times"))
    sizes = np.diff(terms.offsets.to_numpy())
    terms, times = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    impacts = scoring.impacts(times, np.repeat(rows["n"].to_numpy(), sizes), terms)
    return Shard(rows["doc_id"].to_numpy(), np.cumsum([0, *sizes]), terms, impacts, len(scoring.weights))


def _search(index: DataFrame, queries: list[tuple[int, np.ndarray]], scoring: Scoring, k: int) -> DataFrame:
    """Candidates for each query's ``k`` best documents: those of each shard that can be among them."""
    shared = index.sparkSession.sparkContext.broadcast((queries, scoring))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, figures = shared.value
        kth = [np.zeros(0, np.int64)] * len(asked)
        for shard in _shards(batches, figures):
            for i, (item, terms) in enumerate(asked):
                ids, scores = shard.best(terms, k, int(kth[i][-1]) if len(kth[i]) == k else 0)
                kth[i] = np.sort(np.concatenate([kth[i], scores]))[::-1][:k]
                yield pa.RecordBatch.from_pydict({"item_id": np.full(len(ids), item), "doc_id": ids, "score": scores})

    return index.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of ``documents`` (``doc_id``, ``text``) for each of ``queries`` (``item_id``, ``text``), other columns ignored.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, equal scores by ascending id, only scores above 0.
    Null and blank texts have no terms. Rows without an id take no part; documents that repeat an id rank each
    by itself, and queries that share one count as one query with all their terms.
    """
    asked = stage(query_terms(queries), "queries")
    n_blocks = asked.count() // QUERIES_AT_ONCE + 1
    found = []
    for block in range(n_blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).toArrow()
        texts: dict[int, list[np.ndarray]] = {}
        for item, terms in zip(rows["item_id"].to_pylist(), rows["terms"]):
            texts.setdefault(item, []).append(terms.values.to_numpy().view(np.uint64))
        vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *[t for ts in texts.values() for t in ts]]))
        index = stage(postings(documents, vocabulary), "postings")
        queries_ = [(item, np.searchsorted(vocabulary, np.unique(np.concatenate(t)))) for item, t in texts.items()]
        found.append(_search(index, queries_, Scoring.of(index, vocabulary), k))
    every = found[0]
    for part in found[1:]:
        every = every.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
