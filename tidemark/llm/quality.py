"""Quality classifier on random-indexing word vectors.

Every word has a sparse random index vector; its meaning vector is the sum of its neighbours' index
vectors over the whole corpus. A document is the mean of its words' vectors, and a small two-layer
network, calibrated by a temperature, turns that into the probability of good quality.

Words are hashed into a fixed number of buckets, so the table of vectors has one size (4 MB) for any
corpus; each task's table is filled text block by text block, and the tables are added up in a tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.dense import dense_sums
from tidemark.llm.words import run_hashes, run_starts, text_blocks
from tidemark.session import stage

BUCKETS = 1 << 14
WIDTH = 32
#: Entries of an index vector that are 1 or -1.
SPIKES = 4
#: Labelled documents, those with the smallest hashes, that the network is fitted on.
SAMPLE_ROWS = 20_000
#: Runs of the same kind are words: lower-case letters and bytes beyond ASCII, capitals, digits, and each
#: other character by itself. Blanks belong to none.
KINDS = np.array(
    [
        0 if b in b" \t\n\r\v\f" else 1 if b >= 128 or 97 <= b <= 122 else 2 if 65 <= b <= 90 else 3 if 48 <= b <= 57 else b + 4
        for b in range(256)
    ],
    np.uint8,
)


def _buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word buckets of each text block, and where its rows' words begin among them."""
    for block in text_blocks(column):
        kinds = KINDS[block.data]
        starts = run_starts(kinds, block.bounds)
        hashes = run_hashes(block.data, kinds, starts)
        yield (hashes % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(starts, block.bounds)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each bucket, which entries of its index vector are set, and their signs."""
    random = np.random.default_rng(5)
    return random.integers(0, WIDTH, (SPIKES, BUCKETS)), random.choice([-1.0, 1.0], (SPIKES, BUCKETS))


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Meaning vectors of all buckets, each of length 1, from the neighbours of every word of ``documents``."""

    places, signs = _index_vectors()

    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for buckets, rows in _buckets(batch.column("text")):
            inside = np.ones(max(0, len(buckets) - 1), bool)
            inside[rows[(rows > 0) & (rows < len(buckets))] - 1] = False
            left, right = buckets[:-1][inside], buckets[1:][inside]
            for word, other in ((left, right), (right, left)):
                for place, sign in zip(places, signs):
                    total += np.bincount(word * WIDTH + place[other], sign[other], len(total)).astype(np.int64)

    total = dense_sums(documents.select("text"), BUCKETS * WIDTH, add)
    table = total.reshape(BUCKETS, WIDTH).astype(np.float64)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(documents: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``doc_id`` and ``features``: the mean vector of each text's words, zero without words."""
    shared = documents.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = [np.zeros((0, WIDTH))]
            for buckets, rows in _buckets(batch.column("text")):
                sizes = np.diff(rows)
                mean = np.zeros((len(sizes), WIDTH))
                if len(buckets):
                    full = sizes > 0
                    mean[full] = np.add.reduceat(shared.value[buckets], rows[:-1][full]) / sizes[full, None]
                means.append(mean)
            features = pa.FixedSizeListArray.from_arrays(np.concatenate(means).ravel(), WIDTH)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), features.cast(pa.list_(pa.float64()))], names=["doc_id", "features"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pool, "doc_id long, features array<double>")


@dataclass
class Network:
    """Two layers over standardised features, and the temperature of the outcome."""

    centre: np.ndarray
    spread: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    temperature: float = 1.0

    def _hidden(self, features: np.ndarray) -> np.ndarray:
        x = np.column_stack([(features - self.centre) / self.spread, np.ones(len(features))])
        return x, np.column_stack([np.tanh(x @ self.inner), np.ones(len(features))])

    def probability(self, features: np.ndarray) -> np.ndarray:
        logits = self._hidden(features)[1] @ self.outer / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

    @classmethod
    def fit(cls, features: np.ndarray, good: np.ndarray, hidden: int = 24, rounds: int = 500) -> Network:
        """Adam on all rows but every fifth, which set the temperature."""
        random = np.random.default_rng(3)
        net = cls(
            features.mean(axis=0), features.std(axis=0) + 1e-6,
            random.normal(0, 0.2, (features.shape[1] + 1, hidden)), np.zeros(hidden + 1),
        )
        apart = np.arange(len(good)) % 5 == 4
        rows, truth = features[~apart], good[~apart]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (net.inner, net.outer)]
        for step in range(1, rounds + 1):
            x, h = net._hidden(rows)
            error = (1 / (1 + np.exp(-np.clip(h @ net.outer, -30, 30))) - truth) / len(truth)
            back = np.outer(error, net.outer[:-1]) * (1 - h[:, :-1] ** 2)
            for weights, slope, moment in zip((net.inner, net.outer), (x.T @ back, h.T @ error), moments):
                slope = slope + 1e-4 * weights / len(moments)
                moment[0] = 0.9 * moment[0] + 0.1 * slope
                moment[1] = 0.999 * moment[1] + 0.001 * slope**2
                weights -= 0.02 * moment[0] / (1 - 0.9**step) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)
        if apart.any():
            def loss(temperature: float) -> float:
                net.temperature = temperature
                p = np.clip(net.probability(features[apart]), 1e-9, 1 - 1e-9)
                return -(good[apart] * np.log(p) + (1 - good[apart]) * np.log(1 - p)).mean()

            net.temperature = min(np.geomspace(0.25, 8, 61), key=loss)
        return net


def quality_scores(documents: DataFrame, labels: DataFrame, learns: Column) -> DataFrame:
    """Probability that each of ``documents`` (``doc_id``, ``text``; others are ignored) has good quality.

    ``labels`` (``doc_id``, ``quality`` 0 or 1) teach only through rows where ``learns``, a condition on
    ``doc_id``, holds. Returns ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every row, null
    and empty texts and repeated rows included. Without labels of both kinds every score is the labels'
    mean, or 0.5 if there are none.
    """
    features = stage(pooled(documents, word_vectors(documents)), "features")
    taught = labels.where(learns & F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long"), "quality")
    sample = features.join(taught, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS).toArrow()
    good = sample["quality"].to_numpy().astype(float)
    if len(set(good)) == 2:
        rows = sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, WIDTH)
        network, constant = Network.fit(rows, good), 0.0
    else:
        network, constant = None, float(good.mean()) if len(good) else 0.5

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy().reshape(-1, WIDTH)
            scores = network.probability(rows) if network else np.full(batch.num_rows, constant)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    scored = features.mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
