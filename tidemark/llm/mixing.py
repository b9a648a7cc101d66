"""Language-model scores by logistic mixing of context bit predictors.

Texts are predicted bit by bit. Each predictor sees the last one to five bytes and knows what followed
them in all training texts; these counts are a table in buckets of contexts, which grows with the corpus,
and each block of texts asks the buckets for its own contexts. Keys and counts travel packed, as there are
about as many of them as bytes of text. The predictors' log odds are added up with
weights that the bit's position selects. The weights, with a final correction, start as training texts
taught them and keep learning every few bytes of a text. The code length of all bits gives the text's
probability and its bits per byte.

Beside it stands a plain unigram baseline over words, with counts of all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import from_bytes, in_bytes
from tidemark.llm.words import mixed, text_blocks, word_hashes
from tidemark.session import stage, staged

#: Bytes that the longest context has; there is a predictor for each length up to it.
ORDERS = 5
#: Bytes of text that are scored together, against one share of the context table.
BLOCK = 1 << 22
#: Bytes of training text for each bucket of the context table, and keys that a task gathers before it hands them on.
BUCKET = 1 << 24
GATHERED = 1 << 22
#: Bytes read between two updates of the weights, and the learning rate.
STEP = 8
RATE = 0.05
#: Bytes of a long text that are read with weights of their own.
PART = 1 << 13
#: Steps in which each block of training texts teaches the starting weights.
PASSES = 2
#: Words more frequent than one in so many go to every task: fewer than this many, whatever the corpus.
COMMON = 1 << 20
#: Stands for the end of a text among word hashes.
END = np.uint64(1)

#: For each byte, the sign of each of its bits: 1 or, for a 0, -1.
_SIGNS = ((np.arange(256)[:, None] >> np.arange(7, -1, -1)) & 1).astype(np.float32) * 2 - 1


def _ended(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts with a zero byte behind each text, and where each text begins."""
    data, bounds = [np.zeros(0, np.uint8)], [np.zeros(1, np.int64)]
    for block in text_blocks(column):
        data.append(np.insert(block.data, block.bounds[1:], 0))
        bounds.append(bounds[-1][-1] + block.bounds[1:] + np.arange(1, block.rows + 1))
    return np.concatenate(data), np.concatenate(bounds)


def _grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each byte, one number of the byte and those before it, the nearest first; zeros stand before a text."""
    grams, before = data.astype(np.int64), data
    for _ in range(ORDERS):
        before = np.concatenate([np.zeros(1, np.uint8), before[:-1]])
        before[bounds[:-1]] = 0
        grams = grams << 8 | before
    return grams


def _keys(grams: np.ndarray, order: int) -> np.ndarray:
    """Keys of one predictor: its number, the context of as many bytes, and in the last 8 bits the byte behind it."""
    context = grams >> 8 * (ORDERS - order) & (1 << 8 * order) - 1
    return order << 8 * (ORDERS + 1) | context << 8 | grams >> 8 * ORDERS


def _distinct(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct keys; sorting is several times as fast as ``np.unique``, which hashes them."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of ``n`` for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n


def _counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct grams, and how often each occurs."""
    grams = np.sort(grams)
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    return grams[first], np.diff(np.append(first, len(grams)))


def _key_counts(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of all predictors in distinct grams that occur ``n`` times, and how often each occurs."""
    return _summed(np.concatenate([_keys(grams, k) for k in range(1, ORDERS + 1)]), np.tile(n, ORDERS))


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed place by place, so that small ones take little room."""
    places = np.ascontiguousarray(numbers, np.int64).view(np.uint8).reshape(-1, 8).T
    return pa.compress(places.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that ``packed`` was given."""
    places = np.frombuffer(pa.decompress(data, 8 * size, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(places.T).view(np.int64).ravel()


def _row(keys: np.ndarray, n: np.ndarray | None = None, **columns: int) -> dict:
    """A row that holds sorted keys and their counts."""
    row = {**columns, "size": len(keys), "keys": packed(np.diff(keys, prepend=0))}
    return row if n is None else {**row, "n": packed(n)}


def _held(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All keys and counts that some rows hold."""
    keys, n = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size, some, counts in zip(*(rows.column(name).to_pylist() for name in ("size", "keys", "n"))):
        keys.append(np.cumsum(unpacked(some, size)))
        n.append(unpacked(counts, size))
    return np.concatenate(keys), np.concatenate(n)


def _by_bucket(contexts: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that some contexts fall into, and their places."""
    bucket = (mixed(contexts.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    return zip(found.tolist(), np.split(order, first[1:]))


def context_counts(documents: DataFrame, buckets: int) -> DataFrame:
    """What followed each context in all ``documents``: a row per bucket with ``size`` sorted ``keys`` and their ``n``."""
    schema = "bucket long, size long, keys binary, n binary"
    types = pa.schema({"bucket": pa.int64(), "size": pa.int64(), "keys": pa.binary(), "n": pa.binary()})

    def hand_on(gathered: list) -> pa.RecordBatch:
        keys, n = _summed(*(np.concatenate(x) for x in zip(*gathered)))
        rows = [_row(keys[at], n[at], bucket=bucket) for bucket, at in _by_bucket(keys >> 8, buckets)]
        return pa.RecordBatch.from_pylist(rows, types)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for rows in _in_blocks(batch):
                gathered.append(_key_counts(*_counted(_grams(*_ended(rows.column("text"))))))
                size += len(gathered[-1][0])
                if size > GATHERED:
                    yield hand_on(gathered)
                    gathered, size = [], 0
        if gathered:
            yield hand_on(gathered)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, bucket = (np.zeros(0, np.int64), np.zeros(0, np.int64)), None
        for batch in batches:
            bucket = batch.column("bucket")[0].as_py()
            total = _summed(*(np.concatenate(x) for x in zip(total, _held(batch))))
        yield pa.RecordBatch.from_pylist([_row(*total, bucket=bucket)], types)

    return documents.select("text").mapInArrow(count, schema).groupBy("bucket").applyInArrow(add_up, schema)


def _in_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batch.column("text"), BLOCK):
        yield batch.slice(block.first_row, block.rows)


def in_blocks(documents: DataFrame) -> DataFrame:
    """A row per ``block`` with its ``texts`` and their ids; a block's number leaves room for its rows' behind it."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for rows in _in_blocks(batch):
                yield pa.RecordBatch.from_pydict({"block": [row], "texts": [in_bytes(rows)]})
                row += rows.num_rows

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(number, "block long, texts binary")


def counts_by_block(blocks: DataFrame, counts: DataFrame, buckets: int) -> DataFrame:
    """Of ``counts``, what follows the contexts that each of the ``blocks`` has: rows of ``block`` that hold keys."""
    asks = pa.schema({"bucket": pa.int64(), "block": pa.int64(), "size": pa.int64(), "keys": pa.binary()})
    answers = pa.schema({"block": pa.int64(), "size": pa.int64(), "keys": pa.binary(), "n": pa.binary()})

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(batch.column("block").to_pylist(), batch.column("texts")):
                grams = _distinct(_grams(*_ended(from_bytes(texts.as_py()).column("text"))))
                found = _distinct(np.concatenate([_keys(grams, k) >> 8 for k in range(1, ORDERS + 1)]))
                rows = [_row(found[at], bucket=bucket, block=block) for bucket, at in _by_bucket(found, buckets)]
                yield pa.RecordBatch.from_pylist(rows, asks)

    def answer(held: pa.Table, asked: pa.Table) -> pa.Table:
        keys, n = _held(held)
        contexts = keys >> 8
        first = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1])[: len(keys)])
        contexts, ends, rows = contexts[first], np.append(first[1:], len(keys)), []
        for block, size, some in zip(*(asked[name].to_pylist() for name in ("block", "size", "keys"))):
            wanted = np.cumsum(unpacked(some, size))
            at = np.searchsorted(contexts, wanted)
            at = at[np.append(contexts, -1)[at] == wanted]
            if len(at):
                sizes = ends[at] - first[at]
                places = np.arange(sizes.sum()) + np.repeat(first[at] - np.cumsum(sizes) + sizes, sizes)
                rows.append(_row(keys[places], n[places], block=block))
        return pa.Table.from_pylist(rows, answers)

    asked = blocks.mapInArrow(ask, "bucket long, block long, size long, keys binary")
    return counts.groupBy("bucket").cogroup(asked.groupBy("bucket")).applyInArrow(
        answer, "block long, size long, keys binary, n binary"
    )


def log_odds(grams: np.ndarray, known: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds in favour of each bit of a key's byte, a row per key, where ``known`` keys were seen ``n`` times.

    Behind them are the signs of each byte's bits. Also returns the rows of each of the ``grams``: one for every
    predictor, and that of its signs.
    """
    own = [_keys(grams, k) for k in range(1, ORDERS + 1)]
    keys = _distinct(np.concatenate([*own, known]))
    seen = np.zeros(len(keys))
    seen[np.searchsorted(keys, known)] = n
    odds = np.zeros((len(keys), 8), np.float32)
    above = None
    for bit in range(9):
        node = keys >> 8 - bit
        first = np.append(True, node[1:] != node[:-1])[: len(keys)]
        here = np.add.reduceat(seen, np.flatnonzero(first))[np.cumsum(first) - 1] if len(keys) else seen
        if bit:
            odds[:, bit - 1] = np.log(((here + 0.3) / (above - here + 0.3)).astype(np.float32))
        above = here
    rows = [*(np.searchsorted(keys, some) for some in own), len(keys) + (grams >> 8 * ORDERS)]
    return np.concatenate([odds, _SIGNS]), np.array(rows, np.int32)


def _read_odds(grams: np.ndarray, known: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``log_odds`` for ``grams`` that repeat."""
    coded = pa.array(grams).dictionary_encode()
    distinct = coded.dictionary.to_numpy()
    order = np.argsort(distinct)  # sorted grams are looked up faster
    places = np.empty(len(order), np.int32)
    places[order] = np.arange(len(order))
    odds, rows = log_odds(distinct[order], known, n)
    return odds, rows.take(places.take(coded.indices.to_numpy()), axis=1)


@dataclass
class Mixer:
    """Weights of each predictor and bit; the last ones are for the bit's sign."""

    weights: np.ndarray

    @classmethod
    def untaught(cls) -> Mixer:
        return cls(np.append(np.full((ORDERS, 8), 0.3, np.float32), np.zeros((1, 8), np.float32), axis=0))

    def taught(self, odds: np.ndarray, rows: np.ndarray, n: np.ndarray) -> Mixer:
        """Weights under which grams that occur ``n`` times are likelier than under these.

        Each step goes to the best weights under a parabola that touches the loss and lies nowhere below it, so no
        step makes things worse.
        """
        weights, n = self.weights.copy(), n.astype(np.float32)
        for bit in range(8):
            given, own = np.ascontiguousarray(odds[:, bit]).take(rows), weights[:, bit]
            for _ in range(PASSES):
                summed = own @ given
                summed[np.abs(summed) < 1e-3] = 1e-3
                half = np.tanh(summed / 2) / 2
                slope = given @ (n * (np.float32(0.5) - half)) - own
                bend = (given * (n * half / summed)) @ given.T + np.eye(len(own))
                own += np.linalg.solve(bend, slope)
        return Mixer(weights)

    def read(self, bounds: np.ndarray, odds: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Nats that each text takes, given the ``rows`` of ``odds`` for each of its bytes.

        Texts are read side by side, each with weights of its own that start as these and learn as they go. Parts of
        a long text are read as texts are, with all the context before them.
        """
        parts = -(-np.diff(bounds) // PART)
        first = np.cumsum(parts) - parts
        starts = np.repeat(bounds[:-1] - first * PART, parts) + np.arange(parts.sum()) * PART
        sizes = np.minimum(np.repeat(bounds[1:], parts) - starts, PART)
        order = np.argsort(-sizes, kind="stable")
        starts, falling = starts[order], -sizes[order]
        # Eight columns, one per bit, for each part.
        weights, scale = np.tile(self.weights, len(order)), np.ones(8 * len(order), np.float32)
        nats = np.zeros(8 * len(order))
        offsets = np.arange(STEP)[:, None]
        # Room that all steps share: fetching fresh memory would take longer than the sums.
        room = np.empty((len(rows) + 3, STEP * 8 * len(order)), np.float32)
        for at in range(0, int(sizes.max(initial=0)), STEP):
            left = int(np.searchsorted(falling, -at))  # parts longer than this
            now = slice(0, 8 * left)
            places = np.minimum(starts[:left] + at + offsets, rows.shape[1] - 1)
            *given, summed, wrong, inverse = room[:, : STEP * 8 * left].reshape(len(room), STEP, 8 * left)
            for row, layer in zip(rows, given):
                odds.take(row.take(places), axis=0, out=layer.reshape(STEP, left, 8), mode="clip")
            np.multiply(given[0], weights[0, now], out=summed)
            for layer, weight in zip(given[1:], weights[1:]):
                summed += np.multiply(layer, weight[now], out=wrong)
            np.multiply(summed, -scale[now], out=wrong)
            np.exp(np.clip(wrong, -10, 10, out=wrong), out=wrong)  # so that products of a step stay finite
            if at + STEP > -falling[left - 1]:
                wrong *= np.repeat(at + offsets < -falling[:left], 8, axis=1)
            np.add(wrong, 1, out=inverse)  # of the probability of each bit
            nats[now] += np.log(inverse.prod(axis=0))
            error = np.divide(wrong, inverse, out=wrong)
            error *= np.float32(RATE / STEP)
            for layer, weight in zip(given, weights):
                weight[now] += np.einsum("sc,sc->c", layer, error)
            scale[now] += np.float32(0.1) * np.einsum("sc,sc->c", summed, error)
        out = np.empty(len(order))
        out[order] = nats.reshape(-1, 8).sum(axis=1)
        return np.add.reduceat(out, first) if len(first) else out


def taught_mixer(documents: DataFrame) -> Mixer:
    """The mixer that all training ``documents`` teach, on average.

    In each block of texts every other text is read with counts of the rest, and then the rest with counts of those.
    A block of a single text has nothing to count, so it teaches nothing.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _in_blocks(batch):
                if rows.num_rows < 2:
                    continue
                halves = [_ended(rows.column("text").take(pa.array(range(k, rows.num_rows, 2)))) for k in (0, 1)]
                counted = [_counted(_grams(*half)) for half in halves]
                for (grams, n), other in zip(counted, counted[::-1]):
                    mixer = Mixer.untaught().taught(*log_odds(grams, *_key_counts(*other)), n)
                    values, size = mixer.weights.ravel().astype(float), n.sum()
                    yield pa.RecordBatch.from_pydict(
                        {"place": np.arange(len(values)), "value": values * size, "n": np.full(len(values), size)}
                    )

    learned = documents.select("text").mapInArrow(learn, "place long, value double, n long")
    values = learned.groupBy("place").agg((F.sum("value") / F.sum("n")).alias("value")).orderBy("place").toArrow()
    return Mixer(values["value"].to_numpy().astype(np.float32).reshape(-1, 8)) if values.num_rows else Mixer.untaught()


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` (hash) and ``count`` of all words of ``documents``, one end for each text included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(block)[0] for block in text_blocks(batch.column("text"))]
            found, counts = np.unique(np.concatenate([*words, np.full(batch.num_rows, END)]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": found.view(np.int64), "count": counts})

    partial = documents.select("text").mapInArrow(count, "word long, count long")
    return partial.groupBy("word").agg(F.sum("count").alias("count"))


def _scored(blocks: DataFrame, counts: DataFrame, mixer: Mixer, words: np.ndarray, often: np.ndarray) -> DataFrame:
    """Model scores of all texts in ``blocks``, given each block's ``counts``, and what the common ``words`` add to the
    baseline; the other words are listed."""
    shared = blocks.sparkSession.sparkContext.broadcast((words, often))
    schema = "row long, doc_id long, n_tokens long, n_known long, logs double, score double, n_bytes long, rare array<long>"

    def score(given: pa.Table, held: pa.Table) -> pa.Table:
        common, often = shared.value
        texts = from_bytes(given["texts"][0].as_py())
        column = texts.column("text")
        data, bounds = _ended(column)
        nats = mixer.read(bounds, *_read_odds(_grams(data, bounds), *_held(held)))
        rows = []
        for block in text_blocks(column):
            hashes, starts = word_hashes(block)
            at = np.minimum(np.searchsorted(common, hashes), max(0, len(common) - 1))
            known = common[at] == hashes if len(common) else np.zeros(len(hashes), bool)
            logs = np.where(known, np.log10(often[at] + 1.0), 0) if len(common) else np.zeros(len(hashes))
            for a, b in zip(starts, starts[1:]):
                rows.append((b - a + 1, known[a:b].sum(), logs[a:b].sum(), hashes[a:b][~known[a:b]].view(np.int64)))
        n_tokens, n_known, sums, rare = zip(*rows)
        return pa.table({
            "row": given["block"][0].as_py() + np.arange(len(rows)),
            "doc_id": texts.column("doc_id"),
            "n_tokens": pa.array(n_tokens, pa.int64()),
            "n_known": pa.array(n_known, pa.int64()),
            "logs": pa.array(sums, pa.float64()),
            "score": -nats / np.log(10),
            "n_bytes": np.diff(bounds) - 1,
            "rare": pa.array(rare, pa.list_(pa.int64())),
        })

    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, schema)


def language_model_scores(documents: DataFrame, learns: Column) -> DataFrame:
    """Scores of every whole text of ``documents`` (``doc_id``, ``text``; other columns are ignored).

    The rows where ``learns`` holds teach the model and the baseline. Returns ``doc_id``, ``n_tokens`` (words
    and one end), ``n_known`` (those that occur in training texts), ``train_tokens``, ``base_score`` (log10 by
    word counts plus one), ``score`` (the model's log10 probability) and ``bits_per_byte``. Null texts count
    as empty: their end alone is scored. Repeated rows are each returned.
    """
    taught = documents.where(learns)
    counts = stage(word_counts(taught), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    is_common = F.col("count") * COMMON > total
    common = counts.where(is_common).toArrow()
    words, often = common["word"].to_numpy().view(np.uint64), common["count"].to_numpy()
    order = np.argsort(words)
    ends = int(often[words == END].sum())
    buckets = 1 + (taught.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET
    mixer = taught_mixer(taught)
    with staged(in_blocks(documents), "texts") as blocks, staged(context_counts(taught, buckets), "contexts") as contexts:
        share = counts_by_block(blocks, contexts, buckets)
        scored = stage(_scored(blocks, share, mixer, words[order], often[order]), "scores")

    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.where(~is_common), "word")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"))
    )
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + float(np.log10(ends + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        "score",
        (-F.col("score") * float(np.log2(10)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )
