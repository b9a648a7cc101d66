"""SimHash fingerprints of texts, and a search for all fingerprints within a Hamming radius.

Terms are a text's words and pairs of neighbouring words. Each distinct term hashes to ``BITS`` signs and
votes for them with a weight that grows with the logarithm of its count; a fingerprint holds the sign of every
sum. Two texts' fingerprints agree in a bit the likelier, the more of their weighted terms they share.

The search cuts fingerprints into one block more than the radius, so two within the radius have a block in
common. Each block leads one table, and only fingerprints that agree in it are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.words import TextBlock, mixed, shingle_hashes, text_blocks, word_hashes

BITS = 256
#: Votes of each byte value on its eight bits: 1 or -1.
BYTE_VOTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
#: Rows whose votes are counted at once; bounds memory, not results.
ROWS_AT_ONCE = 2048
#: Parts that each table entry's bucket is dealt into, so that a frequent block is no single task's work.
SALTS = 16


def _terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and weight of each distinct term, by row."""
    words, bounds = word_hashes(block)
    pairs, pair_bounds = shingle_hashes(words, bounds, 2)
    words = mixed(words)
    cuts = zip(bounds, bounds[1:], pair_bounds, pair_bounds[1:])
    # Rows are sorted one by one, which is much faster than sorting all terms by two keys.
    hashes = np.concatenate([np.sort(np.concatenate([words[a:b], pairs[c:d]])) for a, b, c, d in cuts])
    rows = np.repeat(np.arange(block.rows), np.diff(bounds) + np.diff(pair_bounds))
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    starts = np.flatnonzero(first)
    counts = np.diff(starts, append=len(hashes))
    return rows[starts], hashes[starts], 1 + np.log(counts)


def _votes(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_rows: int) -> np.ndarray:
    """Weighted votes of the terms of ``n_rows`` rows on every bit.

    Weights are first summed by the value of each byte of the terms' hashes, then shared out to its bits.
    """
    votes = np.zeros((n_rows, BITS))
    for at in range(0, BITS, 64):
        octets = mixed(hashes * np.uint64(at + 1) + np.uint64(at)).view(np.uint8).reshape(-1, 8)
        for k in range(8):
            sums = np.bincount(rows * 256 + octets[:, k], weights, n_rows * 256).reshape(-1, 256)
            votes[:, at + 8 * k : at + 8 * k + 8] = sums @ BYTE_VOTES
    return votes


def fingerprints(texts: pa.Array) -> pa.Array:
    """A fingerprint, ``BITS`` / 32 whole numbers, for each text; null and blank texts have only zeros."""
    packed = [np.zeros((0, BITS // 8), np.uint8)]
    for block in text_blocks(texts):
        rows, hashes, weights = _terms(block)
        for first in range(0, block.rows, ROWS_AT_ONCE):
            n_rows = min(ROWS_AT_ONCE, block.rows - first)
            some = slice(*np.searchsorted(rows, [first, first + n_rows]))
            votes = _votes(rows[some] - first, hashes[some], weights[some], n_rows)
            packed.append(np.packbits(votes > 0, axis=1))
    numbers = np.concatenate(packed).view(">i4").astype(np.int32).ravel()
    return pa.FixedSizeListArray.from_arrays(numbers, BITS // 32).cast(pa.list_(pa.int32()))


def with_fingerprints(rows: DataFrame, **texts: str) -> DataFrame:
    """``rows`` with a fingerprint column, named by the keyword, in place of each of the text columns ``texts``.

    A text that a batch of rows holds several times, in whichever columns, is read once.
    """
    kept = [c for c in rows.columns if c not in texts.values()]
    schema = T.StructType([rows.schema[c] for c in kept] + [T.StructField(name, T.ArrayType(T.IntegerType())) for name in texts])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(text).cast(pa.large_string()).fill_null("") for text in texts.values()]
            coded = pa.concat_arrays(columns).dictionary_encode()
            every = fingerprints(coded.dictionary).take(coded.indices)
            prints = [every.slice(k * batch.num_rows, batch.num_rows) for k in range(len(texts))]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *prints], names=[*kept, *texts])

    return rows.mapInArrow(add, schema)


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    # Negative numbers are widened with ones, which must not count.
    differing = [a[i].bitwiseXOR(b[i]).cast("long").bitwiseAND(F.lit((1 << 32) - 1)) for i in range(BITS // 32)]
    return reduce(Column.__add__, [F.bit_count(d) for d in differing])


def as_hex(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda x: F.right(F.hex(x + F.lit(1 << 32)), F.lit(8))), "")


def _blocks(fingerprint: str, radius: int) -> list[Column]:
    """The fingerprint cut into ``radius`` + 1 blocks."""
    cuts = [BITS // 32 * i // (radius + 1) for i in range(radius + 2)]
    return [F.slice(fingerprint, a + 1, b - a) for a, b in zip(cuts, cuts[1:])]


def count_near(prints: DataFrame, asked: Column, radius: int = 7) -> DataFrame:
    """How many rows of ``prints`` have a fingerprint within ``radius`` (at most 7) bits of each one asked for.

    ``asked`` is a condition on ``prints``. Returns ``fingerprint`` and ``n_near`` for each distinct fingerprint of a
    row that meets it; rows with the very same fingerprint count too, the row itself included.
    """
    if not 0 <= radius < BITS // 32:
        raise ValueError(f"the radius must be from 0 to {BITS // 32 - 1}")
    distinct = prints.groupBy("fingerprint").agg(F.count("*").alias("held"), F.bool_or(asked).alias("asked"))
    rows = distinct.select("*", F.posexplode(F.array(*[F.xxhash64(b) for b in _blocks("fingerprint", radius)])).alias("table", "block"))
    salts = F.sequence(F.lit(0), F.lit(SALTS - 1))
    held = rows.select("table", "block", "fingerprint", "held", F.pmod(F.hash("fingerprint"), F.lit(SALTS)).alias("salt"))
    wanted = rows.where("asked").select("table", "block", F.col("fingerprint").alias("wanted"), F.explode(salts).alias("salt"))
    near = held.join(wanted, ["table", "block", "salt"]).where(distance(F.col("fingerprint"), F.col("wanted")) <= radius)
    # Two fingerprints meet in the table of each block that they share; only the first such table counts.
    shared = [a == b for a, b in zip(_blocks("fingerprint", radius), _blocks("wanted", radius))]
    first = F.array_position(F.array(*shared), True) - 1
    return near.where(first == F.col("table")).groupBy(F.col("wanted").alias("fingerprint")).agg(F.sum("held").alias("n_near"))
