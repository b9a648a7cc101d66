"""Word hashes of whole Arrow text columns, computed with numpy over the column's bytes.

Texts are handled in blocks of a few MB (one long text is a block of its own), so memory stays bounded
however large a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_HALF = np.uint64(32)
#: One random 64-bit value per byte.
_BYTE_VALUES = np.frombuffer(np.random.default_rng(7).bytes(2048), dtype=np.uint64)
#: A-Z to a-z, other bytes as they are.
ASCII_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
#: Bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
NOT_BLANK = np.array([b not in (32, 9, 10, 11, 12, 13) for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with its bits spread, so that any part of the result is a fair hash."""
    x = x ^ (x >> _HALF)
    x = x * _MIX
    return x ^ (x >> _HALF)


@dataclass(frozen=True)
class TextBlock:
    """Consecutive rows of a column: their bytes, and where each row begins (one more than rows)."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Blocks of at most ``limit`` bytes, or of one longer text. Null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    octets = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        yield TextBlock(row, octets[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
        row = stop


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as far as texts have needed them."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            n = max(n, BLOCK_BYTES)
            inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
            with np.errstate(over="ignore"):
                cls.up = np.concatenate([[np.uint64(1)], np.full(n - 1, _ODD)]).cumprod(dtype=np.uint64)
                cls.down = np.concatenate([[np.uint64(1)], np.full(n - 1, inverse)]).cumprod(dtype=np.uint64)
        return cls.up, cls.down


def run_starts(kinds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where runs of equal ``kinds`` other than 0 begin; no run spans two rows."""
    first = np.empty(len(kinds), bool)
    first[:1] = True
    np.not_equal(kinds[1:], kinds[:-1], out=first[1:])
    inner = bounds[:-1]
    first[inner[inner < len(kinds)]] = True
    first &= kinds != 0
    return np.flatnonzero(first)


def run_hashes(data: np.ndarray, kinds: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes that begins at ``starts``; bytes of kind 0 count for nothing."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _Powers.upto(len(data))
    values = _BYTE_VALUES[data]
    values *= up[: len(data)]
    values[kinds == 0] = 0
    return mixed(np.add.reduceat(values, starts) * down[starts])


def word_hashes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between blanks, A-Z lowered, and where each row's words begin among them."""
    kinds = NOT_BLANK[block.data]
    starts = run_starts(kinds, block.bounds)
    return run_hashes(ASCII_LOWER[block.data], kinds, starts), np.searchsorted(starts, block.bounds)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words within a row, and each row's first one among them.

    A row with fewer words has one shingle of all its words; a row without words has none.
    """
    counts = np.diff(rows)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    row = np.repeat(np.arange(len(counts)), n)
    first = rows[:-1][row] + np.arange(bounds[-1]) - bounds[:-1][row]
    out = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        inside = first + k < rows[1:][row]
        out = mixed(out * _ODD + np.where(inside, padded[first + k], np.uint64(k + 1)))
    return out, bounds
