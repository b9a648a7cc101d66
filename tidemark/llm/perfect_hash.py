"""Minimal perfect hashing: a compact function that numbers n distinct keys from 0 to n - 1."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidemark.llm.words import mixed

_ONE = np.uint64(1)
_SIX = np.uint64(6)


def _slots(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    return mixed(mixed(keys.astype(np.uint64)) + np.uint64(level + 1)) % np.uint64(words * 64)


@dataclass(frozen=True)
class PerfectHash:
    """Bit sets, one per level, and for each word of a set how many keys lie before it.

    A key belongs to the first level where it hit a bit that no other key of that level hit.
    """

    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Numbers the distinct whole numbers ``keys``."""
        levels, placed = [], 0
        while len(keys):
            words = len(keys) // 32 + 1  # two bits a key
            slots = _slots(keys, len(levels), words).astype(np.int64)
            alone = np.bincount(slots, minlength=words * 64) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            ranks = placed + np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            levels.append((bits, np.concatenate([[placed], ranks[:-1]])))
            placed = int(ranks[-1])
            keys = keys[~alone[slots]]
        return cls(levels)

    def index(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. A key that was not among those numbered gets -1 or any other's number."""
        found = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(self.levels):
            slots = _slots(keys[left], level, len(bits))
            word, bit = (slots >> _SIX).astype(np.int64), _ONE << (slots % np.uint64(64))
            hit = (bits[word] & bit) != 0
            below = np.bitwise_count(bits[word[hit]] & (bit[hit] - _ONE))
            found[left[hit]] = ranks[word[hit]] + below
            left = left[~hit]
        return found
