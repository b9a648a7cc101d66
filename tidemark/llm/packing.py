"""Packing of tokenised documents into training sequences by swap-based local search.

Documents are cut into pieces of at most one sequence. Pieces are dealt into groups of bounded size,
and each group is packed by one task: best fit first, then a local search that exchanges pieces
between underfull sequences (one for one, one for two, or a plain move), each time raising the sum of
squared fill, until sequences run empty.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.workers import kept
from tidemark.session import stage

#: Pieces that one task packs. A group leaves about one sequence partly filled.
GROUP = 30_000
#: Distinct words whose ids a worker keeps before it sets them aside; bounds memory, not results.
MOST_WORDS = 750_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTable:
    """Token ids, as little-endian 32-bit numbers, of each distinct word between blanks.

    For byte-level tokenizers that drop white space, lower letters, and never merge across a match of their
    split pattern. Words of printable ASCII are split here and go to the model part by part, as parts
    repeat more often than words; others take the tokenizer's whole way.

    Most distinct words of a large corpus never come again. So a full table is set aside, words that are met
    again move to the new one, and what is still left when that is full is forgotten.
    """

    def __init__(self, tokenizer: str, most_words: int = MOST_WORDS) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; threads would only wait for each other
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.most_words = most_words
        spec = json.loads(tokenizer)
        self.parts = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.added = regex.compile("|".join(regex.escape(token["content"]) for token in spec["added_tokens"]) or "(?!)").search
        self.known: dict[bytes, bytes] = {}
        self.aside: dict[bytes, bytes] = {}

    def _is_plain(self, word: str) -> bool:
        return word.isascii() and word.isprintable() and not self.added(word)

    def _part(self, part: str) -> bytes:
        key = part.encode()
        if (ids := self.known.get(key)) is None:
            if (ids := self.aside.get(key)) is None:
                ids = b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(part)])
            self.known[key] = ids
        return ids

    def _learn(self, words: list[bytes]) -> None:
        others = []
        for word in words:
            if (ids := self.aside.get(word)) is not None:
                self.known[word] = ids
            elif self._is_plain(text := word.decode()):
                self.known[word] = b"".join([self._part(p) for p in self.parts(text.lower())])
            else:
                others.append(word)
        coded = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        self.known.update((w, b"".join([i.to_bytes(4, "little") for i in c.ids])) for w, c in zip(others, coded))

    def encode(self, text: str) -> bytes:
        words = text.encode().split()
        if new := list(set(words).difference(self.known)):
            if len(self.known) > self.most_words:
                self.known, self.aside, new = {}, self.known, list(set(words))
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_table(tokenizer: str, most_words: int) -> WordTable:
    """A worker's table; see ``kept``."""
    return WordTable(tokenizer, most_words)


def pieces(documents: DataFrame, tokenizer_file: str, size: int, end_id: int, most_words: int = MOST_WORDS) -> DataFrame:
    """Pieces of at most ``size`` tokens of every document, ``end_id`` being its last token."""
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with kept(word_table, tokenizer, most_words) as table:
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    ids = memoryview(table.encode(text.as_py() or "") + end)
                    for piece, at in enumerate(range(0, len(ids), 4 * size)):
                        part = ids[at : at + 4 * size]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE)


class _Sizes:
    """Things filed by a size from 0 to the capacity, with the nearest size found by one bit operation."""

    def __init__(self) -> None:
        self.filed: dict[int, list[int]] = defaultdict(list)
        self.present = 0

    def add(self, size: int, thing: int) -> None:
        self.filed[size].append(thing)
        self.present |= 1 << size

    def take(self, size: int) -> int:
        thing = self.filed[size].pop()
        if not self.filed[size]:
            self.present ^= 1 << size
        return thing

    def at_least(self, size: int) -> int:
        """The smallest size present from ``size`` on, or -1."""
        above = self.present >> size
        return size + (above & -above).bit_length() - 1 if above else -1

    def at_most(self, size: int) -> int:
        """The largest size present up to ``size``, or -1."""
        return (self.present & ((2 << size) - 1)).bit_length() - 1


def best_fit(items: list[int], sizes: list[int], capacity: int) -> list[list[int]]:
    """Puts each item, largest first, into the fullest bin that has room."""
    bins: list[list[int]] = []
    room = _Sizes()
    for item in sorted(items, key=lambda i: -sizes[i]):
        free = room.at_least(sizes[item])
        if free < 0:
            bins.append([])
            bin_, free = len(bins) - 1, capacity
        else:
            bin_ = room.take(free)
        bins[bin_].append(item)
        room.add(free - sizes[item], bin_)
    return bins


def _exchange(bin_: list[int], pool: _Sizes, sizes: list[int], capacity: int) -> list[int]:
    """The bin after the exchange with ``pool`` that fills it most: none, one or two items for one."""
    free = capacity - sum(sizes[i] for i in bin_)
    best, gives = 0, ()
    for out in [(), *((i,) for i in bin_), *combinations(bin_[:24], 2)]:
        given = sum(sizes[i] for i in out)
        gain = pool.at_most(given + free) - given
        if gain > best:
            best, gives = gain, out
        if best == free:
            break
    if not best:
        return bin_
    taken = pool.take(sum(sizes[i] for i in gives) + best)
    for item in gives:
        pool.add(sizes[item], item)
    return [*(i for i in bin_ if i not in gives), taken]


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers, as few as the search finds; every item is at most ``capacity``.

    Each round takes the emptiest underfull bins apart and fills the others from them. It ends when no
    bin was saved, or when there are as few bins as the total needs.
    """
    bins = best_fit(list(range(len(sizes))), sizes, capacity)
    fewest = -(-sum(sizes) // capacity)
    while len(bins) > fewest:
        bins.sort(key=lambda b: sum(sizes[i] for i in b))
        apart = min(len(bins), 2 * (len(bins) - fewest) + 2)
        pool = _Sizes()
        for item in (i for b in bins[:apart] for i in b):
            pool.add(sizes[item], item)
        kept = [_exchange(b, pool, sizes, capacity) for b in bins[apart:]]
        tried = kept + best_fit([i for filed in pool.filed.values() for i in filed], sizes, capacity)
        if len(tried) >= len(bins):
            break
        bins = tried
    return bins


def pack_documents(
    documents: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0, most_words: int = MOST_WORDS
) -> DataFrame:
    """Packs all ``documents`` (``doc_id``, ``text``; other columns are ignored) into sequences of ``size`` tokens.

    Only documents longer than a sequence are cut. Returns a row per piece: ``doc_id``, ``piece`` (from 0),
    ``start`` (its document's ids before it), ``length``, ``ids_crc32`` (of its little-endian 32-bit ids),
    ``sequence_id`` and ``offset`` (place in the sequence, without gaps). A null or empty text has the end
    token alone; repeated rows are packed each. With fewer ``most_words`` workers take less memory and more time.
    """
    cut = stage(pieces(documents, tokenizer_file, size, end_id, most_words), "pieces")
    groups = -(-cut.count() // GROUP)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema=None) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        lengths = rows.column("length").to_pylist()
        first = TaskContext.get().partitionId() * GROUP * 8
        order, sequence, offset = [], [], []
        for number, bin_ in enumerate(pack(lengths, size)):
            at = 0
            for item in bin_:
                order.append(item)
                sequence.append(first + number)
                offset.append(at)
                at += lengths[item]
        placed = rows.take(pa.array(order)).append_column("sequence_id", pa.array(sequence, pa.int64()))
        yield from placed.append_column("offset", pa.array(offset, pa.int64())).to_batches()

    return cut.repartition(max(1, groups)).mapInArrow(place, f"{PIECE}, sequence_id long, offset long")
