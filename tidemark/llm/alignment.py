"""Alignment of two tokenizers' tokens, and how often each pair of them is linked in a corpus.

Tokenizer A is byte-level BPE, B is SentencePiece. Tokens of the two are linked where their byte ranges
overlap. Neither lets a token reach over white space into the word before it, so texts are cut there, and
each worker aligns a distinct chunk only once.

The first pass aligns all documents, counts links, and writes which pairs the documents' chunks link. Distinct
pairs get numbers from a minimal perfect hash, partial counts are dense vectors in that order, and these are
summed in a tree. The second pass reads what the first has written and looks up the count of every link,
verifying the pair's key. Where there are more pairs than one table may hold, they are split by their B token,
and the second pass runs once for each table.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.batches import from_bytes, in_bytes
from tidemark.llm.dense import dense_sums
from tidemark.llm.perfect_hash import PerfectHash
from tidemark.llm.workers import kept
from tidemark.session import stage

MARK = "▁"
#: White space and what follows it up to the next space, line end or tab behind a character of another kind.
CHUNK = re.compile(r"[ \n\t]\s*\S*(?:[^\S \n\t]\s*\S*)*")
#: Distinct chunks kept by a worker before it starts over; bounds memory, not results.
MOST_CHUNKS = 400_000
#: Documents aligned at once.
PART_ROWS = 256
#: Distinct pairs in one table of counts: with 17 bytes a pair, 70 MB travel to each worker.
TABLE_PAIRS = 4_000_000
#: A pair's key is the A id times this number plus the B id.
B_IDS = 1 << 24
STATS = ["n_a", "n_b", "n_groups", "n_links"]
#: Some documents: their ids, statistics, digests, numbers of chunks, and all their chunks in order, as places among
#: the distinct ones; of these the numbers of links, and the linked ``pairs``.
ALIGNED = pa.schema({
    **{name: pa.list_(pa.int64()) for name in ["doc_id", *STATS]},
    "groups_sha256": pa.list_(pa.string()),
    **{name: pa.list_(pa.int32()) for name in ("n_chunks", "chunks", "links")},
    "pairs": pa.list_(pa.int64()),
})
#: A row of the first pass holds either some documents, compressed, as they take less of Spark's memory so, or how often
#: a task has seen a pair.
ROWS = pa.schema({"documents": pa.binary(), "pair": pa.int64(), "n": pa.int64()})


class Aligner:
    """Alignments of all chunks seen so far: numbers of tokens, groups and links, groups as text, linked pairs."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        # Each character of a byte-level token stands for one byte.
        self.a_lengths = np.array([len(self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())])
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(MARK in n.lstrip(MARK) or (len(n) > 1 and ("\n" in n or "\t" in n)) for n in names):
            raise ValueError("the model has pieces that cross white space")
        self.b_bytes = [
            bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace(MARK, " ").encode() for i, n in enumerate(names)
        ]
        self.b_lengths = np.array([len(b) for b in self.b_bytes])
        self.mark_id = self.b.piece_to_id(MARK)
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.stats = np.zeros((0, len(STATS)), np.int64)
        self.whole = np.zeros(0, bool)
        self.groups: list[str] = []
        self.pairs = np.zeros(0, np.int64)
        self.pair_bounds = np.zeros(1, np.int64)

    def _b_ids(self, chunks: list[str]) -> list[list[int]]:
        """B's ids; the library puts a space before a text, which only stands for one that the chunk has."""
        spaced = [c[0] == " " for c in chunks]
        coded = self.b.encode([c[s:] for c, s in zip(chunks, spaced)], num_threads=1)
        return [(ids or [self.mark_id]) if s else ids[1:] for ids, s in zip(coded, spaced)]

    def learn(self, chunks: list[str]) -> None:
        """Aligns chunks that are new."""
        a_ids = [c.ids for c in self.a.encode_batch_fast(chunks, add_special_tokens=False)]
        b_ids = self._b_ids(chunks)
        texts = [c.encode() for c in chunks]
        # B may give back less than it was given, never more, so joined bytes are equal only if all chunks' are.
        given = [self.b_bytes[i] for i in chain.from_iterable(b_ids)]
        if b"".join(given) == b"".join(texts):
            whole = np.ones(len(chunks), bool)
        else:
            whole = np.array([b"".join([self.b_bytes[i] for i in b]) == t for t, b in zip(texts, b_ids)], bool)
        good = np.flatnonzero(whole)
        ends = np.cumsum([0, *[len(texts[i]) for i in good]])
        a, b = (np.array(list(chain.from_iterable([ids[i] for i in good])), np.int64) for ids in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        # Every stretch between two neighbouring ends of either kind lies in one token of each: a link.
        links = np.union1d(a_ends, b_ends)
        pairs = a[np.searchsorted(a_ends, links)] * B_IDS + b[np.searchsorted(b_ends, links)]
        bounds = [np.searchsorted(of, ends, side="right") for of in (a_ends, b_ends, common, links)]
        stats = np.zeros((len(chunks), len(STATS)), np.int64)
        stats[good] = np.diff(bounds, axis=1).T
        groups = np.full(len(chunks), "", object)
        groups[good] = self._as_text(a, b, np.searchsorted(common, a_ends), np.searchsorted(common, b_ends), bounds)

        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks))))
        self.stats = np.concatenate([self.stats, stats])
        self.whole = np.concatenate([self.whole, whole])
        self.groups += groups.tolist()
        self.pairs = np.concatenate([self.pairs, pairs])
        self.pair_bounds = np.concatenate([self.pair_bounds, self.pair_bounds[-1] + np.cumsum(stats[:, 3])])

    @staticmethod
    def _as_text(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, bounds: list[np.ndarray]) -> list[str]:
        """Each chunk's groups: A's ids, a bar, B's ids, a semicolon; ids of one side are joined by commas."""
        place = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(place, kind="stable")
        place = place[order]
        ids = np.concatenate([a, b])[order].tolist()
        signs = np.where(np.diff(place, append=-1) == 0, 0, 1 + place % 2).tolist()
        text = [f"{i}{',|;'[s]}" for i, s in zip(ids, signs)]
        cuts = (bounds[0] + bounds[1]).tolist()
        return ["".join(text[i:j]) for i, j in zip(cuts, cuts[1:])]

    def chunks_of(self, texts: list[str | None]) -> list[np.ndarray]:
        """Each text's chunks by number; none for texts that are empty or not given back by both tokenizers."""
        cut = [CHUNK.findall(" " + text) if text else [] for text in texts]
        if new := [c for c in dict.fromkeys(chain.from_iterable(cut)) if c not in self.known]:
            self.learn(new)
        rows = [np.fromiter(map(self.known.__getitem__, c), np.int64, len(c)) for c in cut]
        return [r if self.whole[r].all() else r[:0] for r in rows]


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: bytes) -> Aligner:
    """A worker's alignments; see ``kept``."""
    return Aligner(byte_level, pieces)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(at, PART_ROWS)


def _bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes, dtype=np.int64)])


def _summed(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over runs of rows of the given ``sizes``."""
    sums = np.concatenate([np.zeros((1, values.shape[1]), np.int64), np.cumsum(values, axis=0)])
    return np.diff(sums[_bounds(sizes)], axis=0)


def _row(**columns: np.ndarray | list) -> pa.RecordBatch:
    some = pa.RecordBatch.from_arrays([pa.array([columns[f.name]], f.type) for f in ALIGNED], schema=ALIGNED)
    return pa.RecordBatch.from_pylist([{"documents": in_bytes(some)}], ROWS)


def align_documents(documents: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Alignments of all ``documents`` and partial counts of their links, some for each task; see ``ROWS``."""

    def counted(table: Aligner, times: np.ndarray) -> pa.RecordBatch:
        weights = np.repeat(times, np.diff(table.pair_bounds))
        pairs, place = np.unique(table.pairs[weights > 0], return_inverse=True)
        n = np.bincount(place, weights[weights > 0], len(pairs)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.nulls(len(pairs), pa.binary()), pa.array(pairs), pa.array(n)], schema=ROWS)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with kept(aligner, byte_level, pieces) as table:
            times = np.zeros(len(table.known), np.int64)
            for part in _parts(batches):
                if len(table.known) > MOST_CHUNKS:
                    yield counted(table, times)
                    table.clear()
                    times = times[:0]
                chunks = table.chunks_of(part.column("text").to_pylist())
                rows, n_chunks = np.concatenate(chunks), np.array([len(c) for c in chunks])
                times = np.pad(times, (0, len(table.known) - len(times))) + np.bincount(rows, minlength=len(table.known))
                found, places = np.unique(rows, return_inverse=True)
                links = table.stats[found, 3]
                at = np.repeat(table.pair_bounds[found] - _bounds(links)[:-1], links) + np.arange(links.sum())
                texts = ["".join([table.groups[i] for i in c.tolist()])[:-1] for c in chunks]
                yield _row(
                    doc_id=part.column("doc_id").to_pylist(),
                    **dict(zip(STATS, _summed(table.stats[rows], n_chunks).T)),
                    groups_sha256=[hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts],
                    n_chunks=n_chunks,
                    chunks=places,
                    links=links,
                    pairs=table.pairs[at],
                )
            yield counted(table, times)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, "documents binary, pair long, n long")


@dataclass(frozen=True)
class PairCounts:
    """Corpus-wide counts of pairs by their perfect hash, with the keys that verify them."""

    number: PerfectHash
    keys: np.ndarray
    counts: np.ndarray
    is_best: np.ndarray

    @classmethod
    def gather(cls, partial: DataFrame) -> PairCounts:
        """Sums ``partial`` counts, which must hold all pairs of each B token that they name."""
        keys = partial.select("pair").distinct().toArrow()["pair"].to_numpy()
        number = PerfectHash.build(keys)
        shared = partial.sparkSession.sparkContext.broadcast(number)

        def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
            np.add.at(total, shared.value.index(batch.column("pair").to_numpy()), batch.column("n").to_numpy())

        counts = dense_sums(partial, len(keys), add)
        ordered = np.empty_like(keys)
        ordered[number.index(keys)] = keys
        best = np.zeros(B_IDS, np.int64)
        np.maximum.at(best, ordered % B_IDS, counts)
        return cls(number, ordered, counts, counts == best[ordered % B_IDS])

    def of(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair, whether its count is its B token's highest, and the count; both 0 for pairs not held."""
        at = self.number.index(pairs)
        held = (at >= 0) & (self.keys[at] == pairs) if len(self.keys) else np.zeros(len(pairs), bool)
        best, counts = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        best[held], counts[held] = self.is_best[at[held]], self.counts[at[held]]
        return best, counts


def look_up(aligned: DataFrame, table: PairCounts) -> DataFrame:
    """Every document of ``aligned``, with the sums of what ``table`` holds of its links."""
    shared = aligned.sparkSession.sparkContext.broadcast(table)
    same = ["doc_id", *STATS, "groups_sha256"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner.cache_clear()  # the first pass is over, and what its workers know takes more room than the table
        for batch in batches:
            for some in batch.column("documents"):
                row = {f.name: column[0].values for f, column in zip(ALIGNED, from_bytes(some.as_py()).columns)}
                counts = _summed(np.column_stack(shared.value.of(row["pairs"].to_numpy())), row["links"].to_numpy())
                sums = _summed(counts[row["chunks"].to_numpy()], row["n_chunks"].to_numpy())
                columns = {name: row[name] for name in same} | dict(zip(("n_best", "count_sum"), map(pa.array, sums.T)))
                yield pa.RecordBatch.from_pydict({name: columns[name] for name in names})

    names = ["doc_id", *STATS, "n_best", "count_sum", "groups_sha256"]
    schema = ", ".join(f"{name} {'string' if name == 'groups_sha256' else 'long'}" for name in names)
    return aligned.where("documents is not null").select("documents").mapInArrow(add_up, schema)


def align_tokenizers(documents: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """Alignment of the tokens that two tokenizers make of each of ``documents`` (``doc_id``, ``text``; others are ignored).

    Both see the text behind one space. Returns a row per document: ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``
    between common ends, ``n_links``, ``n_best`` (links whose pair is the commonest of its B token, ties included),
    ``count_sum`` (the pairs' corpus-wide counts, over links) and ``groups_sha256``. Null and empty texts, and texts
    that a tokenizer does not give back byte by byte, have no tokens: zeros and an empty digest.
    """
    byte_level, pieces = Path(byte_level_file).read_text(encoding="utf-8"), Path(pieces_file).read_bytes()
    aligned = stage(align_documents(documents, byte_level, pieces), "aligned")
    partial = aligned.where("pair is not null").select("pair", "n")
    n_tables = -(-partial.select("pair").distinct().count() // TABLE_PAIRS) or 1
    table_of = F.pmod(F.xxhash64(F.col("pair") % B_IDS), F.lit(n_tables))
    parts = [look_up(aligned, PairCounts.gather(partial.where(table_of == i))) for i in range(n_tables)]
    if n_tables == 1:
        return parts[0]
    # Rows with the same groups have the same links, so they can be added up together and parted again.
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    copies = (F.count("*") / n_tables).cast("long")
    sums = [(F.sum(c) / copies).cast("long").alias(c) for c in ("n_best", "count_sum")]
    added = every.groupBy("doc_id", *STATS, "groups_sha256").agg(*sums, copies.alias("copies"))
    return added.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*every.columns)
