"""SentencePiece encoding and decoding through a table of distinct chunks.

Where no piece of a model holds a whitespace marker after another character, pieces never cross the
start of a marked word. So each distinct marked word is segmented once per worker, and a text's ids are
its words' ids joined in order. The same table gives each word's decoded text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
#: A run of spaces and the word behind it, in a text with one space put before it.
CHUNK = re.compile(r" +[^ ]*")
#: Distinct words kept by a worker before it starts over; bounds memory, not results.
MOST_CHUNKS = 1_000_000


class ChunkTable:
    """Number of ids, ids as text, and decoded text of each chunk seen so far."""

    def __init__(self, model: bytes) -> None:
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        if any(MARK in name.lstrip(MARK) for name in names):
            raise ValueError("the model has pieces that cross whitespace markers")
        self.mark_id = self.pieces.piece_to_id(MARK)
        self.known: dict[str, tuple[int, str, str]] = {}

    def learn(self, chunks: set[str]) -> None:
        """Segments the chunks that are new. The library puts back the first space of each."""
        if len(self.known) > MOST_CHUNKS:
            self.known = {}
        new = [c for c in chunks if c not in self.known]
        for chunk, ids in zip(new, self.pieces.encode([c[1:] for c in new], num_threads=1)):
            ids = ids or [self.mark_id]
            self.known[chunk] = len(ids), ",".join(map(str, ids)), " " + self.pieces.decode(ids)

    def encode(self, text: str) -> tuple[int, str, str]:
        """Number of ids, ids joined by commas, and the text that they decode to."""
        chunks = CHUNK.findall(" " + text.replace(MARK, " ")) if text else []
        self.learn(set(chunks))
        found = [self.known[c] for c in chunks]
        return sum(f[0] for f in found), ",".join([f[1] for f in found]), "".join([f[2] for f in found])[1:]


@lru_cache(maxsize=1)
def chunk_table(model: bytes) -> ChunkTable:
    """A worker's table, which it keeps from task to task."""
    return ChunkTable(model)


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Encodes and decodes every whole text of ``documents`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``n_tokens``, ``ids`` (decimal, comma-joined) and ``decoded`` for each row, repeated
    ones too. Null texts count as empty and have no ids. The model travels with the job, so executors
    need no copy of the file.
    """
    model = Path(model_file).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = chunk_table(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                coded = [table.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([c[0] for c in coded], pa.int64()),
                        pa.array([c[1] for c in coded], pa.string()),
                        pa.array([c[2] for c in coded], pa.string()),
                    ],
                    names=["doc_id", "n_tokens", "ids", "decoded"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids string, decoded string"
    )

