"""Alignment of two tokenizers against a plain comparison of byte ranges."""

import hashlib
import os
import random
import uuid
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark import cloudpickle
from tokenizers import Tokenizer

from tidemark.llm import alignment
from tidemark.llm.perfect_hash import PerfectHash

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
FILES = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"


def test_perfect_hash_numbers_every_key_once():
    for n in (0, 1, 2, 63, 5000):
        keys = np.random.default_rng(n).choice(1 << 40, n, replace=False)
        assert sorted(PerfectHash.build(keys).index(keys)) == list(range(n))


def _plain(texts):
    """The whole texts' tokens, ranges compared one by one."""
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    character = {**{c: c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}}
    hidden = [x for x in range(256) if x not in character]
    character |= {256 + i: x for i, x in enumerate(hidden)}
    documents = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a_ids, b_ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        sides = [[bytes(character[ord(c)] for c in a.id_to_token(i)) for i in a_ids],
                 [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]]
        if not text or any(b"".join(s) != whole for s in sides):
            documents.append(([], [], [], []))
            continue
        ends = [np.cumsum([len(t) for t in s]).tolist() for s in sides]
        starts = [[0, *e[:-1]] for e in ends]
        links = [(x, y) for x, s, e in zip(a_ids, starts[0], ends[0]) for y, t, f in zip(b_ids, starts[1], ends[1]) if s < f and t < e]
        groups, at = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, es) if at < e <= end) for ids, es in zip((a_ids, b_ids), ends)))
            at = end
        documents.append((a_ids, b_ids, groups, links))
    counts = Counter(link for d in documents for link in d[3])
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    return [
        (len(a_ids), len(b_ids), len(groups), len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for a_ids, b_ids, groups, links in documents
    ]


@pytest.mark.parametrize("table_pairs", [4_000_000, 150])
def test_alignment_equals_plain_ranges(spark, monkeypatch, table_pairs):
    monkeypatch.setattr(alignment, "TABLE_PAIRS", table_pairs)
    rng = random.Random(5)
    signs = ["a", "b", "the", "ing", " ", "  ", "\t", "\n", "\r", "\r\n", ");", "é", "漢", "😀", ".", "'s", "12", "　", "\xa0", "\x1c", "<|endoftext|>"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(25))) for _ in range(400)]
    texts += [None, "", " ", "has ▁ in it", "<s> </s>", "same text", "same text", "\0", "word " * 500]
    documents = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pair int")
    got = sorted(tuple(r) for r in alignment.align_tokenizers(documents, *FILES).collect())
    assert got == sorted((i // 2, *row) for i, row in enumerate(_plain(texts)))
    assert alignment.align_tokenizers(documents.limit(0), *FILES).collect() == []


def test_documents_are_aligned_once(spark, scratch, monkeypatch):
    def noted(batches, cut=alignment._parts):
        for part in cut(batches):
            with open(f"{scratch}/{uuid.uuid4()}", "w") as file:
                file.write(f"{part.num_rows}")
            yield part

    monkeypatch.setattr(alignment, "_parts", noted)
    # Sent along with the tasks, so that they use the function as it is here.
    cloudpickle.register_pickle_by_value(alignment)
    try:
        documents = spark.createDataFrame([(i, f"some words {i}") for i in range(30)], "doc_id long, text string")
        assert len(alignment.align_tokenizers(documents, *FILES).collect()) == 30
    finally:
        cloudpickle.unregister_pickle_by_value(alignment)
    assert sum(int(path.read_text()) for path in Path(scratch).iterdir()) == 30
