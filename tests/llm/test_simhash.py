"""Fingerprints, their search, and the order of documents, against plain Python."""

import hashlib
import random
import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tidemark.llm import jobs, neighbouring, simhash

ROWS = [(5, "e"), (1, None), (3, "ccc"), (3, "cab"), (None, "first"), (9, ""), (7, "word " * 30_000), (8, "é漢😀")]


def _prints(texts):
    return np.array(simhash.fingerprints(pa.array(texts, pa.string())).to_pylist())


def _differing(a, b):
    return sum(((int(x) ^ int(y)) & 0xFFFFFFFF).bit_count() for x, y in zip(a, b))


def test_likeness_falls_with_shared_terms():
    rng = random.Random(1)
    words = [f"w{rng.randrange(3000)}" for _ in range(400)]
    changed = lambda n: " ".join([f"x{rng.randrange(3000)}" for _ in range(n)] + words[n:])
    base, same, few, half, none = _prints([changed(0), " ".join(words).upper(), changed(8), changed(200), changed(400)])
    away = [_differing(base, other) for other in (same, few, half, none)]
    assert away[0] == 0 and away == sorted(away) and away[1] < 30 < away[2] < 105 < away[3]
    assert not _prints([None, "", " \n"]).any() and len(_prints([])) == 0


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_search_equals_all_pairs(spark, radius):
    rng = random.Random(radius)
    numbers = []
    for _ in range(30):  # families of fingerprints that differ in up to twelve bits, some of them equal
        base = rng.getrandbits(256)
        for _ in range(rng.randrange(1, 12)):
            numbers.append(base ^ sum({1 << rng.randrange(256) for _ in range(rng.randrange(0, 7))}))
    words = [np.frombuffer(n.to_bytes(32, "big"), ">i4").tolist() for n in numbers]
    prints = spark.createDataFrame(list(enumerate(words)), "id long, fingerprint array<int>")
    near = {tuple(r["fingerprint"]): r["n_near"] for r in simhash.count_near(prints, F.col("id") % 3 == 0, radius).collect()}
    assert near == {tuple(w): sum((n ^ m).bit_count() <= radius for m in numbers) for w, n in list(zip(words, numbers))[::3]}


@pytest.mark.parametrize("range_rows", [2, 20_000])
def test_each_text_is_followed_by_the_next(spark, monkeypatch, range_rows):
    monkeypatch.setattr(neighbouring, "RANGE_ROWS", range_rows)
    documents = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("place", F.lit("extra"))
    rows = sorted(((i, t or "") for i, t in ROWS), key=lambda r: (-1 if r[0] is None else r[0], r[1]))
    want = [(i, t, u) for (i, t), (_, u) in zip(rows, rows[1:] + rows[:1])]
    got = [tuple(r) for r in neighbouring.with_following(documents).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert neighbouring.with_following(documents.limit(0)).collect() == []
    assert neighbouring.with_following(documents.where("doc_id = 5")).first()["following"] == "e"


def test_edited_texts_stay_near(spark, scratch):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(300)) for _ in range(20)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for r in jobs.document_fingerprints(spark, scratch).collect():
        text, after = texts[r["doc_id"]], texts[(r["doc_id"] + 1) % 20]
        half = len(text) // 2
        assert r["edited_sha256"] == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        assert r["near_edited"] > r["near_next"] + 0.03 and len(r["fingerprint"]) == 64
        assert r["n_near"] == (0 if r["doc_id"] == 0 else None)


def test_texts_in_several_columns_are_read_once(spark, scratch, monkeypatch):
    def noted(texts, read=simhash.fingerprints):
        with open(f"{scratch}/{uuid.uuid4()}", "w") as file:
            file.write(f"{len(texts)}")
        return read(texts)

    monkeypatch.setattr(simhash, "fingerprints", noted)
    rows = [(i, f"text {i}", f"text {i + 1}") for i in range(50)] + [(50, None, "")]
    pairs = spark.createDataFrame(rows, "id long, text string, following string").coalesce(1)
    # Sent along with the tasks, so that they use the function as it is here.
    cloudpickle.register_pickle_by_value(simhash)
    try:
        got = simhash.with_fingerprints(pairs, own="text", next="following").orderBy("id").collect()
    finally:
        cloudpickle.unregister_pickle_by_value(simhash)
    assert all(a["next"] == b["own"] != a["own"] for a, b in zip(got[:49], got[1:50]))
    assert got[50]["own"] == got[50]["next"] == [0] * 8
    assert sum(int(path.read_text()) for path in Path(scratch).iterdir()) == 52
