"""Ranked search against scores of all documents in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from tidemark.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(documents, queries, k):
    counts = [(i, Counter(_terms(t))) for i, t in documents]
    n_documents, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in queries:
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n_documents // total
            score = sum(
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(_terms(text)) if c[t]
            )
            scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return sorted(out)


@pytest.mark.parametrize(("shard", "at_once"), [(2_000_000, 10_000), (700, 12)])
def test_ranking_equals_scores_of_all_documents(spark, monkeypatch, shard, at_once):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", shard)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    rng = random.Random(shard)
    word = lambda: f"W{int(rng.paretovariate(0.6)) % 500}"
    documents = [(i, " ".join(word() for _ in range(rng.randrange(1, 60)))) for i in range(2500)]
    documents += [(3000 + i, "the very same text, 42") for i in range(30)]  # more ties than places
    documents += [(4000, None), (4001, ""), (4002, " .!"), (4003, "w1 " * 40_000), (4004, "Été été É")]
    queries = [(i, " ".join(word() for _ in range(rng.randrange(1, 25)))) for i in range(40)]
    queries += [(50, "same TEXT 42"), (51, None), (52, ""), (53, "unheard"), (54, "été w3 é")]
    got = ranked_search.rank_documents(
        spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, n int").repartition(3),
        spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, terms int"),
    )
    assert sorted(tuple(r) for r in got.collect()) == _plain(documents, queries, 10)


def test_empty_tables_and_rows_without_ids(spark):
    some = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "c")], "id long, text string")
    documents, queries = some.withColumnRenamed("id", "doc_id"), some.withColumnRenamed("id", "item_id")
    assert ranked_search.rank_documents(documents, queries.limit(0)).collect() == []
    assert ranked_search.rank_documents(documents.limit(0), queries).collect() == []
    got = ranked_search.rank_documents(documents, queries).orderBy("item_id", "rank").collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in got] == [(1, 1, 1), (1, 2, 1), (2, 1, 2)]


def test_shards_without_the_last_terms_of_a_query(spark):
    documents = spark.createDataFrame([(i, "common words") for i in range(40)] + [(90, None)], "doc_id long, text string").coalesce(1)
    absent = " ".join(f"absent{i}" for i in range(20))  # one of them is the last of all terms
    queries = spark.createDataFrame([(1, f"common {absent}"), (2, absent)], "item_id long, text string")
    got = ranked_search.rank_documents(documents, queries).orderBy("rank").collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in got] == [(1, i + 1, i) for i in range(10)]
