"""Every operator takes null, empty, long and repeated rows, empty tables and extra columns."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.llm import exact_search, licenses, mixing, near_duplicates, neighbours, packing, quality, secrets
from tidemark.llm import sentencepieces, surrogates

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")

ON_TEXTS = {
    "licenses": licenses.scan_licenses,
    "secrets": secrets.scan_secrets,
    "near_duplicates": near_duplicates.near_duplicates,
    "surrogates": lambda d: surrogates.replace_personal_data(d, "key made up for the test"),
    "mixing": lambda d: mixing.language_model_scores(d, F.lit(True)),
    "packing": lambda d: packing.pack_documents(d, f"{TOKENIZERS}/word_bpe_49k.json"),
    "sentencepieces": lambda d: sentencepieces.encode_documents(d, f"{TOKENIZERS}/piece_bpe_32k.model"),
    "quality": lambda d: quality.quality_scores(d, d.select("doc_id", F.lit(1).alias("quality")), F.lit(True)),
}
SCHEMA = "doc_id long, text string, value string, id int, row int, hash string, entity string"
ROWS = [
    (1, None), (2, ""), (3, " \n"), (4, "one"), (5, "word " * 40_000), (6, "x" * 100_000), (7, "same text here"),
    (7, "same text here"), (8, "same text here"), (None, "no id"), (9, "é\0漢 😀"),
]


@pytest.mark.parametrize("name", ON_TEXTS)
def test_odd_texts(spark, name):
    documents = spark.createDataFrame([(*r, "a", 1, 2, "b", "c") for r in ROWS], SCHEMA)
    found = [r["doc_id"] for r in ON_TEXTS[name](documents).collect()]
    assert set(found) == {r[0] for r in ROWS}
    if name != "packing":
        assert len(found) == len(ROWS)


@pytest.mark.parametrize("name", ON_TEXTS)
def test_no_texts(spark, name):
    assert ON_TEXTS[name](spark.createDataFrame([], SCHEMA)).collect() == []


SEARCHES = {"exact": exact_search.top_products, "near": neighbours.nearest_neighbours}


@pytest.mark.parametrize("name", SEARCHES)
def test_odd_vectors(spark, name):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 0.5]), (4, None),
            (5, [nan, 1.0]), (6, [None, 1.0]), (7, [inf, 1.0]), (None, [1.0, 1.0]), (8, [])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, list int")
    found = SEARCHES[name](vectors, F.col("vec_id") % 10 == 0, k=5).orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == [(0, 1, 1), (0, 2, 2), (0, 3, 3)]
    assert SEARCHES[name](vectors.limit(0), F.col("vec_id") % 10 == 0, k=5).collect() == []
