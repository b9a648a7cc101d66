"""Stages of the corpus pipeline on rows whose ids repeat or are missing."""

import corpus_pipeline


def test_rows_are_dropped_one_by_one(spark):
    same, other = "one two three four five six", "a text of its own that only shares an id"
    rows = [(7, same), (7, same), (None, same), (3, same), (7, other), (None, other + " but is not the same at all")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each(spark, documents, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[3], rows[4], rows[5]], key=str)


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark, scratch):
    texts = [("good words here " if i % 2 else "$$$ ### !!! ") * 5 for i in range(40)]
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    documents = spark.createDataFrame([*enumerate(texts), (99, texts[0]), (99, texts[1])], "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_good_quality(spark, documents, scratch).where("doc_id = 99").collect()]
    assert kept == [(99, texts[1])]


def test_stages_do_not_copy_documents(spark, scratch, monkeypatch):
    """Rows that stay are read from their files again, never written or moved on the way."""
    texts = [f"w{i} x{i} y{i} z{i} v{i} u{i}" for i in range(200)]
    spark.createDataFrame([*enumerate(texts), (900, texts[3])], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    written = []
    monkeypatch.setattr(corpus_pipeline, "stage", lambda df, label, stage=corpus_pipeline.stage: written.append(df.columns) or stage(df, label))
    kept = corpus_pipeline.keep_one_of_each(spark, spark.read.parquet(f"{scratch}/documents.parquet"), "")
    assert sorted(tuple(r) for r in kept.collect()) == list(enumerate(texts))
    assert written and not any({"text", "row"} & set(columns) for columns in written)
