"""One callable per corpus job: ``(spark, root)`` to a DataFrame, over the tables below ``root``."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    alignment,
    exact_search,
    licenses,
    mixing,
    near_duplicates,
    neighbouring,
    neighbours,
    packing,
    quality,
    ranked_search,
    secrets,
    sentencepieces,
    simhash,
    surrogates,
)
from tidemark.llm.near_duplicates import Similarity
from tidemark.session import stage


@cache
def surrogate_key() -> str:
    """The key that decides surrogates: SURROGATE_KEY in the environment, else one drawn at random for this process."""
    return os.environ.get("SURROGATE_KEY") or os.urandom(32).hex()


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document, with word positions."""
    return licenses.scan_licenses(_table(spark, root, "documents"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per kind and all spans."""
    return secrets.scan_secrets(_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), Similarity(words=3, percent=85))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file below the folder that TOKENIZER_DIR names."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def sentencepiece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    coded = sentencepieces.encode_documents(_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The 5 highest whole-number inner products for every 50th vector."""
    return exact_search.top_products(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def approximate_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for every 20th vector."""
    return neighbours.nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def quality_classes(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels; the rest is held out."""
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    scores = quality.quality_scores(_table(spark, root, "documents"), _table(spark, root, "labels"), part != 1)
    return scores.select("doc_id", F.coalesce(part == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def without_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return surrogates.replace_personal_data(_table(spark, root, "documents"), surrogate_key())


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, by a mixing model and by word counts of six sevenths of them."""
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    scores = mixing.language_model_scores(_table(spark, root, "documents"), part != 2)
    return scores.select("doc_id", (part == 2).alias("held_out"), *scores.columns[1:])


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its text with the second half taken from the next document.

    ``near_edited`` and ``near_next`` are the shares of equal bits with the edited text and with the next document.
    ``n_near`` tells, for every 100th document, how many others have a fingerprint within 7 bits of its own.
    """
    pairs = neighbouring.with_following(_table(spark, root, "documents"))
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("following", F.lit(1), half))
    texts = pairs.select("doc_id", n_chars.cast("long").alias("n_chars"), "text", "following", edited.alias("edited"))
    prints = stage(
        simhash.with_fingerprints(
            texts.withColumn("edited_sha256", F.sha2("edited", 256)), fingerprint="text", edited_fingerprint="edited", next_fingerprint="following"
        ),
        "fingerprints",
    )
    asked = F.col("doc_id") % 100 == 0
    near = simhash.count_near(prints, asked)

    def likeness(other: str) -> Column:
        return 1 - simhash.distance(F.col("fingerprint"), F.col(other)) / simhash.BITS

    return prints.join(near, "fingerprint", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        simhash.as_hex(F.col("fingerprint")).alias("fingerprint"),
        simhash.as_hex(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness("edited_fingerprint").alias("near_edited"),
        likeness("next_fingerprint").alias("near_next"),
        F.when(asked, F.col("n_near") - 1).alias("n_near"),
    )


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer's tokens line up in every document."""
    documents = _table(spark, root, "documents")
    return alignment.align_tokenizers(documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that rank highest for the terms of each benchmark item."""
    return ranked_search.rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=10)
