"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last return the columns of
``documents``; the last returns a row per packed piece.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.jobs import surrogate_key, tokenizer_file
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import quality_scores
from tidemark.llm.surrogates import replace_personal_data
from tidemark.session import stage


#: Bits of the table of rejected documents for each of them: one document in sixteen is looked at in vain.
BITS_EACH = 16
#: Words that a packing worker keeps: few, as executors still hold memory that earlier stages took.
PACKED_WORDS = 150_000


def _numbered(documents: DataFrame) -> DataFrame:
    """``row`` (all columns), ``text``, and as ``doc_id`` a number that no two rows share, whatever their own ids.

    Numbers are told by where a row stands in its file, so they stay the same however often files are read. Documents
    that do not come from files are written first.
    """
    try:
        documents.select("_metadata.row_index").schema
    except AnalysisException:
        documents = stage(documents, "rows")
    names = documents.select("_metadata.file_path").distinct().orderBy("file_path").collect()
    files = documents.sparkSession.createDataFrame([(r[0], i << 33) for i, r in enumerate(names)], "file string, first long")
    rows = documents.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"), F.struct(*documents.columns).alias("row"))
    return rows.join(F.broadcast(files), "file").select((F.col("first") + F.col("place")).alias("doc_id"), "row.text", "row")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents of the numbered ``rows`` whose numbers are not among the rejected ones.

    Most documents that stay are told by a table of bits, so that their texts are not moved.
    """
    rejected = stage(rejected.select("doc_id"), "rejected")
    n_words = rejected.count() * BITS_EACH // 64 + 1
    word = F.pmod(F.xxhash64("doc_id"), F.lit(n_words))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash("doc_id"), F.lit(64)))
    table = rejected.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    marked = rows.join(F.broadcast(table), word == F.col("word"), "left")
    maybe = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(~maybe).select("row.*").union(marked.where(maybe).join(rejected, "doc_id", "left_anti").select("row.*"))


def keep_good_quality(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drops the documents that the quality classifier, taught by all labels, predicts to be bad."""
    rows = _numbered(documents)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").select(F.col("doc_id").alias("own_id"), "quality")
    labels = rows.select("doc_id", F.col("row.doc_id").alias("own_id")).join(labels, "own_id").select("doc_id", "quality")
    return _without(rows, quality_scores(rows, labels, F.lit(True)).where("predicted = 0"))


def keep_one_of_each(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, the one with the smallest id; rows without an id come last."""
    rows = _numbered(documents)
    groups = stage(near_duplicates(rows).select("doc_id", "component_id", "kept"), "groups")
    several = groups.join(groups.where("not kept").select("component_id").distinct(), "component_id", "left_semi")
    members = several.join(rows.select("doc_id", F.col("row.doc_id").alias("own_id")), "doc_id")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("own_id").isNull(), "own_id", "doc_id")).alias("first"))
    return _without(rows, several.join(first.select(F.col("first.doc_id")), "doc_id", "left_anti"))


def hide_personal_data(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Replaces personal data by surrogates; see ``surrogate_key`` for the key that decides them."""
    return replace_personal_data(documents, surrogate_key()).select(*documents.columns)


def pack_sequences(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Packs the documents into sequences of 2,048 tokens."""
    return pack_documents(documents, tokenizer_file("word_bpe_49k.json"), most_words=PACKED_WORDS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the ``documents`` below ``root``; each result is written before the next reads it."""
    documents = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for _, function in STAGES:
        documents = stage(function(spark, documents, root), "corpus")
    return documents
