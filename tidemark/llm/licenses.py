"""License scans by diagonal voting.

Every k-word gram of every text is hashed and joined to the positions where the license templates
hold the same gram. A hit at text position ``p`` and template position ``t`` votes for the diagonal
``p - t``: the place in the text where the template would begin. Votes are counted per diagonal,
neighbouring diagonals (words put in or left out) are merged, and a place counts when enough of the
template's grams are found there.

Templates are constants of this module, so the broadcast side has a fixed size and texts are never
shuffled: only hits leave the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import ascii_lower, constant_rows

#: Words are runs of digits, lower-case ASCII letters and anything beyond ASCII. Naming these characters is
#: several times faster than excluding all others.
WORD = r"[a-z0-9\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class Template:
    """Words of a license under a label.

    ``gram`` words are hashed together. ``slack`` is how many words may be put in or left out
    between two parts of one place, ``coverage`` the share of grams that a place must hold.
    """

    label: str
    words: str
    gram: int = 4
    slack: int = 3
    coverage: float = 0.6


def phrase(label: str, words: str) -> Template:
    """A short template whose words must stand consecutively."""
    return Template(label, words, gram=2, slack=0, coverage=1.0)


PHRASES = (
    phrase("cc-by", "cc by"),
    phrase("gpl", "general public license"),
    phrase("reserved", "all rights reserved"),
)

NOTICES = (
    Template("apache", "licensed under the apache license version 2 0"),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software"
        " and associated documentation files the software to deal in the software without restriction",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted"
        " provided that the following conditions are met",
    ),
    Template(
        "mpl",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
    ),
)


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _paired(items: Column, step: int) -> Column:
    """Hash of each item with the one ``step`` further on."""
    n = F.greatest(F.size(items) - step, F.lit(0))
    return F.zip_with(F.slice(items, 1, n), F.slice(items, 1 + step, n), lambda a, b: F.xxhash64(a, b))


def _grams(df: DataFrame) -> DataFrame:
    """Adds ``pairs`` and ``fours``: hashes of all runs of two and of four words."""
    return df.withColumn("pairs", _paired(F.col("words"), 1)).withColumn("fours", _paired(F.col("pairs"), 2))


def template_positions(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """One row per gram of each template."""
    rows = [
        F.struct(
            F.lit(i).alias("template"),
            F.lit(t.gram).alias("gram"),
            F.split(F.lit(t.words), " ").alias("words"),
        )
        for i, t in enumerate(templates)
    ]
    grams = F.when(F.col("gram") == 2, F.col("pairs")).otherwise(F.col("fours"))
    return (
        _grams(spark.range(1).select(constant_rows(*rows)))
        .select("template", "gram", "words", F.posexplode(grams).alias("t", "hash"))
        .select("template", "gram", "t", "hash", F.slice("words", F.col("t") + 1, F.col("gram")).alias("expected"))
    )


def license_places(
    texts: DataFrame, keys: list[str], templates: tuple[Template, ...] = PHRASES + NOTICES
) -> DataFrame:
    """Places where templates stand in ``texts`` (columns ``keys`` and ``text``).

    Returns the keys, ``template`` (its index), ``label``, ``start_word`` and ``end_word`` (exclusive,
    words from 0) and ``score``, the share of the template's grams found. Null texts count as empty and
    have no places. Rows that are equal in keys and text are one row.
    """
    grams = _grams(texts.select(*keys, words_of(F.col("text")).alias("words")))
    positions = template_positions(texts.sparkSession, templates)
    n_pairs = F.size("pairs")
    every = (
        grams.select(*keys, "words", n_pairs.alias("n"), F.posexplode(F.concat("pairs", "fours")).alias("i", "hash"))
        .withColumn("p", F.when(F.col("i") < F.col("n"), F.col("i")).otherwise(F.col("i") - F.col("n")))
    )
    hits = every.join(F.broadcast(positions), "hash").where(
        F.slice("words", F.col("p") + 1, F.col("gram")) == F.col("expected")
    )
    diagonals = hits.groupBy(*keys, "template", (F.col("p") - F.col("t")).alias("diagonal")).agg(
        F.collect_set("t").alias("found"),
        F.min("p").alias("start_word"),
        F.max(F.col("p") + F.col("gram")).alias("end_word"),
    )
    return _merge_diagonals(diagonals, keys, templates)


def _merge_diagonals(diagonals: DataFrame, keys: list[str], templates: tuple[Template, ...]) -> DataFrame:
    def of(value) -> Column:
        return F.element_at(F.array(*[F.lit(value(t)) for t in templates]), F.col("template") + 1)

    along = Window.partitionBy(*keys, "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > of(lambda t: t.slack)
    merged = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("place", F.sum("apart").over(along))
        .groupBy(*keys, "template", "place")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n_found"),
            F.min("start_word").alias("start_word"),
            F.max("end_word").alias("end_word"),
        )
    )
    score = F.col("n_found") / of(lambda t: len(t.words.split()) - t.gram + 1)
    return merged.withColumn("score", score).where(F.col("score") >= of(lambda t: t.coverage)).select(
        *keys, "template", of(lambda t: t.label).alias("label"), "start_word", "end_word", "score"
    )


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(labels), ",")


def scan_licenses(documents: DataFrame) -> DataFrame:
    """License report of every row of ``documents`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the phrases), ``first_word`` and ``last_word``
    (smallest and largest start of those places, else null), ``base_labels``, ``labels`` (those of the
    notices too; distinct, sorted, comma-joined), ``score`` (of the best place, 0 without any) and
    ``n_places``. A null or empty text has no words and no labels; repeated rows are each returned.
    """
    texts = documents.select("doc_id", "text").withColumn("text_hash", F.xxhash64("text"))
    base = F.col("template") < len(PHRASES)
    found = (
        license_places(texts, ["doc_id", "text_hash"])
        .groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
        .agg(
            F.count(F.when(base, 1)).alias("n_base"),
            F.min(F.when(base, F.col("start_word"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("start_word"))).cast("long").alias("last_word"),
            _joined(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
            _joined(F.collect_set("label")).alias("labels"),
            F.max("score").alias("score"),
            F.count("*").alias("n_places"),
        )
    )
    counted = texts.select("doc_id", "text_hash", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return counted.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")],
        F.coalesce("score", F.lit(0.0)).alias("score"),
        F.coalesce("n_places", F.lit(0)).alias("n_places"),
    )
