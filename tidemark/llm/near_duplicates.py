"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document's sketch holds its smallest hashes. Documents
with equal sets are one class from the start. Inverted lists of the retained values then generate
overlaps between classes; the sketch of a pair's union estimates its similarity and drops clearly
different pairs; the full shingle sets decide the rest, and links join into components.

Two things keep long lists from growing into all pairs. A class enters only the lists of its rarest
values: similar sketches share more values than they can leave out, so they meet there, while a passage
that many documents quote is not rare. And in each list a few members are compared with all others first,
which connects most of a large group of copies. Short lists are then compared whole. Where a long list still
holds unconnected classes, the full sets of its members make finer lists, again of the rarest shingles. Each of
these is compared where its members meet, and only links that join components leave it, fewer than it has
members. A 64-bit signature tells most unrelated pairs apart before they leave a list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.dense import dense_sums
from tidemark.llm.words import mixed, shingle_hashes, text_blocks, word_hashes
from tidemark.session import stage, staged

#: Buckets in which retained values are counted to tell rare from common: 4 MB at any input size.
COUNT_BUCKETS = 1 << 20
#: Buckets in which the shingles of full sets are counted: 2 MB for each task.
SHINGLE_BUCKETS = 1 << 18
#: Signature bits in which similar documents may differ; unrelated ones differ in 32 of the 64 on average.
MOST_DIFFERING = 22
#: Members of each list that are compared with all others first.
LEADERS = 4
#: Members up to which a list of sketches is compared whole; longer ones go on with full sets.
WHOLE_LISTS = 32
#: Full sets of a list that are compared at once; longer lists are cut, and each part meets each other.
SETS_AT_ONCE = 8192
#: Bits of the table that tells which documents' full sets a round needs: 65,536 rows of 64.
FLAG_BITS = 1 << 22


@dataclass(frozen=True)
class Similarity:
    """When two documents are linked: ``100 * shared >= percent * united`` shingles of ``words`` words.

    ``retained`` is the sketch size. At 48, two documents just similar enough meet in no list, or are
    dropped by the estimate, less than once in a million pairs.
    """

    words: int = 5
    percent: int = 80
    retained: int = 48

    @property
    def least_shared(self) -> float:
        """Share of a union's sketch that two similar documents hold both, all but surely."""
        return self.percent / 100 - 0.375


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, int, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of the rows of each text block."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            hashes, bounds = shingle_hashes(*word_hashes(block), words)
            yield batch, block.first_row, [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]


def _lists(rows: list[np.ndarray]) -> pa.Array:
    values = np.concatenate([*rows, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)]).astype(np.int32), values)


def _signature(shingles: np.ndarray) -> int:
    """One bit of the smallest hash in each of 64 equal ranges of hashes."""
    ranges = shingles >> np.uint64(58)
    first = np.flatnonzero(np.diff(ranges, prepend=np.uint64(64)))
    bits = mixed(shingles[first]) & np.uint64(1)
    return int(np.bitwise_or.reduce(bits << ranges[first], initial=np.uint64(0)).view(np.int64))


def sketches(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_hash`` (of the whole set), ``signature`` and ``sketch`` of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, first, sets in _sets(batches, similarity.words):
            whole = [f"{mixed(s).sum():x}-{np.bitwise_xor.reduce(s * s):x}" if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(whole, pa.string()),
                    pa.array([_signature(s) for s in sets], pa.int64()),
                    _lists([s[: similarity.retained] for s in sets]),
                ],
                names=["doc_id", "n_shingles", "set_hash", "signature", "sketch"],
            )

    schema = "doc_id long, n_shingles long, set_hash string, signature long, sketch array<long>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def shingle_sets(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """``id`` and ``shingles``, the full set of hashes, of every document."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, first, sets in _sets(batches, similarity.words):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(sets)), _lists(sets)], names=["id", "shingles"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(full, "id long, shingles array<long>")


def _bucket(value: Column) -> Column:
    return F.pmod(value, F.lit(COUNT_BUCKETS)).cast("int")


def inverted_lists(classes: DataFrame, similarity: Similarity) -> DataFrame:
    """Lists of two classes or more: ``value``, ``id``, ``n`` (shingles), ``signature``, ``place`` (0 to 1),
    ``members`` and ``component``.

    How often a value is retained is counted per bucket of values, a table of fixed size. Only buckets well
    above the mean matter: any order that all classes share gives the same links, and rare first gives the
    shortest lists.
    """
    retained = classes.select(F.explode("sketch").alias("value"))
    mean = (classes.agg(F.sum(F.size("sketch"))).first()[0] or 0) / COUNT_BUCKETS
    common = retained.groupBy(_bucket(F.col("value")).alias("bucket")).count()
    counts = np.zeros(COUNT_BUCKETS, np.int32)
    for bucket, count in common.where(F.col("count") > 1 + mean + 4 * mean**0.5).toLocalIterator():
        counts[bucket] = min(count, 2**31 - 1)
    shared = classes.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for row in batch.column("sketch"):
                values = row.values.to_numpy()
                n = len(values) - int(len(values) * similarity.least_shared) + 1
                order = np.lexsort((values, shared.value[values % COUNT_BUCKETS]))
                kept.append(values[order[:n]].view(np.uint64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], _lists(kept)], names=["id", "n", "signature", "values"])

    postings = (
        classes.select("id", F.col("n_shingles").alias("n"), "signature", "sketch")
        .mapInArrow(rarest, "id long, n long, signature long, values array<long>")
        .select("id", "n", "signature", F.explode("values").alias("value"))
    )
    lengths = postings.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    return postings.join(lengths, "value").select("*", place.alias("place"), F.col("id").alias("component"))


def links_by_full_sets(lists: DataFrame, documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Links ``a`` and ``b`` that join all similar classes of ``lists``, found by the rarest shingles of their full sets.

    Two similar sets can't differ in more than their ``n - least + 1`` rarest shingles, ``least`` being what
    a set of ``n`` has to share, so they are sure to meet in the list of one of these. How rare a shingle is, is told
    by counts per bucket of shingles; any order that all sets share gives the same links.
    """
    classes = lists.select("id", "component").distinct()
    with staged(shingle_sets(_mostly_in(documents, classes.select("id")), similarity), "sets") as sets:
        postings = stage(_rarest_shingles(sets, similarity).distinct().join(classes, "id"), "postings")
        finer = postings.groupBy("value").agg(
            F.count("*").alias("members"),
            F.bit_xor(F.xxhash64("id")).alias("who"),
            F.min("component").alias("first"),
            F.max("component").alias("last"),
        )
        # Lists of the very same members have the same links.
        finer = finer.where("first < last").groupBy("members", "who").agg(F.min("value").alias("value")).drop("who")
        return stage(_joining_links(postings.join(finer, "value").join(sets.where(F.size("shingles") > 0), "id"), similarity), "links")


def _joining_links(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Links between components within each list (``value``) of ``members``, compared by their ``shingles``."""
    parts = F.ceil(F.col("members") / SETS_AT_ONCE)
    own = F.pmod(F.xxhash64("id"), parts)
    met = members.select("value", "id", "component", "shingles", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))

    def compare(rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        a, b = joining_pairs(rows["shingles"].combine_chunks(), rows["component"].to_numpy(), similarity.percent)
        return pa.table({"a": ids[a], "b": ids[b]})

    return met.groupBy("value", F.least("own", "other"), F.greatest("own", "other")).applyInArrow(compare, "a long, b long")


def joining_pairs(sets: pa.ListArray, components: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of similar ``sets``, a pair for each two ``components`` that one of them joins; at most one less than sets."""
    bounds = sets.offsets.to_numpy() - sets.offsets[0].as_py()
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    sizes, marked = np.diff(bounds), np.zeros(len(codes), bool)
    _, joined, n = np.unique(components, return_inverse=True, return_counts=True)
    found = [], []
    # Of two components, at most one is the largest.
    for a in np.flatnonzero(joined != n.argmax()):
        own = codes[bounds[a] : bounds[a + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[codes], bounds[:-1], dtype=np.int64)
        marked[own] = False
        similar = np.flatnonzero((shared * 100 >= (sizes + sizes[a] - shared) * percent) & (joined != joined[a]))
        others, first = np.unique(joined[similar], return_index=True)
        if len(others):
            found[0].extend([a] * len(others))
            found[1].extend(similar[first])
            joined[np.isin(joined, others)] = joined[a]
    return np.array(found[0], np.int64), np.array(found[1], np.int64)


def _rarest_shingles(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """``id`` and ``value`` of the shingles that list each of the ``sets``."""
    counts = dense_sums(sets, SHINGLE_BUCKETS, _count_shingles)
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, kept = batch.column("id").to_numpy(), [np.zeros(0, np.int64)]
            for row in batch.column("shingles"):
                values = row.values.to_numpy()
                n = len(values) - -(-len(values) * similarity.percent // 100) + 1
                kept.append(values[np.lexsort((values, shared.value[values % SHINGLE_BUCKETS]))[:n]])
            sizes = [len(k) for k in kept[1:]]
            yield pa.RecordBatch.from_pydict({"id": np.repeat(ids, sizes), "value": np.concatenate(kept)})

    return sets.where("id is not null").mapInArrow(rarest, "id long, value long")


def _count_shingles(total: np.ndarray, batch: pa.RecordBatch) -> None:
    total += np.bincount(batch.column("shingles").flatten().to_numpy() % SHINGLE_BUCKETS, minlength=SHINGLE_BUCKETS)


def _estimate(a: Column, b: Column, retained: int) -> Column:
    """Share of the smallest values of a pair's union that both sketches hold."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, retained)
    return F.size(F.array_intersect(F.array_intersect(union, a), b)) / F.size(union)


def _pairs(lists: DataFrame, since: int, until: int, similarity: Similarity) -> DataFrame:
    """Pairs of unconnected classes in which one is among members ``since`` to ``until`` of a list."""
    turn = F.col("place") * F.col("members")
    leaders = lists.where((turn >= since) & (turn < until)).select(
        "value", F.struct("place", "id").alias("order"), *[F.col(c).alias(f"{c}_a") for c in ("id", "n", "signature", "component")]
    )
    return (
        leaders.join(lists, "value")
        .where(F.col("order") < F.struct("place", "id"))
        .where("component <> component_a")
        .where(F.bit_count(F.col("signature").bitwiseXOR(F.col("signature_a"))) <= MOST_DIFFERING)
        .where(F.least("n", "n_a") * 100 >= F.greatest("n", "n_a") * similarity.percent)
        .select(F.least("id", "id_a").alias("a"), F.greatest("id", "id_a").alias("b"))
        .distinct()
    )


def _side(df: DataFrame, name: str, value: str) -> DataFrame:
    return df.select(F.col("id").alias(name), F.col(value).alias(f"{value}_{name}"))


def _likely(pairs: DataFrame, classes: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs whose sketches don't rule out that they are similar."""
    both = pairs.join(_side(classes, "a", "sketch"), "a").join(_side(classes, "b", "sketch"), "b")
    estimate = _estimate(F.col("sketch_a"), F.col("sketch_b"), similarity.retained)
    return both.where(estimate >= similarity.least_shared).select("a", "b")


def _flag(id_: Column) -> tuple[Column, Column]:
    """Row and bit of an id in the flag table."""
    at = F.pmod(F.xxhash64(id_), F.lit(FLAG_BITS))
    return (at / 64).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))


def _mostly_in(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is in ``ids``, and a few others, found without moving their texts."""
    row, bit = _flag(F.col("id"))
    flags = ids.groupBy(row.alias("flag_row")).agg(F.bit_or(bit).alias("flags"))
    row, bit = _flag(F.col("doc_id").cast("long"))
    return documents.select("doc_id", "text").join(F.broadcast(flags), row == F.col("flag_row")).where(
        F.col("flags").bitwiseAND(bit) != 0
    )


def _connected(pairs: DataFrame, documents: DataFrame, similarity: Similarity, components: DataFrame | None) -> DataFrame:
    """``components`` joined further by the pairs that are similar by their full sets."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    united = F.size("shingles_a") + F.size("shingles_b") - shared
    with staged(shingle_sets(_mostly_in(documents, ids), similarity), "sets") as sets:
        links = (
            pairs.join(_side(sets, "b", "shingles"), "b")
            .join(_side(sets, "a", "shingles"), "a")
            .where(shared * 100 >= united * similarity.percent)
            .select("a", "b")
        )
        return connected_components(links if components is None else links.union(components))


def _unfinished(lists: DataFrame, until: int, components: DataFrame | None) -> DataFrame | None:
    """Lists with members beyond ``until`` that are not all connected; None if there are none."""
    lists = lists.drop("component").where(F.col("members") > until).withColumn("component", F.col("id"))
    if components is not None:
        known = components.withColumnRenamed("component", "root")
        lists = lists.join(known, "id", "left").withColumn("component", F.coalesce("root", "id")).drop("root")
    ends = lists.groupBy("value").agg(F.min("component").alias("first"), F.max("component").alias("last"))
    lists = stage(lists.join(ends.where("first < last").select("value"), "value", "left_semi"), "lists")
    return None if lists.isEmpty() else lists


def near_duplicates(documents: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Groups of near-duplicates among ``documents`` (``doc_id``, ``text``; other columns are ignored).

    Returns a row per document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id it is linked with,
    over any number of links, itself included) and ``kept`` (it is that document). Texts without words,
    null ones included, and rows without an id are linked with nothing and kept. Rows that repeat an id
    count as one document and are each returned.
    """
    every = stage(sketches(documents, similarity), "sketches")
    linked = every.where("set_hash is not null and doc_id is not null")
    classes = stage(
        linked.groupBy("set_hash", "n_shingles")
        .agg(F.min(F.struct("doc_id", "signature", "sketch")).alias("first"))
        .select("set_hash", "n_shingles", F.col("first.doc_id").alias("id"), "first.signature", "first.sketch"),
        "classes",
    )
    lists, components = stage(inverted_lists(classes, similarity), "lists"), None
    for since, until in ((0, LEADERS), (LEADERS, WHOLE_LISTS)):
        compared = lists if since == 0 else lists.where(F.col("members") <= until)
        pairs = stage(_likely(_pairs(compared, since, until, similarity), classes, similarity), "pairs")
        if not pairs.isEmpty():
            components = _connected(pairs, documents, similarity, components)
        lists = _unfinished(lists, until, components)
        if lists is None:
            break
    else:
        links = links_by_full_sets(lists, documents, similarity)
        components = connected_components(links if components is None else links.union(components))

    roots = classes.select("set_hash", "n_shingles", "id")
    if components is not None:
        roots = roots.join(components, "id", "left").select(
            "set_hash", "n_shingles", F.coalesce("component", "id").alias("id")
        )
    component = F.coalesce("id", "doc_id")
    return every.join(roots, ["set_hash", "n_shingles"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
