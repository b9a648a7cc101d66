"""A keyed table in hash buckets, with a manifest for each version.

A version is a row of the Parquet log ``<root>/_log``: it names, for every bucket, the version that last wrote
it, below ``<root>/v=<version>/bucket=<bucket>``.  A commit writes only the buckets whose rows changed, so its cost
follows the change and not the table.  It is logged after its buckets are complete, so readers never see half a
table; a batch that is replayed writes its own folder again and logs it again, which changes nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tidemark.session import remove_made

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("homes", T.ArrayType(T.LongType())),  # per bucket, the version that holds it; null if empty
    T.StructField("cursor", T.StringType()),
    T.StructField("snap_seq", T.LongType()),  # generation that the version applied, if any
    T.StructField("hashed_by", T.StringType()),  # function that deals keys into buckets; null: xxhash64
])
# Rows of one bucket when a table is first written, and the fewest buckets.
BUCKET_ROWS = 100_000
FEWEST_BUCKETS = 16


@dataclass(frozen=True)
class Version:
    """One committed version: which version holds each bucket, and the sync cursor that goes with it."""
    number: int
    homes: tuple[int | None, ...]
    cursor: str | None = None
    snap_seq: int | None = None
    hashed_by: str | None = None


class TableVersions:
    """The versions of one table, written by one stream at a time.

    The last commit made through this object is remembered, so a running
    stream finds its current table without reading the log; the log is read
    when the stream starts or restarts, or when an older version is asked for.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = schema.fieldNames()[0]
        self._last: Version | None = None
        self._recent: list[Version] = []            # used or committed by this object
        self._made: set[tuple[int, int]] = set()    # (version, bucket) folders that this object wrote

    @property
    def _log(self) -> str:
        return f"{self.root}/_log"

    def _entries(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self._log)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":  # no version committed yet
                return None
            raise

    def find(self, before: int | None = None) -> Version | None:
        """The newest committed version older than ``before``."""
        if self._last is not None and (before is None or self._last.number < before):
            return self._last
        log = self._entries()
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("version") < before)
        row = log.orderBy(F.col("version").desc()).limit(1).first()
        if row is None:
            return None
        version = Version(row.version, tuple(row.homes), row.cursor, row.snap_seq, row.hashed_by)
        self._recent.append(version)
        return version

    def read(self, version: Version, buckets: Iterable[int] | None = None) -> DataFrame:
        """The rows of ``version``, or only those of some buckets."""
        wanted = range(len(version.homes)) if buckets is None else buckets
        paths = [f"{self.root}/v={version.homes[b]}/bucket={b}" for b in wanted if version.homes[b] is not None]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def latest(self, before: int | None = None) -> tuple[DataFrame | None, str | None]:
        """The table of the newest version older than ``before``, and its cursor."""
        version = self.find(before)
        return (None, None) if version is None else (self.read(version), version.cursor)

    def last_generation(self, before: int) -> tuple[Version | None, str | None]:
        """The last version older than ``before`` that applied the newest snapshot generation, and the cursor
        that preceded that generation."""
        log = self._entries()
        if log is None:
            return None, None
        applied = log.where((F.col("version") < before) & F.col("snap_seq").isNotNull())
        row = applied.orderBy(F.desc("snap_seq"), F.desc("version")).limit(1).first()
        if row is None:
            return None, None
        first = applied.where(F.col("snap_seq") == row.snap_seq).agg(F.min("version")).first()[0]
        preceding = log.where(F.col("version") < first).agg(F.max_by("cursor", "version")).first()[0]
        return Version(row.version, tuple(row.homes), row.cursor, row.snap_seq, row.hashed_by), preceding

    def _bucket(self, n_buckets: int, hashed_by: str | None) -> Column:
        return F.pmod(F.call_function(hashed_by or "xxhash64", F.col(self.key)), F.lit(n_buckets)).cast("int")

    def dealt(self, version: Version, rows: DataFrame) -> DataFrame:
        """``rows`` with one partition for each bucket of ``version``, as ``hash`` is what Spark partitions by.

        A join of two such tables on the key needs no further shuffle, and its result none before it is committed.
        """
        return rows.repartition(len(version.homes), self.key)

    def buckets_of(self, version: Version, *keyed: DataFrame) -> list[int]:
        """The buckets of ``version`` that hold or would hold the keys of the given rows."""
        found = set()
        for rows in keyed:
            bucket = self._bucket(len(version.homes), version.hashed_by).alias("bucket")
            found |= {r.bucket for r in rows.select(bucket).distinct().collect()}
        return sorted(found)

    def commit(self, number: int, table: DataFrame, cursor: str | None = None, snap_seq: int | None = None,
               base: Version | None = None, buckets: list[int] | None = None, dealt: bool = False) -> Version:
        """Write a version and log it.

        ``table`` is the whole table, or, with ``base``, all rows of the ``buckets`` that differ from ``base``.
        ``dealt`` tells that its partitions are those of :meth:`dealt`.
        """
        if base is None:
            homes = [None] * max(FEWEST_BUCKETS, table.count() // BUCKET_ROWS)
            buckets = list(range(len(homes)))
        else:
            homes = list(base.homes)
        hashed_by = "hash" if base is None else base.hashed_by
        for bucket in buckets:
            homes[bucket] = None
        if buckets:
            path = f"{self.root}/v={number}"
            rows = table.withColumn("bucket", self._bucket(len(homes), hashed_by))
            if not (dealt and hashed_by == "hash"):
                rows = rows.repartition("bucket")
            rows.write.mode("overwrite").partitionBy("bucket").parquet(path)
            files = self.spark.read.schema(self.schema).parquet(path).inputFiles()  # none if the table is empty
            written = {int(b) for f in files for b in re.findall(r"/bucket=(\d+)/", f)}
            for bucket in written:
                homes[bucket] = number
            self._made |= {(number, bucket) for bucket in written}
        version = Version(number, tuple(homes), cursor, snap_seq, hashed_by)
        entry = self.spark.createDataFrame([(number, homes, cursor, snap_seq, hashed_by)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._log)
        self._recent.append(version)
        if self._last is None or number >= self._last.number:
            self._last = version
        return version

    def forget(self, before: int) -> int:
        """Remove the buckets that only versions older than ``before`` use, and return how many.

        Only buckets that this object wrote itself are removed, so what an earlier run left stays.
        """
        self._recent = [v for v in self._recent if v.number >= before]
        used = {(home, bucket) for v in self._recent for bucket, home in enumerate(v.homes)}
        unused = self._made - used
        for version, bucket in unused:
            remove_made(self.spark, f"{self.root}/v={version}/bucket={bucket}")
        self._made &= used
        return len(unused)
