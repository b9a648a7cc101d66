"""Secret scans over an incremental ledger of contents.

Every version of every file is addressed by the hash of its content. The ledger remembers which pairs
of content and rule version have been scanned, and what was found; a run scans only pairs it has not
seen, each content once however many paths hold it, and joins the findings back to all paths.

Positions come from splitting a text at a rule's pattern: the pieces between matches and the matches
themselves alternate, so their running lengths are the offsets.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import scratch_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: Java pattern, and how long ``group`` of a match must be to count.

    ``hint`` is text that every match holds; texts without it skip the pattern. Raising ``version``
    has known contents scanned again for this rule.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    hint: str = ""
    version: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20, hint="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}", least=24),
)

#: Further kinds: personal access tokens, chat tokens, signed web tokens, private key blocks.
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}", hint="gh"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}", hint="xox"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", hint="eyJ"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", hint="PRIVATE KEY-----"),
)

RULES = BASE_RULES + MORE_RULES

SCANNED = "blob string, rule string"
FINDINGS = "blob string, rule string, kind string, start long, end long"


@dataclass(frozen=True)
class Ledger:
    """Tables of earlier runs: pairs of content and rule scanned so far, and findings."""

    scanned: tuple[str, ...] = ()
    findings: tuple[str, ...] = ()

    @classmethod
    def below(cls, spark: SparkSession, folder: str) -> Ledger:
        """What finished runs have left below ``folder``; runs that broke off don't count."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*/scanned/_SUCCESS")
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
        runs = sorted(str(status.getPath().getParent().getParent()) for status in found)
        return cls(tuple(f"{run}/scanned" for run in runs), tuple(f"{run}/findings" for run in runs))

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        def table(paths: tuple[str, ...], schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

        return table(self.scanned, SCANNED), table(self.findings, FINDINGS)


def _rule_id(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def _matches(rule: Rule, text: Column) -> Column:
    """Array of (gap before the match, match length, whether it is long enough)."""
    def extracted(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))

    long_enough = F.arrays_zip(
        F.slice(F.split(text, rule.pattern, -1), 1, F.size(extracted(0))).alias("gap"),
        extracted(0).alias("match"),
        extracted(rule.group).alias("part"),
    )
    spans = F.transform(
        long_enough,
        lambda m: F.struct(
            F.length(m["gap"]).alias("gap"),
            F.length(m["match"]).alias("size"),
            (F.length(m["part"]) >= rule.least).alias("counts"),
        ),
    )
    present = text.rlike(rule.pattern)
    return F.when(F.contains(text, F.lit(rule.hint)) & present if rule.hint else present, spans)


def scan_contents(contents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings (``blob``, ``rule``, ``kind``, ``start``, ``end``) in distinct ``contents`` (``blob``, ``text``, ``todo``).

    ``todo`` lists the rule ids to apply. Offsets are code points, ``end`` exclusive; matches of one
    kind don't overlap and are taken from the left.
    """
    per_rule = F.array(
        *[
            F.struct(
                F.lit(_rule_id(r)).alias("rule"),
                F.lit(r.kind).alias("kind"),
                F.when(F.array_contains("todo", _rule_id(r)), _matches(r, F.col("text"))).alias("spans"),
            )
            for r in rules
        ]
    )
    along = Window.partitionBy("blob", "kind").orderBy("i")
    return (
        contents.select("blob", F.inline(F.filter(per_rule, lambda x: x["spans"].isNotNull())))
        .select("blob", "rule", "kind", F.posexplode("spans").alias("i", "span"))
        .select("blob", "rule", "kind", "i", "span.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(along).cast("long"))
        .where("counts")
        .select("blob", "rule", "kind", (F.col("end") - F.col("size")).alias("start"), "end")
    )


def update_ledger(
    versions: DataFrame, ledger: Ledger = Ledger(), rules: tuple[Rule, ...] = RULES, folder: str | None = None
) -> Ledger:
    """Scans what ``versions`` (``blob``, ``text``) hold that ``ledger`` has not seen.

    New pairs and findings are written below ``folder``, or else ``spark.checkpoint.dir``, findings first, so a
    run that breaks off is simply done again. Returns the ledger with the new folders.
    """
    spark = versions.sparkSession
    known = ledger.read(spark)[0].groupBy("blob").agg(F.collect_set("rule").alias("known"))
    every = F.array(*[F.lit(_rule_id(r)) for r in rules])
    unseen = versions.dropDuplicates(["blob"])
    if ledger.scanned:
        unseen = unseen.join(known, "blob", "left")
        every = F.array_except(every, F.coalesce("known", F.array().cast("array<string>")))
    unseen = unseen.withColumn("todo", every).where(F.size("todo") > 0)

    folder = f"{folder.rstrip('/')}/{uuid.uuid4().hex}" if folder else scratch_path(spark, "secret-ledger")
    scan_contents(unseen, rules).write.parquet(f"{folder}/findings")
    pairs = versions.select("blob").distinct().withColumn("rule", F.explode(F.array(*[F.lit(_rule_id(r)) for r in rules])))
    if ledger.scanned:
        pairs = pairs.join(ledger.read(spark)[0], ["blob", "rule"], "left_anti")
    pairs.write.parquet(f"{folder}/scanned")
    return Ledger((*ledger.scanned, f"{folder}/scanned"), (*ledger.findings, f"{folder}/findings"))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of spans in order, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(documents: DataFrame, ledger_folder: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of every row of ``documents`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``, ``base_sha256`` (hash of the
    spans of these three kinds, listed as ``kind:start:end`` by start and then kind) and ``spans`` (those of
    all kinds, listed alike). Null texts count as empty; rows that repeat are each returned.

    With a ``ledger_folder``, which has to be shared by all executors, contents that an earlier run has scanned by
    the same version of a rule are not scanned again, and this run's findings are left there for the next one.
    """
    spark = documents.sparkSession
    ledger = Ledger.below(spark, ledger_folder) if ledger_folder else Ledger()
    addressed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "blob", F.sha2("text", 256)
    )
    every = update_ledger(addressed.select("blob", "text"), ledger, rules, ledger_folder).read(spark)[1]
    findings = every.where(F.col("rule").isin([_rule_id(r) for r in rules]))
    order = reduce(lambda c, r: c.when(F.col("kind") == r[1].kind, r[0]), enumerate(rules), F)
    base_kinds = [r.kind for r in BASE_RULES]
    per_blob = (
        findings.drop("rule").distinct()
        .groupBy(F.col("blob").alias("found"))
        .agg(F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "kind", "end"))).alias("all"))
        .withColumn("base", F.filter("all", lambda s: s["kind"].isin(base_kinds)))
        .select(
            "found",
            *[_count(F.col("base"), k).alias(f"n_{k}") for k in base_kinds],
            _listed(F.col("base")).alias("base"),
            _listed(F.col("all")).alias("spans"),
        )
    )
    joined = addressed.select("doc_id", "blob").join(per_blob, F.col("blob") == F.col("found"), "left")
    return joined.select(
        "doc_id",
        *[F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in base_kinds],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )
