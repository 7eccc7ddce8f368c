"""Secret scanning over every version of every document, each distinct text once.

Texts are addressed by their SHA-256. A ledger in the shared folder remembers which rules, at
which version, have read which text and what they found. A scan reads only texts and rule
versions that the ledger lacks, adds them, and joins the findings back to all documents that
hold the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.common import record_batches
from emporium.session import fresh_location
from emporium.sources.files import Files


class Rule(NamedTuple):
    """A pattern with the literals (lower case) one of which any match must hold."""

    kind: str
    version: int
    pattern: str
    ignore_case: bool = False
    least: int = 0        # characters the measured group must have
    group: int = 0
    hints: tuple[bytes, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


BASE_KINDS = ("assign", "access", "hex")
# The further kinds follow the published formats of private key files and vendors' tokens.
RULES = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
         r"([A-Za-z0-9+/_.=-]+)", True, 12, 2, (b"passw", b"secret", b"token", b"api")),
    Rule("access", 1, r"AKIA[A-Z0-9]+", least=18, hints=(b"akia",)),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", hints=(b"private key",)),
    Rule("github", 1, r"\bgh[pousr]_[A-Za-z0-9]{36,}", hints=(b"gh",)),
    Rule("slack", 1, r"\bxox[abprs]-[A-Za-z0-9-]{20,}", hints=(b"xox",)),
    Rule("google", 1, r"\bAIza[A-Za-z0-9_-]{35}", hints=(b"aiza",)),
    Rule("jwt", 1, r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}",
         hints=(b"eyj",)),
)
_SPAN = pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64()),
                   ("kind", pa.string())])
_LEDGER = "blob string, rules array<string>, " \
          "spans array<struct<start:bigint,rank:int,end:bigint,kind:string>>"


def find_secrets(text: str, rules=RULES) -> list[tuple[int, int, int, str]]:
    """(start, rank of the kind, end, kind) of every finding, in code points, sorted."""
    lowered = text.encode("utf-8", "replace").lower()
    found = []
    for rank, rule in enumerate(RULES):
        if rule not in rules or rule.hints and not any(hint in lowered for hint in rule.hints):
            continue
        flags = re.ASCII | (re.IGNORECASE if rule.ignore_case else 0)
        for match in re.finditer(rule.pattern, text, flags):
            if match.end(rule.group) - match.start(rule.group) >= rule.least:
                found.append((match.start(), rank, match.end(), rule.kind))
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("blob", pa.string()), ("rules", pa.list_(pa.string())),
                        ("spans", pa.list_(_SPAN))])
    by_name = {rule.name: rule for rule in RULES}
    keys = [field.name for field in _SPAN]

    def rows():
        for batch in batches:
            for blob, text, names in zip(*[c.to_pylist() for c in batch.columns]):
                spans = find_secrets(text, [by_name[name] for name in names])
                yield blob, names, [dict(zip(keys, span)) for span in spans]

    yield from record_batches(rows(), schema, 2048)


class BlobLedger:
    """What has been scanned and found so far, in a folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def entries(self) -> DataFrame:
        if Files(self.spark).exists(self.path):
            return self.spark.read.schema(_LEDGER).parquet(self.path)
        return self.spark.createDataFrame([], _LEDGER)

    def scan(self, docs: DataFrame) -> int:
        """Scan the texts of ``docs`` that some current rule has not read; returns their number."""
        current = F.array(*[F.lit(rule.name) for rule in RULES])
        blobs = docs.select(blob_of(docs["text"]).alias("blob"),
                            F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
        if Files(self.spark).exists(self.path):
            seen = self.entries().select("blob", F.explode("rules").alias("rule")).groupBy(
                "blob").agg(F.collect_set("rule").alias("seen"))
            blobs = blobs.join(seen, "blob", "left").withColumn(
                "rules", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>"))))
            blobs = blobs.where(F.size("rules") > 0)
        else:
            blobs = blobs.withColumn("rules", current)
        fresh = blobs.select("blob", "text", "rules").dropDuplicates(["blob"])
        before = self.entries().count()
        fresh.mapInArrow(_scan, _LEDGER).write.mode("append").parquet(self.path)
        return self.entries().count() - before

    def findings(self) -> DataFrame:
        """``blob`` and its sorted ``spans`` under the current rules, where there are any."""
        current = F.array(*[F.lit(rule.name) for rule in RULES])
        return self.entries().where(F.size("spans") > 0).select(
            "blob", F.explode("spans").alias("span"), "rules").where(
            F.exists("rules", lambda name: F.array_contains(current, name)
                     & (F.substring_index(name, "/", 1) == F.col("span.kind")))).groupBy(
            "blob").agg(F.array_sort(F.collect_set("span")).alias("spans"))


def blob_of(text: Column) -> Column:
    """The address of a text; a null text is an empty one."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def scan_documents(docs: DataFrame, ledger: BlobLedger | None = None) -> DataFrame:
    """``doc_id``, ``blob`` and ``spans`` for every row of ``docs``.

    Without a ledger a new one is opened in the scratch folder. Null texts count as empty.
    Repeated rows, several texts under one ``doc_id`` and null ids each keep a row of their own.
    Further columns play no part.
    """
    spark = docs.sparkSession
    ledger = ledger or BlobLedger(spark, fresh_location(spark, "secret-ledger"))
    ledger.scan(docs)
    paths = docs.select("doc_id", blob_of(docs["text"]).alias("blob"))
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")
    return paths.join(ledger.findings(), "blob", "left").withColumn(
        "spans", F.coalesce("spans", none))


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document of ``folder``."""
    found = scan_documents(spark.read.parquet(f"{folder}/documents.parquet"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(spans_text(of(*BASE_KINDS)), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
