"""Secret scans with an incremental ledger of text versions.

A text is a blob named by the SHA-256 digest of its bytes. The ledger, a folder of Parquet
files, records which blobs were scanned with which version of the rules and what was
found. A scan reads only blobs that the ledger lacks for the current version, adds them,
and joins all findings back to every row that holds the blob.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.fs import exists
from .stored import set_aside, stored

_LETTERS = re.IGNORECASE | re.ASCII
#: Rules in the order in which findings at one place are listed: the pattern, the group that
#: must be long enough, and its least length.
BASE_RULES: dict[str, tuple[re.Pattern, int, int]] = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          _LETTERS), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
MORE_RULES: dict[str, tuple[re.Pattern, int, int]] = {
    "private_key": (re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----"), 0, 1),
    "web_token": (re.compile(r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"), 0, 1),
}
RULES = BASE_RULES | MORE_RULES
#: Quick tests that a text must pass before a rule reads it.
_HINTS = {"assign": re.compile(r"passw|secret|token|api_?key", _LETTERS), "access": re.compile("AKIA"),
          "hex": re.compile(r"[0-9a-f]{16}"), "private_key": re.compile("PRIVATE KEY"), "web_token": re.compile("eyJ")}


def rules_version(rules: Mapping[str, tuple[re.Pattern, int, int]] = RULES) -> str:
    """A name that changes with any rule."""
    told = "\n".join(f"{kind} {p.pattern} {p.flags} {group} {least}" for kind, (p, group, least) in rules.items())
    return hashlib.sha256(told.encode()).hexdigest()[:16]


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every finding in characters, by start and then rule; a match
    whose secret is too short is passed over together with its characters."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(RULES.items()):
        if _HINTS[kind].search(text):
            found += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text)
                      if m.end(group) - m.start(group) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _scanned(blobs: DataFrame, version: str) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"blob": batch["blob"], "version": version, "findings": [
                [{"kind": kind, "start": start, "end": end} for start, end, kind in find_secrets(text)]
                for text in batch["text"]]})

    return blobs.mapInPandas(
        run, "blob binary, version string, findings array<struct<kind:string,start:long,end:long>>")


def scan_versions(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` without ``text`` but with ``findings``: an array of (kind, start, end), end exclusive,
    that is empty where nothing was found. NULL texts count as empty.

    ``ledger`` names a folder that all executors share; it is made on first use. Scanning the
    same texts again reads none of them. A run that stops before its results are committed
    leaves the ledger as it was. A column of ``docs`` named ``findings`` is replaced; others keep
    their values whatever their names.
    """
    spark, version = docs.sparkSession, rules_version()
    plain, of = set_aside(docs)
    text = F.coalesce(of.pop("text"), F.lit(""))
    rows = plain.withColumns({"text": text, "blob": F.unhex(F.sha2(text, 256))})
    texts = rows
    if exists(spark, f"{ledger}/_SUCCESS"):
        past = spark.read.parquet(ledger).where(F.col("version") == version)
        # Of rows with equal texts one is read; their blobs meet before any text is moved.
        texts = rows.join(rows.select("blob").distinct().join(past, "blob", "left_anti"), "blob", "left_semi")
    _scanned(texts.select("blob", "text").dropDuplicates(["blob"]), version).write.mode("append").parquet(ledger)
    found = spark.read.parquet(ledger).where((F.col("version") == version) & (F.size("findings") > 0))
    # Written first, so that the join gets plain shuffles on both sides and can split the rows of a very common text.
    found = stored(found.dropDuplicates(["blob"]).select("blob", "findings"), "secret-findings")
    findings = F.coalesce("findings", F.array().cast(found.schema["findings"].dataType))
    return rows.join(found, "blob", "left").select(
        *[value.alias(name) for name, value in (of | {"findings": findings}).items()])


def secret_spans(found: DataFrame) -> DataFrame:
    """Counts, digest and list of the findings of :func:`scan_versions` per row."""
    told = lambda of: F.array_join(F.transform(of, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")
    base = F.filter("findings", lambda x: x["kind"].isin(*BASE_RULES))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_RULES],
                        F.sha2(told(base), 256).alias("base_sha256"), told(F.col("findings")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, scanned with a new ledger."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return secret_spans(scan_versions(docs, new_work_dir(spark, "secret-ledger")))
