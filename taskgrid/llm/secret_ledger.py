"""Secret scan with an incremental ledger of blobs.

A repository's history holds the same content under many paths and versions.
Each distinct content (blob, named by its SHA-256) is scanned once for each
version of the rules. The ledger table keeps what was scanned and found; a
later run scans only the blobs it has not seen under the current rules, and
findings are joined back to every path that holds the blob.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER = "blob string, rules string, findings array<struct<kind:string,start:bigint,end:bigint>>"
FINDINGS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class SecretRule:
    """Leftmost matches of ``pattern`` that do not overlap; those whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    flags: int = 0


BASE_RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, re.IGNORECASE | re.ASCII),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 32),  # a run of hex digits is always matched whole, so shorter runs need not be tried
)

# Formats of private keys and of the tokens that code hosts, chat and payment services hand out.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    SecretRule("host_token", r"gh[opsur]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_-]{20,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("payment_key", r"[sr]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("url_password", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,100}:[^\s/:@]{3,100}@"),
)
ALL_RULES = BASE_RULES + FORMAT_RULES


def rules_version(rules: tuple[SecretRule, ...]) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def findings(text: str, rules: tuple[SecretRule, ...]) -> list[dict]:
    """Spans in code points, by start, then in the order of the rules."""
    found = []
    for place, r in enumerate(rules):
        for m in re.finditer(r.pattern, text, r.flags):
            if m.end(r.group) - m.start(r.group) >= r.least:
                found.append((m.start(), place, m.end(), r.kind))
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch], rules: tuple[SecretRule, ...]) -> Iterator[pa.RecordBatch]:
    version = rules_version(rules)
    for batch in batches:
        found = [findings(t, rules) for t in batch.column("content").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array([version] * len(found), pa.string()), pa.array(found, FINDINGS)], ["blob", "rules", "findings"])


def read_ledger(spark, path: str) -> DataFrame:
    """The ledger at ``path``; empty when no run has written it yet."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_versions(versions: DataFrame, ledger_path: str, text: str = "text", rules: tuple[SecretRule, ...] = ALL_RULES) -> DataFrame:
    """Each row of ``versions`` without its text, with ``blob`` and ``findings``.

    Blobs that the ledger lacks under these rules are scanned and appended to
    it first. A null text counts as empty and repeated rows stay repeated. A
    run that is cut short and repeated may append a blob twice; readers take
    one copy. Columns named blob or findings are replaced.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    content = F.coalesce(F.col(text), F.lit(""))
    blobs = versions.select(F.sha2(content, 256).alias("blob"), content.alias("content"))
    known = read_ledger(spark, ledger_path).where(F.col("rules") == version)
    # One copy of each blob leaves each task, so a file copied a million times is not a hot key.
    unseen = blobs.groupBy("blob").agg(F.first("content").alias("content")).join(known, "blob", "left_anti")
    unseen.mapInArrow(partial(_scan, rules=rules), LEDGER).write.mode("append").parquet(ledger_path)
    hits = (
        read_ledger(spark, ledger_path)
        .where((F.col("rules") == version) & (F.size("findings") > 0))
        .groupBy("blob").agg(F.first("findings").alias("findings"))
    )
    paths = versions.select(*[c for c in versions.columns if c not in (text, "blob", "findings")], F.sha2(content, 256).alias("blob"))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return paths.join(hits, "blob", "left").withColumn("findings", F.coalesce("findings", none))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
