"""Secrets left in texts, and who else has the same ones.

Every text is scanned for password assignments, access keys, long hexadecimal
values, private keys and the tokens of common services. A credential copied
from a manual turns up with many owners; a real one stays with its owner. So
the found values are counted over the whole corpus by distinct repositories and
owners, and each finding is marked as live-looking or as a shared example. Only
SHA-256 hashes of the values leave the scan.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from staylens.llm.spans import count_of, of_kinds, span_text
from staylens.llm.staging import stored
from staylens.sources.tables import read_table

BASE_KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ASSIGN_CUES = ("password", "passwd", "secret", "token", "apikey", "api_key")

# Service credentials by kind: a string that must be there, and the pattern.
_SERVICES = {
    "private_key": ("PRIVATE KEY", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
    "github": ("gh", r"\bgh[pousr]_[A-Za-z0-9]{36,}\b"),
    "slack": ("xox", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    "google": ("AIza", r"\bAIza[A-Za-z0-9_-]{35}"),
    "stripe": ("_live_", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    "jwt": ("eyJ", r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    "url_login": ("://", r"://[A-Za-z0-9._~-]+:[^\s:@/]{6,}@"),
}
_SERVICE_PATTERNS = {kind: (cue, re.compile(pattern)) for kind, (cue, pattern) in _SERVICES.items()}
KINDS = (*BASE_KINDS, *_SERVICES)

_FOUND = StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()).add("value", StringType())


def find_in_text(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end (exclusive) and secret value of every finding, in order."""
    found = []
    lowered = text.lower()
    if any(cue in lowered for cue in _ASSIGN_CUES):
        found += [("assign", *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in re.finditer(r"AKIA[A-Z0-9]{14,}", text)]
    found += [("hex", *m.span(), m[0]) for m in re.finditer(r"[0-9a-f]{16,}", text)]
    for kind, (cue, pattern) in _SERVICE_PATTERNS.items():
        if cue in text:
            found += [(kind, *m.span(), m[0]) for m in pattern.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


@F.arrow_udf(ArrayType(_FOUND))
def _found(texts: pa.Array) -> pa.Array:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])
    return pa.array(
        [
            [
                {"kind": k, "start": s, "end": e, "value": hashlib.sha256(value.encode()).hexdigest()}
                for k, s, e, value in find_in_text(text.as_py() or "")
            ]
            for text in texts
        ],
        pa.list_(kind),
    )


def find_secrets(
    docs: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source", shared_by: int = 3, copied_to: int = 10
) -> DataFrame:
    """``docs`` without its text, with an array column ``secrets`` in text order.

    Each finding has its kind, start and end (code points, end exclusive), the
    SHA-256 of the secret value, the number of distinct repositories and owners
    that hold the value, and ``live``: false once ``shared_by`` owners or
    ``copied_to`` repositories hold it, even those of one owner.
    Null repositories and owners are not counted. One row per input row,
    repeated rows included; an empty or null text has an empty array. A column
    already named ``secrets`` is replaced.
    """
    others = [c for c in docs.columns if c != text]
    scanned = stored(
        docs.select(
            F.monotonically_increasing_id().alias("at"),
            F.struct(*[F.col(c) for c in others], F.lit(None).cast("boolean").alias("_")).alias("row"),
            F.col(repository).alias("repository"),
            F.col(owner).alias("owner"),
            _found(F.col(text)).alias("found"),
        ),
        "secrets",
    )
    findings = scanned.select("at", "repository", "owner", F.posexplode("found").alias("nth", "finding")).withColumn(
        "value", F.col("finding.value")
    )
    holders = [
        findings.groupBy("value", who).count().groupBy("value").agg(F.count(who).alias(name))
        for who, name in (("repository", "repositories"), ("owner", "owners"))
    ]
    live = (F.col("owners") < shared_by) & (F.col("repositories") < copied_to)
    weighed = (
        findings.join(holders[0], "value")
        .join(holders[1], "value")
        .groupBy("at")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct("nth", "finding.*", "repositories", "owners", live.alias("live"))
                )
            ).alias("found")
        )
    )
    secret = F.transform(
        F.col("weighed.found"),
        lambda s: F.struct(*[s[name].alias(name) for name in ("kind", "start", "end", "value", "repositories", "owners", "live")]),
    )
    return (
        scanned.select("at", "row")
        .join(weighed.select("at", F.struct("found").alias("weighed")), "at", "left")
        .select(*[F.col("row")[c].alias(c) for c in others if c != "secrets"], F.coalesce(secret, F.array()).alias("secrets"))
    )


def secrets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: basic findings by kind, a checksum of them, all spans, and the spans that look live."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    secrets = F.col("secrets")
    return find_secrets(docs).select(
        "doc_id",
        *[count_of(secrets, kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(span_text(of_kinds(secrets, BASE_KINDS)), 256).alias("base_sha256"),
        span_text(secrets).alias("spans"),
        span_text(F.filter(secrets, lambda s: s["live"])).alias("live_spans"),
    )
