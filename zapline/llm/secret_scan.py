"""Finds secrets in every version of a text, scanning each distinct content once for each set of rules.

A ledger in shared storage has one row for each scanned content and rule
version.  A run hashes all texts, scans only contents that the ledger lacks,
appends them, and joins the findings back to every text with that content.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir, stored
from .rows import map_columns, read_documents, text_bytes

#: Kinds in the order in which spans at one place are listed: pattern, the group that is measured, its least length.
RULES = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "private_key": (r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----", 0, 1),
    "web_token": (r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 1),
    "code_host_token": (r"gh[oprsu]_[A-Za-z0-9]{36,}", 0, 1),
}
BASE_KINDS = ["assign", "access", "hex"]
RULE_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]
SPANS = "array<struct<kind: string, start: int, end: int>>"
LEDGER_SCHEMA = f"blob string, rules string, spans {SPANS}"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then by kind as listed in RULES."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(RULES.items()):
        for match in re.finditer(pattern, text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), rank, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def scan(docs: DataFrame, ledger_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, blob, spans) for every row of ``docs``, reusing and extending the ledger at ``ledger_path``.

    Null texts count as empty ones and have no spans; so does a null id.
    Repeated rows are kept.  Other columns are ignored.  A run that stops
    before its append has ended leaves the ledger as it was.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("version_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    versions = stored(texts.select("version_id", F.sha2(text_bytes(F.col("text")), 256).alias("blob")), "versions")
    done = _ledger(spark, ledger_path).where(F.col("rules") == RULE_VERSION)
    unseen = versions.groupBy("blob").agg(F.min("version_id").alias("version_id")).join(done.select("blob"), "blob", "left_anti")
    # One text stands for all with its content.  An id that repeats may bring several texts, so the hash is compared too.
    new = (
        texts.join(unseen.where("version_id is not null"), "version_id")
        .where(F.sha2(text_bytes(F.col("text")), 256) == F.col("blob"))
        .select("blob", "text")
    )
    lone = texts.where("version_id is null").select(F.sha2(text_bytes(F.col("text")), 256).alias("blob"), "text")
    lone = lone.join(unseen.where("version_id is null"), "blob", "left_semi")

    def run(blobs, contents):
        return blobs, [RULE_VERSION] * len(blobs), [
            [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text)] for text in contents
        ]

    map_columns(new.union(lone), LEDGER_SCHEMA, run).write.mode("append").parquet(ledger_path)
    found = _ledger(spark, ledger_path).where(F.col("rules") == RULE_VERSION).where(F.size("spans") > 0)
    # A repeated id can scan one content twice; a content's spans are always the same.
    found = found.groupBy("blob").agg(F.first("spans").alias("spans"))
    return versions.join(found, "blob", "left").select(
        F.col("version_id").alias(id_column), "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
    )


def redact(docs: DataFrame, found: DataFrame, mark: str = "<secret>") -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by ``mark`` and ``n_chars`` counted anew.

    Spans belong to an id and a content, so ids may repeat or be null.
    """
    spans = found.where(F.size("spans") > 0).groupBy(F.col("doc_id").alias("_id"), F.col("blob").alias("_blob")).agg(
        F.first("spans").alias("_spans")
    )
    clean = F.expr(
        "aggregate(_spans, named_struct('out', '', 'at', 0), (done, s) -> case"
        " when s.end <= done.at then done"
        " when s.start < done.at then named_struct('out', done.out, 'at', s.end)"
        f" else named_struct('out', concat(done.out, substring(text, done.at + 1, s.start - done.at), '{mark}'), 'at', s.end) end,"
        " done -> concat(done.out, substring(text, done.at + 1)))"
    )
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.sha2(text_bytes(F.col("text")), 256) == F.col("_blob"))
    out = docs.join(spans, same, "left").withColumn("text", text)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def secret_report(found: DataFrame) -> DataFrame:
    """Counts and span lists of each document, from the result of ``scan``."""
    listed = ", ".join(f"'{k}'" for k in BASE_KINDS)
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [
        F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in BASE_KINDS
    ]
    base = F.expr(joined.format(f"filter(spans, s -> s.kind in ({listed}))"))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), F.expr(joined.format("spans")).alias("spans"))


def run_secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scans the documents with a new ledger."""
    return secret_report(scan(read_documents(spark, folder), scratch_dir(spark, "secret-ledger")))
