"""Turns raw documents into a training mix: language, near copies, test questions, secrets, source mix.

Ids may repeat or be null: every stage tells rows apart by all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zapline.llm.language import held_out, language_of, learn_prototypes
from zapline.llm.leaks import find_leaks
from zapline.llm.mixture import mix_documents
from zapline.llm.secret_scan import redact, scan
from zapline.llm.similar_sets import similar_documents
from zapline.session import scratch_dir, stored


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Adds ``row_key``, a hash of all columns; only rows that are equal in every column share one."""
    # The hash passes over nulls, so where they stand is hashed too.
    return docs.withColumn("row_key", F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns]))


def one_of_equal(keyed: DataFrame) -> DataFrame:
    """Each row once; only the texts of rows that repeat are shuffled."""
    repeated = stored(keyed.groupBy("row_key").count().where("count > 1").select("row_key"), "repeated-rows")
    if repeated.isEmpty():
        return keyed
    once = keyed.join(repeated, "row_key", "left_anti")
    return once.unionByName(keyed.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told: those without letters go."""
    prototypes = learn_prototypes(docs.where(~held_out(F.col("doc_id"))))
    return docs.withColumn("_found", language_of(F.col("text"), prototypes)).where("_found.lang <> 'und'").drop("_found")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The row with the smallest doc_id of each group of near copies, null last."""
    keyed = with_row_keys(docs)
    groups = similar_documents(keyed, id_column="row_key").select("row_key", "component_id").dropDuplicates(["row_key"])
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias("row_key")
    kept = keyed.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(first)
    return one_of_equal(keyed).join(kept.select("row_key"), "row_key", "left_semi").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rows that hold no benchmark question."""
    keyed = with_row_keys(docs)
    leaks = find_leaks(keyed.select(F.col("row_key").alias("doc_id"), "text"), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return redact(docs, scan(docs, scratch_dir(spark, "secret-ledger")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents the mix takes, in training order: one row for each time, with the words taken then."""
    keyed = with_row_keys(docs)
    mix = mix_documents(keyed.select(F.col("row_key").alias("doc_id"), "text", "source")).select(
        F.col("doc_id").alias("row_key"), "size", F.col("taken").alias("all"), F.posexplode("positions").alias("pass", "position")
    )
    taken = F.least("size", F.col("all") - F.col("pass") * F.col("size")).alias("taken")
    placed = one_of_equal(keyed).join(mix.select("row_key", taken, "position"), "row_key")
    return placed.orderBy("position", "doc_id", "row_key").select(*docs.columns, "taken", "position")


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_similar),
    ("benchmark_leaks", drop_leaks),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents, storing what each one keeps."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
