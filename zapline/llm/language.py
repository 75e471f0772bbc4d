"""Names the language of texts by comparing hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  Three letters in a row
are bound into one vector by multiplying the letters' vectors, each rotated by
its place.  A text's profile bundles (adds) the vectors of all its trigrams, a
language's prototype those of its sample texts.  Random vectors are nearly at
right angles, so the cosine of two profiles compares their trigrams.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .rows import read_documents, sample_by_key

DIMENSIONS = 1024
#: Letters share this many vectors by code point; 0 stands for the gap between words.
SYMBOLS = 251
_LETTERS = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
_BY_PLACE = [np.roll(_LETTERS, place, axis=1) for place in range(3)]
_NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Texts whose profiles are bundled at once.
BLOCK = 128


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter trigrams of a text as numbers, and their counts; none without letters."""
    words = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, words)):
        return np.empty(0, np.int32), np.empty(0, np.int64)
    points = np.frombuffer(f" {words} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int32)
    symbols = np.where(points == 32, 0, 1 + points % (SYMBOLS - 1))
    return np.unique((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:], return_counts=True)


def profiles(texts: list[str | None]) -> np.ndarray:
    """One bundled vector a text; all zero for texts without letters."""
    parts = []
    for start in range(0, len(texts), BLOCK):
        found = [trigrams(t) for t in texts[start : start + BLOCK]]
        known, at = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
        counts = np.zeros((len(found), len(known)), np.float32)
        counts[np.repeat(np.arange(len(found)), [len(f[0]) for f in found]), at] = np.concatenate([f[1] for f in found])
        bound = _BY_PLACE[2][known // SYMBOLS**2] * _BY_PLACE[1][known // SYMBOLS % SYMBOLS] * _BY_PLACE[0][known % SYMBOLS]
        parts.append(counts @ bound.astype(np.float32))
    return np.concatenate(parts) if parts else np.empty((0, DIMENSIONS), np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def learn_prototypes(docs: DataFrame, sample_rows: int = 1000) -> dict[str, np.ndarray]:
    """A prototype for each non-null ``lang`` of ``docs`` (doc_id, text, lang).

    Bundles about ``sample_rows`` documents of each language, so what a task
    and the Spark driver hold does not grow with the corpus.
    """
    sample = sample_by_key(docs.select("doc_id", "text", "lang").where("lang is not null"), "lang", "doc_id", sample_rows)

    def bundle(table: pa.Table) -> pa.Table:
        total = _unit(profiles(table["text"].to_pylist())).sum(axis=0)
        return pa.table({"lang": table["lang"][:1], "vector": pa.array([total], pa.list_(pa.float32()))})

    rows = sample.groupBy("lang").applyInArrow(bundle, "lang string, vector array<float>").collect()
    return {r.lang: np.array(r.vector, np.float32) for r in sorted(rows, key=lambda r: r.lang)}


def language_of(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """struct(lang, score) of a text: the prototype with the highest cosine, and that cosine from 0 to 1.

    ``und`` with score 0 stands for null texts, texts without a letter, and
    every text when there are no prototypes.  Ties go to the first name.
    """
    names = np.array([*prototypes, "und"], dtype=object)
    known = _unit(np.stack([*prototypes.values()])) if prototypes else np.zeros((0, DIMENSIONS), np.float32)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = profiles(texts.tolist())
        if not len(known):
            return pd.DataFrame({"lang": ["und"] * len(found), "score": 0.0})
        cosines = _unit(found) @ known.T
        best = np.where(found.any(axis=1), cosines.argmax(axis=1), len(known))
        score = np.where(best < len(known), cosines.max(axis=1).clip(0, 1), 0.0)
        return pd.DataFrame({"lang": names[best], "score": score.astype(float)})

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that prototypes never see."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def predict_languages(docs: DataFrame, sample_rows: int = 1000) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document.

    Prototypes come from ``lang`` and ``text`` of the documents that are not
    held out; predictions use the text alone.  A null doc_id counts as not held
    out for prediction and is never learned from.  Other columns are ignored.
    """
    rows = docs.select("doc_id", "text", "lang")
    prototypes = learn_prototypes(rows.where(~held_out(F.col("doc_id"))), sample_rows)
    return rows.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        language_of(F.col("text"), prototypes).alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def run_predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    return predict_languages(read_documents(spark, folder))
