"""Scores the toxicity of texts with character n-gram embeddings and a linear softmax.

Every word is a bag of character n-grams with its edges marked, and every
n-gram has a trained vector, so a misspelt word shares most of its vectors
with the known one.  The vectors of a short passage are averaged and a linear
softmax gives its toxicity; vectors and softmax are trained together.  A text
is as toxic as its most toxic passage, so a long text does not hide an insult.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .rows import map_columns, read_documents, sample_by_key, text_bytes

NGRAMS = (3, 4, 5, 6)
BUCKETS, VECTOR = 1 << 16, 8
#: Bytes of a passage; passages do not overlap.
PASSAGE = 64
#: Training: rounds of choosing passages, descent steps in each, and the step size.
ROUNDS, STEPS, RATE = 8, 25, 0.05
#: Pull towards zero, which n-grams of a few texts cannot resist but those of many can.
SHRINK = 3e-6

#: A-Z to a-z; other ASCII characters but letters and digits to a space.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def ngram_buckets(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(passage, bucket) of every character n-gram inside a word, edges included."""
    chars = np.frombuffer(b" " + b" ".join(data.translate(_FOLD).split()) + b" ", np.uint8).astype(np.uint32)
    place = np.arange(len(chars))
    gaps = np.where(chars == 32, place, len(chars))
    # The next gap after each place ends the longest n-gram that may start there.
    ends = np.minimum.accumulate(gaps[::-1])[::-1]
    ends = np.append(ends[1:], len(chars))
    code, passages, buckets = chars.copy(), [], []
    for n in range(2, max(NGRAMS) + 1):
        code = code[:-1] * np.uint32(0x01000193) + chars[n - 1 :]
        if n in NGRAMS:
            inside = np.flatnonzero(ends[: len(code)] >= place[: len(code)] + n - 1)
            mixed = (code[inside] ^ (code[inside] >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            buckets.append((mixed >> np.uint32(16)).astype(np.uint16))
            passages.append((inside // PASSAGE).astype(np.int32))
    return np.concatenate(passages), np.concatenate(buckets)


def _worst(passages: np.ndarray, buckets: np.ndarray, tone: np.ndarray) -> tuple[int, float]:
    """The most toxic passage, and the average of its n-grams' toxicity."""
    means = np.bincount(passages, tone[buckets]) / np.maximum(np.bincount(passages), 1)
    return int(means.argmax()), float(means.max())


def train(texts: list[bytes], toxic: np.ndarray, seed: int = 1) -> tuple[np.ndarray, float]:
    """The trained toxicity of every bucket, and the softmax's offset.

    Labels are on whole texts, so training alternates: find each text's most
    toxic passage with the vectors so far (at first, take the whole text), then
    fit vectors and softmax to those passages by gradient descent.
    """
    rng = np.random.default_rng(seed)
    kept = [i for i, t in enumerate(texts) if t.translate(_FOLD).strip()]
    found, toxic = [ngram_buckets(texts[i]) for i in kept], toxic[kept]
    model = {"vectors": rng.normal(0, 0.1, (BUCKETS, VECTOR)), "weights": rng.normal(0, 1, VECTOR), "offset": np.array(-2.0)}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}
    for turn in range(ROUNDS if found else 0):
        tone = model["vectors"] @ model["weights"]
        bags = [np.unique(b if not turn else b[p == _worst(p, b, tone)[0]], return_counts=True) for p, b in found]
        bag = np.concatenate([ids for ids, _ in bags])
        share = np.concatenate([counts / counts.sum() for _, counts in bags])
        owner = np.repeat(np.arange(len(bags)), [len(ids) for ids, _ in bags])
        for step in range(turn * STEPS + 1, (turn + 1) * STEPS + 1):
            vectors, weights = model["vectors"], model["weights"]
            logits = np.bincount(owner, (vectors @ weights)[bag] * share, minlength=len(bags)) + model["offset"]
            error = (1 / (1 + np.exp(-logits)) - toxic) / len(bags)
            pull = np.bincount(bag, error[owner] * share, minlength=BUCKETS)
            slopes = {"vectors": pull[:, None] * weights + SHRINK * vectors, "weights": pull @ vectors, "offset": error.sum()}
            for name, slope in slopes.items():
                first, second = moments[name]
                first += 0.1 * (slope - first)
                second += 0.01 * (slope * slope - second)
                rate = RATE * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                model[name] = model[name] - rate * first / (np.sqrt(second) + 1e-8)
    return (model["vectors"] @ model["weights"]).astype(np.float32), float(model["offset"])


def score(data: bytes, tone: np.ndarray, offset: float) -> float:
    """Toxicity from 0 to 1 of the most toxic passage; without a letter or digit, the offset's alone."""
    passages, buckets = ngram_buckets(data)
    worst = _worst(passages, buckets, tone)[1] if len(buckets) else 0.0
    return float(1 / (1 + np.exp(-np.clip(worst + offset, -50, 50))))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = 400, clean_rows: int = 1200, longest: int = 100_000) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on) of every document.

    Learns from about ``toxic_rows`` toxic and ``clean_rows`` clean labelled
    documents of up to ``longest`` bytes outside the held-out part; the bounds
    keep the training data small enough for the Spark driver.  A document with
    both labels counts as toxic.  Scores depend on the text alone.  Null
    and empty texts, and all texts where no label exists, get a low score.
    Other columns are ignored, and so are labels without a document.
    """
    texts = docs.select("doc_id", text_bytes(F.col("text")).alias("text"))
    usable = labels.select("doc_id", "toxic").where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = sample_by_key(usable.where("toxic = 1"), "toxic", "doc_id", toxic_rows).union(
        sample_by_key(usable.where("toxic = 0"), "toxic", "doc_id", clean_rows)
    )
    # The sample's size is bounded by the three parameters.
    short = texts.where(F.octet_length("text") <= longest)
    rows = sorted(short.join(F.broadcast(chosen), "doc_id").collect(), key=lambda r: r.doc_id)
    tone, offset = train([bytes(r.text) for r in rows], np.array([r.toxic for r in rows], float))

    def run(ids, held, data):
        scores = np.array([score(t, tone, offset) for t in data])
        return ids, held, scores, (scores >= 0.5).astype(np.int32)

    held = F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_columns(texts.select("doc_id", held, "text"), f"doc_id {kind}, held_out boolean, score double, predicted int", run)


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    return score_toxicity(read_documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
