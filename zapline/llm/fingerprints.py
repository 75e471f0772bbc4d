"""Fingerprints texts by their least probable passages, so that texts with passages in common look alike.

Every window of bytes has an entropy.  How often each entropy occurs in the
whole corpus says how rare a window is.  Windows rarer than all their
neighbours are a text's features.  They go into a Bloom filter, and when that is
full, into the next of the chain.  Two fingerprints are compared by the bits
that their filters have in common beyond those expected by chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from .rows import map_columns, mix, text_bytes

#: Bytes of a window, and neighbours on either side that a feature must outdo.
WIDTH, NEAR = 16, 12
#: Bits of a filter, bits set for a feature, and features that fill a filter.
BITS, HASHES, FULL = 1024, 5, 80
#: Entropies are told apart in so many steps from 0 to the highest.
STEPS = 1024
#: Bytes whose windows are measured at once.
BLOCK = 1 << 20

#: Terms n * log2(n) of a window's entropy, as whole numbers, so that sums are exact.
_TERMS = np.round(np.arange(1, WIDTH + 1) * np.log2(np.arange(1, WIDTH + 1)) * 4096).astype(np.int64)
_GAINS = np.diff(np.concatenate(([0], _TERMS)))


def _measure(data: np.ndarray) -> np.ndarray:
    """Entropy steps of all windows of a block.

    A byte that enters or leaves a window changes one term of the sum, by how
    often the window has the same byte already; these counts come from
    comparing the block with itself at each distance.
    """
    same_before, same_after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for distance in range(1, WIDTH):
        same = data[distance:] == data[:-distance]
        same_before[distance:] += same
        same_after[:-distance] += same
    first = np.array([np.count_nonzero(data[:k] == data[k]) for k in range(WIDTH - 1)], np.int64)
    entering, leaving = _GAINS[same_before[WIDTH - 1 :]], _GAINS[same_after[: len(data) - WIDTH]]
    total = np.cumsum(entering) + _GAINS[first].sum()
    total[1:] -= np.cumsum(leaving)
    return ((_TERMS[-1] - total) * (STEPS - 1) // _TERMS[-1]).astype(np.uint16)


def window_entropies(data: bytes) -> np.ndarray:
    """The entropy of each window of the data, from 0 to STEPS - 1."""
    count = len(data) - WIDTH + 1
    if count <= 0:
        return np.empty(0, np.uint16)
    flat = np.frombuffer(data, np.uint8)
    return np.concatenate([_measure(flat[at : min(at + BLOCK, count) + WIDTH - 1]) for at in range(0, count, BLOCK)])


def rank_entropies(texts: DataFrame, column: str = "text") -> np.ndarray:
    """The rank of every entropy by how often it occurs in all texts; 0 is the rarest."""

    def count(data):
        texts = [t for t in data if len(t) >= WIDTH]
        found = window_entropies(b"".join(texts))
        # Windows that span two texts are left out.
        ends = np.cumsum([len(t) for t in texts[:-1]], dtype=np.int64)
        spanning = (ends[:, None] - np.arange(1, WIDTH)).ravel()
        counts = np.bincount(found, minlength=STEPS) - np.bincount(found[spanning], minlength=STEPS)
        steps = np.flatnonzero(counts)
        return steps, counts[steps]

    counted = map_columns(texts.select(text_bytes(F.col(column))), "step int, n long", count)
    total = np.zeros(STEPS, np.int64)
    # At most STEPS rows.
    for row in counted.groupBy("step").agg(F.sum("n").alias("n")).collect():
        total[row.step] = row.n
    ranks = np.empty(STEPS, np.uint16)
    ranks[np.lexsort((np.arange(STEPS), total))] = np.arange(STEPS)
    return ranks


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def features(ranks: np.ndarray) -> np.ndarray:
    """Places of windows rarer than the NEAR before them and no less rare than the NEAR after them."""
    edge = np.full(NEAR, STEPS, np.uint16)
    padded = np.concatenate((edge, ranks, edge))
    around = _least(padded, NEAR)
    return np.flatnonzero((ranks < around[: len(ranks)]) & (ranks <= around[NEAR + 1 : NEAR + 1 + len(ranks)]))


def _feature_hashes(data: bytes, places: np.ndarray) -> np.ndarray:
    flat = np.frombuffer(data, np.uint8)
    words = flat[places[:, None] + np.arange(WIDTH)].view(np.uint64)
    total = np.zeros(len(places), np.uint64)
    for k in range(words.shape[1]):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + words[:, k])
    return total


def fingerprint(data: bytes, entropies: np.ndarray, ranks: np.ndarray) -> str:
    """The chain of filters as text.  Data shorter than a window is one feature; empty data has an empty fingerprint."""
    if not data:
        return ""
    if len(data) < WIDTH:
        hashes = _feature_hashes(data.ljust(WIDTH, b"\0"), np.zeros(1, np.int64))
    else:
        hashes = _feature_hashes(data, features(ranks[entropies]))
    link = np.arange(len(hashes)) // FULL
    bits = np.zeros((link[-1] + 1, BITS), np.uint8)
    for k in range(HASHES):
        bits[link, (hashes >> np.uint64(10 * k)) & np.uint64(BITS - 1)] = 1
    return base64.b64encode(np.packbits(bits, axis=1).tobytes()).decode()


def fingerprint_all(texts: list[bytes], ranks: np.ndarray) -> list[str]:
    """Fingerprints of many texts, whose windows are measured together."""
    entropies, at, done = window_entropies(b"".join(texts)), 0, []
    for text in texts:
        done.append(fingerprint(text, entropies[at : at + max(0, len(text) - WIDTH + 1)], ranks))
        at += len(text)
    return done


def add_fingerprints(df: DataFrame, columns: Mapping[str, str], ranks: np.ndarray) -> DataFrame:
    """Replaces each text column by its fingerprint, in a column named by ``columns``.

    Equal texts have equal fingerprints.  Null texts count as empty ones.
    Other columns and repeated rows are kept, and rows keep their order.
    """
    kept = [c for c in df.columns if c not in columns]
    fields = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept] + [f"`{c}` string" for c in columns.values()]
    passed = df.select(*kept, *[text_bytes(F.col(c)).alias(c) for c in columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A thousand rows at a time, since several whole texts of each row are held at once.
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            texts = [batch[len(kept) + k].to_pylist() for k in range(len(columns))]
            # A text that stands in several places of the batch is worked on once.
            different = list(dict.fromkeys(t for column in texts for t in column))
            done = dict(zip(different, fingerprint_all(different, ranks)))
            made = [pa.array([done[t] for t in column], pa.string()) for column in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *made], names=[*kept, *columns.values()])

    return passed.mapInArrow(run, ", ".join(fields))


def _filters(text: str) -> np.ndarray:
    return np.unpackbits(np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, BITS // 8), axis=1).astype(np.float32)


def _shared_bits(one: np.ndarray, other: np.ndarray) -> float:
    """Bits of ``one`` that ``other`` has for more than chance."""
    own, theirs, total = one.sum(axis=1), other.sum(axis=1), 0.0
    for at in range(0, len(one), 1024):
        n = own[at : at + 1024, None]
        both, chance = one[at : at + 1024] @ other.T, n * theirs / BITS
        shared = np.where(both > chance + 4 * np.sqrt(chance), (both - chance) / (1 - theirs / BITS), 0)
        # What fills one filter here may lie in two neighbours of the other chain.
        best = np.partition(shared, -2, axis=1)[:, -2:] if shared.shape[1] > 2 else shared
        total += float(np.minimum(best.sum(axis=1), n[:, 0]).sum())
    return total


def likeness_of(one: str | None, other: str | None) -> float:
    """How much two fingerprints have in common, from 0 to 1."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = _filters(one), _filters(other)
    return (_shared_bits(a, b) + _shared_bits(b, a)) / float(a.sum() + b.sum())


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """``likeness_of`` for two columns."""
    return pd.Series([likeness_of(a, b) for a, b in zip(one, other)], dtype=float)


def compare_texts(df: DataFrame, column: str, others: Mapping[str, str], ranks: np.ndarray) -> DataFrame:
    """Fingerprint of ``column`` and its likeness to each other text column, named by ``others``."""
    names = {column: "fingerprint"} | {c: f"{c}_fingerprint" for c in others}
    near = [likeness(F.col("fingerprint"), F.col(names[c])).alias(name) for c, name in others.items()]
    return add_fingerprints(df, names, ranks).select("*", *near)
