"""Scores texts by how well a small network guesses each word from the words on both sides.

The pseudo-likelihood of a text adds up the log-probability of every word with
that word hidden and all others given.  The network sees two words on either
side.  A word's number has two digits, and the network guesses one after the
other, so the cost grows with the root of the vocabulary.  Rare words share
numbers; the probability of a shared number is divided among its words by how
often each occurs in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .rows import map_columns, read_documents, text_bytes, word_hashes

DIGITS = 32
VOCABULARY = DIGITS * DIGITS
#: Rare words share this many numbers by their hash.
RARE = 64
AROUND = (-2, -1, 1, 2)
HIDDEN = 24
#: Windows a training step uses, and words scored at once.
BATCH, BLOCK = 1024, 1 << 15
#: Words that one copy of the network learns from; more words get more copies.
SHARE = 2_000_000


class Vocabulary:
    """Numbers for the most frequent words of the corpus; 0 is the most frequent."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def number(self, hashes: np.ndarray) -> np.ndarray:
        rare = VOCABULARY - RARE + (hashes % np.uint64(RARE)).astype(np.int64)
        if not len(self.hashes):
            return rare
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.order[at], rare)


def windows(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The numbers around each place, then the one at it; VOCABULARY stands beyond the text's ends."""
    padded = np.pad(words, 2, constant_values=VOCABULARY)
    return np.stack([padded[places + 2 + k] for k in (*AROUND, 0)], axis=1)


class Guesser:
    """The network: summed vectors of the words around, one hidden layer, and a softmax for each digit."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        shapes = {
            "around": (len(AROUND) * (VOCABULARY + 1), HIDDEN), "bias": (HIDDEN,), "first": (HIDDEN, DIGITS), "first_bias": (DIGITS,),
            "known": (DIGITS, HIDDEN), "second": (HIDDEN, DIGITS), "second_bias": (DIGITS,),
        }
        self.parts = {k: rng.normal(0, 0.1, shape).astype(np.float32) for k, shape in shapes.items()}
        self.slopes = {k: np.full_like(v, 1e-6) for k, v in self.parts.items()}

    def forward(self, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        p = self.parts
        inputs = rows[:, :-1] + np.arange(len(AROUND)) * (VOCABULARY + 1)
        high, low = rows[:, -1] // DIGITS, rows[:, -1] % DIGITS
        total = p["around"][inputs[:, 0]]
        for k in range(1, len(AROUND)):
            total += p["around"][inputs[:, k]]
        hidden = np.tanh(total + p["bias"])
        joint = np.tanh(hidden + p["known"][high])
        first, second = np.exp(hidden @ p["first"] + p["first_bias"]), np.exp(joint @ p["second"] + p["second_bias"])
        first /= first.sum(axis=1, keepdims=True)
        second /= second.sum(axis=1, keepdims=True)
        return inputs, high, low, hidden, joint, first, second

    def log_probability(self, rows: np.ndarray) -> np.ndarray:
        _, high, low, _, _, first, second = self.forward(rows)
        each = np.arange(len(rows))
        return np.log(first[each, high] + 1e-12) + np.log(second[each, low] + 1e-12)

    def learn(self, rows: np.ndarray, rate: float = 0.1) -> None:
        """One step of gradient descent, smaller for weights that have moved much."""
        inputs, high, low, hidden, joint, first, second = self.forward(rows)
        each = np.arange(len(rows))
        first[each, high] -= 1
        second[each, low] -= 1
        first, second = first / len(rows), second / len(rows)
        into_joint = second @ self.parts["second"].T * (1 - joint**2)
        into_hidden = (first @ self.parts["first"].T + into_joint) * (1 - hidden**2)
        slopes = {
            "bias": into_hidden.sum(axis=0), "first": hidden.T @ first, "first_bias": first.sum(axis=0),
            "second": joint.T @ second, "second_bias": second.sum(axis=0),
            "known": (np.arange(DIGITS)[:, None] == high).astype(np.float32) @ into_joint,
        }
        for name, slope in slopes.items():
            self.slopes[name] += slope**2
            self.parts[name] -= rate * slope / np.sqrt(self.slopes[name])
        # Numbers of 16 bits are sorted without comparing them.
        order = np.argsort(inputs.astype(np.uint16), axis=None, kind="stable")
        placed = inputs.ravel()[order]
        starts = np.flatnonzero(np.concatenate(([True], placed[1:] != placed[:-1])))
        touched, slope = placed[starts], np.add.reduceat(into_hidden[order // len(AROUND)], starts)
        self.slopes["around"][touched] += slope**2
        self.parts["around"][touched] -= rate * slope / np.sqrt(self.slopes["around"][touched])

    def flat(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.parts.values()])

    def load(self, flat: np.ndarray) -> Guesser:
        ends = np.cumsum([v.size for v in self.parts.values()])
        self.parts = {k: flat[e - v.size : e].reshape(v.shape).astype(np.float32) for e, (k, v) in zip(ends, self.parts.items())}
        return self


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): how often each different word occurs in all texts, by the word's hash."""

    def count(data):
        hashes, counts = np.unique(np.concatenate([word_hashes(t) for t in data]), return_counts=True)
        return hashes.view(np.int64), counts

    counted = map_columns(texts.select("text"), "word long, n long", count)
    return stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def choose_vocabulary(counts: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """The most frequent words, and how many words of the corpus share each number for rare ones."""
    top = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY - RARE).collect()
    shared = np.zeros(RARE, np.int64)
    for row in counts.groupBy(F.col("word").bitwiseAND(RARE - 1).alias("number")).agg(F.sum("n").alias("n")).collect():
        shared[row.number] = row.n
    for row in top:
        shared[row.word & (RARE - 1)] -= row.n
    return Vocabulary(np.array([r.word for r in top], np.int64).view(np.uint64)), shared


def train_guesser(texts: DataFrame, vocabulary: Vocabulary, every: int, learners: int) -> Guesser:
    """Trains on every ``every``-th word of every text.

    ``learners`` tasks each train a copy on their share, reading it batch by
    batch; the mean of their weights is the result.  The weights are added up
    on the executors, and only the sums reach the Spark driver.
    """

    def cut(ids, data):
        return ids, [vocabulary.number(word_hashes(text)).astype(np.int16).tobytes() for text in data]

    target = pa.schema([("place", pa.int32()), ("weight", pa.float64()), ("steps", pa.int64())])
    gap = np.full(2, VOCABULARY, np.int16)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, steps = Guesser(), 0
        for batch in batches:
            # All texts in one row, with a gap before each and after the last, so that no window spans two texts.
            parts, places, at = [gap], [], 2
            for i, numbers in zip(batch["doc_id"].to_pylist(), batch["numbers"].to_pylist()):
                words = np.frombuffer(numbers, np.int16)
                places.append(np.arange(at + (i or 0) % every, at + len(words), every))
                parts += [words, gap]
                at += len(words) + 2
            row, places = np.concatenate(parts), np.concatenate(places)
            places = places[np.random.default_rng(len(places)).permutation(len(places))]
            for start in range(0, len(places), BATCH):
                now = places[start : start + BATCH]
                model.learn(np.stack([row[now + k] for k in (*AROUND, 0)], axis=1).astype(np.int64))
                steps += 1
        if steps:
            weights = model.flat().astype(float)
            columns = [np.arange(len(weights), dtype=np.int32), weights * steps, np.full(len(weights), steps)]
            yield pa.record_batch([pa.array(c) for c in columns], schema=target)

    cuts = map_columns(texts, "doc_id long, numbers binary", cut)
    trained = cuts.repartition(learners, "doc_id").sortWithinPartitions("doc_id").mapInArrow(learn, "place int, weight double, steps long")
    # One row for each weight of the network, however many copies there are.
    means = trained.groupBy("place").agg((F.sum("weight") / F.sum("steps")).alias("weight")).toPandas().sort_values("place")
    return Guesser().load(means["weight"].to_numpy()) if len(means) else Guesser()


def score_numbers(texts: DataFrame, vocabulary: Vocabulary, model: Guesser) -> DataFrame:
    """Two kinds of rows: one for each text, and one for each rare word of a batch of texts.

    A text has its ``row``, doc_id, n_words and ``score``, the log-probability
    of its words' numbers.  A rare ``word`` has in ``uses`` pairs of 32-bit
    integers: a text's distance from ``row``, and how often it has the word.
    """

    def run(rows, ids, data):
        sizes, sums, words, uses = [], [], [], []
        for k, text in enumerate(data):
            hashes = word_hashes(text)
            numbers = vocabulary.number(hashes)
            blocks = [np.arange(b, min(b + BLOCK, len(numbers))) for b in range(0, len(numbers), BLOCK)]
            sizes.append(len(numbers))
            sums.append(float(sum(model.log_probability(windows(numbers, b)).sum(dtype=float) for b in blocks)))
            rare, times = np.unique(hashes[numbers >= VOCABULARY - RARE], return_counts=True)
            words.append(rare)
            uses.append(np.stack([np.full(len(rare), rows[k] - rows[0]), times], axis=1).astype(np.int32))
        words, uses = np.concatenate(words), np.concatenate(uses)
        order = np.argsort(words, kind="stable")
        words, uses = words[order], uses[order]
        starts = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1]))) if len(words) else np.empty(0, np.int64)
        ends = [*starts[1:], len(words)]
        none, lone = [None] * len(starts), [None] * len(rows)
        return (
            rows + [rows[0]] * len(starts), ids + none, sizes + none, sums + none,
            lone + words[starts].view(np.int64).tolist(), lone + [uses[a:b].tobytes() for a, b in zip(starts, ends)],
        )

    schema = "row long, doc_id long, n_words long, score double, word long, uses binary"
    return stored(map_columns(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), schema, run), "scores")


def share_numbers(uses: DataFrame, counts: DataFrame, shared: np.ndarray) -> DataFrame:
    """(row, share): the summed log of each rare word's share of its number, for every text with rare words."""

    def run(words, counted, rows, used):
        logs = np.log(np.array(counted) / shared[np.array(words) & (RARE - 1)])
        pairs = [np.frombuffer(u, np.int32).reshape(-1, 2) for u in used]
        lengths = [len(p) for p in pairs]
        pairs = np.concatenate(pairs)
        found, place = np.unique(np.repeat(rows, lengths) + pairs[:, 0], return_inverse=True)
        return found, np.bincount(place, np.repeat(logs, lengths) * pairs[:, 1])

    joined = uses.join(counts, "word").select("word", "n", "row", "uses")
    return map_columns(joined, "row long, share double", run).groupBy("row").agg(F.sum("share").alias("share"))


def score_texts(docs: DataFrame, every: int = 1, learners: int | None = None) -> DataFrame:
    """doc_id, n_words, log_likelihood (summed over all words) and its mean a word, for every document.

    Words stand between ASCII white space, A-Z in lower case.  The vocabulary
    counts all texts, and the network learns from every word, or from every
    ``every``-th of each text; ``learners`` copies of it share the work, by
    default as many as the corpus needs.  Each word has a probability of its
    own, however rare it is.  Ids are whole numbers.  Null and empty texts have
    no words, a sum of 0 and a null mean.  Other columns are ignored; repeated
    rows are kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes(F.col("text")).alias("text"))
    counts = count_words(texts)
    vocabulary, shared = choose_vocabulary(counts)
    if learners is None:
        learners = 1 + (counts.agg(F.sum("n")).first()[0] or 0) // (every * SHARE)
    scores = score_numbers(texts, vocabulary, train_guesser(texts, vocabulary, every, learners))
    shares = share_numbers(scores.where("word is not null").select("word", "row", "uses"), counts, shared)
    total = F.col("score") + F.coalesce("share", F.lit(0.0))
    return scores.where("word is null").join(shares, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood")
    )


def run_score_texts(spark: SparkSession, folder: str) -> DataFrame:
    return score_texts(read_documents(spark, folder))
