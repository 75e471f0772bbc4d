import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from zapline.llm import similar_sets
from zapline.llm.similar_sets import link_block, ngram_set, signatures, similar_documents


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """(set size, smallest linked id) of every text, from all pairs that share an n-gram."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
    overlap, having = Counter(), defaultdict(list)
    for i, grams in sets.items():
        for gram in grams:
            having[gram].append(i)
    for ids in having.values():
        overlap.update(itertools.combinations(ids, 2))
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, j), both in overlap.items():
        if 100 * both >= 90 * (len(sets[i]) + len(sets[j]) - both):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def edited_texts(seed: int) -> dict[int, str]:
    rng, texts = random.Random(seed), {}
    for _ in range(60):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([1, 2, 3, 8, 12, 15, 40, 120, 700]))]
        for _ in range(rng.randrange(1, 7)):
            words = list(base)
            for _ in range(rng.randrange(0, 2 + len(base) // 40)):
                words[rng.randrange(len(words))] = "edited"
            texts[len(texts)] = " ".join(words)
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force_on_edited_texts(spark, seed):
    texts = edited_texts(seed)
    assert found(similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))) == brute_force(texts)


def test_equals_brute_force_on_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    assert found(similar_documents(docs)) == brute_force({r.doc_id: r.text for r in docs.select("doc_id", "text").collect()})


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(5)
    for _ in range(4000):
        size = int(rng.integers(2, 400))
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        gone = int(rng.integers(0, size // 10 + 1))
        b = np.unique(np.concatenate([a[gone:], rng.integers(0, 2**63, max(0, size // 10 - gone)).astype(np.uint64)]))
        both = len(np.intersect1d(a, b))
        if both < len(np.union1d(a, b)) and 100 * both >= 90 * len(np.union1d(a, b)):
            assert len(np.intersect1d(signatures(a, 90), signatures(b, 90)))


def test_block_asked_by_few_finds_their_links():
    words = " ".join(f"w{i}" for i in range(100)).encode()
    sets = [ngram_set(words, 3), ngram_set(words + b" more", 3), ngram_set(b"other words here", 3)]
    links, group = link_block(sets, np.array([False, True, False]), 90)
    assert links == [(1, 0)] and group[0] == group[1] != group[2]


def test_no_task_holds_a_block_of_unlike_sets(spark, monkeypatch):
    # Texts that share a long passage but are not similar, and some near copies among them.
    rng, texts = random.Random(4), {}
    passage = [f"p{i}" for i in range(400)]
    for i in range(0, 240, 2):
        words = passage + [f"w{rng.randrange(10**6)}" for _ in range(100)]
        texts[i], texts[i + 1] = " ".join(words), " ".join(words[:-rng.choice([2, 90])] + ["end"])
    held = []

    def compare(blocks, *rest):
        sizes = Counter()
        for r in blocks.collect():
            sizes[r.block, r.chunk] += len(texts[r.set_id].split())
        held.append(max(sizes.values()))
        return plain_compare(blocks, *rest)

    plain_compare = similar_sets._compare
    monkeypatch.setattr(similar_sets, "_compare", compare)
    monkeypatch.setattr(similar_sets, "CHUNK_NGRAMS", 10_000)
    assert found(similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))) == brute_force(texts)
    assert len(held) == 2 and max(held) < 4 * 10_000


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t ", None), (4, "One two", "x"), (5, "one\nTWO", "x"), (6, "one", "y"), (6, "one", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted(tuple(r) for r in similar_documents(docs).collect())
    assert got == [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6), (6, 1, 6)]
    assert similar_documents(docs.where("doc_id < 0")).collect() == []
