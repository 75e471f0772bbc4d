"""Links documents whose word n-gram sets have a high Jaccard similarity, and names each group.

Comparing all sets is out of the question, so sets first meet on signatures:
the n-gram hashes of a set are dealt into a few more parts than the number of
n-grams in which two similar sets may differ, so at least one part must be
equal in both.  Sets that share a part form a block.  Inside a block, the
n-grams are hashed into groups and the group counts indexed as points in an
R-tree.  The sum of the smaller coordinates bounds two sets' overlap from
above, for whole tree nodes at a time; pairs that pass are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ..session import stored
from .components import connected_components
from .rows import map_columns, mix, read_documents, text_bytes, window_hashes, word_hashes

#: Set sizes are divided into classes, each this many times wider than the one below.
CLASS_RATIO = 1.5
#: How often a set with too many empty parts is dealt anew before the catch-all signature.
DEALS = 4
#: Coordinates of a point, and entries of a tree node.
GROUPS, FANOUT = 64, 16
#: Size of the filter that keeps texts without a block from being shuffled, in words of 64 bits.
FILTER_WORDS = 1 << 18
#: A block with more n-grams than this is compared in chunks.
CHUNK_NGRAMS = 2_000_000


def ngram_set(data: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams; a shorter text is one n-gram, an empty one has none."""
    words = word_hashes(data)
    if 0 < len(words) < width:
        return window_hashes(words, len(words)) + np.uint64(len(words))
    return np.unique(window_hashes(words, width))


def _size_class(size: int, percent: int) -> tuple[int, int, int]:
    """(number, smallest size, largest size) of the class that holds ``size``."""
    number, low, high = 0, 1, max(1, (99 + percent) // (2 * (100 - percent))) if percent < 100 else size
    while size > high:
        number, low, high = number + 1, high + 1, max(high + 1, int(high * CLASS_RATIO))
    return number, low, high


def signatures(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two different sets with at least ``percent`` similarity share one or more.

    Each set uses the parts of its own size class and, if a similar set may be
    in the next class, of that one too.  Empty parts say nothing: a set with
    more of them than the spare parts allow is also dealt with another hash.
    """
    size, found = len(ngrams), []
    if not size:
        return np.empty(0, np.uint64)
    number, _, high = _size_class(size, percent)
    classes = [(number, high)]
    if (high + 1) * percent <= size * 100:
        above = _size_class(high + 1, percent)
        classes.append((above[0], above[2]))
    for number, high in classes:
        differ = 2 * high * (100 - percent) // (100 + percent)
        if not differ:
            continue
        empty = (differ + 1) * math.exp(-0.6 * high / (differ + 1))
        spare = int(empty + 2 * math.sqrt(empty))
        parts = np.uint64(differ + 1 + spare)
        for deal in range(DEALS):
            dealt = ngrams if not deal else np.sort(mix(ngrams + np.uint64(deal)))
            part = ((dealt >> np.uint64(32)) * parts) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            sums = np.add.reduceat(mix(dealt), starts)
            found.append(mix(sums + mix(part[starts] + np.uint64((number << 40) + (deal << 56)))))
            if int(parts) - len(starts) <= spare:
                break
        else:
            found.append(mix(np.array([(number << 40) + (DEALS << 56)], np.uint64)))
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)


class CountTree:
    """An R-tree over group counts that finds the sets whose overlap with one set may be large enough."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        self.points = np.stack([np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS) for s in sets])
        # Packed by size, then by the group that varies most, so that nodes stay narrow.
        widest = self.points[:, self.points.var(axis=0).argmax()]
        self.order = np.lexsort((widest, self.sizes // (1 + self.sizes.max() // 8)))
        self.levels = [(self.points[self.order], self.sizes[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            corner, least = self.levels[-1]
            starts = np.arange(0, len(corner), FANOUT)
            self.levels.append((np.maximum.reduceat(corner, starts), np.minimum.reduceat(least, starts)))

    def candidates(self, i: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` that may be similar to set ``i``."""
        if FANOUT * len(others) < len(self.sizes):
            # The tree would be full of sets that no longer matter.
            bound = np.minimum(self.points[others], self.points[i]).sum(axis=1)
            return others[bound * (100 + self.percent) >= self.percent * (self.sizes[i] + self.sizes[others])]
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corner, least = self.levels[depth]
            bound = np.minimum(corner[nodes], self.points[i]).sum(axis=1)
            # Similar enough means: overlap >= percent / (100 + percent) of both sizes together.
            nodes = nodes[bound * (100 + self.percent) >= self.percent * (self.sizes[i] + least[nodes])]
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return np.intersect1d(self.order[nodes], others, assume_unique=True)


def link_block(sets: list[np.ndarray], asks: np.ndarray, percent: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that join all similar sets of a block, and each set's group.

    ``asks`` marks the sets to compare with those that do not ask, or with each
    other if all ask.  Pairs that are already joined through other sets are not
    compared again.
    """
    tree = CountTree(sets, percent)
    group, links = np.arange(len(sets)), []
    joined = [[i] for i in range(len(sets))]
    vocabulary, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(tree.sizes)
    own = [flat[e - n : e] for e, n in zip(ends, tree.sizes, strict=True)]
    mark = np.zeros(len(vocabulary), np.int64)
    asked = ~asks | asks.all()
    for i in np.flatnonzero(asks):
        others = np.flatnonzero(asked & (group != group[i]))
        if not len(others):
            continue
        near = tree.candidates(i, others)
        mark[own[i]] = 1
        while len(near):
            now, near = near[:FANOUT], near[FANOUT:]
            both = np.add.reduceat(mark[np.concatenate([own[j] for j in now])], np.cumsum([0, *tree.sizes[now[:-1]]]))
            for j in now[100 * both >= percent * (tree.sizes[now] + tree.sizes[i] - both)]:
                if group[j] != group[i]:
                    links.append((int(i), int(j)))
                    # The smaller group takes the larger one's name.
                    small, large = sorted((group[i], group[j]), key=lambda g: len(joined[g]))
                    group[joined[small]] = large
                    joined[large] += joined[small]
            near = near[group[near] != group[i]]
        mark[own[i]] = 0
    return links, group


def _texts_in(texts: DataFrame, blocks: DataFrame) -> DataFrame:
    """The texts whose sets are in blocks, and a few others.

    The sets' ids mark slots of a bit field of fixed size.  If there are very
    many sets, it fills up and lets more texts pass, but never loses one.
    """
    slot = F.pmod(F.xxhash64("set_id"), F.lit(64 * FILTER_WORDS))
    words = blocks.select(slot.alias("slot")).selectExpr("slot div 64 as at", "shiftleft(1L, cast(slot % 64 as int)) as bit")
    # At most FILTER_WORDS rows of two numbers.
    rows = words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()
    field = np.zeros(FILTER_WORDS, np.int64)
    field[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    shared = texts.sparkSession.sparkContext.broadcast(field)

    def passes(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return texts.where(F.pandas_udf(passes, BooleanType())(slot))


def _compare(blocks: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) found in each (block, chunk); rows without b name sets not yet joined to the block's first set."""
    target = pa.schema([("block", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        asks = table["asks"].to_numpy(zero_copy_only=False).astype(bool)
        block = table["block"][0].as_py()
        links, group = link_block([ngram_set(t, width) for t in table["text"].to_pylist()], asks, percent)
        first = group[ids == block]
        apart = ids[group != first[0]] if len(first) else ids[:0]
        rows = [(block, int(ids[i]), int(ids[j])) for i, j in links] + [(block, int(x), None) for x in apart]
        return pa.Table.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), target, strict=True)] if rows else
                                    [pa.array([], t.type) for t in target], schema=target)

    return (
        blocks.join(_texts_in(texts, blocks), "set_id")
        .groupBy("block", "chunk")
        .applyInArrow(run, "block long, a long, b long")
    )


def _pair_chunks(members: DataFrame, apart: DataFrame, sizes: DataFrame) -> DataFrame:
    """(block, set_id, chunk, asks) that brings every set apart from its block's first set together with all others.

    The sets apart and the joined ones are dealt into chunks of their own.
    Each chunk of sets apart meets itself and every other chunk once, in a
    task that holds no more than these two.
    """
    sized = members.join(apart.withColumn("apart", F.lit(True)), ["block", "set_id"], "left").join(sizes, "set_id")
    sized = sized.select("block", "set_id", "size", F.coalesce("apart", F.lit(False)).alias("apart"))
    count = [F.ceil(F.sum(F.when(side, F.col("size"))) / CHUNK_NGRAMS).cast("int") for side in (F.col("apart"), ~F.col("apart"))]
    counts = stored(
        sized.groupBy("block").agg(count[0].alias("asking"), F.coalesce(count[1], F.lit(0)).alias("joined")).where("asking > 0"),
        "chunk-counts",
    )
    # Chunks of sets apart have the numbers below ``asking``; those of joined sets follow.
    own = F.expr("if(apart, pmod(xxhash64(set_id), asking), asking + pmod(xxhash64(set_id), greatest(joined, 1)))").cast("int")
    pairs = F.expr(
        "if(apart, transform(sequence(0, asking + joined - 1), k -> named_struct('low', least(own, k), 'high', greatest(own, k))),"
        " transform(sequence(0, asking - 1), k -> named_struct('low', k, 'high', own)))"
    )
    return (
        sized.join(counts, "block").withColumn("own", own)
        .select("block", "set_id", "own", "asking", "joined", F.explode(pairs).alias("pair"))
        .select(
            "block", "set_id", (F.col("pair.low") * (F.col("asking") + F.col("joined")) + F.col("pair.high")).alias("chunk"),
            (F.col("own") == F.col("pair.low")).alias("asks"),
        )
    )


def similar_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 3, percent: int = 90
) -> DataFrame:
    """Set size and group of every document.

    Words stand between ASCII white space, A-Z in lower case.  Two documents
    link when their n-gram sets have at least ``percent`` per cent Jaccard
    similarity.  Returns id, n_shingles and component_id, the smallest id that
    links reach from the document.  Null and empty texts have an empty set and
    link with nothing; texts under ``width`` words are one n-gram.  Ids are whole
    numbers; rows with a null id are dropped; other columns are ignored; an empty table gives an
    empty one.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("set_id"), text_bytes(F.col(text_column)).alias("text")).where(
        "set_id is not null"
    )

    def sketch(ids, data):
        sets = [ngram_set(t, width) for t in data]
        keys = [[int(s.sum()), int(mix(s ^ np.uint64(len(s))).sum())] for s in sets]
        signs = [signatures(s, percent).view(np.int64) for s in sets]
        high, low = (np.array([k[i] for k in keys], np.uint64).view(np.int64) for i in (0, 1))
        return ids, [len(s) for s in sets], high, low, signs

    sketches = stored(
        map_columns(texts, "set_id long, size long, high long, low long, signs array<bigint>", sketch), "ngram-sketches"
    )
    # Equal sets are one from here on, under their smallest id.
    sets = stored(
        sketches.where("size > 0").groupBy("high", "low").agg(
            F.min("set_id").alias("set_id"), F.first("size").alias("size"), F.first("signs").alias("signs")
        ),
        "ngram-sets",
    )
    signed = sets.select("set_id", F.explode("signs").alias("sign"))
    # One shuffle by signature gives every set the smallest set it shares one with.
    same = Window.partitionBy("sign")
    met = signed.select("set_id", F.min("set_id").over(same).alias("block"), F.max("set_id").over(same).alias("last"))
    members = met.where("block < last").select("block", "set_id").distinct()
    sized = stored(members.join(sets.select("set_id", "size"), "set_id"), "members")
    # Few blocks are large, so this table stays small and its join need not shuffle by block.
    large = stored(
        sized.groupBy("block").agg(F.ceil(F.sum("size") / CHUNK_NGRAMS).cast("int").alias("chunks")).where("chunks > 1"), "large"
    )
    placed = sized.join(large, "block", "left").select("block", "set_id", F.coalesce("chunks", F.lit(1)).alias("chunks"))
    # The block's first set goes to every chunk; the others to one each.
    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    chunk = F.when(F.col("set_id") == F.col("block"), every).otherwise(
        F.array(F.pmod(F.xxhash64("set_id"), F.col("chunks")).cast("int"))
    )
    blocks = stored(placed.select("block", "set_id", "chunks", F.explode(chunk).alias("chunk"), F.lit(True).alias("asks")), "blocks")
    compared = stored(_compare(blocks.drop("chunks"), texts, width, percent), "links")
    links = compared.where("b is not null").select("a", "b")

    divided = blocks.where("chunks > 1")
    apart = compared.where("b is null").select("block", F.col("a").alias("set_id")).distinct()
    again = stored(_pair_chunks(divided.select("block", "set_id").distinct(), apart, sets.select("set_id", "size")), "chunk-pairs")
    if not again.isEmpty():
        links = links.union(_compare(again, texts, width, percent).where("b is not null").select("a", "b"))

    groups = connected_components(links)
    named = sets.join(groups, sets["set_id"] == groups["node"], "left").select(
        "high", "low", F.coalesce("component", "set_id").alias("component_id")
    )
    return sketches.join(named, ["high", "low"], "left").select(
        F.col("set_id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "set_id").alias("component_id"),
    )


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    return similar_documents(read_documents(spark, folder))
