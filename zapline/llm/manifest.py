"""Builds a Merkle tree over a dataset's rows and the proof of every row.

Rows are leaves, in order within their part of the dataset.  Every eight
neighbours join under the hash of their digests until a part has one node; the
parts' nodes join in the same way into the root.

Nodes are worked off in time order: a node's label is its level and place, and
its digest waits in a priority queue for its parent's turn.  The queue lies in
external storage: a task sweeps one block of neighbouring nodes, and Spark's
shuffle brings the blocks' digests to the next sweep.  The sweeps back go
through the labels in reverse and hand each node what its proof has in common
with its parent's.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import stored

ARITY = 8
PROOF = "array<struct<left: string, right: string>>"
_PROOF_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def digest_values(*values: Column) -> Column:
    """Lower-case hex SHA-256 of the values, each with its length in UTF-8 bytes before it; ``-`` stands for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to along a proof."""
    return F.aggregate(proof, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def hash_proof(proof: Column) -> Column:
    """SHA-256 of a proof's sibling digests, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _place(nodes: DataFrame, order: str) -> DataFrame:
    """Adds ``place``, counted from 0 in each tree, and ``total``, the tree's number of nodes.

    Each part of the sorted table counts its own rows; only these counts are added up.
    """
    # A row's mark has the number of its part in the upper 31 bits and its place there in the others.
    ranged = nodes.repartitionByRange("tree", order, "digest").sortWithinPartitions("tree", order, "digest")
    marked = stored(ranged.withColumn("mark", F.monotonically_increasing_id()), "manifest-order").withColumn("part", F.shiftright("mark", 33))
    parts = marked.groupBy("tree", "part").agg(F.count("*").alias("size"), F.min("mark").alias("first"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("tree", "part", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("total"))
    placed = marked.join(starts, ["tree", "part"]).withColumn("place", F.col("mark") + F.col("shift"))
    return placed.drop("mark", "part", "shift")


def sweep(places: list[int], digests: list[str], levels: int) -> tuple[str, list[tuple[int, int, list[int], list[str]]]]:
    """The digest above a block after so many levels, and (level, place, children, their digests) of all nodes between."""
    # Sorted entries are a heap already.
    queue = sorted((1, place // ARITY, place, digest) for place, digest in zip(places, digests))
    nodes = []
    while queue[0][0] <= levels:
        level, place = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, place):
            children.append(heappop(queue)[2:])
        under, parts = [c[0] for c in children], [c[1] for c in children]
        nodes.append((level, place, under, parts))
        heappush(queue, (level + 1, place // ARITY, place, hashlib.sha256("".join(parts).encode()).hexdigest()))
    return queue[0][3], nodes


def proofs(nodes: list[tuple[int, int, list[int], list[str]]], above: tuple) -> dict[int, tuple]:
    """The proof of every node that a sweep began with, given that of the node it ended with."""
    waiting = {nodes[-1][:2]: above} if nodes else {}
    for level, place, under, parts in reversed(nodes):
        rest = waiting.pop((level, place))
        for k, child in enumerate(under):
            waiting[level - 1, child] = ({"left": "".join(parts[:k]), "right": "".join(parts[k + 1 :])}, *rest)
    return {place: proof for (_, place), proof in waiting.items()}


def _height(total: int, most: int) -> int:
    """Levels from a block's nodes to its top: fewer than ``most`` if the tree has no other block."""
    return next((k for k in range(most) if total <= ARITY**k), most)


def _climb(placed: DataFrame, levels: int) -> list[DataFrame]:
    """Tables of (tree, place, total, digest), each a sweep further up, until every tree has one node."""
    block = ARITY**levels

    def up(table: pa.Table) -> pa.Table:
        total = table["total"][0].as_py()
        top, _ = sweep(table["place"].to_pylist(), table["digest"].to_pylist(), _height(total, levels))
        place = table["place"][0].as_py() // block
        return pa.table({"tree": table["tree"][:1], "place": [place], "total": [-(-total // block)], "digest": [top]})

    tiers, most = [placed], placed.agg(F.max("total")).first()[0] or 1
    while most > 1:
        nodes = tiers[-1].select("tree", "place", "total", "digest", F.expr(f"place div {block}").alias("block"))
        tiers.append(stored(nodes.groupBy("tree", "block").applyInArrow(up, "tree string, place long, total long, digest string"), "manifest-nodes"))
        most = -(-most // block)
    return tiers


def _descend(tiers: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """The first table of ``tiers`` with subroot, root and proof, given (tree, place, subroot, root, proof) of the last."""
    block = ARITY**levels

    def down(nodes: pa.Table, above: pa.Table) -> pa.Table:
        places, total = nodes["place"].to_pylist(), nodes["total"][0].as_py()
        rest = tuple(above["proof"][0].as_py())
        _, between = sweep(places, nodes["digest"].to_pylist(), _height(total, levels))
        found = proofs(between, rest) if between else {places[0]: rest}
        nodes = nodes.select(kept.names)
        for name in ("subroot", "root"):
            nodes = nodes.append_column(name, pa.array(above[name].to_pylist() * len(places), pa.string()))
        return nodes.append_column("proof", pa.array([found[p] for p in places], _PROOF_TYPE))

    for nodes in tiers[-2::-1]:
        blocks = nodes.withColumn("block", F.expr(f"place div {block}"))
        kept = nodes.schema
        tops = (
            blocks.groupBy("tree", "block")
            .cogroup(tops.select("tree", F.col("place").alias("block"), "subroot", "root", "proof").groupBy("tree", "block"))
            .applyInArrow(down, StructType([*kept, *StructType.fromDDL(f"subroot string, root string, proof {PROOF}")]))
        )
    return tops


def build_manifest(leaves: DataFrame, levels: int = 4) -> DataFrame:
    """Subroot, root and proof of every leaf.

    ``leaves`` has ``part`` (string), ``key`` and ``leaf``, the row's digest;
    other columns are kept, but for those named as the three results.  Leaves
    stand by key within their part, null first and equal keys by digest; parts
    stand by name, null first.  Repeated rows are leaves of their own.  An
    empty table gives an empty one.

    ``proof`` lists, from the leaf up, the digests left and right of the node
    on each level.  A sweep covers so many ``levels``, and a task holds one block
    of at most 8 to the power of ``levels`` neighbouring nodes.
    """
    tree = F.coalesce(F.concat(F.lit("1"), "part"), F.lit("0"))
    row = F.struct([c for c in leaves.columns if c not in ("subroot", "root", "proof")]).alias("row")
    placed = _place(stored(leaves.select(tree.alias("tree"), "key", F.col("leaf").alias("digest"), row), "manifest-leaves"), "key")
    tiers = _climb(placed, levels)
    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    above = _climb(_place(subroots, "member"), levels)
    no_proof = F.array().cast(PROOF).alias("proof")
    root = above[-1].select("*", F.lit("").alias("subroot"), F.col("digest").alias("root"), no_proof)
    tops = _descend(above, root, levels).select(F.col("member").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "proof")
    # A part with one leaf has no level of its own, so its leaf takes the subroot's proof as it is.
    found = _descend(tiers, tops, levels) if len(tiers) > 1 else placed.join(tops.drop("place"), "tree")
    return found.select("row.*", "subroot", "root", "proof")
