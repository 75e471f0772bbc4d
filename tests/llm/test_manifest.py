import hashlib

import pytest
from pyspark.sql import functions as F

from zapline.llm.manifest import build_manifest, digest_values, fold_proof


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [sha("".join(digests[k : k + 8])) for k in range(0, len(digests), 8)]
    return digests[0]


@pytest.mark.parametrize("levels", [1, 4])
def test_equals_a_plain_tree(spark, levels):
    sizes = {None: 1, "a": 9, "b": 8, "ä": 130, "": 3, **{f"p{i}": 2 for i in range(8)}}
    rows = [(part, k, sha(f"{part}{k}"), "kept") for part, size in sizes.items() for k in range(size)]
    leaves = spark.createDataFrame(rows, "part string, key long, leaf string, place string").withColumn("root", F.lit("old"))
    got = build_manifest(leaves, levels).withColumn("again", fold_proof(F.col("leaf"), F.col("proof"))).collect()
    subroots = {p: plain_root([r[2] for r in rows if r[0] == p]) for p in sizes}
    root = plain_root([subroots[p] for p in sorted(sizes, key=lambda p: (p is not None, (p or "").encode()))])
    assert len(got) == len(rows)
    assert all(r.root == root == r.again and r.subroot == subroots[r.part] and r.place == "kept" for r in got)


def test_changed_leaf_does_not_fold_to_the_root(spark):
    leaves = spark.createDataFrame([("a", k, sha(str(k))) for k in range(20)], "part string, key long, leaf string")
    bad = build_manifest(leaves).withColumn("again", fold_proof(F.lit(sha("other")), F.col("proof")))
    assert bad.where("again = root").count() == 0


def test_odd_rows(spark):
    leaves = spark.createDataFrame([(None, None, sha("x")), (None, None, sha("x")), ("a", None, sha("y"))], "part string, key long, leaf string")
    got = build_manifest(leaves).withColumn("again", fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == 3 and all(r.again == r.root for r in got)
    one = build_manifest(leaves.where("part = 'a'")).collect()
    assert [(r.leaf, r.subroot, r.root, r.proof) for r in one] == [(sha("y"), sha("y"), sha("y"), [])]
    assert build_manifest(leaves.limit(0)).collect() == []


def test_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(None, "é", 12)], "a string, b string, c long").select(digest_values(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == sha("-2:é2:12")
