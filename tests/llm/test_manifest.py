"""Manifest proofs compared with a plain tree built in a loop."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from roadpulse.llm.manifest import dataset_proofs, folded_root, proof_digest, row_digest

SCHEMA = "id bigint, kind string, tree string, digest int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def root_and_siblings(nodes):
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            siblings[i] += nodes[place ^ 1 : (place ^ 1) + 1]
            at[i] = place // 2
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def expected(rows):
    kinds = sorted({r[1] for r in rows}, key=lambda k: (k is not None, (k or "").encode()))
    trees = []
    for kind in kinds:
        leaves = sorted(((r[0] is not None, r[0] or 0, leaf_of(r), r[0]) for r in rows if r[1] == kind), key=lambda x: x[:3])
        trees.append((leaves, *root_and_siblings([leaf for _, _, leaf, _ in leaves])))
    root, above = root_and_siblings([subroot for _, subroot, _ in trees])
    return [
        (row_id, leaf, subroot, root, h(*path, *top))
        for (leaves, subroot, paths), top in zip(trees, above)
        for (_, _, leaf, row_id), path in zip(leaves, paths)
    ]


def proofs(spark, rows, work):
    digest = row_digest(F.col("id"), F.col("kind"), F.col("tree"), F.col("digest"))
    spark.createDataFrame(rows, SCHEMA).withColumn("leaf", digest).write.parquet(work)
    return dataset_proofs(spark.read.parquet(work), "kind", "id", keep=["tree", "digest"])


CASES = {
    "one row": [(5, "a", "x", 1)],
    "odd rows": [(3, "é", None, 1), (1, None, "", 2), (2, None, "ab", None), (None, "b", "x", 1), (7, "b", "y", 1), (7, "b", "y", 1), (7, "b", "z", 1)],
    "several packs": [(i, "a" if i % 3 else "b", str(i), i) for i in range(3500)],
    "many groups": [(i, f"k{i % 1100}", "t", 0) for i in range(2300)],
}


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES)
def test_equals_plain_tree(spark, work, rows):
    found = proofs(spark, rows, work)
    found = found.select("id", "leaf", "subroot", "root", proof_digest().alias("p"), (folded_root("leaf") == F.col("root")).alias("ok"))
    found = [tuple(r) for r in found.collect()]
    assert all(r[-1] for r in found)
    assert sorted((r[:-1] for r in found), key=str) == sorted(expected(rows), key=str)


def test_changed_rows_do_not_fold_to_the_root(spark, work):
    found = proofs(spark, [(i, "a", "x", i) for i in range(9)], work)
    changed = row_digest(F.col("id"), F.lit("a"), F.col("tree"), F.col("digest") + F.when(F.col("id") == 8, 1).otherwise(0))
    assert [r.id for r in found.where(folded_root(changed) != F.col("root")).collect()] == [8]


def test_empty_table(spark, work):
    found = proofs(spark, [], work)
    assert found.columns == ["id", "leaf", "tree", "digest", "subroot", "root", "before", "after"]
    assert found.count() == 0
