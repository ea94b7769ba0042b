"""Merkle trees over a dataset: one root digest vouches for every row, and a short proof for each row.

Rows become leaves. The leaves of a *tree* stand in order; every two neighbours become the digest of
both, level by level (a last node without a neighbour is digested alone), until one is left.

What is stored is content-addressed: records that lead from a digest to its children. Records come in packs,
each holding the subtree of up to ``FAN`` nodes below one digest, so a tree of a billion rows is three
packs deep. A request for a leaf starts at the root digest, fetches the pack of that name and goes down it by the digits of
the leaf's place, collecting the children that it does not take: the siblings of the proof, from the top.
Requests travel together as long as their digits agree, so the first packs are fetched once, not once per row.

Digests are lower-case hexadecimal SHA-256 text, and are digested as such text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.sequence import with_sequence
from roadpulse.workspace import fresh_dir

BITS = 10
FAN = 1 << BITS

_PACK = "tree bigint, place bigint, size bigint, digest string, levels int, nodes array<string>, lefts array<string>, rights array<string>"


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its number of UTF-8 bytes, a colon and its text; ``-`` for null.

    The lengths keep neighbouring values apart: ("ab", "c") and ("a", "bc") differ.
    """
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(left: str, right: str | None) -> str:
    return sha256((left + (right or "")).encode()).hexdigest()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pack of records for each run of up to ``FAN`` sibling subtrees."""
    for batch in batches:
        for row in batch.to_pylist():
            level = [node["digest"] for node in row["members"]]
            levels = BITS if row["size"] > FAN else (row["size"] - 1).bit_length()
            records = {}
            for _ in range(levels):
                pairs = [(left, right) for left, right in zip(level[::2], chain(level[1::2], [None]))]
                level = [_digest(*pair) for pair in pairs]
                records.update(zip(level, pairs))
            lefts, rights = zip(*records.values()) if records else ((), ())
            columns = [row["tree"], row["place"], row["size"], level[0], levels, list(records), lefts, rights]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int32(), *[pa.list_(pa.string())] * 3]
            arrays = [pa.array([value], kind) for value, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(arrays, ["tree", "place", "size", "digest", "levels", "nodes", "lefts", "rights"])


def store_trees(leaves: DataFrame, folder: str) -> DataFrame:
    """Store the records of all trees in ``folder`` and return their roots: ``tree, digest, depth``.

    ``leaves`` has ``tree`` (a number), ``place`` (0, 1, ... in the tree), ``size`` (leaves of the tree) and
    ``digest``. ``depth`` is the number of packs between the root and a leaf. No leaves give no roots.
    """
    spark = leaves.sparkSession
    widest = leaves.agg(F.max("size")).first()[0] or 0
    nodes, depth = leaves, 1
    while True:
        members = F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("members")
        packs = nodes.groupBy("tree", F.shiftright("place", BITS).alias("_pack")).agg(F.max("size").alias("size"), members)
        packs = packs.withColumnRenamed("_pack", "place").mapInArrow(_pack, _PACK)
        packs.write.parquet(f"{folder}/depth={depth}")
        if widest <= FAN:
            break
        stored = spark.read.schema(_PACK).parquet(f"{folder}/depth={depth}").where(F.col("size") > FAN)
        nodes = stored.select("tree", "place", F.ceil(F.col("size") / FAN).alias("size"), "digest")
        widest, depth = -(-widest // FAN), depth + 1
    return stored_records(spark, folder).where(F.col("size") <= FAN).select("tree", "digest", "depth")


def stored_records(spark, folder: str) -> DataFrame:
    return spark.read.schema(f"{_PACK}, depth int").parquet(folder)


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each requested place down one pack and put the children left aside before those above."""
    for batch in batches:
        for i, row in enumerate(batch.select(["digest", "levels", "nodes", "lefts", "rights", "before", "after"]).to_pylist()):
            records = dict(zip(row["nodes"], zip(row["lefts"], row["rights"])))
            asked = batch["asked"][i].values
            digests, before, after = [], [], []
            for place in asked.field("place").to_pylist():
                node, lefts, rights = row["digest"], [], []
                for level in reversed(range(row["levels"])):
                    left, right = records[node]
                    second = place >> level & 1
                    node = right if second else left
                    lefts.append(left if second else None)
                    rights.append(None if second else right)
                digests.append(node)
                before.append(lefts[::-1] + row["before"])
                after.append(rights[::-1] + row["after"])
            same = [batch[name].take(pa.array([i] * len(asked))) for name in ("tree", "top")]
            found = [pa.array(digests, pa.string()), pa.array(before, pa.list_(pa.string())), pa.array(after, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(
                [*same, asked.field("place"), asked.field("request"), *found],
                ["tree", "top", "place", "request", "digest", "before", "after"],
            )


def find_paths(roots: DataFrame, folder: str, requests: DataFrame) -> DataFrame:
    """The proof of each requested leaf: ``tree, top, place, request, digest, before, after``.

    ``roots`` has ``tree, digest, depth`` as returned by ``store_trees``, and may have ``before`` and ``after``: what a
    proof from these roots upwards holds. ``requests`` has ``tree``, ``place`` and ``request``, a struct that is handed on.
    ``top`` is the digest of the tree's root. ``before[i]`` is the sibling to the left of the path, counted from
    the leaf, and ``after[i]`` the one to its right; both are null where a node is digested alone.
    """
    spark = roots.sparkSession
    none = F.array().cast("array<string>")
    start = roots.select(
        "tree", F.lit(0).cast("bigint").alias("place"), "digest", F.col("digest").alias("top"), "depth",
        *[F.col(c) if c in roots.columns else none.alias(c) for c in ("before", "after")],
    )
    deepest = roots.agg(F.max("depth")).first()[0] or 1
    request = requests.schema["request"].dataType.simpleString()
    found = None
    for depth in range(deepest, 0, -1):
        here = start.where(F.col("depth") == depth).drop("depth")
        here = here if found is None else here.unionByName(found.drop("request"))
        asked = requests
        if depth > 1:
            below = F.shiftright("place", BITS * (depth - 1)).alias("place")
            asked = requests.select("tree", below).distinct().withColumn("request", F.lit(None).cast(request))
        asked = asked.groupBy("tree", F.shiftright("place", BITS).alias("_pack")).agg(F.collect_list(F.struct("place", "request")).alias("asked"))
        records = stored_records(spark, folder).where(F.col("depth") == depth).dropDuplicates(["digest"])
        records = records.select("digest", "levels", "nodes", "lefts", "rights")
        met = here.join(asked.withColumnRenamed("_pack", "place"), ["tree", "place"]).drop("place").join(records, "digest")
        kinds = f"tree bigint, top string, place bigint, request {request}, digest string, before array<string>, after array<string>"
        found = met.mapInArrow(_descend, kinds)
    return found


def proof_digest(before: str = "before", after: str = "after") -> Column:
    """Digest of all siblings of a proof, from the leaf to the root."""
    siblings = F.zip_with(before, after, lambda left, right: F.coalesce(left, right, F.lit("")))
    return F.sha2(F.array_join(siblings, ""), 256)


def folded_root(leaf: Column | str, before: str = "before", after: str = "after") -> Column:
    """The root that follows from a leaf and its proof; any change to the leaf's row gives another one."""
    blank = F.lit("")
    steps = F.arrays_zip(F.col(before).alias("before"), F.col(after).alias("after"))
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(
        steps, start, lambda node, s: F.sha2(F.concat(F.coalesce(s["before"], blank), node, F.coalesce(s["after"], blank)), 256)
    )


def dataset_proofs(rows: DataFrame, group: str, order: str, digest: str = "leaf", keep: Sequence[str] = ()) -> DataFrame:
    """Every row's place in the manifest of a dataset: its ``digest``, ``subroot``, ``root``, ``before``, ``after``.

    The rows of each ``group`` form a tree in ascending ``order``, and the roots of these trees, in the order of
    ``group``, form the one above them. Nulls are a group of their own and come first, also in ``order``;
    rows equal in ``order`` stand in the order of their digests. Of other columns, those named in
    ``keep`` are returned. ``rows`` should be stored, as it is read twice. Needs ``spark.checkpoint.dir``.
    """
    spark = rows.sparkSession
    folder = fresh_dir(spark, "manifest")
    columns = list(dict.fromkeys([order, digest, *keep]))
    placed = rows.select(F.col(group).alias("_group"), F.struct(*columns).alias("request"))
    placed = with_sequence(placed, ["_group", F.col("request").getField(order), F.col("request").getField(digest)], "_seq")
    trees = placed.groupBy("_group").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("size"))
    trees = with_sequence(trees, ["_group"], "tree")
    leaves = placed.join(trees, placed["_group"].eqNullSafe(trees["_group"])).select(
        "tree", (F.col("_seq") - F.col("_first")).alias("place"), "size", F.col("request").getField(digest).alias("digest"), "request"
    )
    roots = store_trees(leaves.drop("request"), f"{folder}/groups")
    tops = roots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), "digest", F.struct("depth").alias("request"))
    root = store_trees(tops.drop("request").withColumn("size", F.lit(tops.count())), f"{folder}/root")
    top = root.first()
    above = find_paths(root, f"{folder}/root", tops)
    above = above.select(F.col("place").alias("tree"), "digest", F.col("request.depth").alias("depth"), "before", "after")
    paths = find_paths(above, f"{folder}/groups", leaves.select("tree", "place", "request"))
    return paths.select(
        *[F.col("request").getField(c).alias(c) for c in columns],
        F.col("top").alias("subroot"),
        F.lit(top["digest"] if top else None).cast("string").alias("root"),
        "before",
        "after",
    )
