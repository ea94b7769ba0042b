"""Near-duplicate documents by BagMinHash.

Documents are bags of five-word shingles, words lower-cased and without punctuation. Signatures
of ``BANDS`` x ``ROWS`` registers bring together documents that share a band; a pair of weighted
Jaccard similarity 0.8 is missed with a probability of 0.3 %, one of 0.85 with 0.004 %. Every link is then checked on the exact
bags. Exact copies share one node from the start, so thousands of them cost no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.hashing import BLANK_OR_MARK, hash_windows, hash_words, slices
from roadpulse.llm.linking import REGISTERS, bucket_rows, linked_classes, shared_buckets
from roadpulse.llm.signatures import bag_signatures, band_hashes
from roadpulse.workspace import fresh_dir, table_path

BANDS, ROWS = 32, 8


def shingle_bags(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts: parallel arrays owner, shingle, count.

    A text of fewer words than ``width`` has one shingle made of all its words.
    """
    hashes, owner = hash_words([t.lower() if t else t for t in texts], BLANK_OR_MARK)
    sizes = np.bincount(owner, minlength=len(texts))
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    ends = np.cumsum(sizes)
    n = max(len(hashes) - width + 1, 0)
    inside = np.flatnonzero(owner[:n] == owner[width - 1 :]) if n else np.empty(0, np.int64)
    whole = [hash_windows(hashes[ends[i] - sizes[i] : ends[i]], int(sizes[i]))[0] for i in short]
    shingle = np.concatenate([hash_windows(hashes, width)[inside], np.array(whole, np.uint64)])
    owner = np.concatenate([owner[inside], short])
    order = np.lexsort((shingle, owner))
    shingle, owner = shingle[order], owner[order]
    new = np.flatnonzero(np.r_[True, (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])][: len(shingle)])
    return owner[new], shingle[new], np.diff(np.append(new, len(shingle)))


def _buckets(width: int):
    """Arrow function: (node, text) to (hash, id), one row per band of each distinct text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, firsts = np.unique(batch["node"].to_numpy(), return_index=True)
            texts = batch["text"].take(pa.array(firsts)).to_pylist()
            for a, b in slices(texts):
                owner, shingle, count = shingle_bags(texts[a:b], width)
                full = np.unique(owner)
                bands = band_hashes(bag_signatures(owner, shingle, count, b - a, BANDS * ROWS), ROWS)
                yield bucket_rows(nodes[a:b][full], bands[full])

    return run


def bag_similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags, each its sorted distinct elements and their counts."""
    (x, n), (y, m) = a, b
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    common = np.minimum(n[i], m[j]).sum()
    return common / (n.sum() + m.sum() - common)


def near_duplicate_classes(documents: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id, class_id, class_size`` for every row of ``documents`` (``doc_id``, ``text``).

    Documents are in one class if links of at least ``threshold`` connect them; ``class_id`` is the
    smallest ``doc_id`` of the class and ``class_size`` its number of rows. Rows with equal texts
    are always together. A null text or one without letters and digits is a class of its own per
    ``doc_id``. Other columns are ignored. Needs ``spark.checkpoint.dir``.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("node"))
    rows = rows.where(F.col("text").isNotNull())
    members = shared_buckets(rows.select("node", "text").mapInArrow(_buckets(width), "hash bigint, id bigint"))
    members = members.checkpoint()
    # The text of a node comes from its first document, so copies of it are not moved.
    involved = members.select(F.col("id").alias("node")).distinct()
    holders = rows.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(involved, "node")
    texts = rows.join(holders, ["doc_id", "node"]).select(F.col("node").alias("id"), "text")
    stored = fresh_dir(spark, "near-duplicate-texts")
    texts.write.parquet(stored)
    roots = linked_classes(
        members,
        spark.read.parquet(stored),
        lambda found: bag_signatures(*shingle_bags(found, width), len(found), REGISTERS),
        lambda text: shingle_bags([text], width)[1:],
        bag_similarity,
        threshold,
    ).withColumnRenamed("id", "node")
    usable = F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]")
    nodes = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.when(usable, F.xxhash64("text")).alias("node")
    )
    known = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # Without a usable text the document itself is the class: a second key keeps the two kinds apart.
    alone = F.when(F.col("root").isNull(), F.col("doc_id"))
    known = known.select("doc_id", F.coalesce("root", F.lit(0)).alias("_root"), F.struct(alone.alias("a")).alias("_alone"))
    classes = known.groupBy("_root", "_alone").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return known.join(classes, ["_root", "_alone"]).select("doc_id", "class_id", "class_size")


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of near copies it belongs to."""
    return near_duplicate_classes(spark.read.parquet(table_path(data_dir, "documents")))
