"""Removal of lines that nearly repeat an earlier line of the corpus.

Lines are compared as sets of seven-character shingles. MinHash signatures of ``BANDS`` x ``ROWS``
registers bring similar lines together (a pair of Jaccard similarity 0.8 is missed with a
probability of 0.9 %, one of 0.9 with 0.002 %), links are checked on the exact sets, and each
connected group keeps its first line only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.hashing import hash_windows, multipliers, slices
from roadpulse.llm.linking import REGISTERS, bucket_rows, linked_classes, shared_buckets
from roadpulse.llm.signatures import band_hashes
from roadpulse.workspace import fresh_dir, table_path

BANDS, ROWS, SHINGLE = 12, 5, 7
#: Characters hashed at a time: few enough for a processor's cache.
SLICE = 1 << 16


def _signatures(lines: list[str], registers: int) -> np.ndarray:
    """MinHash signatures of lines of at least ``SHINGLE`` characters: a ``lines x registers`` array.

    A register holds the smallest hash of a line's shingles under its own odd factor.
    """
    return np.concatenate([_slice_signatures(lines[a:b], registers) for a, b in slices(lines, SLICE)])


def _slice_signatures(lines: list[str], registers: int) -> np.ndarray:
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.array([len(x) for x in lines])
    owner = np.repeat(np.arange(len(lines)), lengths)
    inside = owner[: len(owner) - SHINGLE + 1] == owner[SHINGLE - 1 :]
    shingles = (hash_windows(codes, SHINGLE)[inside] >> np.uint64(32)).astype(np.uint32)
    counts = lengths - SHINGLE + 1
    firsts = np.cumsum(counts) - counts
    factors = (multipliers(registers) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    found, scaled = np.empty((registers, len(lines)), np.uint32), np.empty_like(shingles)
    for register, factor in zip(found, factors):
        # Results go to arrays that are there already: new ones for each register took half of the time.
        np.minimum.reduceat(np.multiply(shingles, factor, out=scaled), firsts, out=register)
    return found.T.astype(np.uint64)


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, firsts = np.unique(batch["id"].to_numpy(), return_index=True)
        lines = batch["text"].take(pa.array(firsts)).to_pylist()
        for a, b in slices(lines):
            yield bucket_rows(nodes[a:b], band_hashes(_signatures(lines[a:b], BANDS * ROWS), ROWS))


def _shingles(line: str) -> np.ndarray:
    """The distinct hashes of a line's shingles, in order."""
    found = hash_windows(np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64), SHINGLE)
    found.sort()
    return found[np.r_[True, found[1:] != found[:-1]]]


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sorted arrays of distinct values."""
    both = np.concatenate([a, b])
    both.sort()
    common = np.count_nonzero(both[1:] == both[:-1])
    return common / (len(both) - common)


def drop_repeated_lines(documents: DataFrame, threshold: float = 0.8, min_chars: int = 20) -> DataFrame:
    """``documents`` without lines that an earlier line resembles; adds ``n_lines`` and ``n_dropped``.

    Lines are separated by a newline and compared in lower case without surrounding spaces. Of
    each group of lines linked by a Jaccard similarity of at least ``threshold``, the one with the
    smallest ``doc_id`` and place stays. Lines under ``min_chars`` characters have too few shingles for that
    and are linked only if they are equal; blank lines always stay. Null texts stay null, and rows without a ``doc_id`` stay as they are.
    Rows equal in ``doc_id`` and ``text`` are treated alike. Input columns named ``n_lines`` or
    ``n_dropped`` are replaced. Needs ``spark.checkpoint.dir``.
    """
    spark = documents.sparkSession
    keys = [F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text")]
    least = max(min_chars, SHINGLE)
    every = (
        documents.where("doc_id IS NOT NULL AND text IS NOT NULL")
        .select(*keys, F.posexplode(F.split("text", "\n")).alias("_place", "_line"))
        .select("_doc", "_text", "_place", F.lower(F.trim("_line")).alias("line"))
        .where((F.length("line") >= least) | F.col("line").rlike(r"\S"))
        .withColumn("node", F.xxhash64("line"))
    )
    lines = every.where(F.length("line") >= least).select(F.col("node").alias("id"), F.col("line").alias("text"))
    members = shared_buckets(lines.mapInArrow(_buckets, "hash bigint, id bigint")).checkpoint()
    # Few lines share a bucket. Their ids are stored first: Spark then knows their size, and moves only the
    # lines that are needed, unless the ids are too many to send to every executor.
    stored = fresh_dir(spark, "repeated-lines")
    members.select("id").distinct().write.parquet(f"{stored}/involved")
    involved = lines.join(spark.read.parquet(f"{stored}/involved"), "id", "left_semi")
    involved.distinct().write.parquet(f"{stored}/texts")
    roots = linked_classes(
        members,
        spark.read.parquet(f"{stored}/texts"),
        lambda found: _signatures(found, REGISTERS),
        _shingles,
        _similarity,
        threshold,
    ).withColumnRenamed("id", "node")
    placed = every.select("_doc", "_text", "_place", "node").join(roots, "node", "left")
    placed = placed.select(F.struct("_doc", "_text", "_place").alias("at"), F.coalesce("root", "node").alias("root"))
    first = placed.groupBy("root").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    dropped = (
        placed.join(first.select("root", "first"), "root")
        .where("at > first")
        .groupBy("at._doc", "at._text")
        .agg(F.collect_set("at._place").alias("_dropped"))
    )
    whole = documents.withColumns({"_lines": F.split("text", "\n"), "_key": F.xxhash64("text")}).drop("n_lines", "n_dropped")
    joined = whole.drop("text").join(dropped, (F.col("doc_id") == F.col("_doc")) & (F.col("_key") == F.col("_text")), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.coalesce("_dropped", F.array().cast("array<int>")))
    text = F.array_join(F.transform(kept, lambda i: F.col("_lines")[i]), "\n")
    return joined.select(
        *[F.when(F.col("_lines").isNotNull(), text).alias("text") if c == "text" else F.col(c) for c in whole.columns if c not in ("_lines", "_key")],
        F.coalesce(F.size("_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def repeated_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(documents)
