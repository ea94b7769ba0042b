"""Training batches of documents of like length, with as little padding as possible.

A histogram of all lengths is small whatever the corpus: lengths are exact up to ``EXACT`` and
rounded up by less than 1 % beyond. Dynamic programming over it finds the bucket limits with the
least total padding. Inside a bucket, rows are dealt by hash into groups of about ``GROUP`` rows, and each
group is cut into batches on its own, so a bucket with a third of all rows is many small tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadpulse.llm.token_files import word_tokens
from roadpulse.workspace import fresh_dir, table_path

EXACT = 256
GROUP = 20_000


def _rounded(length: Column) -> Column:
    """``length``, rounded up to one of 128 steps per doubling beyond ``EXACT``."""
    step = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(EXACT)).cast("double"))) - 7)
    return F.when(length <= EXACT, length).otherwise((F.ceil(length / step) * step).cast("bigint"))


def bucket_limits(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The at most ``buckets`` limits with the least padding, for ascending ``lengths`` with ``counts``.

    Each item is padded to the smallest limit that is not below its length.
    """
    n = len(lengths)
    rows = np.concatenate([[0], np.cumsum(counts)])
    best = np.where(np.arange(n + 1) == 0, 0.0, np.inf)
    cuts = []
    for _ in range(min(buckets, n)):
        now, cut = best.copy(), np.arange(n + 1)
        for end in range(1, n + 1):
            cost = best[:end] + lengths[end - 1] * (rows[end] - rows[:end]).astype(float)
            at = int(cost.argmin())
            if cost[at] < now[end]:
                now[end], cut[end] = cost[at], at
        best = now
        cuts.append(cut)
    limits, end = [], n
    for cut in reversed(cuts):
        if cut[end] < end:
            limits.append(int(lengths[end - 1]))
            end = int(cut[end])
    return limits[::-1]


def pack(documents: DataFrame, length: Column, buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """``documents`` plus ``n_tokens``, ``padded_tokens``, ``batch_id`` and ``slot``.

    ``length`` gives the tokens of a row; null counts as 0. All rows of a batch have the same
    ``padded_tokens``, and together at most ``batch_tokens``; a longer row is a batch of its own and is
    never cut. ``slot`` counts from 0 in a batch. Rows that are alike get places in any order. Input columns
    with these four names are replaced.
    """
    sized = documents.withColumn("n_tokens", F.coalesce(length.cast("bigint"), F.lit(0)))
    histogram = sized.groupBy(_rounded(F.col("n_tokens")).alias("length")).agg(F.count("*").alias("n")).orderBy("length")
    table = np.array([tuple(r) for r in histogram.collect()], np.int64).reshape(-1, 2)
    limits = bucket_limits(table[:, 0], table[:, 1], buckets)
    held = np.bincount(np.searchsorted(limits, table[:, 0]), table[:, 1], len(limits)).astype(int)
    plan = F.array(*[
        F.struct(
            F.lit(limit).cast("bigint").alias("limit"),
            F.lit(i).cast("bigint").alias("bucket"),
            F.lit(int(rows) // GROUP + 1).cast("bigint").alias("groups"),
            F.lit(max(batch_tokens // max(limit, 1), 1)).alias("rows"),
        )
        for i, (limit, rows) in enumerate(zip(limits or [0], held if limits else [0]))
    ])
    chosen = F.filter(plan, lambda b: b["limit"] >= F.col("n_tokens"))[0]
    names = [c for c in sized.columns if c not in ("padded_tokens", "batch_id", "slot", "_b", "_group", "_place")]
    dealt = sized.select(*names, chosen.alias("_b"), F.xxhash64(*[c for c in ("doc_id",) if c in names] or names).alias("_key"))
    dealt = dealt.withColumn("_group", F.pmod("_key", F.col("_b.groups")))
    place = F.row_number().over(Window.partitionBy("_b.bucket", "_group").orderBy("_key")) - 1
    number = F.floor(F.col("_place") / F.col("_b.rows"))
    return dealt.withColumn("_place", place).select(
        *names,
        F.col("_b.limit").alias("padded_tokens"),
        # Unique for up to 2^28 groups of a bucket, each of up to 2^28 batches.
        (F.shiftleft("_b.bucket", 56) + F.shiftleft("_group", 28) + number).alias("batch_id"),
        (F.col("_place") % F.col("_b.rows")).alias("slot"),
    )


def with_token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``documents`` plus ``n_tokens``: the tokens of ``text`` and one for its end.

    ``tokenizer`` is a path that executors can read. The result is stored, so that each text is encoded once.
    Needs ``spark.checkpoint.dir``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer)
        for batch in batches:
            counts = pa.array([len(words.encode(text.as_py())) // 4 + 1 for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], [*batch.schema.names, "n_tokens"])

    rows = documents.drop("n_tokens")
    stored = fresh_dir(documents.sparkSession, "token-counts")
    rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("n_tokens", LongType())])).write.parquet(stored)
    return documents.sparkSession.read.parquet(stored)


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its training batch."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(with_token_counts(documents, tokenizer).select("doc_id", "n_tokens"), F.col("n_tokens"))
