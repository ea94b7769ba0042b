"""Removal of passages that an earlier document already holds.

A word goes when it lies in a window of ``window`` consecutive words that also starts in a
document with a smaller ``doc_id``. Shuffling a hash of every window would move several times
the corpus, so repeats are found level by level, each level about twice as long as the one before:

1. At a short length, every window names one sample: the smallest hash among the short windows
   inside it. Equal windows name equal samples, and neighbours mostly share one, so about a
   quarter of the positions is shuffled.
2. Only windows whose sample is in another document too go on to the next length, until none
   survive or the full length is reached, where the smallest ``doc_id`` of each window is found.

Longer levels are not needed: a longer repeat is covered by its windows of the asked length.

Each Arrow batch sends one row per distinct hash with the ids that hold it, so a passage that a
third of all documents share arrives as a few rows per batch and not as one row per document.
Later exact copies are recognised by their digest and never enter the levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.hashing import hash_windows, hash_words, holder_lists, mix, slices
from roadpulse.workspace import table_path

SHORTEST = 7


def level_lengths(window: int) -> list[int]:
    """Window lengths from short to full, each at most twice the one before."""
    lengths = [window]
    while lengths[0] > SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def _samples(hashes: np.ndarray, owner: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The sample that each full window names, and the starts of the windows inside one text."""
    n = len(hashes) - window + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    inside = np.flatnonzero(owner[:n] == owner[window - 1 :])
    return _smallest(hash_windows(hashes, length), window - length + 1)[inside], inside


def _held(samples: np.ndarray, owner: np.ndarray, known: pa.ListArray) -> np.ndarray:
    """Which samples are in the list of their own text."""
    sizes = np.diff(known.offsets.to_numpy())
    keys = known.flatten().to_numpy().view(np.uint64) ^ mix(np.repeat(np.arange(len(known)), sizes).astype(np.uint64))
    return np.isin(samples ^ mix(owner.astype(np.uint64)), keys)


def _level(length: int, before: int | None, window: int):
    """Arrow function: (doc_id, text, known) to (hash, ids), for the windows that are still in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].to_pylist()
            found, holders = [], []
            for a, b in slices(texts):
                hashes, owner = hash_words(texts[a:b])
                samples, starts = _samples(hashes, owner, length, window)
                at = owner[starts]
                if before is not None:
                    earlier, _ = _samples(hashes, owner, before, window)
                    alive = _held(earlier, at, batch["known"].slice(a, b - a))
                    samples, at = samples[alive], at[alive]
                if len(samples):
                    new = np.ones(len(samples), bool)
                    new[1:] = (samples[1:] != samples[:-1]) | (at[1:] != at[:-1])
                    found.append(samples[new])
                    holders.append(ids[a:b][at[new]])
            if not found:
                continue
            yield from holder_lists(np.concatenate(found), np.concatenate(holders))

    return run


def _strip(window: int):
    """Arrow function: drop the words under the known windows and join the rest by one space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, later = batch["text"].to_pylist(), batch["later_copy"].to_pylist()
            n_words, n_removed, kept = [], [], []
            for a, b in slices(texts):
                known = batch["known"].slice(a, b - a)
                gone = None
                if len(known.flatten()):
                    hashes, owner = hash_words(texts[a:b])
                    samples, starts = _samples(hashes, owner, window, window)
                    hit = starts[_held(samples, owner[starts], known)]
                    depth = np.zeros(len(hashes) + 1, np.int64)
                    np.add.at(depth, hit, 1)
                    np.add.at(depth, hit + window, -1)
                    gone = np.cumsum(depth[:-1]) > 0
                place = 0
                for text, copy in zip(texts[a:b], later[a:b]):
                    words = (text or "").encode("utf-8", "surrogatepass").split()
                    drop = gone[place : place + len(words)] if gone is not None else np.zeros(len(words), bool)
                    if copy and len(words) >= window:
                        drop = np.ones(len(words), bool)
                    place += len(words)
                    n_words.append(len(words))
                    n_removed.append(int(drop.sum()))
                    if n_removed[-1]:
                        words = [w for w, out in zip(words, drop.tolist()) if not out]
                    kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return run


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``documents`` (``doc_id``, ``text``).

    Words are runs of characters other than the space and the controls from tab to carriage
    return; kept words are joined by one space. Null and empty texts have no words. Rows that
    share a ``doc_id`` never remove each other's words; rows without one stay whole and remove
    nothing. Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    firsts = (
        rows.where("doc_id IS NOT NULL AND text IS NOT NULL")
        .groupBy(F.md5("text").alias("digest"))
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
        .distinct()
    )
    distinct = rows.join(firsts, "doc_id")
    known = None
    lengths = level_lengths(window)
    for before, length in zip([None, *lengths], lengths):
        texts = distinct if known is None else distinct.join(known, "doc_id")
        hashes = texts.mapInArrow(_level(length, before, window), "hash bigint, ids array<bigint>")
        same = Window.partitionBy("hash")
        if length < window:
            kept = hashes.withColumn("_n", F.sum(F.size("ids")).over(same)).where("_n > 1")
            holders = kept.select(F.explode("ids").alias("doc_id"), "hash")
        else:
            kept = hashes.withColumn("_first", F.min(F.col("ids")[0]).over(same))
            holders = kept.select(F.explode("ids").alias("doc_id"), "hash", "_first").where("doc_id > _first")
        known = holders.groupBy("doc_id").agg(F.collect_list("hash").alias("known"))
    # Joins on doc_id filter out nulls before they shuffle the texts. With the same filter here the
    # texts are shuffled once for all levels and this last step.
    nothing = F.array().cast("array<bigint>")
    identified = (
        rows.where("doc_id IS NOT NULL")
        .join(firsts.withColumn("_is_first", F.lit(True)), "doc_id", "left")
        .join(known, "doc_id", "left")
        .select("doc_id", "text", F.coalesce("known", nothing).alias("known"), F.col("_is_first").isNull().alias("later_copy"))
    )
    others = rows.where("doc_id IS NULL").select("*", nothing.alias("known"), F.lit(False).alias("later_copy"))
    out = "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"
    return identified.mapInArrow(_strip(window), out).unionByName(others.mapInArrow(_strip(window), out))


def repeated_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier documents, digest of what stays."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
