"""Documents packed into as few training sequences of a fixed length as possible.

Only the histogram of lengths decides the plan, and it has no more entries than a sequence has tokens:

1. enumerate all patterns of up to three lengths that fill a sequence exactly;
2. fit how often to use each one, by non-negative least squares on the histogram;
3. round the counts, and never use more documents of a length than there are;
4. pack the documents left over by best fit, again whole groups of one length at a time.

Every document then looks up its sequence by its length and its number among those of that length. Tasks number
their own documents, so no window or shuffle gathers a length that very many documents share.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.byte_tokens import byte_tokens
from roadpulse.workspace import fresh_dir, table_path

STEPS = 80
#: Part of the histogram that patterns are fitted to. The rest keeps short documents for filling gaps.
FITTED = 0.8

_PIECE = "doc_id bigint, piece int, start bigint, length bigint, tokens binary"


def exact_patterns(capacity: int) -> np.ndarray:
    """All sets of up to three lengths with the sum ``capacity``: a ``3 x patterns`` array, padded with 0."""
    first = np.arange(capacity // 3 + 1)
    choices = (capacity - first) // 2 - first + 1
    begins = np.cumsum(choices) - choices
    second = np.arange(choices.sum()) - np.repeat(begins - first, choices)
    first = np.repeat(first, choices)
    return np.stack([first, second, capacity - first - second])


def fit_patterns(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each pattern so that they take ``counts[length]`` documents of each length.

    Non-negative least squares by accelerated projected gradient steps; long documents weigh more, as short ones find a place anywhere.
    """
    lengths, members = len(counts), patterns.ravel()
    weight = np.arange(lengths) / (lengths - 1)

    def used(x: np.ndarray) -> np.ndarray:
        return np.bincount(members, np.tile(x, 3), lengths)

    def gradient(missing: np.ndarray) -> np.ndarray:
        return (weight * missing)[patterns].sum(axis=0)

    x = np.ones(patterns.shape[1])
    for _ in range(8):  # power iteration: the largest step that is sure to converge
        x = gradient(used(x))
        scale = np.linalg.norm(x)
        x /= scale
    x = ahead = np.zeros(patterns.shape[1])
    pace = 1.0
    for _ in range(STEPS):
        moved = np.maximum(ahead + gradient(counts - used(ahead)) / (1.05 * scale), 0)
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead, x, pace = moved + (pace - 1) / faster * (moved - x), moved, faster
    return x


def best_fit(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """Groups of equal sequences for ``counts[length]`` documents: (sequences, [(length, copies), ...]).

    The longest documents go first, each to the fullest sequence that has room for it.
    """
    capacity = len(counts) - 1
    by_room = [[] for _ in range(capacity + 1)]
    some = np.zeros(capacity + 1, bool)
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = length + int(some[length:].argmax())
            if some[room]:
                sequences, held = by_room[room].pop()
                some[room] = bool(by_room[room])
            else:
                room, held = capacity, []
                sequences = max(left // (room // length), 1)
            copies = max(min(room // length, left // sequences), 1)
            filled = min(sequences, left // copies)
            if filled < sequences:
                by_room[room].append((sequences - filled, held))
                some[room] = True
            by_room[room - length * copies].append((filled, [*held, (length, copies)]))
            some[room - length * copies] = True
            left -= filled * copies
    return [group for groups in by_room for group in groups]


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """Groups of equal sequences, as in ``best_fit``, that hold ``counts[length]`` documents of each length.

    ``counts[0]`` is ignored, and the last entry is for documents as long as a sequence.
    """
    left = counts.astype(np.int64)
    left[0] = 0
    patterns = exact_patterns(len(counts) - 1)
    patterns = patterns[:, ((left[patterns] > 0) | (patterns == 0)).all(axis=0)]
    groups = []
    if patterns.shape[1]:
        # Rounding the running total keeps what many small numbers add up to.
        times = np.diff(np.floor(np.cumsum(fit_patterns(patterns, left * FITTED)) + 0.5), prepend=0).astype(np.int64)
        for at in np.flatnonzero(times > 0)[::-1]:
            lengths = [length for length in patterns[:, at].tolist() if length]
            copies = [(length, lengths.count(length)) for length in dict.fromkeys(lengths)]
            sequences = min(int(times[at]), *[int(left[length]) // n for length, n in copies])
            if sequences > 0:
                groups.append((sequences, copies))
                for length, n in copies:
                    left[length] -= sequences * n
    return groups + best_fit(left)


def _places(groups: list[tuple[int, list[tuple[int, int]]]], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Where documents go: rows (first document, first sequence, sequences, offset), and each length's first document.

    Documents are numbered by length, then among those of their length.
    """
    rows, sequence = [], 0
    for sequences, copies in groups:
        offset = 0
        for length, n in copies:
            rows.append((length, sequence, sequences, offset, sequences * n))
            offset += length * n
        sequence += sequences
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    ends = np.concatenate([[0], np.cumsum(table[:, 4])])
    of_length = ends[np.searchsorted(table[:, 0], np.arange(capacity + 1))]
    return np.column_stack([ends[:-1], table[:, 1:4]]), of_length


def _numbered(capacity: int):
    """Arrow function: adds this task's number and each row's number among the task's rows of its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch["length"].to_numpy()
            if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
                raise ValueError(f"lengths must be from 1 to {capacity}")
            order = np.argsort(lengths, kind="stable")
            counts = np.bincount(lengths, minlength=capacity + 1)
            nth = np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(seen, counts)
            seen += counts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(lengths), task)), pa.array(nth)], [*batch.schema.names, "_task", "_nth"])

    return run


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``: its place in one of as few sequences as possible.

    ``length`` (whole, from 1 to ``capacity``; others raise an error) is a piece's number of tokens. The pieces of a
    sequence follow each other from offset 0 without gaps; pieces of equal length take places in any order. Input columns
    named like the new ones are replaced. No rows give no rows. Needs ``spark.checkpoint.dir``.
    """
    spark = pieces.sparkSession
    rows = pieces.drop("sequence_id", "offset").withColumn("length", F.col("length").cast("bigint"))
    names = rows.columns
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    folder = fresh_dir(spark, "sequences")
    rows.mapInArrow(_numbered(capacity), f"{kinds}, _task bigint, _nth bigint").write.parquet(folder)
    stored = spark.read.parquet(folder)
    held = stored.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in held.groupBy("length").agg(F.sum("_n")).collect():
        counts[length] = n
    table, of_length = _places(plan_sequences(counts), capacity)
    # At most one row for each task and length.
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select("length", "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            number = of_length[lengths] + batch["_start"].to_numpy() + batch["_nth"].to_numpy()
            first, sequence, sequences, offset = table[np.searchsorted(table[:, 0], number, side="right") - 1].T
            copy, at = np.divmod(number - first, sequences)
            columns = [pa.array(sequence + at), pa.array(offset + copy * lengths)]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], *columns], [*names, "sequence_id", "offset"])

    return stored.join(starts, ["length", "_task"]).mapInArrow(place, f"{kinds}, sequence_id bigint, offset bigint")


def cut_documents(documents: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Token ids of all documents in pieces of at most ``capacity``: ``doc_id, piece, start, length, tokens``.

    Each document ends with ``end_id``; a null text has no other token. Only longer documents are cut; all pieces but
    the first are full. ``start`` counts the document's tokens before the piece, and ``tokens`` has 4 little-endian bytes for each id.
    ``tokenizer`` is the path of a byte-level tokenizer that executors can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = byte_tokens(tokenizer), np.array(end_id, "<u4").tobytes()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                tokens = words.encode(text.as_py()) + end
                total = len(tokens) // 4
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                parts = [tokens[4 * a : 4 * b] for a, b in zip(cuts, cuts[1:])]
                columns = [[doc_id] * len(parts), range(len(parts)), cuts[:-1], np.diff(cuts), parts]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "tokens"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, _PIECE)


def sequences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2,048 tokens, and a checksum of its ids."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    pieces = cut_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return pack_sequences(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
