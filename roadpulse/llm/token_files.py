"""Token ids in compressed files that can be read in parts.

A file holds independent zstandard frames and ends with a seek table. Each frame holds the documents
of one slice: their count (4 bytes), ids (8 bytes each), numbers of tokens (4 bytes each) and tokens (4 bytes
each), all little-endian. The seek table is a zstandard skippable frame, so common tools decompress a
file as usual; it has one ``ENTRY`` per frame with a checksum, the frame's place and its first document,
so a reader fetches and checks only the frames it needs. The last 8 bytes give its number of entries and ``MAGIC``.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm.hashing import slices
from roadpulse.workspace import fresh_dir, table_path

MAGIC, SKIPPABLE = 0x544B4631, 0x184D2A5E
ENTRY = np.dtype([("first_doc", "<i8"), ("offset", "<u8"), ("size", "<u4"), ("crc32", "<u4"), ("docs", "<u4"), ("tokens", "<u4")])
#: Stands for a missing document id, which sorts first.
NO_ID = -(2**63)
CACHED_WORDS = 300_000

_SIMPLE = re.compile(r"([a-zA-ZÀ-ÖØ-öø-ÿ]+)([.,;:!?*#$%&|]*)").fullmatch


#: ``split()`` also cuts at these four controls, which are no white space to a tokenizer.
_CONTROLS = re.compile(r"[\x1c-\x1f]").search
_WORDS = re.compile(r"[\S\x1c-\x1f]+").findall


class WordTokens(dict):
    """Token ids of single words as bytes, for tokenizers that treat words apart.

    Plain words go straight to the tokenizer's model; any other goes through its whole chain.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        split = str(self.tokenizer.pre_tokenizer)
        self.apart = "Split" in split and "ByteLevel" in split and "Lowercase" in str(self.tokenizer.normalizer)
        alphabet = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        others = [b for b in range(256) if b not in alphabet]
        self.letters = dict(zip(alphabet + others, alphabet + [256 + i for i in range(len(others))]))

    def __missing__(self, word: str) -> bytes:
        simple = _SIMPLE(word)
        if simple:
            parts = [p.lower() for p in simple.groups() if p]
            parts = [p if p.isascii() else p.encode().decode("latin-1").translate(self.letters) for p in parts]
            ids = [token.id for part in parts for token in self.tokenizer.model.tokenize(part)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text, 4 bytes each."""
        if self.apart:
            text = text or ""
            return b"".join(map(self.__getitem__, _WORDS(text) if _CONTROLS(text) else text.split()))
        return np.array(self.tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer of ``path``, loaded once per Python worker."""
    return WordTokens(path)


def write_file(where: fs.FileSystem, path: str, frames: Iterator[tuple[np.ndarray, list[bytes]]]) -> np.ndarray:
    """Write frames of (document ids, their tokens) and return the seek table."""
    table, offset = [], 0
    with where.open_output_stream(path) as out:
        for ids, tokens in frames:
            sizes = np.array([len(t) // 4 for t in tokens], "<u4")
            raw = np.array(len(ids), "<u4").tobytes() + ids.astype("<i8").tobytes() + sizes.tobytes() + b"".join(tokens)
            packed = zstandard.ZstdCompressor(level=1).compress(raw)
            table.append((ids[0], offset, len(packed), zlib.crc32(raw), len(ids), sizes.sum()))
            out.write(packed)
            offset += len(packed)
        entries = np.array(table, ENTRY)
        out.write(np.array([SKIPPABLE, entries.nbytes + 8], "<u4").tobytes() + entries.tobytes())
        out.write(np.array([len(entries), MAGIC], "<u4").tobytes())
    return entries


def read_seek_table(file: pa.NativeFile) -> np.ndarray:
    """The seek table of an open file, from its end."""
    size = file.size()
    count, magic = np.frombuffer(file.read_at(8, size - 8), "<u4")
    if magic != MAGIC:
        raise ValueError("not a token file: its end is missing")
    return np.frombuffer(file.read_at(int(count) * ENTRY.itemsize, size - 8 - int(count) * ENTRY.itemsize), ENTRY)


def read_frame(file: pa.NativeFile, entry: np.void) -> tuple[np.ndarray, list[bytes]]:
    """Document ids and tokens of one frame; raises if its checksum does not hold."""
    raw = zstandard.ZstdDecompressor().decompress(file.read_at(int(entry["size"]), int(entry["offset"])))
    if zlib.crc32(raw) != entry["crc32"]:
        raise ValueError("a frame of the token file is damaged")
    n = int(entry["docs"])
    ids = np.frombuffer(raw, "<i8", n, 4)
    ends = np.cumsum(np.frombuffer(raw, "<u4", n, 4 + 8 * n), dtype=np.int64) * 4 + 4 + 12 * n
    return ids, [raw[a:b] for a, b in zip([4 + 12 * n, *ends[:-1]], ends)]


def read_document(path: str, doc_id: int) -> bytes | None:
    """Tokens of one document, decompressing only frames that can hold it."""
    where, name = fs.FileSystem.from_uri(path)
    with where.open_input_file(name) as file:
        table = read_seek_table(file)
        last = np.searchsorted(table["first_doc"], doc_id, side="right")
        first = max(np.searchsorted(table["first_doc"], doc_id, side="left") - 1, 0)
        for entry in table[first:last]:
            ids, tokens = read_frame(file, entry)
            if doc_id in ids:
                return tokens[int(np.flatnonzero(ids == doc_id)[0])]
    return None


def _write(folder: str, tokenizer: str, end_id: int):
    end = np.array(end_id, "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer)

        def frames() -> Iterator[tuple[np.ndarray, list[bytes]]]:
            for batch in batches:
                ids, texts = batch["doc_id"].to_numpy(), batch["text"].to_pylist()
                for a, b in slices(texts):
                    yield ids[a:b], [words.encode(t) + end for t in texts[a:b]]

        parts = frames()
        first = next(parts, None)
        if first is None:
            return
        where, root = fs.FileSystem.from_uri(folder)
        where.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.tokens"  # a repeated task writes a new file; only one is listed
        table = write_file(where, f"{root}/{name}", (x for part in ([first], parts) for x in part))
        row = {"file": [f"{folder}/{name}"], "first_doc": [int(table["first_doc"][0])], "tokens": [int(table["tokens"].sum(dtype=np.int64))]}
        yield pa.RecordBatch.from_pydict(row, pa.schema([("file", pa.string()), ("first_doc", pa.int64()), ("tokens", pa.int64())]))

    return run


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the token ids of ``documents`` (``doc_id``, ``text``) in ascending ``doc_id`` order.

    ``end_id`` closes each document; null texts have no other token. Rows that share a ``doc_id``
    are ordered by text; a null ``doc_id`` comes first. ``tokenizer`` is a path that executors can read.
    Returns the stored list of files: ``file, first_doc, tokens, start`` (tokens in all files before).
    """
    spark = documents.sparkSession
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id")
    ordered = documents.select(doc_id, "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    listed = f"{folder}/files"
    ordered.mapInArrow(_write(f"{folder}/tokens", tokenizer, end_id), "file string, first_doc bigint, tokens bigint").write.parquet(listed)
    # One row per file, so this window holds as many rows as the data has partitions.
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(listed).withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
            where, name = fs.FileSystem.from_uri(path)
            with where.open_input_file(name) as file:
                for entry in read_seek_table(file):
                    ids, tokens = read_frame(file, entry)
                    ends = start + np.cumsum([len(t) // 4 for t in tokens])
                    starts = np.concatenate([[start], ends[:-1]])
                    start = int(ends[-1])
                    ids = pa.array(ids, mask=ids == NO_ID)
                    yield pa.RecordBatch.from_arrays([ids, pa.array(starts), pa.array(tokens, pa.binary())], ["doc_id", "start", "tokens"])


def read_tokens(files: DataFrame) -> DataFrame:
    """``doc_id, start, tokens`` of every document in ``files``; tokens are 4 little-endian bytes each."""
    spread = files.select("file", "start").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file")
    return spread.mapInArrow(_read, "doc_id bigint, start bigint, tokens binary")


def token_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and digest each document's ids."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_tokens(documents, fresh_dir(spark, "tokens"), tokenizer, end_id=1)
    n_tokens = (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens")
    return read_tokens(files).select("doc_id", "start", n_tokens, F.crc32("tokens").alias("ids_crc32"))
