"""Which tokens of one tokenizer cover the same bytes as which tokens of another.

Both tokenizers read a text with a space before it. Their tokens end at the same byte now and then, and these common ends
cut the text into groups, the smallest stretches that both spell out in whole tokens. Every token of a group is linked with every
token of the other tokenizer there.

The ends come from what the tokenizers report: character offsets of the byte-level one and spans of the
other. Where tokens split a character, those name the whole character for each of them, so the ends inside it come
from the bytes that the tokens stand for.

Neither tokenizer joins a space to a letter or mark before it, so words are aligned one by one, and most are known already.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadpulse.llm.byte_tokens import byte_letters, words_of
from roadpulse.workspace import fresh_dir, table_path

#: Words kept in memory by each Python worker: about 200 MB.
CACHED = 500_000
#: New words that the tokenizers read as one text.
TOGETHER = 1000
#: Linked pairs that a worker gathers before it hands on the documents they belong to.
HANDED_ON = 500_000
#: Pairs of ids with their counts (16 bytes each) that are sent to every executor; more are joined by a shuffle.
BROADCAST_PAIRS = 4_000_000

_BYTE = re.compile(r"<0x([0-9A-F]{2})>").fullmatch
_ALIGNED = "_row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<int>"


class Aligned(NamedTuple):
    """The groups of a word: numbers of tokens, all groups as text, and the links as ``a << 32 | b``."""

    n_a: int
    n_b: int
    groups: str
    pairs: bytes


class Aligner(dict):
    """The groups of words that follow a space; None for a word that one of the tokenizers does not spell out in full."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_model)
        letters = {letter: byte for byte, letter in byte_letters().items()}
        self.a_bytes = {i: bytes(letters.get(ord(c), 63) for c in piece) for piece, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes.fromhex(_BYTE(p)[1]) if _BYTE(p) else p.replace("▁", " ").encode() for p in pieces]

    def tokens(self, text: str) -> tuple[list[int], list[int], list[int], list[int]] | None:
        """Ids of both tokenizers, each followed by the bytes at which its tokens end; None if one of them does not spell out ``text``.

        ``text`` starts with a space, which the second tokenizer puts there itself.
        """
        found = self.a.encode(text, add_special_tokens=False)
        a, a_ends = found.ids, [end for _, end in found.offsets]
        if text == " ":
            b, b_ends = [self.b.piece_to_id("▁")], [1]
        else:
            spans = [(p.id, p.end + 1) for p in self.b.encode(text[1:], return_type="proto").pieces]
            b, b_ends = [i for i, _ in spans], [end for _, end in spans]
        a_spelled, b_spelled = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(a_spelled) == b"".join(b_spelled) == text.encode():
            return None
        if not text.isascii():  # tokens that share a character are told apart by their own bytes
            a_ends, b_ends = list(accumulate(map(len, a_spelled))), list(accumulate(map(len, b_spelled)))
        return a, a_ends, b, b_ends

    def learn(self, words: list[str]) -> None:
        """Align ``words``, read as one text. If they cannot be told apart there, each is read by itself."""
        found = self.tokens(" " + " ".join(words))
        aligned = found and _aligned_words(*found, [len(word.encode()) + 1 for word in words])
        if aligned:
            self.update(zip(words, aligned))
        elif len(words) > 1:
            for word in words:
                self.learn([word])
        else:
            self[words[0]] = None

    def text(self, text: str | None) -> list[Aligned]:
        """The aligned words of a text; none if it is null, empty or not spelled out in full by both tokenizers."""
        if not text:
            return []
        first, *words = words_of(" " + text)
        if first:
            words.insert(0, first[1:])
        if len(self) >= CACHED:
            self.clear()
        unknown = [word for word in dict.fromkeys(words) if word not in self]
        together = [word for word in unknown if word and word == word.strip()]
        for i in range(0, len(together), TOGETHER):
            self.learn(together[i : i + TOGETHER])
        for word in unknown:
            if word not in self:
                self.learn([word])
        found = [self[word] for word in words]
        return [] if None in found else found


def _aligned_words(a: list[int], a_ends: list[int], b: list[int], b_ends: list[int], sizes: list[int]) -> list[Aligned] | None:
    """The groups of successive words of ``sizes`` bytes; None if a token reaches from one word into the next."""
    a_shown, b_shown = list(map(str, a)), list(map(str, b))
    b_until = dict(zip(b_ends, range(1, len(b) + 1)))
    stops = accumulate(sizes)
    stop = next(stops)
    words, groups, pairs = [], [], []
    i = j = a_first = b_first = 0
    for p, end in enumerate(a_ends, 1):
        q = b_until.get(end)
        if q:
            if p == i + 1 and q == j + 1:
                groups.append(a_shown[i] + "|" + b_shown[j])
                pairs.append(a[i] << 32 | b[j])
            else:
                groups.append(",".join(a_shown[i:p]) + "|" + ",".join(b_shown[j:q]))
                pairs += [x << 32 | y for x in a[i:p] for y in b[j:q]]
            i, j = p, q
            if end == stop:
                words.append(Aligned(p - a_first, q - b_first, ";".join(groups), array("q", pairs).tobytes()))
                groups, pairs, a_first, b_first = [], [], p, q
                stop = next(stops, 0)
    return words if len(words) == len(sizes) else None


@lru_cache(maxsize=1)
def _aligner(byte_tokenizer: str, piece_model: str) -> Aligner:
    return Aligner(byte_tokenizer, piece_model)


def align_tokens(documents: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """The token groups of every document: ``doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times``.

    ``groups`` lists the ids of both tokenizers in order, as in ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds each linked pair of
    ids once, as ``a << 32 | b``, and ``times`` its number of links. A null or empty text, or one that either tokenizer does not spell out byte
    by byte, has no tokens: zeros, an empty text and empty lists. Other columns are ignored. Both arguments are paths of files
    that executors can read: a byte-level tokenizer and a sentencepiece model. ``_row`` numbers the rows; it holds once they are stored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_tokenizer, piece_model)
        for batch in batches:
            found, held, begin = [], 0, 0
            for i, text in enumerate(batch["text"], 1):
                words = aligner.text(text.as_py())
                pairs, times = np.unique(np.frombuffer(b"".join([w.pairs for w in words]), np.int64), return_counts=True)
                groups = ";".join([w.groups for w in words])
                n_groups = groups.count(";") + 1 if groups else 0
                found.append((sum([w.n_a for w in words]), sum([w.n_b for w in words]), n_groups, int(times.sum()), groups, pairs, times))
                held += len(pairs)
                if held > HANDED_ON or i == len(batch):
                    *plain, pairs, times = zip(*found)
                    starts = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                    lists = [pa.ListArray.from_arrays(starts, pa.array(np.concatenate(x), kind)) for x, kind in ((pairs, pa.int64()), (times, pa.int32()))]
                    given = batch.slice(begin, i - begin)
                    yield pa.RecordBatch.from_arrays([given["_row"], given["doc_id"], *map(pa.array, plain), *lists], names)
                    found, held, begin = [], 0, i

    names = [column.split()[0] for column in _ALIGNED.split(", ")]
    rows = documents.select(F.monotonically_increasing_id().alias("_row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(run, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each linked pair of ids, ``pair, count, best``: documents that hold it, and if no pair with the same first id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count"))
    # A first id has at most as many pairs as the other tokenizer has ids.
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.withColumn("best", F.col("count") == most)


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without ``pairs`` and ``times``, plus ``n_best`` and ``count_sum`` over each document's links.

    ``n_best`` counts links whose pair is the most common one of its first id, ties included; ``count_sum`` adds up in how many
    documents each link's pair occurs. ``aligned`` must be stored, with its ``_row``. Needs ``spark.checkpoint.dir``.
    """
    spark = aligned.sparkSession
    folder = fresh_dir(spark, "token-pairs")
    pair_counts(aligned).write.parquet(folder)
    counts = spark.read.parquet(folder)
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("_row", "link.*")
    scores = links.join(counts, F.col("pairs") == F.col("pair")).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    return aligned.drop("pairs", "times").join(scores, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])


def alignment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two public tokenizers' tokens correspond in each document, and how usual its links are in the corpus."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(documents, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = fresh_dir(spark, "aligned")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.parquet(stored)
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return score_links(spark.read.parquet(stored)).select(*columns)
