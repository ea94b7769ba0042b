"""Numbers of word pieces by longest match, in linear time and without building the pieces.

The vocabulary is a trie over bytes. Each state knows, for the moment when no longer match exists, how
many pieces are then certain (``popped``) and the state that holds the bytes after them (``fail``). A word is
read once, left to right; the count is what was popped on the way.
"""

from __future__ import annotations

import json
import os
import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.workspace import table_path

#: Follows the last byte of each word, so that pieces can be bound to a word's end.
END = 256
CACHED_WORDS = 300_000

_WORDS = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+").findall


class PieceCounter(dict):
    """Number of pieces of a word; a dictionary of the words seen so far.

    ``pieces`` are sequences of byte values, perhaps with ``END``. At each place the longest piece
    that fits is taken. A word that cannot be covered counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[tuple[int, ...]]):
        self.step: dict[int, int] = {}
        edges: list[list[tuple[int, int]]] = [[]]
        whole = [False]
        for piece in pieces:
            state = 0
            for symbol in piece:
                key = state * 257 + symbol
                if key not in self.step:
                    self.step[key] = len(edges)
                    edges[state].append((symbol, len(edges)))
                    edges.append([])
                    whole.append(False)
                state = self.step[key]
            whole[state] = state > 0
        self.fail: list[int | None] = [None] * len(edges)
        self.popped = [0] * len(edges)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, state in edges[parent]:
                queue.append(state)
                if whole[state]:
                    self.fail[state], self.popped[state] = 0, 1
                    continue
                rest, popped = self.fail[parent], self.popped[parent]
                while rest is not None and rest * 257 + symbol not in self.step:
                    popped += self.popped[rest]
                    rest = self.fail[rest]
                if rest is not None:
                    self.fail[state], self.popped[state] = self.step[rest * 257 + symbol], popped

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = count = self.count(word)
        return count

    def count(self, word: str) -> int:
        """Pieces of one word."""
        state, count = 0, 0
        for symbol in (*word.encode("utf-8", "surrogatepass"), END):
            while state * 257 + symbol not in self.step:
                if self.fail[state] is None:
                    return 1
                count += self.popped[state]
                state = self.fail[state]
            state = self.step[state * 257 + symbol]
        while state:
            if self.fail[state] is None:
                return 1
            count += self.popped[state]
            state = self.fail[state]
        return count


def load_pieces(path: str) -> list[tuple[int, ...]]:
    """Pieces of a byte-level vocabulary file with a word-end suffix."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    suffix = model["end_of_word_suffix"] or ""
    # Printable characters stand for their own byte; the others follow from 256 on, in order.
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    pieces = []
    for token in model["vocab"]:
        ends = bool(suffix) and token.endswith(suffix)
        body = token.removesuffix(suffix) if ends else token
        pieces.append((*(byte_of[c] for c in body), *([END] if ends else [])))
    return pieces


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """The automaton of a vocabulary file, built once per Python worker."""
    return PieceCounter(load_pieces(path))


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every row of ``documents`` (``doc_id``, ``text``).

    Words are lower-cased runs of letters, single digits and runs of marks. Null and empty texts
    count 0. ``vocabulary`` is a path that executors can read. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = piece_counter(vocabulary)
        for batch in batches:
            words, tokens = [], []
            for text in batch["text"]:
                found = _WORDS((text.as_py() or "").lower())
                words.append(len(found))
                tokens.append(sum(map(counts.__getitem__, found)))
            columns = [batch["doc_id"], pa.array(words, pa.int64()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id bigint, n_words bigint, n_tokens bigint")


def token_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark.read.parquet(table_path(data_dir, "documents")), vocabulary)
