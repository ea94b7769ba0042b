"""Token files, token counts and packing on small invented inputs."""

import itertools
import os
import random

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm.packing import bucket_limits, pack
from roadpulse.llm.token_counts import END, PieceCounter, count_tokens, load_pieces
from roadpulse.llm.token_files import read_document, read_tokens, word_tokens, write_tokens

SCHEMA = "doc_id bigint, text string"
ODD = ["", " ", "It's a TEST's end... don't", "Füße naïve Éclair №5 １２ ﬁ İstanbul ΣΑΣ", "á b\x85c d", "a|b ** 12,5% <|endoftext|> x_y", "日本語 🙂"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyzéüñABC.,*'"
    return [" ".join("".join(rng.choices(letters, k=rng.randrange(1, 14))) for _ in range(rng.randrange(300))) for _ in range(60)]


def test_token_files_round_trip(spark, work, vocabulary):
    rows = [(i * 7 % 61, t) for i, t in enumerate(texts())] + [(100 + i, t) for i, t in enumerate(ODD)] + [(99, None), (None, "no id"), (3, "again")]
    files = write_tokens(spark.createDataFrame(rows, SCHEMA).repartition(4), work, vocabulary, end_id=1)
    got = sorted(map(tuple, read_tokens(files).collect()), key=lambda r: r[1])
    tokenizer = Tokenizer.from_file(vocabulary)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start = 0
    for (doc, text), (found, at, tokens) in zip(ordered, got, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found, at, np.frombuffer(tokens, "<u4").tolist()) == (doc, start, ids)
        start += len(ids)
    expected = next(t for d, _, t in got if d == 104)
    assert expected in [read_document(f.file, 104) for f in files.collect()]


def test_control_characters_keep_their_tokens(vocabulary):
    rng = random.Random(12)
    tokenizer, words = Tokenizer.from_file(vocabulary), word_tokens(vocabulary)
    parts = ["a", "Bc", "7", ".", " ", "\n", "\x85", "\xa0", *map(chr, range(32))]
    for text in ["a\x1cb", *("".join(rng.choices(parts, k=12)) for _ in range(3000))]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == ids, repr(text)


def test_a_damaged_frame_is_noticed(spark, work, vocabulary):
    rows = spark.createDataFrame([(1, "some words"), (2, "more words")], SCHEMA).coalesce(1)
    path = write_tokens(rows, work, vocabulary, end_id=1).first()["file"].removeprefix("file:")
    with open(path, "rb") as file:
        data = file.read()
    assert len(zstandard.ZstdDecompressor().decompressobj().decompress(data)) > 2 * 16
    with open(f"{path}.copy", "wb") as file:  # the same file with one broken checksum
        file.write(data[:-20] + bytes([data[-20] ^ 1]) + data[-19:])
    with pytest.raises(ValueError):
        read_document(f"{path}.copy", 1)


def test_token_tables_of_an_empty_corpus(spark, work, vocabulary):
    empty = spark.createDataFrame([], SCHEMA)
    assert read_tokens(write_tokens(empty, work, vocabulary, end_id=1)).collect() == []
    assert count_tokens(empty, vocabulary).collect() == []
    assert pack(empty, F.length("text")).collect() == []


def greedy(symbols, pieces):
    count, at = 0, 0
    while at < len(symbols):
        fits = [n for n in range(1, len(symbols) - at + 1) if symbols[at : at + n] in pieces]
        if not fits:
            return 1
        at, count = at + max(fits), count + 1
    return count


def test_counts_equal_greedy_longest_match(spark, vocabulary):
    rng = random.Random(9)
    for _ in range(200):
        pieces = {tuple(rng.choices(b"abc", k=rng.randrange(1, 6))) + rng.choice([(), (END,)]) for _ in range(rng.randrange(1, 12))}
        counter = PieceCounter(pieces | {(END,)})
        for _ in range(30):
            word = bytes(rng.choices(b"abc", k=rng.randrange(1, 12))).decode()
            assert counter.count(word) == greedy((*word.encode(), END), pieces | {(END,)})
    pieces = set(load_pieces(vocabulary))
    rows = [(1, None), (2, ""), (3, "Hello, wörld 12 x_y"), (3, "Hello, wörld 12 x_y")]
    words = ["hello", ",", "wörld", "1", "2", "x", "_", "y"]
    total = sum(greedy((*w.encode(), END), pieces) for w in words)
    got = count_tokens(spark.createDataFrame(rows, SCHEMA), vocabulary).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 0), (2, 0, 0), (3, 8, total), (3, 8, total)]


def test_bucket_limits_have_the_least_padding():
    rng = random.Random(2)
    for _ in range(60):
        lengths = sorted(rng.sample(range(1, 60), rng.randrange(1, 9)))
        counts = [rng.randrange(1, 20) for _ in lengths]
        buckets = rng.randrange(1, 6)

        def padded(limits):
            return sum(min(x for x in limits if x >= n) * c for n, c in zip(lengths, counts))

        choices = [(*c, lengths[-1]) for k in range(min(buckets, len(lengths))) for c in itertools.combinations(lengths[:-1], k)]
        limits = bucket_limits(np.array(lengths), np.array(counts), buckets)
        assert len(limits) <= buckets
        assert padded(limits) == min(map(padded, choices))


def test_batches_keep_their_budget_and_every_row(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([0, 3, 50, 300, 2000, 90_000, None])) for i in range(3000)] + [(1, 3)] * 50
    frame = spark.createDataFrame(rows, "doc_id bigint, n int").withColumn("slot", F.lit("taken"))
    got = pack(frame, F.col("n"), buckets=4, batch_tokens=4096).collect()
    assert sorted((r.doc_id, r.n or 0) for r in got) == sorted((d, n or 0) for d, n in rows)
    batches = {}
    for r in got:
        assert r.padded_tokens >= r.n_tokens
        batches.setdefault(r.batch_id, []).append(r)
    for batch in batches.values():
        assert len({r.padded_tokens for r in batch}) == 1
        assert len(batch) == 1 or len(batch) * batch[0].padded_tokens <= 4096
        assert sorted(r.slot for r in batch) == list(range(len(batch)))
    assert len(batches) < 1000 + 3050 // 2
