"""Packing into full sequences: every token once, no gaps, and close to the fewest sequences possible."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm.byte_tokens import ByteTokens
from roadpulse.llm.sequences import best_fit, cut_documents, exact_patterns, pack_sequences, plan_sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_patterns_are_all_that_fill_a_sequence():
    found = sorted(map(tuple, exact_patterns(20).T.tolist()))
    assert found == [(a, b, 20 - a - b) for a in range(21) for b in range(a, 21) if 20 - a - b >= b]


@pytest.mark.parametrize("plan", [best_fit, plan_sequences])
@pytest.mark.parametrize("seed", range(20))
def test_plan_holds_every_document_once(plan, seed):
    rng = np.random.default_rng(seed)
    counts = rng.integers(0, [3, 50, 10**9][seed % 3], 65) * (rng.random(65) < rng.random())
    counts[0] = 0
    held = np.zeros(65, np.int64)
    for sequences, copies in plan(counts):
        assert sequences > 0 and sum(length * n for length, n in copies) <= 64
        for length, n in copies:
            held[length] += sequences * n
    assert held.tolist() == counts.tolist()


def test_few_sequences():
    rng = np.random.default_rng(3)
    counts = np.bincount(np.minimum(rng.lognormal(6, 1, 50_000), 2048).astype(int), minlength=2049)
    counts[0] = 0
    fewest = -(-(counts * np.arange(2049)).sum() // 2048)
    assert sum(n for n, _ in plan_sequences(counts)) <= fewest * 1.002


def test_token_ids_equal_the_tokenizer():
    parts = ["a", "Word", "é", "ß", "ª", "12", ".", ",,", "'s", "'", " ", "  ", "\n", "\t", "\x1c", "\xa0", "世", "😀", "<|endoftext|>", "<|", "́", "\x00"]
    rng = random.Random(5)
    for plain in (False, True):
        words, tokenizer = ByteTokens(TOKENIZER, plain), Tokenizer.from_file(TOKENIZER)
        tokenizer.encode_special_tokens = plain
        for _ in range(3000):
            text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
            assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_documents_survive_packing(spark):
    texts = [None, "", "one", "one", "word " * 50, "many words, " * 5000, "é\n" * 9]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(2, "one", "x"), (None, "no id", "x")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, offset string").repartition(3)
    packed = pack_sequences(cut_documents(documents, TOKENIZER, capacity=64), 64).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        assert len(r.tokens) == 4 * r.length
        pieces[r.doc_id].append((r.piece, r.start, r.length, np.frombuffer(r.tokens, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in [*enumerate(texts), (None, "no id")]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        found = sorted(pieces[doc_id])
        if doc_id == 2:  # the repeated row
            assert [p[3] for p in found] == [ids, ids]
            continue
        assert [x for p in found for x in p[3]] == ids
        assert [p[0] for p in found] == list(range(-(-len(ids) // 64)))
        assert all(p[2] == 64 for p in found[1:])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_one_length_in_nearly_all_rows_and_no_rows(spark):
    lengths = spark.range(30_000).select(F.when(F.col("id") % 100 == 0, F.col("id") / 100 % 7 + 1).otherwise(40).alias("length"))
    packed = pack_sequences(lengths, 100)
    assert packed.select("sequence_id", "offset").distinct().count() == 30_000
    assert packed.select("sequence_id").distinct().count() <= 14_850 + 10
    assert pack_sequences(lengths.where("length > 99"), 100).count() == 0
    with pytest.raises(Exception, match="lengths must be"):
        pack_sequences(lengths, 30)
