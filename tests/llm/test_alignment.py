"""Token alignment of whole texts compared with one that only looks at the bytes of all tokens."""

import os
import random
from collections import Counter
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadpulse.llm.alignment import Aligner, align_tokens, score_links
from roadpulse.llm.byte_tokens import byte_letters

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
PARTS = ["a", "Word", "town", "é", "ß", "12", ".", ",,", "'s", " ", " ", "  ", "\n", "\t", "\x1c", "\xa0", "世", "界", "😀", "<|endoftext|>", "<s>", "́", "▁", "ｂ", "Ж"]


def plain_groups(text, a=Tokenizer.from_file(A), b=SentencePieceProcessor(model_file=B)):
    if not text:
        return []
    a.encode_special_tokens = True
    byte_of = {chr(c): byte for byte, c in byte_letters().items()}
    xs = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
    ys = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
    if not b"".join(x for _, x in xs) == b"".join(y for _, y in ys) == (" " + text).encode():
        return []
    ends = [list(accumulate(len(t) for _, t in tokens)) for tokens in (xs, ys)]
    groups, low = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[i for (i, _), end in zip(tokens, at) if low < end <= cut] for tokens, at in zip((xs, ys), ends)])
        low = cut
    return groups


def shown(groups):
    return ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)


def test_words_one_by_one_equal_whole_texts():
    rng, aligner = random.Random(2), Aligner(A, B)
    spelled = 0
    for _ in range(4000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 8)))
        expected = plain_groups(text)
        spelled += bool(expected)
        assert ";".join(w.groups for w in aligner.text(text)) == shown(expected), repr(text)
    assert spelled > 2000


def test_counts_equal_a_plain_loop(spark, work):
    rng = random.Random(4)
    texts = [None, "", "one", "one", "▁", "a " * 3000, "世" * 500] + ["".join(rng.choices(PARTS, k=12)) for _ in range(60)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(2, "one", "x", 1), (None, "one two", None, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, groups string, n_a int").repartition(3)
    align_tokens(documents, A, B).write.parquet(work)
    found = score_links(spark.read.parquet(work)).collect()

    links = [[(x, y) for xs, ys in plain_groups(row[1]) for x in xs for y in ys] for row in rows]
    held = Counter(pair for pairs in links for pair in set(pairs))
    most = {}
    for (x, _), n in held.items():
        most[x] = max(n, most.get(x, 0))
    expected = []
    for row, pairs in zip(rows, links):
        groups = plain_groups(row[1])
        sizes = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        best = sum(held[p] == most[p[0]] for p in pairs)
        expected.append((row[0], *sizes, len(groups), len(pairs), shown(groups), best, sum(held[p] for p in pairs)))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_no_documents(spark, work):
    align_tokens(spark.createDataFrame([], "doc_id bigint, text string"), A, B).write.parquet(work)
    assert score_links(spark.read.parquet(work)).count() == 0
