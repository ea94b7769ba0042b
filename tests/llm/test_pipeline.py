"""Decontamination against a direct comparison, and the whole pipeline, on small invented texts."""

import os
import random
import re

from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from roadpulse.llm.decontamination import MASKS, find_leaks

SCHEMA = "doc_id bigint, text string"


def prose(rng, n):
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def leaks(documents, items):
    def tokens(text):
        return re.findall(r"[a-zé0-9]+|[一-龥]", (text or "").lower())

    found = set()
    for doc, text in documents:
        d = tokens(text)
        for item, passage in items:
            t = tokens(passage)
            size = min(13, len(t))
            for shift in range(-len(t), len(d)):
                equal = [0 <= i + shift < len(d) and d[i + shift] == x for i, x in enumerate(t)]
                if t and max(sum(equal[s : s + size]) for s in range(len(t) - size + 1)) >= 0.8 * size:
                    found.add((doc, item))
    return found


def test_leaks_match_a_direct_comparison(spark):
    rng = random.Random(1)
    items = [(i, " ".join(prose(rng, rng.randrange(13, 30)))) for i in range(12)] + [(50, None), (51, "short one"), (52, "")]
    items += [(60 + n, " ".join(prose(rng, n))) for n in range(1, 13)] + [(80, "".join(chr(0x4E00 + rng.randrange(900)) for _ in range(35)))]
    documents = []
    for i in range(60):
        words = prose(rng, 40)
        part = items[rng.randrange(12)][1].split()
        part = part[rng.randrange(4) : len(part) - rng.randrange(4)]
        for _ in range(rng.randrange(6)):
            part[rng.randrange(len(part))] = "changed"
        at = rng.choice([0, 20, 40])
        documents.append((i, ", ".join(words[:at] + [w.upper() for w in part] + words[at:]) if i % 3 else " ".join(words)))
    for i in range(180):
        part = items[15 + i % 12][1].split()
        for place in rng.sample(range(len(part)), min(len(part), i // 12 % 4)):
            part[place] = "changed"
        at = rng.randrange(20)
        words = prose(rng, 20)
        documents.append((100 + i, " ".join(words[:at] + part + words[at:])))
    documents += [(300, f"前{items[-1][1]}後 x"), (301, items[-1][1][9:25]), (302, items[-1][1][::-1])]
    documents += [(90, None), (91, ""), (92, items[0][1]), (92, items[0][1])]
    frames = spark.createDataFrame(documents, SCHEMA), spark.createDataFrame(items, "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(*frames).collect()}
    assert got == leaks(documents, items)
    assert find_leaks(frames[0].limit(0), frames[1]).collect() == []
    assert find_leaks(frames[0], frames[1].limit(0)).collect() == []


def test_masks_survive_any_two_replacements():
    for a in range(13):
        for b in range(a):
            assert any(not {a - s, b - s} & set(m) for m in MASKS for s in range(13 - m[-1]))


def test_pipeline_keeps_clean_documents_once(spark, work):
    rng = random.Random(2)
    clean = {i: "\n".join(" ".join(prose(rng, 30)) for _ in range(4)) for i in range(1, 30)}
    item = " ".join(prose(rng, 25))
    copy = clean[3].split(" ")
    copy[50] = "other"
    rows = [(i, t) for i, t in clean.items()]
    rows += [(100, clean[5]), (101, " ".join(copy)), (102, f"{' '.join(prose(rng, 80))}\n{item}"), (103, "too short"), (104, "a b c " * 40), (105, None)]
    frame = spark.createDataFrame([(d, t, "en", "s", len(t or "")) for d, t in rows], SCHEMA + ", lang string, source string, n_chars bigint")
    frame.write.parquet(f"{work}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{work}/benchmark.parquet")
    got = run(spark, work).collect()
    assert sorted(r.doc_id for r in got) == sorted(clean)
    assert {r.doc_id: r.text for r in got} == clean
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert all(r.n_tokens == len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1 for r in got)
    empty = frame.limit(0)
    for _, stage in STAGES:
        empty = stage(spark, empty, work)
    assert empty.collect() == []
