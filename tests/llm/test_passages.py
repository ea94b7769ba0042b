"""Repeated passages against a direct search over small invented texts."""

import random
import re

import pytest

from roadpulse.llm.passages import level_lengths, remove_repeated_passages

SCHEMA = "doc_id bigint, text string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def direct(rows, window):
    first = {}
    for doc, text in rows:
        w = words_of(text)
        for i in range(len(w) - window + 1):
            key = tuple(w[i : i + window])
            if doc is not None:
                first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, text in rows:
        w = words_of(text)
        gone = set()
        for i in range(len(w) - window + 1):
            if doc is not None and first[tuple(w[i : i + window])] < doc:
                gone.update(range(i, i + window))
        out.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def order(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("window", [13, 5, 30])
def test_matches_direct_search(spark, window):
    rng = random.Random(window)
    prose = [f"w{rng.randrange(900)}é" for _ in range(4000)]
    rows = []
    for i in range(60):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            a = rng.randrange(len(prose) - 80)
            parts.append(rng.choice([" ", "\n", "\t ", " "]).join(prose[a : a + rng.randrange(1, 80)]))
        rows.append((i * 3, "\x0b ".join(parts)))
    rows += [(500 + i, rows[3][1]) for i in range(20)]  # exact copies
    rows += [(4, None), (5, ""), (7, " \n "), (None, rows[3][1]), (900, "a " * 60), (901, "a " * 40), (0, rows[0][1])]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert order(map(tuple, remove_repeated_passages(frame, window).collect())) == order(direct(rows, window))


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], SCHEMA + ", known int, hash int")
    assert remove_repeated_passages(empty).collect() == []
    rows = spark.createDataFrame([(1, "a b", 5, 6)], SCHEMA + ", known int, hash int")
    assert [tuple(r) for r in remove_repeated_passages(rows).collect()] == [(1, 2, 0, "a b")]


def test_levels_at_most_double():
    for window in (1, 7, 8, 13, 50, 200):
        lengths = level_lengths(window)
        assert lengths[-1] == window
        assert all(b <= 2 * a for a, b in zip(lengths, lengths[1:]))
