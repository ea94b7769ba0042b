"""Repeated lines against a comparison of all pairs, over small invented texts."""

import random
import tracemalloc

from roadpulse.llm.fuzzy_lines import _shingles, _signatures, _similarity, drop_repeated_lines

SCHEMA = "doc_id bigint, text string"


def shingles(line):
    return {line[i : i + 7] for i in range(len(line) - 6)}


def direct(rows):
    lines = [(d, n, x.strip(" ").lower()) for d, t in rows if t and d is not None for n, x in enumerate(t.split("\n"))]
    lines = sorted({x for x in lines if x[2].strip()})
    sets = [shingles(x[2]) for x in lines]
    parent = list(range(len(lines)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(lines)):
        for j in range(i):
            long = min(len(lines[i][2]), len(lines[j][2])) >= 20
            if lines[i][2] == lines[j][2] or long and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    gone = {lines[i][:2] for i in range(len(lines)) if find(i) != i}
    out = []
    for d, t in rows:
        kept = t if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (d, n) not in gone)
        size = len(t.split("\n")) if t is not None else 0
        out.append((d, kept, size, sum((d, n) in gone for n in range(size))))
    return sorted(out, key=str)


def test_keeps_one_line_of_each_group(spark):
    rng = random.Random(5)
    pool = [" ".join(f"word{rng.randrange(9999)}é" for _ in range(rng.randrange(3, 40))) for _ in range(60)]

    def line():
        text = rng.choice(pool)
        if rng.random() < 0.4 and len(text) > 150:
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice("xyz") + text[at + 1 :]
        return rng.choice(["", "  "]) + text

    rows = [(i, "\n".join(line() for _ in range(rng.randrange(1, 6)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "yes\nyes\nyes"), (104, "no\n\n Yes"), (None, rows[0][1]), (3, rows[3][1]), (103, "\n\n" + pool[0])]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect()), key=str) == direct(rows)


def test_empty_table_and_clashing_columns(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = spark.createDataFrame([(1, "a b", 5, 6)], SCHEMA + ", node int, n_lines int")
    assert [r.asDict() for r in drop_repeated_lines(rows).collect()] == [
        {"doc_id": 1, "text": "a b", "node": 5, "n_lines": 1, "n_dropped": 0}
    ]


def test_copies_of_copies_are_dropped_from_large_groups(spark):
    rng = random.Random(8)

    def edited(line, places):
        return "".join(rng.choice("0123456789") if i in places else c for i, c in enumerate(line))

    original = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(200)).strip()
    copies = [edited(original, rng.sample(range(10, 190), 2)) for _ in range(1500)]
    # Each resembles the copy it was made from, but not the original.
    further = [edited(copy, [40, 90, 140]) for copy in copies[:150]]
    rows = spark.createDataFrame(list(enumerate([original, *copies, *further])), SCHEMA).repartition(8)
    kept = drop_repeated_lines(rows).where("n_dropped = 0").select("doc_id").collect()
    assert len(kept) <= 3 and (0,) in kept


def test_compared_lines_are_small_in_memory():
    rng = random.Random(3)
    a = "".join(rng.choice("abc é😀") for _ in range(3000))
    b = a[:1500] + a[1400:2900]
    assert _shingles(a).nbytes <= 8 * len(a)
    common, either = len(shingles(a) & shingles(b)), len(shingles(a) | shingles(b))
    assert _similarity(_shingles(a), _shingles(b)) == common / either


def test_signatures_take_little_memory_beside_the_text():
    rng = random.Random(4)
    lines = ["".join(rng.choice("abcdefgh ") for _ in range(200)) for _ in range(20_000)]
    tracemalloc.start()
    found = _signatures(lines, 60)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.shape == (20_000, 60) and peak < 3 * found.nbytes
