"""Near-duplicate classes against a comparison of all pairs, over small invented texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from roadpulse.llm.linking import _PARTS, _close_pairs, _joined_groups, components
from roadpulse.llm.near_duplicates import near_duplicate_classes
from roadpulse.llm.signatures import bag_signatures

SCHEMA = "doc_id bigint, text string"


def bag(text):
    w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else None


def direct(rows):
    bags = [bag(t) for _, t in rows]
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if bags[i] and bags[j]:
                same = rows[i][1] == rows[j][1]
                common = sum((bags[i] & bags[j]).values())
                if same or common >= 0.8 * sum((bags[i] | bags[j]).values()):
                    parent[find(i)] = find(j)
            elif not bags[i] and not bags[j] and rows[i][0] == rows[j][0]:
                parent[find(i)] = find(j)
    groups = {}
    for i in range(len(rows)):
        groups.setdefault(find(i), []).append(rows[i][0])
    return sorted((rows[i][0], min(groups[find(i)]), len(groups[find(i)])) for i in range(len(rows)))


def test_classes_match_all_pairs(spark):
    rng = random.Random(4)
    rows = []
    for group in range(12):
        base = [f"w{rng.randrange(5000)}é" for _ in range(rng.choice([3, 40, 300]))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(len(base) // 100 + (rng.random() < 0.2)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(999)}"
            rows.append((len(rows) + 10, rng.choice([" ", ", ", "\n"]).join(copy)))
    rows += [(500 + i, rows[0][1].upper()) for i in range(5)]
    rows += [(1, None), (2, ""), (3, "***"), (3, "***"), (4, None), (10, rows[0][1]), (6, "one"), (7, "One!")]
    got = near_duplicate_classes(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(map(tuple, got)) == direct(rows)


def test_copies_of_copies_stay_together(spark):
    rng = random.Random(11)

    def edited(text, places):
        copy = list(text)
        for at in places:
            copy[at] = f"x{rng.randrange(10**6)}"
        return copy

    rows = []
    for _ in range(30):
        original = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        copies = [edited(original, [rng.randrange(5, 195)]) for _ in range(5)]
        # Alike to the copy it was made from, but not to the original.
        last = edited(copies[0], [20, 70, 120, 170])
        rows += [(len(rows) + i, " ".join(t)) for i, t in enumerate([original, *copies, last])]
    got = near_duplicate_classes(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(map(tuple, got)) == direct(rows)


def test_empty_table_and_clashing_columns(spark):
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = spark.createDataFrame([(1, "a b", 5, 6)], SCHEMA + ", node int, root int")
    assert [tuple(r) for r in near_duplicate_classes(rows).collect()] == [(1, 1, 1)]


def test_components_of_a_long_chain(spark):
    pairs = [(i, i + 1) for i in range(1, 60)] + [(100, 200), (300, 200), (7, 7)]
    got = components(spark.createDataFrame(pairs, "id bigint, pivot bigint"))
    expected = [(i, 1) for i in range(1, 61)] + [(100, 100), (200, 100), (300, 100)]
    assert sorted(map(tuple, got.collect())) == expected


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(3)
    elements = rng.integers(0, 2**63, 400).astype(np.uint64)
    a, b = rng.integers(0, 9, 400), rng.integers(0, 9, 400)
    owner = np.r_[np.zeros((a > 0).sum(), int), np.ones((b > 0).sum(), int)]
    signature = bag_signatures(owner, np.r_[elements[a > 0], elements[b > 0]], np.r_[a[a > 0], b[b > 0]], 2, 20_000)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((signature[0] == signature[1]).mean() - expected) < 0.015


def test_thousands_of_near_copies_and_their_copies_are_found(spark):
    rng = random.Random(12)

    def edited(text, places):
        copy = list(text)
        for at in places:
            copy[at] = f"x{rng.randrange(10**6)}"
        return " ".join(copy)

    original = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    copies = [edited(original, [rng.randrange(5, 195), rng.randrange(5, 195)]) for _ in range(3000)]
    # Each was made from a copy and resembles it; most resemble neither the original nor another copy.
    places = [20, 70, 120, 170]
    further = [edited(copy.split(" "), places) for copy in copies[:300]]
    # These share a quarter of their words with the group and belong to nothing.
    others = [" ".join(original[:50] + [f"y{rng.randrange(10**6)}" for _ in range(150)]) for _ in range(500)]
    texts = [" ".join(original), *copies, *further, *others]
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(8)
    found = dict(near_duplicate_classes(rows).select("doc_id", "class_id").collect())
    joined = [found[i] == 0 for i in range(len(texts))]
    assert all(joined[:3001])
    assert sum(joined[3001:3301]) >= 299
    assert [found[i] for i in range(3301, 3801)] == list(range(3301, 3801))


def test_every_pair_of_blocks_meets_once():
    rng = np.random.default_rng(6)
    ids, block = np.arange(60), rng.integers(0, 3, 60)
    cells = [(row, column) for row in range(3) for column in range(row, 3)]
    rows = [(0, *cell, block[i], i, i // 2) for cell in cells for i in ids if block[i] in cell]
    keys = np.array(rows, np.int64).T
    pairs = _close_pairs(keys, np.zeros((8, len(rows)), np.uint64), 0, closest=False)
    assert sorted(tuple(sorted(p)) for p in zip(*pairs[:2].tolist())) == [(i, j) for i in range(60) for j in range(i + 1, 60) if i // 2 != j // 2]


def test_many_alike_members_need_fewer_links_than_members():
    n = 1300
    texts = ["a" if i % 2 else "bb" for i in range(n)]
    columns = {"cell": [5] * n + [6] * 2, "id": [*range(n), n, n + 1], "group": [*range(n), n, n + 1], "text": [*texts, "a", "a"]}
    columns |= {part: [0] * (n + 2) for part in _PARTS}
    batches = pa.table(columns).to_batches(max_chunksize=400)
    links = [pair for out in _joined_groups(len, lambda a, b: float(a == b), 0.8)(iter(batches)) for pair in zip(*out.to_pydict().values())]
    assert len(links) == n - 2 + 1
    parent = list(range(n + 2))
    for a, b in sorted(tuple(sorted(pair, reverse=True)) for pair in links):
        while parent[a] != a:
            a = parent[a]
        while parent[b] != b:
            b = parent[b]
        parent[max(a, b)] = min(a, b)
    assert [i for i in range(n + 2) if parent[i] == i] == [0, 1, n]
