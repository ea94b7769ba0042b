"""Traffic jams, turns and connected components, against plain loops over small logs."""

import random
from collections import defaultdict, deque

from roadpulse.operators.components import connected_components
from roadpulse.operators.jams import traffic_jams
from roadpulse.operators.turns import link_changes, turning_counts
from roadpulse.schemas import POSITION_SCHEMA
from roadpulse.sources import positions_scan
from tests.helpers import rows_of, same_rows

NAN = float("nan")


def row(name, t, link, v, dn=5):
    return (name, dn, "a", "b", float(t), link, 0.0, 1.0, v)


def searched_jams(log):
    """Jams by a breadth-first search over slow cells."""
    rows = {(r[0], r[4]): (r[5], r[8]) for r in log if r[5] not in ("queued_at_origin", "arrived")}
    speeds, usual, names, beside = defaultdict(list), defaultdict(list), defaultdict(set), defaultdict(set)
    last = {}
    for (name, t), (link, v) in sorted(rows.items(), key=lambda item: item[0]):
        cell = link, 30.0 * int(t // 30)
        names[cell].add(name)
        if v == v and v >= 0:
            speeds[cell].append(v)
            usual[link].append(v)
        if last.get(name, link) != link:
            beside[link].add(last[name])
            beside[last[name]].add(link)
        last[name] = link
    mean = {link: sum(v) / len(v) for link, v in usual.items()}
    left = {cell for cell, v in speeds.items() if sum(v) / len(v) < mean[cell[0]] / 2}
    jams = []
    while left:
        jam, queue = set(), deque([left.pop()])
        while queue:
            link, start = cell = queue.popleft()
            jam.add(cell)
            touching = {(link, start - 30), (link, start + 30)} | {(other, start) for other in beside[link]}
            queue.extend(touching & left)
            left -= touching
        start = min(t for _, t in jam)
        platoons = set().union(*(names[cell] for cell in jam))
        first = min(link for link, t in jam if t == start)
        jams.append((start, first, max(t for _, t in jam) + 30, len({link for link, _ in jam}), len(jam), len(platoons)))
    return jams


def test_jams_equal_a_search_on_random_logs(spark):
    # Made-up traffic on a ring of twelve links, each of which is jammed now and then.
    draw = random.Random(3)
    jammed = {(link, part) for link in range(12) for part in range(30) if draw.random() < 0.4}
    log = []
    for name in range(60):
        at = draw.randrange(12)
        for step in range(0, 1800, 10):
            at = (at + (draw.random() < 0.1)) % 12
            slow = (at, step // 60) in jammed
            log.append(row(str(name), step, f"L{at}", draw.choice([0.0, 1.0, NAN]) if slow else 10.0 + draw.random()))
    log += draw.sample(log, 300) + [row("0", 5, "queued_at_origin", -1.0), row("99", 5, "lonely", NAN)]
    expected = searched_jams(log)
    assert max(jam[4] for jam in expected) > 20 and len(expected) > 3
    assert same_rows(rows_of(traffic_jams(spark.createDataFrame(log, POSITION_SCHEMA))), rows_of(expected))


def test_jams_equal_a_search_on_the_odd_log(spark, data_root):
    log = positions_scan(spark, f"{data_root}/odd/positions.parquet")
    assert same_rows(rows_of(traffic_jams(log)), rows_of(searched_jams([tuple(r) for r in log.collect()])))


def test_jams_of_an_empty_log(spark):
    assert traffic_jams(spark.createDataFrame([], POSITION_SCHEMA)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 3000)]
    random.Random(1).shuffle(chain)
    edges = chain + [(5000, i) for i in range(5001, 6000)] + [(7000, 7000), (8001, 8000), (8000, 8001)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect())
    expected = dict.fromkeys(range(3001), 0) | dict.fromkeys(range(5000, 6000), 5000) | {8000: 8000, 8001: 8000}
    assert got == expected


def test_turns_are_found_across_time_chunks(spark):
    log = [row("1", 0, "A", 1.0), row("1", 10, "B", 1.0, 4), row("1", 10, "B", 1.0, 4), row("1", 20, "queued_at_origin", -1.0)]
    log += [row("1", 30, "B", 0.0), row("1", 3600, "C", 1.0, 3), row("1", 3610, "B", 1.0, 3), row("2", 3605, "C", 0.0), row("2", 9000, "A", 0.0, 2)]
    frame = spark.createDataFrame(log, POSITION_SCHEMA)
    expected = [("1", 10.0, 4, "A", "B"), ("1", 3600.0, 3, "B", "C"), ("1", 3610.0, 3, "C", "B"), ("2", 9000.0, 2, "C", "A")]
    for chunk_s in (1.0, 10.0, 25.0, 3600.0, 1e9):
        assert same_rows(rows_of(link_changes(frame, chunk_s)), expected)
    counts = rows_of(turning_counts(frame.union(spark.createDataFrame([row("3", 3600, "C", 1.0), row("3", 3700, "D", 1.0)], POSITION_SCHEMA))))
    assert (3600.0, "C", "D", 1, 5, 0.5) in counts and (3600.0, "C", "B", 1, 3, 0.5) in counts
