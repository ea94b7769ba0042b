"""A ten-row trajectory log that separates the easily confused semantics.

It catches a row-weighted overall mean, a missing zero step, t = 30 landing in the first bucket
and a global rather than per-link "latest".
"""

import pytest

from roadpulse import operators as ops
from roadpulse.schemas import POSITION_SCHEMA
from tests.helpers import rows_of, same_rows

# Made-up trajectory rows for the test.
GOLDEN = [
    ("0", 5, "E1", "W1", 0.0, "E1I4", 100.0, -1.0, 50.0),
    ("1", 5, "E1", "W1", 0.0, "E1I4", 0.0, 100.0, 30.0),
    ("2", 5, "N1", "S1", 0.0, "N1I1", 0.0, -1.0, 30.0),
    ("0", 5, "E1", "W1", 5.0, "E1I4", 200.0, -1.0, 10.0),
    ("1", 5, "E1", "W1", 5.0, "E1I4", 150.0, 50.0, 0.0),
    ("2", 5, "N1", "S1", 10.0, "N1I1", 300.0, -1.0, 0.0),
    ("3", 5, "S2", "N2", 10.0, "waiting", -1.0, -1.0, -1.0),
    ("0", 5, "E1", "W1", 25.0, "E1I4", 400.0, -1.0, 20.0),
    ("0", 5, "E1", "W1", 30.0, "I4I3", 0.0, -1.0, 40.0),
    ("1", 5, "E1", "W1", 30.0, "E1I4", 300.0, -1.0, 50.0),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, POSITION_SCHEMA)


def test_link_stats(golden):
    expected = [
        (0.0, "E1I4", 2, 40.0, 50.0, 30.0),
        (0.0, "N1I1", 1, 30.0, 30.0, 30.0),
        (5.0, "E1I4", 1, 10.0, 10.0, 10.0),
        (25.0, "E1I4", 1, 20.0, 20.0, 20.0),
        (30.0, "E1I4", 1, 50.0, 50.0, 50.0),
        (30.0, "I4I3", 1, 40.0, 40.0, 40.0),
    ]
    assert same_rows(rows_of(ops.link_stats(golden)), expected)


def test_windowed_link_stats(golden):
    expected = [
        (0.0, "E1I4", 4, 27.5, 50.0, 10.0),
        (0.0, "N1I1", 1, 30.0, 30.0, 30.0),
        (30.0, "E1I4", 1, 50.0, 50.0, 50.0),
        (30.0, "I4I3", 1, 40.0, 40.0, 40.0),
    ]
    assert same_rows(rows_of(ops.windowed_link_stats(golden)), expected)


def test_latest_per_link_is_per_link_and_ordered(golden):
    expected = [
        ("E1I4", 30.0, 1, 50.0, 50.0, 50.0),
        ("I4I3", 30.0, 1, 40.0, 40.0, 40.0),
        ("N1I1", 0.0, 1, 30.0, 30.0, 30.0),
    ]
    assert rows_of(ops.latest_link_stats_from_positions(golden)) == expected


def test_overall_means_are_unweighted(golden):
    stats = ops.link_stats(golden)
    assert same_rows(rows_of(ops.overall_speed_by_step(stats)), [("E1I4", 30.0), ("I4I3", 40.0), ("N1I1", 30.0)])
    windows = ops.windowed_link_stats(golden)
    assert same_rows(rows_of(ops.overall_speed_by_window(windows)), [("E1I4", 38.75), ("I4I3", 40.0), ("N1I1", 30.0)])
    both = rows_of(ops.overall_speed_from_positions(golden))
    assert same_rows(both, [("E1I4", 30.0, 38.75), ("I4I3", 40.0, 40.0), ("N1I1", 30.0, 30.0)])


def test_counts_and_lists(golden):
    moving = ops.moving_only(golden)
    assert rows_of(ops.raw_count(moving)) == [(7,)]
    assert rows_of(ops.distinct_links(ops.link_stats(golden))) == [("E1I4",), ("I4I3",), ("N1I1",)]
    assert rows_of(ops.distinct_time_steps(golden)) == [(0.0,), (5.0,), (10.0,), (25.0,), (30.0,)]
    per_step = sorted(rows_of(ops.moving_count_per_step(golden)))
    assert per_step == [(0.0, 3), (5.0, 1), (10.0, 0), (25.0, 1), (30.0, 2)]


def test_snapshot_and_link_speed(golden):
    assert len(rows_of(ops.snapshot_at(golden, 10.0))) == 2
    assert rows_of(ops.snapshot_at(golden, 7.0)) == []
    assert same_rows(rows_of(ops.link_speed_snapshot(golden, 0.0)), [("E1I4", 2, 40.0, 50.0, 30.0), ("N1I1", 1, 30.0, 30.0, 30.0)])
    assert rows_of(ops.link_speed_snapshot(golden, 10.0)) == []


def test_link_history_and_unknown_link(golden):
    stats = ops.link_stats(golden)
    hist = rows_of(ops.link_history(stats, "E1I4"))
    assert [r[0] for r in hist] == [0.0, 5.0, 25.0, 30.0]
    assert rows_of(ops.link_history(stats, "Z9Z9")) == []
    with pytest.raises(LookupError):
        ops.link_history(stats, "Z9Z9", strict=True)
    assert rows_of(ops.link_history(stats, "e1i4")) == []


def test_first_windows_takes_the_earliest(golden):
    first = rows_of(ops.first_windows(ops.windowed_link_stats(golden), n=2))
    assert first == [(0.0, "E1I4", 4, 27.5, 50.0, 10.0), (0.0, "N1I1", 1, 30.0, 30.0, 30.0)]
