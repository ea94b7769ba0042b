"""Link traversals compared with a plain per-platoon loop over hand-built trajectories.

The trajectories below are made up for the test: a platoon that returns to a link, copies of a
row, gaps in time, a run that spans many time chunks, a single-row platoon, NaN speeds and a NaN
time. Each is checked with small chunks (so runs cross chunk borders) and with the default.
"""

from __future__ import annotations

import math

import pytest

from roadpulse.operators.travel import link_travel_times
from roadpulse.schemas import POSITION_SCHEMA
from tests.helpers import rows_of, same_rows


def _row(name, t, link, v):
    return {"name": name, "dn": 1, "orig": "A", "dest": "B", "t": t, "link": link, "x": 0.0, "s": 0.0, "v": v}


def _trajectories():
    rows = []
    # Platoon "a": A, A, B, A (a return to A), with a gap between the two B rows.
    for t, link in [(0, "A"), (1, "A"), (2, "B"), (7, "B"), (8, "A"), (9, "A")]:
        rows.append(_row("a", float(t), link, 1.0 + t))
    rows.append(_row("a", 1.0, "A", 2.0))  # a copy of the row at t=1
    # Platoon "b": one long stay on C over many chunks, then D, then C again.
    for t in range(0, 40):
        rows.append(_row("b", float(t), "C", 3.0))
    rows.append(_row("b", 40.0, "D", 4.0))
    rows.append(_row("b", 55.0, "C", float("nan")))
    rows.append(_row("b", 56.0, "C", 5.0))
    # Platoon "c": a single row; platoon "d": alternates links every step.
    rows.append(_row("c", 12.0, "E", 0.0))
    for t in range(0, 12):
        rows.append(_row("d", float(t), "F" if t % 2 else "G", float(t)))
    # Platoon "e": a row with a NaN time, which cannot be placed in order.
    rows.append(_row("e", float("nan"), "H", 1.0))
    rows.append(_row("e", 3.0, "H", 1.0))
    return rows


def _brute_force(rows):
    by_name = {}
    for r in rows:
        if r["t"] is None or math.isnan(r["t"]):
            continue
        by_name.setdefault(r["name"], {})[r["t"]] = r
    out = []
    for name, steps in by_name.items():
        ordered = [steps[t] for t in sorted(steps)]
        runs = []
        for r in ordered:
            if runs and runs[-1][-1]["link"] == r["link"]:
                runs[-1].append(r)
            else:
                runs.append([r])
        for i, run in enumerate(runs):
            exit_t = runs[i + 1][0]["t"] if i + 1 < len(runs) else None
            speeds = [r["v"] for r in run]
            entry = run[0]["t"]
            out.append(
                (
                    name,
                    run[0]["link"],
                    entry,
                    run[-1]["t"],
                    exit_t,
                    len(run),
                    sum(speeds) / len(speeds),
                    None if exit_t is None else exit_t - entry,
                )
            )
    return rows_of(out)


@pytest.mark.parametrize("chunk_s", [1.0, 5.0, 3600.0])
def test_matches_brute_force(spark, chunk_s):
    rows = _trajectories()
    df = spark.createDataFrame(rows, POSITION_SCHEMA)
    actual = rows_of(link_travel_times(df, chunk_s))
    expected = _brute_force(rows)
    assert same_rows(actual, expected)


def test_chunking_does_not_change_result(spark, data_root):
    df = spark.read.parquet(f"{data_root}/odd/positions.parquet")
    small = rows_of(link_travel_times(df, 60.0))
    default = rows_of(link_travel_times(df))
    assert len(small) == len(default)
    assert same_rows(small, default)
