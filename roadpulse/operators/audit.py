"""Checks and repairs of stored tables: statistics against raw rows, and raw rows against themselves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.aggregates import step_link_stats
from roadpulse.operators.merge import newest_per_key
from roadpulse.schemas import POSITION_COLUMNS, STEP_KEYS, STEP_MEASURES

DEFAULT_TOLERANCE = 1e-9

# DuckDB SQL of the keys on which ``step_stats`` disagrees with ``raw_positions``.
STATS_AUDIT_SQL = """
WITH expected AS (
    SELECT t AS time, link, count(*) AS vcount, avg(v) AS vspeed, max(v) AS vmax, min(v) AS vmin
    FROM raw_positions
    GROUP BY t, link
),
stored AS (
    SELECT time, link, vcount, vspeed, vmax, vmin
    FROM step_stats
    QUALIFY row_number() OVER (PARTITION BY time, link ORDER BY doc_id DESC) = 1
),
beside AS (
    SELECT coalesce(e.time, s.time) AS time, coalesce(e.link, s.link) AS link,
           e.vcount AS expected_vcount, e.vspeed AS expected_vspeed, e.vmax AS expected_vmax, e.vmin AS expected_vmin,
           s.vcount AS stored_vcount, s.vspeed AS stored_vspeed, s.vmax AS stored_vmax, s.vmin AS stored_vmin
    FROM expected e
    FULL JOIN stored s ON e.time IS NOT DISTINCT FROM s.time AND e.link IS NOT DISTINCT FROM s.link
)
SELECT time, link,
       CASE WHEN stored_vcount IS NULL THEN 'missing' WHEN expected_vcount IS NULL THEN 'extra' ELSE 'differs' END AS problem,
       expected_vcount, expected_vspeed, expected_vmax, expected_vmin, stored_vcount, stored_vspeed, stored_vmax, stored_vmin
FROM beside
WHERE expected_vcount IS DISTINCT FROM stored_vcount
   OR NOT (expected_vspeed IS NOT DISTINCT FROM stored_vspeed
           OR coalesce(abs(expected_vspeed - stored_vspeed) <= 1e-9 * greatest(abs(expected_vspeed), abs(stored_vspeed)), false))
   OR NOT (expected_vmax IS NOT DISTINCT FROM stored_vmax
           OR coalesce(abs(expected_vmax - stored_vmax) <= 1e-9 * greatest(abs(expected_vmax), abs(stored_vmax)), false))
   OR NOT (expected_vmin IS NOT DISTINCT FROM stored_vmin
           OR coalesce(abs(expected_vmin - stored_vmin) <= 1e-9 * greatest(abs(expected_vmin), abs(stored_vmin)), false))
"""

# DuckDB SQL of the distinct decodable rows of ``raw_positions``.
CLEAN_RAW_TABLE_SQL = """
SELECT min(doc_id) AS doc_id, name, dn, orig, dest, t, link, x, s, v, count(*) AS copies
FROM raw_positions
WHERE coalesce(name, dn::VARCHAR, orig, dest, t::VARCHAR, link, x::VARCHAR, s::VARCHAR, v::VARCHAR) IS NOT NULL
GROUP BY name, dn, orig, dest, t, link, x, s, v
"""


def same_speed(a: Column, b: Column, tolerance: float = DEFAULT_TOLERANCE) -> Column:
    """Both null, both NaN, or equal within a relative ``tolerance``; never null."""
    numbers = ~F.isnan(a) & ~F.isnan(b)
    close = F.abs(a - b) <= F.lit(float(tolerance)) * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(numbers & close, F.lit(False))


def stats_audit(raw: DataFrame, step_stats: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Keys on which stored per-step statistics disagree with those computed from the raw rows.

    ``problem`` is ``missing`` (not stored), ``extra`` (stored without raw rows) or ``differs``; both sides'
    values stand beside it. Both sides are stacked and grouped by key instead of joined: grouping lets
    null and NaN key parts match themselves, and each side has at most one row per key by then.
    """
    expected = step_link_stats(raw.select("t", "link", "v")).withColumn("side", F.lit("expected"))
    stored = newest_per_key(step_stats, STEP_KEYS, "doc_id").select(*STEP_KEYS, *STEP_MEASURES, F.lit("stored").alias("side"))
    beside = expected.unionByName(stored).groupBy(*STEP_KEYS).agg(
        *[
            F.max(F.when(F.col("side") == side, F.col(m))).alias(f"{side}_{m}")
            for side in ("expected", "stored")
            for m in STEP_MEASURES
        ],
        F.count_if(F.col("side") == "expected").alias("n_expected"),
        F.count_if(F.col("side") == "stored").alias("n_stored"),
    )
    agree = reduce(
        Column.__and__,
        [same_speed(F.col(f"expected_{m}"), F.col(f"stored_{m}"), tolerance) for m in STEP_MEASURES if m != "vcount"],
        F.col("expected_vcount").eqNullSafe(F.col("stored_vcount")),
    )
    problem = (
        F.when(F.col("n_stored") == 0, "missing").when(F.col("n_expected") == 0, "extra").when(~agree, "differs")
    )
    values = [f"{side}_{m}" for side in ("expected", "stored") for m in STEP_MEASURES]
    return beside.select(*STEP_KEYS, problem.alias("problem"), *values).where(F.col("problem").isNotNull())


def _decoded() -> Column:
    return reduce(Column.__or__, [F.col(c).isNotNull() for c in POSITION_COLUMNS])


def clean_raw_rows(raw: DataFrame) -> DataFrame:
    """Each stored position once: the smallest storage id of its copies, the nine fields and ``copies``.

    Rows are copies if all nine fields are equal, nulls and NaN included. Copies fold map-side, so a row
    that was stored very often is not gathered in one task. Undecodable rows are left to ``undecodable_rows``.
    """
    return (
        raw.where(_decoded())
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
        .select("doc_id", *POSITION_COLUMNS, "copies")
    )


def undecodable_rows(raw: DataFrame) -> DataFrame:
    """The storage ids of the rows that are null in all nine fields, none merged."""
    return raw.where(~_decoded()).select("doc_id")
