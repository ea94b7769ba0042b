"""Congestion analytics over a trajectory log: speed profiles, slow steps and link volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.aggregates import link_stats
from roadpulse.operators.trips import ARRIVED_LABEL, QUEUED_LABEL

DEFAULT_PERIOD_S = 3600.0
DEFAULT_FRACTION = 0.5

# DuckDB SQL of per-link, per-hour profiles of step mean speeds from a ``positions`` view.
LINK_SPEED_PROFILE_SQL = """
WITH steps AS (
    SELECT t, link, count(*) AS n, avg(v) AS m
    FROM positions
    WHERE v > 0 AND CAST(v AS VARCHAR) NOT LIKE '%nan'
    GROUP BY t, link
)
SELECT link, floor(t / 3600.0) * 3600.0 AS period_start, count(*) AS steps, sum(n) AS vcount,
       avg(m) AS mean_step_speed, min(m) AS min_step_speed, max(m) AS max_step_speed
FROM steps
GROUP BY link, floor(t / 3600.0) * 3600.0
"""

# DuckDB SQL of the steps whose mean speed is below half the link's mean of step means.
CONGESTED_STEPS_SQL = """
WITH steps AS (
    SELECT t AS time, link, count(*) AS vcount, avg(v) AS vspeed
    FROM positions
    WHERE v > 0 AND CAST(v AS VARCHAR) NOT LIKE '%nan'
    GROUP BY t, link
),
links AS (SELECT link, avg(vspeed) AS link_mean_speed FROM steps GROUP BY link)
SELECT s.time, s.link, s.vcount, s.vspeed, l.link_mean_speed, s.vspeed / l.link_mean_speed AS speed_ratio
FROM steps s JOIN links l ON s.link IS NOT DISTINCT FROM l.link
WHERE s.vspeed < 0.5 * l.link_mean_speed
"""

# DuckDB SQL of distinct platoons and vehicles on each road link per hour, from ``positions``.
LINK_VOLUME_SQL = """
WITH seen AS (
    SELECT link, floor(t / 3600.0) * 3600.0 AS period_start, name, max(dn) AS dn
    FROM positions
    WHERE t IS NOT NULL AND CAST(t AS VARCHAR) NOT LIKE '%nan'
      AND link IS NOT NULL AND link NOT IN ('queued_at_origin', 'arrived')
    GROUP BY link, floor(t / 3600.0) * 3600.0, name
)
SELECT link, period_start, count(*) AS platoons, sum(dn) AS vehicles
FROM seen
GROUP BY link, period_start
"""


def link_speed_profile(positions: DataFrame, period_s: float = DEFAULT_PERIOD_S) -> DataFrame:
    """Per link and period of simulated time: steps with traffic, rows, and the mean, smallest
    and largest step mean speed. Two chained aggregations, each pre-aggregated."""
    steps = link_stats(positions)
    period = (F.floor(F.col("time") / F.lit(float(period_s))) * F.lit(float(period_s))).cast("double")
    return steps.groupBy("link", period.alias("period_start")).agg(
        F.count(F.lit(1)).alias("steps"),
        F.sum("vcount").alias("vcount"),
        F.avg("vspeed").alias("mean_step_speed"),
        F.min("vspeed").alias("min_step_speed"),
        F.max("vspeed").alias("max_step_speed"),
    )


def congested_steps(positions: DataFrame, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Steps whose mean speed on a link is below ``fraction`` of that link's mean of step means.

    The per-link table has one row per link; the join lets adaptive execution broadcast it once
    its measured size is known, and falls back to a shuffle join otherwise.
    """
    steps = link_stats(positions).select("time", "link", "vcount", "vspeed")
    links = steps.groupBy(F.col("link").alias("link_key")).agg(F.avg("vspeed").alias("link_mean_speed"))
    joined = steps.join(links, F.col("link").eqNullSafe(F.col("link_key")))
    return joined.where(F.col("vspeed") < F.lit(float(fraction)) * F.col("link_mean_speed")).select(
        "time",
        "link",
        "vcount",
        "vspeed",
        "link_mean_speed",
        (F.col("vspeed") / F.col("link_mean_speed")).alias("speed_ratio"),
    )


def link_volume(positions: DataFrame, period_s: float = DEFAULT_PERIOD_S) -> DataFrame:
    """Per road link and period of simulated time: distinct platoons seen on the link, stopped
    ones included, and vehicles (sum of their sizes).

    The first aggregation is keyed by (link, period, platoon), so a busy link spreads over many
    tasks and copies of a row fold map-side; the second has one input row per platoon and link.
    """
    period = (F.floor(F.col("t") / F.lit(float(period_s))) * F.lit(float(period_s))).cast("double")
    road = (
        F.col("t").isNotNull()
        & ~F.isnan("t")
        & F.col("link").isNotNull()
        & ~F.col("link").isin(QUEUED_LABEL, ARRIVED_LABEL)
    )
    seen = (
        positions.where(road)
        .groupBy("link", period.alias("period_start"), "name")
        .agg(F.max("dn").alias("dn"))
    )
    return seen.groupBy("link", "period_start").agg(
        F.count(F.lit(1)).alias("platoons"), F.sum("dn").alias("vehicles")
    )
