"""Per-step and per-bucket link statistics, and per-step counts.

Every aggregation here is ``groupBy(...).agg(...)`` over declarative aggregates, which Spark
plans as a partial hash aggregate before the shuffle and a final one after it. Each map task
therefore ships at most one row per group it saw, whatever the skew of a link: a congested link
that holds a third of all rows is spread over its time steps and pre-aggregated before any
exchange. The same functions work on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.buckets import DEFAULT_WIDTH_S, time_bucket
from roadpulse.functions.measures import speed_measures
from roadpulse.functions.predicates import is_moving
from roadpulse.operators.filters import moving_only, snapshot_at
from roadpulse.schemas import STEP_MEASURES, WINDOW_MEASURES

# DuckDB SQL of per-step link statistics over the moving rows of a ``positions`` view.
LINK_STATS_SQL = """
SELECT t AS time, link, count(*) AS vcount, avg(v) AS vspeed, max(v) AS vmax, min(v) AS vmin
FROM positions
WHERE v > 0 AND CAST(v AS VARCHAR) NOT LIKE '%nan'
GROUP BY t, link
"""

# DuckDB SQL of per-bucket (30 s) link statistics over the moving rows of a ``positions`` view.
WINDOWED_LINK_STATS_SQL = """
SELECT trunc(t / 30) * 30 AS window_start, link, count(*) AS vcount,
       avg(v) AS avg_speed, max(v) AS max_speed, min(v) AS min_speed
FROM positions
WHERE v > 0 AND CAST(v AS VARCHAR) NOT LIKE '%nan'
GROUP BY trunc(t / 30) * 30, link
"""

# DuckDB SQL of the sorted distinct time steps of a ``positions`` view.
DISTINCT_TIME_STEPS_SQL = """
SELECT DISTINCT t FROM positions WHERE t IS NOT NULL ORDER BY t
"""

# DuckDB SQL of the number of moving rows at every step of a ``positions`` view.
MOVING_COUNT_PER_STEP_SQL = """
SELECT t, count(*) FILTER (WHERE v > 0 AND CAST(v AS VARCHAR) NOT LIKE '%nan') AS moving_count
FROM positions
WHERE t IS NOT NULL
GROUP BY t
"""

# DuckDB SQL of the per-step moving counts a replay logs, in time order.
MOVING_COUNT_LOG_SQL = MOVING_COUNT_PER_STEP_SQL + "ORDER BY t\n"

# DuckDB SQL of per-link statistics of the moving rows at t = 7200 of a ``positions`` view.
LINK_SPEED_SNAPSHOT_SQL = """
SELECT link, count(*) AS vcount, avg(v) AS vspeed, max(v) AS vmax, min(v) AS vmin
FROM positions
WHERE t = 7200.0 AND v > 0 AND CAST(v AS VARCHAR) NOT LIKE '%nan'
GROUP BY link
"""

# DuckDB SQL of per-step statistics over every stored raw row, no speed filter.
REBUILD_STATS_FROM_RAW_SQL = """
SELECT t AS time, link, count(*) AS vcount, avg(v) AS vspeed, max(v) AS vmax, min(v) AS vmin
FROM raw_positions
GROUP BY t, link
"""


def step_link_stats(rows: DataFrame, t: str = "t", v: str = "v") -> DataFrame:
    """Count, mean, max and min of ``v`` per (time step, link); no filtering or gap filling.

    Null and NaN keys form their own groups (Spark groups NaN with NaN).
    """
    return rows.groupBy(F.col(t).alias("time"), F.col("link")).agg(*speed_measures(v, STEP_MEASURES))


def bucket_link_stats(rows: DataFrame, width: float = DEFAULT_WIDTH_S, t: str = "t", v: str = "v") -> DataFrame:
    """The same four measures per (tumbling bucket of ``t``, link), computed from the rows."""
    return rows.groupBy(time_bucket(F.col(t), width).alias("window_start"), F.col("link")).agg(
        *speed_measures(v, WINDOW_MEASURES)
    )


def link_stats(positions: DataFrame) -> DataFrame:
    """Per-step link statistics of the moving rows of a trajectory log."""
    return step_link_stats(moving_only(positions))


def windowed_link_stats(positions: DataFrame, width: float = DEFAULT_WIDTH_S) -> DataFrame:
    """Per-bucket link statistics of the moving rows of a trajectory log."""
    return bucket_link_stats(moving_only(positions), width)


def distinct_time_steps(positions: DataFrame) -> DataFrame:
    """Sorted distinct non-null ``t`` of all rows, before any speed filter; NaN sorts last."""
    return positions.select("t").where(F.col("t").isNotNull()).distinct().orderBy("t")


def moving_count_per_step(positions: DataFrame) -> DataFrame:
    """Moving rows at every non-null step, 0 where none moves (one pass, no join)."""
    return (
        positions.where(F.col("t").isNotNull())
        .groupBy("t")
        .agg(F.count_if(is_moving("v")).alias("moving_count"))
    )


def link_speed_snapshot(positions: DataFrame, t0: float) -> DataFrame:
    """Per-link statistics of the moving rows at one step."""
    return moving_only(snapshot_at(positions, t0)).groupBy("link").agg(*speed_measures("v", STEP_MEASURES))
