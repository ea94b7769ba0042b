"""Speed and outflow of links by their load, from which their capacity can be read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.successors import with_next
from roadpulse.operators.trips import on_road

DEFAULT_CHUNK_S = 3600.0

# DuckDB SQL of speed and outflow by link and load from a ``positions`` view.
FUNDAMENTAL_DIAGRAM_SQL = """
WITH rows AS (
    SELECT name, t, any_value(link) AS link, any_value(dn) AS dn, any_value(v) AS v
    FROM positions
    WHERE t IS NOT NULL AND CAST(t AS VARCHAR) NOT LIKE '%nan'
    GROUP BY name, t
),
moves AS (SELECT *, lead(link) OVER (PARTITION BY name ORDER BY t) AS next_link FROM rows),
loads AS (
    SELECT link, t, sum(dn)::BIGINT AS vehicles,
           sum(v) FILTER (v >= 0 AND CAST(v AS VARCHAR) NOT LIKE '%nan') AS speeds,
           count(*) FILTER (v >= 0 AND CAST(v AS VARCHAR) NOT LIKE '%nan') AS speed_rows,
           coalesce(sum(dn) FILTER (next_link <> link), 0) AS leaving
    FROM moves
    WHERE link NOT IN ('queued_at_origin', 'arrived')
    GROUP BY link, t
)
SELECT link, vehicles, count(*) AS steps,
       CASE WHEN sum(speed_rows) > 0 THEN sum(speeds) / sum(speed_rows) END AS mean_speed, sum(leaving) / count(*) AS outflow
FROM loads
GROUP BY link, vehicles
"""


def fundamental_diagram(positions: DataFrame, chunk_s: float = DEFAULT_CHUNK_S) -> DataFrame:
    """``link, vehicles, steps, mean_speed, outflow``: how a link performs at each load seen on it.

    ``vehicles`` is the load, the vehicles on the link at one time step, and ``steps`` the number of steps with it. ``mean_speed`` is
    over the platoons on the link at these steps, stopped ones included, and ``outflow`` the mean number of
    vehicles that are elsewhere in their platoon's next row. Where outflow stops growing with the load is the
    link's capacity. Both aggregations are combined map-side, so a busy link is no hot spot.
    """
    rows = positions.where(F.col("t").isNotNull() & ~F.isnan("t")).select("name", "t", "link", "dn", "v")
    moves = with_next(rows, "t", "link", "next_link", chunk_s).where(on_road())
    speed = F.when((F.col("v") >= 0) & ~F.isnan("v"), F.col("v"))
    loads = moves.groupBy("link", "t").agg(
        F.sum("dn").alias("vehicles"),
        F.sum(speed).alias("speeds"),
        F.count(speed).alias("speed_rows"),
        F.sum(F.when(F.col("next_link") != F.col("link"), F.col("dn")).otherwise(0)).alias("leaving"),
    )
    rows_with_speed = F.sum("speed_rows")
    return loads.groupBy("link", "vehicles").agg(
        F.count(F.lit(1)).alias("steps"),
        F.when(rows_with_speed > 0, F.sum("speeds") / rows_with_speed).alias("mean_speed"),
        (F.sum("leaving") / F.count(F.lit(1))).alias("outflow"),
    )
