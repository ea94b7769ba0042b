"""Link statistics that count the platoons that stand still.

The stream carries moving platoons only, so a platoon that stops vanishes until it moves again. Between two of its
rows it stands on the link of the first. Such stops are not written out step by step: each adds one to its link
when it begins and takes it away when it ends, and a running sum over the link's steps gives the stopped platoons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.sequence import dense_steps
from roadpulse.operators.successors import with_next

DEFAULT_CHUNK_STEPS = 720

# DuckDB SQL of the same statistics from a ``raw_positions`` view, with every stop written out step by step.
STATS_WITH_STOPS_SQL = """
WITH rows AS (
    SELECT name, t, arg_max(link, doc_id) AS link, max({'id': doc_id, 'v': v}).v AS v
    FROM raw_positions
    WHERE name IS NOT NULL AND link IS NOT NULL AND t IS NOT NULL AND CAST(t AS VARCHAR) NOT LIKE '%nan'
    GROUP BY name, t
),
steps AS (SELECT DISTINCT t FROM rows),
spans AS (SELECT *, lead(t) OVER (PARTITION BY name ORDER BY t) AS next_t FROM rows),
seen AS (
    SELECT t, link, CASE WHEN CAST(v AS VARCHAR) NOT LIKE '%nan' THEN v END AS v, 0 AS stopped FROM rows
    UNION ALL
    SELECT steps.t, spans.link, 0, 1 FROM spans JOIN steps ON steps.t > spans.t AND steps.t < spans.next_t
)
SELECT t AS time, link, count(*) AS vcount, sum(stopped)::BIGINT AS stopped, avg(v) AS vspeed,
       avg(v) FILTER (stopped = 0) AS moving_vspeed
FROM seen
GROUP BY t, link
"""


def stats_with_stops(raw: DataFrame, chunk_steps: int = DEFAULT_CHUNK_STEPS) -> DataFrame:
    """``time, link, vcount, stopped, vspeed, moving_vspeed`` for each time step and link with any platoon.

    ``raw`` holds stored rows with ``doc_id``; of rows with one name and time the one with the greatest counts. Rows
    without name, link or time are left out, and so are unknown speeds from the means. ``vspeed`` takes
    stopped platoons as 0.
    """
    usable = raw.where("name IS NOT NULL AND link IS NOT NULL AND t IS NOT NULL AND NOT isnan(t)")
    newest = usable.groupBy("name", "t").agg(F.max_by(F.struct("link", "v"), "doc_id").alias("row"))
    steps = dense_steps(usable, "t")
    rows = newest.join(steps, "t").select("name", "step", "row.link", "row.v")
    spans = with_next(rows, "step", "step", "next_step", chunk_steps)
    speed = F.when(~F.isnan("v"), F.col("v"))
    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")

    def event(step, change, moving, v):
        return F.struct(step.alias("step"), change.alias("change"), moving.alias("moving"), v.alias("v"))

    stops = F.col("next_step") > F.col("step") + 1
    no_speed = F.lit(None).cast("double")
    events = F.array(
        event(F.col("step"), none, one, speed),
        F.when(stops, event(F.col("step") + 1, one, none, no_speed)),
        F.when(stops, event(F.col("next_step"), -one, none, no_speed)),
    )
    changes = spans.select("link", F.explode(events).alias("e")).where("e IS NOT NULL").select("link", "e.*")
    at = changes.groupBy("link", "step").agg(
        F.sum("change").alias("change"), F.sum("moving").alias("moving"), F.sum("v").alias("speeds"), F.count("v").alias("known")
    )
    by_step = Window.partitionBy("link").orderBy("step")
    running = at.withColumns({"stopped": F.sum("change").over(by_step), "until": F.lead("step").over(by_step)})
    # Steps up to the next change have the same stopped platoons and no moving ones.
    last = F.when(F.col("stopped") > 0, F.col("until") - 1).otherwise(F.col("step"))
    filled = running.withColumn("at", F.explode(F.sequence("step", last)))
    first = F.col("at") == F.col("step")
    counted = filled.select(
        F.col("at").alias("step"),
        "link",
        "stopped",
        *[F.when(first, F.col(c)).otherwise(0).alias(c) for c in ("moving", "known")],
        F.when(first & (F.col("known") > 0), F.col("speeds")).alias("speeds"),
    ).where("moving + stopped > 0")
    total = F.col("known") + F.col("stopped")
    return counted.join(steps, "step").select(
        F.col("t").alias("time"),
        "link",
        (F.col("moving") + F.col("stopped")).alias("vcount"),
        "stopped",
        F.when(total > 0, F.coalesce("speeds", F.lit(0.0)) / total).alias("vspeed"),
        F.when(F.col("known") > 0, F.col("speeds") / F.col("known")).alias("moving_vspeed"),
    )
