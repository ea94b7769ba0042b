"""Link traversals of platoons: when each platoon entered a link, when it left, and its speed there.

A traversal is a maximal run of consecutive rows (in time order) of one platoon on one link. A
platoon that comes back to a link later starts a new traversal. Its exit time is the time of the
platoon's first row after the run, so ``time_on_link_s`` counts from the first step seen on the
link to the first step seen elsewhere; it is null when the platoon is never seen again.

A window over a whole platoon would put every row of a long-lived platoon into one task. Instead
time is cut into chunks of ``chunk_s`` seconds:

1. rows are hashed by (platoon, chunk); inside each chunk a window finds the runs (segments),
   and repeated copies of a row (same platoon and time) are dropped there;
2. beside it, an aggregation of the same rows, combined map-side, gives one row per (platoon,
   chunk): its first and last link and whether it holds one link only. A window over that table
   per platoon, whose size is bounded by the time span over ``chunk_s`` and not by the rows,
   finds in which chunk the run that continues into each chunk started;
3. each segment is keyed by the traversal it belongs to, and a final aggregation, pre-aggregated
   before its shuffle, merges the segments of one traversal.

The raw rows are shuffled once; the other shuffles move one row per chunk or per segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_S = 3600.0

# DuckDB SQL of link traversals from a ``positions`` view, with one window over each platoon.
LINK_TRAVEL_TIMES_SQL = """
WITH rows AS (
    SELECT name, t, min(link) AS link, any_value(v) AS v
    FROM positions
    WHERE t IS NOT NULL AND CAST(t AS VARCHAR) NOT LIKE '%nan'
    GROUP BY name, t
),
marked AS (
    SELECT *,
           CASE WHEN lag(t) OVER w IS NOT NULL AND lag(link) OVER w IS NOT DISTINCT FROM link
                THEN 0 ELSE 1 END AS starts,
           lead(t) OVER w AS next_t
    FROM rows
    WINDOW w AS (PARTITION BY name ORDER BY t)
),
runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY name ORDER BY t ROWS UNBOUNDED PRECEDING) AS run
    FROM marked
)
SELECT name, link, min(t) AS entry_t, max(t) AS last_seen_t,
       CASE WHEN count(next_t) = count(*) THEN max(next_t) END AS exit_t,
       count(*) AS steps, avg(v) AS mean_speed,
       CASE WHEN count(next_t) = count(*) THEN max(next_t) END - min(t) AS time_on_link_s
FROM runs
GROUP BY name, run, link
"""

# DuckDB SQL of per-link travel-time summaries over the traversals above.
LINK_TRAVEL_TIME_STATS_SQL = f"""
WITH traversals AS ({LINK_TRAVEL_TIMES_SQL})
SELECT link, count(*) AS traversals, count(time_on_link_s) AS completed,
       avg(time_on_link_s) AS mean_time_on_link_s, min(time_on_link_s) AS min_time_on_link_s,
       max(time_on_link_s) AS max_time_on_link_s, avg(steps) AS mean_steps,
       avg(mean_speed) AS mean_traversal_speed
FROM traversals
GROUP BY link
"""


def _rows(positions: DataFrame, chunk_s: float) -> DataFrame:
    return positions.where(F.col("t").isNotNull() & ~F.isnan("t")).select(
        "name", "link", "t", "v", F.floor(F.col("t") / F.lit(float(chunk_s))).alias("chunk")
    )


def _segments(rows: DataFrame) -> DataFrame:
    """Runs of one platoon on one link inside one time chunk, one row each, numbered from 1;
    ``last_segment`` is the number of the chunk's last run."""
    in_chunk = Window.partitionBy("name", "chunk").orderBy("t", "link")
    # Copies share platoon and time; they sit next to each other in the order, keep the first.
    distinct_rows = (
        rows.withColumn("prev_t", F.lag("t").over(in_chunk))
        .withColumn("prev_link", F.lag("link").over(in_chunk))
        .where(F.col("prev_t").isNull() | (F.col("prev_t") != F.col("t")))
    )
    starts = F.when(F.col("prev_t").isNotNull() & F.col("prev_link").eqNullSafe(F.col("link")), 0).otherwise(1)
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (
        distinct_rows.withColumn("segment", F.sum(starts).over(running))
        .withColumn("next_t", F.lead("t").over(in_chunk))
        .withColumn("last_segment", F.max("segment").over(Window.partitionBy("name", "chunk")))
    )
    return numbered.groupBy("name", "chunk", "segment", "last_segment", "link").agg(
        F.min("t").alias("seg_first_t"),
        F.max("t").alias("seg_last_t"),
        # Only the chunk's last row has no next row; then the segment has none inside the chunk.
        F.when(F.count("next_t") == F.count(F.lit(1)), F.max("next_t")).alias("seg_next_t"),
        F.count(F.lit(1)).alias("steps"),
        F.sum("v").alias("v_sum"),
        F.count("v").alias("v_count"),
    )


def _chunk_links(rows: DataFrame) -> DataFrame:
    """Per (platoon, chunk): the chunk where the run continued into this chunk started (null if
    none continues), and the time of the platoon's first row in its next chunk.

    Built by an aggregation of the rows, combined map-side, so only one row per platoon, chunk
    and task is shuffled.
    """
    summary = rows.groupBy(F.col("name").alias("chunk_name"), "chunk").agg(
        F.min("t").alias("first_t"),
        F.min_by("link", "t").alias("first_link"),
        F.max_by("link", "t").alias("last_link"),
        (
            (F.min("link").eqNullSafe(F.max("link")) & (F.count("link") == F.count(F.lit(1))))
            | (F.count("link") == 0)
        ).alias("one_link"),
    )
    by_chunk = Window.partitionBy("chunk_name").orderBy("chunk")
    running = by_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    continues = F.lag("chunk").over(by_chunk).isNotNull() & F.lag("last_link").over(by_chunk).eqNullSafe(
        F.col("first_link")
    )
    # The run open at the end of a chunk started in that chunk unless the whole chunk is on one
    # link and continues the run before it; then it started where that earlier run did.
    flagged = summary.withColumn("continues", continues).withColumn(
        "restarts", ~(F.col("continues") & F.col("one_link"))
    )
    opened = flagged.withColumn(
        "open_chunk", F.last(F.when(F.col("restarts"), F.col("chunk")), ignorenulls=True).over(running)
    )
    return opened.select(
        "chunk_name",
        F.col("chunk").alias("chunk_key"),
        F.when(F.col("continues"), F.lag("open_chunk").over(by_chunk)).alias("carried_chunk"),
        F.lead("first_t").over(by_chunk).alias("next_chunk_first_t"),
    )


def link_travel_times(positions: DataFrame, chunk_s: float = DEFAULT_CHUNK_S) -> DataFrame:
    """One row per traversal: platoon, link, entry time, last time seen on the link, exit time,
    rows, mean speed over those rows and time on the link.

    Every row counts, stopped platoons and the pseudo-links of queued and arrived platoons
    included. Rows with a null or NaN time cannot be placed in order and are left out.
    ``chunk_s`` changes only how the work is split, never the result.

    Each segment is keyed by the traversal it belongs to: (chunk, segment) for a run that starts
    and ends inside one chunk, and (start chunk, -1) for the run left open at the end of its
    start chunk, which later chunks continue.
    """
    rows = _rows(positions, chunk_s)
    segments = _segments(rows)
    chunks = _chunk_links(rows)
    same_chunk = F.col("name").eqNullSafe(F.col("chunk_name")) & (F.col("chunk") == F.col("chunk_key"))
    placed = segments.join(chunks, same_chunk)
    carried = (F.col("segment") == 1) & F.col("carried_chunk").isNotNull()
    start_chunk = F.when(carried, F.col("carried_chunk")).otherwise(F.col("chunk"))
    start_segment = F.when(carried | (F.col("segment") == F.col("last_segment")), F.lit(-1)).otherwise(
        F.col("segment")
    )
    exit_after = F.coalesce(F.col("seg_next_t"), F.col("next_chunk_first_t"))
    traversals = (
        placed.select(
            "name",
            "link",
            start_chunk.alias("start_chunk"),
            start_segment.alias("start_segment"),
            "seg_first_t",
            "seg_last_t",
            exit_after.alias("exit_after"),
            "steps",
            "v_sum",
            "v_count",
        )
        .groupBy("name", "link", "start_chunk", "start_segment")
        .agg(
            F.min("seg_first_t").alias("entry_t"),
            F.max("seg_last_t").alias("last_seen_t"),
            # Only the platoon's last segment has no next row; the largest next time is the exit.
            F.when(F.count("exit_after") == F.count(F.lit(1)), F.max("exit_after")).alias("exit_t"),
            F.sum("steps").alias("steps"),
            F.sum("v_sum").alias("v_sum"),
            F.sum("v_count").alias("v_count"),
        )
    )
    return traversals.select(
        "name",
        "link",
        "entry_t",
        "last_seen_t",
        "exit_t",
        "steps",
        F.when(F.col("v_count") > 0, F.col("v_sum") / F.col("v_count")).alias("mean_speed"),
        (F.col("exit_t") - F.col("entry_t")).alias("time_on_link_s"),
    )


def link_travel_time_stats(traversals: DataFrame) -> DataFrame:
    """Per link: traversals, how many ended with the platoon seen elsewhere, and the mean,
    smallest and largest time on the link over those, the mean rows per traversal and the
    unweighted mean of traversal mean speeds.

    One aggregation by link over the traversal table, pre-aggregated before its shuffle, so a
    link crossed by a large share of platoons never lands whole in one task.
    """
    return traversals.groupBy("link").agg(
        F.count(F.lit(1)).alias("traversals"),
        F.count("time_on_link_s").alias("completed"),
        F.avg("time_on_link_s").alias("mean_time_on_link_s"),
        F.min("time_on_link_s").alias("min_time_on_link_s"),
        F.max("time_on_link_s").alias("max_time_on_link_s"),
        F.avg("steps").alias("mean_steps"),
        F.avg("mean_speed").alias("mean_traversal_speed"),
    )
