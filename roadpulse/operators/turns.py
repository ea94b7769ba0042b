"""Moves of platoons from one road link to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.trips import on_road

DEFAULT_PERIOD_S = 3600.0
DEFAULT_CHUNK_S = 3600.0

# DuckDB SQL of the turns per hour, with their shares, of a ``positions`` view.
TURNING_COUNTS_SQL = """
WITH road AS (
    SELECT DISTINCT name, t, link, dn FROM positions WHERE link NOT IN ('queued_at_origin', 'arrived')
),
moves AS (
    SELECT t, dn, link AS to_link, lag(link) OVER (PARTITION BY name ORDER BY t) AS from_link FROM road
),
turns AS (
    SELECT floor(t / 3600) * 3600 AS hour_start, from_link, to_link, count(*) AS turns, sum(dn)::BIGINT AS vehicles
    FROM moves
    WHERE from_link <> to_link
    GROUP BY ALL
)
SELECT *, turns / sum(turns) OVER (PARTITION BY hour_start, from_link) AS share FROM turns
"""


def link_changes(positions: DataFrame, chunk_s: float = DEFAULT_CHUNK_S) -> DataFrame:
    """``name, t, dn, from_link, to_link``: each row on another road link than the platoon's row before it.

    Rows of queued and arrived platoons are left out first, as are those without a time; copies of a
    row follow each other and change nothing. Each platoon is dealt out in time chunks, so that a very
    long trip is not sorted in one task. Only the first and last row of each chunk meet again, to find the
    moves across chunk borders. ``chunk_s`` never changes the result.
    """
    road = positions.where(on_road() & F.col("t").isNotNull() & ~F.isnan("t")).select(
        "name", "t", "dn", F.col("link").alias("to_link"), F.floor(F.col("t") / F.lit(float(chunk_s))).alias("chunk")
    )
    in_chunk = Window.partitionBy("name", "chunk").orderBy("t")
    placed = road.withColumn("from_link", F.lag("to_link").over(in_chunk)).withColumn(
        "last", F.lead("to_link").over(in_chunk).isNull()
    )
    opens = F.col("from_link").isNull()
    # The opening row comes first even if the closing row of its chunk is a copy with the same time.
    by_time = Window.partitionBy("name").orderBy("t", F.col("opens").desc())
    borders = (
        placed.where(opens | F.col("last"))
        .withColumn("opens", opens)
        .withColumn("from_link", F.lag("to_link").over(by_time))
        .where("opens")
    )
    columns = ["name", "t", "dn", "from_link", "to_link"]
    return placed.select(*columns).unionByName(borders.select(*columns)).where(F.col("from_link") != F.col("to_link"))


def turning_counts(positions: DataFrame, period_s: float = DEFAULT_PERIOD_S) -> DataFrame:
    """Turns from each link into the next per period: their number, vehicles and share of all turns off that link.

    Stopped platoons count. The share is taken over the counted pairs, a handful of rows for each link and period.
    """
    period = (F.floor(F.col("t") / F.lit(float(period_s))) * F.lit(float(period_s))).cast("double")
    counted = (
        link_changes(positions)
        .groupBy(period.alias("hour_start"), "from_link", "to_link")
        .agg(F.count(F.lit(1)).alias("turns"), F.sum("dn").alias("vehicles"))
    )
    leaving = Window.partitionBy("hour_start", "from_link")
    return counted.withColumn("share", F.col("turns") / F.sum("turns").over(leaving))
