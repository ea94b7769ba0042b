"""Trip times of platoons and their summary per origin-destination pair.

A platoon waits under the status label ``queued_at_origin`` until it enters the network, moves
over road links, and is labelled ``arrived`` after its last link. Its departure is the first
step it is seen on a road link, its arrival the first step it is seen arrived; the wait is the
time from its first row to its departure.

Only smallest and largest times are taken, so a row exported twice changes nothing, and each
report is one aggregation whose partial form runs before the shuffle: a platoon or an
origin-destination pair with a large share of the rows is folded map-side to one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Status labels the trajectory log puts in ``link`` instead of a road link name.
QUEUED_LABEL = "queued_at_origin"
ARRIVED_LABEL = "arrived"

# DuckDB SQL of one row per platoon from a ``positions`` view.
TRIP_SUMMARY_SQL = """
WITH rows AS (
    SELECT * FROM positions WHERE t IS NOT NULL AND CAST(t AS VARCHAR) NOT LIKE '%nan'
),
trips AS (
    SELECT name, min(orig) AS orig, min(dest) AS dest, max(dn) AS dn, min(t) AS first_t,
           min(CASE WHEN link IS NOT NULL AND link NOT IN ('queued_at_origin', 'arrived') THEN t END)
               AS departure_t,
           max(CASE WHEN link IS NOT NULL AND link NOT IN ('queued_at_origin', 'arrived') THEN t END)
               AS last_on_road_t,
           min(CASE WHEN link = 'arrived' THEN t END) AS arrival_t
    FROM rows
    GROUP BY name
)
SELECT name, orig, dest, dn, first_t, departure_t, last_on_road_t, arrival_t,
       departure_t - first_t AS wait_s, arrival_t - departure_t AS trip_time_s
FROM trips
"""

# DuckDB SQL of trip counts and times per origin-destination pair, over the trips above.
OD_TRIP_STATS_SQL = f"""
WITH trips AS ({TRIP_SUMMARY_SQL})
SELECT orig, dest, count(*) AS trips, count(arrival_t) AS arrived, sum(dn) AS vehicles,
       avg(trip_time_s) AS mean_trip_time_s, min(trip_time_s) AS min_trip_time_s,
       max(trip_time_s) AS max_trip_time_s, avg(wait_s) AS mean_wait_s
FROM trips
GROUP BY orig, dest
"""


def on_road(link: str = "link"):
    return F.col(link).isNotNull() & ~F.col(link).isin(QUEUED_LABEL, ARRIVED_LABEL)


def trip_summary(positions: DataFrame) -> DataFrame:
    """One row per platoon: origin, destination, size, first time seen, departure (first step on
    a road link), last step on a road link, arrival (first step labelled arrived), wait before
    departure and trip time from departure to arrival.

    Departure, arrival and the times built on them are null when the log does not hold them (a
    platoon that never left its origin, or was still en route when the run ended). Rows with a
    null or NaN time are left out; origin and destination are the smallest seen for the platoon.
    """
    rows = positions.where(F.col("t").isNotNull() & ~F.isnan("t"))
    # Texts as keys and only numbers as measures let the first step hash its rows, not sort them.
    parts = rows.groupBy("name", "orig", "dest").agg(
        F.max("dn").alias("dn"),
        F.min("t").alias("first_t"),
        F.min(F.when(on_road(), F.col("t"))).alias("departure_t"),
        F.max(F.when(on_road(), F.col("t"))).alias("last_on_road_t"),
        F.min(F.when(F.col("link") == ARRIVED_LABEL, F.col("t"))).alias("arrival_t"),
    )
    trips = parts.groupBy("name").agg(
        F.min("orig").alias("orig"),
        F.min("dest").alias("dest"),
        F.max("dn").alias("dn"),
        F.min("first_t").alias("first_t"),
        F.min("departure_t").alias("departure_t"),
        F.max("last_on_road_t").alias("last_on_road_t"),
        F.min("arrival_t").alias("arrival_t"),
    )
    return trips.select(
        "*",
        (F.col("departure_t") - F.col("first_t")).alias("wait_s"),
        (F.col("arrival_t") - F.col("departure_t")).alias("trip_time_s"),
    )


def od_trip_stats(trips: DataFrame) -> DataFrame:
    """Per origin-destination pair: platoons, platoons that arrived, vehicles (sum of platoon
    sizes), and the mean, smallest and largest trip time of arrived platoons and the mean wait."""
    return trips.groupBy("orig", "dest").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("arrival_t").alias("arrived"),
        F.sum("dn").alias("vehicles"),
        F.avg("trip_time_s").alias("mean_trip_time_s"),
        F.min("trip_time_s").alias("min_trip_time_s"),
        F.max("trip_time_s").alias("max_trip_time_s"),
        F.avg("wait_s").alias("mean_wait_s"),
    )
