"""Forecasts of trip times at departure, from trips that have arrived by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.trips import ARRIVED_LABEL, on_road

#: Arrived trips whose mean time is the forecast.
DEFAULT_MEMORY = 15


def completed_trips(positions: DataFrame) -> DataFrame:
    """``name, orig, dest, departure, arrival`` of each platoon that reached its destination.

    A trip departs with the platoon's first row on a road link and arrives with its first later row labelled arrived.
    """
    rows = positions.where(F.col("t").isNotNull() & ~F.isnan("t"))
    departures = rows.where(on_road()).groupBy("name").agg(F.min(F.struct("t", "orig", "dest")).alias("first"))
    arrivals = rows.where(F.col("link") == ARRIVED_LABEL).select("name", "t").distinct()
    trips = departures.join(arrivals, "name").where(F.col("t") > F.col("first.t"))
    return trips.groupBy("name", "first").agg(F.min("t").alias("arrival")).select(
        "name", "first.orig", "first.dest", F.col("first.t").alias("departure"), "arrival"
    )


def trip_time_forecast(positions: DataFrame, memory: int = DEFAULT_MEMORY) -> DataFrame:
    """``name, orig, dest, departure, actual_time, predicted_time`` of completed trips.

    The forecast is the mean time of the last ``memory`` trips between the same places that arrived before the
    departure. Trips without such a trip are left out. Nothing that happens from the departure on changes a forecast.
    """
    trips = completed_trips(positions).withColumn("actual_time", F.col("arrival") - F.col("departure"))
    pair = Window.partitionBy("orig", "dest")
    recent = pair.orderBy("arrival", "name").rowsBetween(1 - memory, 0)
    arrived = trips.withColumn("mean_time", F.avg("actual_time").over(recent))
    # Arrivals and departures in order of time; at equal times departures come first and do not see the arrival.
    event = F.inline(
        F.array(
            F.struct(F.col("departure").alias("at"), F.lit(0).alias("arrives"), F.lit(None).cast("double").alias("known")),
            F.struct(F.col("arrival").alias("at"), F.lit(1).alias("arrives"), F.col("mean_time").alias("known")),
        )
    )
    by_time = pair.orderBy("at", "arrives", F.when(F.col("arrives") == 1, F.col("name")))
    events = arrived.select("name", "orig", "dest", "departure", "actual_time", event)
    forecast = events.withColumn("predicted_time", F.last("known", ignorenulls=True).over(by_time))
    return forecast.where("arrives = 0 AND predicted_time IS NOT NULL").select(
        "name", "orig", "dest", "departure", "actual_time", "predicted_time"
    )
