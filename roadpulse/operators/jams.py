"""Traffic jams: slow spots that hang together in time and over neighbouring links.

No table lists the road network, so neighbours are learned from the platoons: two links are neighbours
if some platoon goes from one straight to the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.buckets import DEFAULT_WIDTH_S, time_bucket
from roadpulse.operators.components import connected_components
from roadpulse.operators.trips import on_road
from roadpulse.operators.turns import link_changes

DEFAULT_FRACTION = 0.5


def cell_visits(positions: DataFrame, width: float = DEFAULT_WIDTH_S) -> DataFrame:
    """One row per link, bucket and platoon: sum and number of its speeds, copies of a row counted once.

    NaN, null and negative speeds are left out of both; 0 counts.
    """
    measured = F.when(~F.isnan("v") & (F.col("v") >= 0), F.col("v"))
    return (
        positions.where(on_road() & F.col("t").isNotNull() & ~F.isnan("t"))
        .select("link", time_bucket("t", width).alias("bucket"), "name", "t", measured.alias("v"))
        .distinct()
        .groupBy("link", "bucket", "name")
        .agg(F.sum("v").alias("v_sum"), F.count("v").alias("v_count"))
    )


def slow_cells(visits: DataFrame, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """``link, bucket`` of the cells whose mean speed is below ``fraction`` of the link's mean speed."""
    totals = [F.sum("v_sum").alias("v_sum"), F.sum("v_count").alias("v_count")]
    cells = visits.groupBy("link", "bucket").agg(*totals)
    links = cells.groupBy("link").agg(*totals).select("link", (F.col("v_sum") / F.nullif("v_count", F.lit(0))).alias("usual"))
    mean = F.col("v_sum") / F.nullif("v_count", F.lit(0))
    return cells.join(links, "link").where(mean < F.lit(float(fraction)) * F.col("usual")).select("link", "bucket")


def slow_runs(cells: DataFrame, width: float = DEFAULT_WIDTH_S) -> DataFrame:
    """The cells with ``run``: the first bucket of the unbroken run of slow buckets on the link, and its ``run_id``."""
    by_bucket = Window.partitionBy("link").orderBy("bucket")
    follows = F.lag("bucket").over(by_bucket) == F.col("bucket") - F.lit(float(width))
    started = cells.withColumn("start", F.when(F.coalesce(follows, F.lit(False)), None).otherwise(F.col("bucket")))
    placed = started.withColumn("run", F.last("start", ignorenulls=True).over(by_bucket)).drop("start")
    # Ids are stable only once they are stored.
    runs = placed.groupBy("link", "run").agg(F.count(F.lit(1)).alias("cells"), F.max("bucket").alias("run_end"))
    runs = runs.withColumn("run_id", F.monotonically_increasing_id()).checkpoint()
    return placed.join(runs, ["link", "run"])


def traffic_jams(
    positions: DataFrame, width: float = DEFAULT_WIDTH_S, fraction: float = DEFAULT_FRACTION
) -> DataFrame:
    """One row per jam: start, the smallest link at the start, end, links, slow cells and platoons in them.

    Runs of slow buckets on one link are folded first, so the graph has a node per run however long
    a jam lasts, and an edge where runs of neighbouring links share a bucket. Edges come from equality
    joins on (link, bucket), so their number grows with the slow cells and not with pairs of runs.
    """
    visits = cell_visits(positions, width)
    cells = slow_runs(slow_cells(visits, fraction), width).checkpoint()
    pairs = link_changes(positions).select(F.col("from_link").alias("link"), F.col("to_link").alias("next_link")).distinct()
    beside = cells.select(F.col("link").alias("next_link"), "bucket", F.col("run_id").alias("next_id"))
    edges = cells.join(pairs, "link").join(beside, ["next_link", "bucket"]).select("run_id", "next_id").distinct()
    joined = connected_components(edges, "run_id", "next_id")
    jams = (
        cells.join(joined, F.col("run_id") == F.col("node"), "left")
        .select("link", "bucket", F.coalesce("root", "run_id").alias("jam"))
        .checkpoint()
    )
    extent = jams.groupBy("jam").agg(
        F.min("bucket").alias("start_t"),
        (F.max("bucket") + F.lit(float(width))).alias("end_t"),
        F.count(F.lit(1)).alias("cells"),
    )
    links = jams.groupBy("jam", "link").agg(F.min("bucket").alias("since"))
    reached = links.join(extent.select("jam", "start_t"), "jam").groupBy("jam").agg(
        F.count(F.lit(1)).alias("links"),
        F.min(F.when(F.col("since") == F.col("start_t"), F.col("link"))).alias("first_link"),
    )
    platoons = (
        visits.join(jams, ["link", "bucket"]).select("jam", "name").distinct()
        .groupBy("jam").agg(F.count("name").alias("platoons"))
    )
    return (
        extent.join(reached, "jam").join(platoons, "jam")
        .select("start_t", "first_link", "end_t", "links", "cells", "platoons")
    )
