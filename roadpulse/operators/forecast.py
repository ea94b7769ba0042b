"""Forecasts of link speeds that learn only from the past.

For each link, several simple forecasts compete: blends of the speed of the last window with the mean of
the windows before. For each new window, the blend with the smallest error so far on that link is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.filters import moving_only

DEFAULT_WINDOW_S = 300.0
DEFAULT_START_S = 10800.0
# How many earlier windows the mean covers, and the shares of the last window in a blend with it.
MEMORIES = (6, 24)
SHARES = (0.0, 0.15, 0.3, 0.5, 0.75)


def speed_forecast(
    positions: DataFrame, window_s: float = DEFAULT_WINDOW_S, start_s: float = DEFAULT_START_S
) -> DataFrame:
    """``window_start, link, actual_speed, predicted_speed, naive_speed`` for each link and window from ``start_s`` on.

    Speeds are means over moving platoons. A window is forecast if the link has traffic in it and in an earlier
    one; ``naive_speed`` repeats the link's last known mean. Rows from the window on never affect its forecast.
    All windows of time run over one row per link and window, after an aggregation that is combined map-side.
    """
    start = (F.floor(F.col("t") / F.lit(float(window_s))) * F.lit(float(window_s))).cast("double")
    means = moving_only(positions).groupBy(start.alias("window_start"), "link").agg(F.avg("v").alias("actual_speed"))
    by_time = Window.partitionBy("link").orderBy("window_start")
    past = by_time.rowsBetween(Window.unboundedPreceding, -1)
    known = means.withColumn("naive_speed", F.lag("actual_speed").over(by_time)).withColumns(
        {f"mean_{n}": F.avg("actual_speed").over(by_time.rowsBetween(-n, -1)) for n in MEMORIES}
    )
    guesses = [F.col("naive_speed")] + [
        F.lit(share) * F.col("naive_speed") + F.lit(1.0 - share) * F.col(f"mean_{n}") for n in MEMORIES for share in SHARES
    ]
    guessed = known.withColumns({f"guess_{i}": guess for i, guess in enumerate(guesses)})
    scored = guessed.withColumns(
        {f"error_{i}": F.sum(F.abs(F.col(f"guess_{i}") - F.col("actual_speed"))).over(past) for i in range(len(guesses))}
    )
    # Least error first; before any error is known, the longest memory speaks.
    ranked = [F.struct(F.coalesce(f"error_{i}", F.lit(0.0)), F.lit(-i), F.col(f"guess_{i}").alias("speed")) for i in range(len(guesses))]
    return scored.where((F.col("window_start") >= float(start_s)) & F.col("naive_speed").isNotNull()).select(
        "window_start", "link", "actual_speed", F.least(*ranked)["speed"].alias("predicted_speed"), "naive_speed"
    )


def forecast_error(forecast: DataFrame) -> DataFrame:
    """One row: number of forecasts, their mean absolute error, and that of the naive forecast."""
    return forecast.agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(F.abs(F.col("predicted_speed") - F.col("actual_speed"))).alias("mean_error"),
        F.avg(F.abs(F.col("naive_speed") - F.col("actual_speed"))).alias("naive_error"),
    )
