"""The next row of each platoon, found without a window over a whole platoon."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, order: str, value: str, out: str, chunk: float) -> DataFrame:
    """``rows`` plus ``out``: ``value`` in the next row of the same ``name`` by ``order``; null in its last row.

    Copies of a row (same ``name`` and ``order``) are left out. ``order`` is a number without nulls and ``value`` has none. Each
    platoon is dealt out in chunks of ``chunk`` units of ``order``; only the first and last row of
    each chunk meet again. ``chunk`` never changes the result.
    """
    in_chunk = Window.partitionBy("name", "_chunk").orderBy(order)
    placed = (
        rows.withColumn("_chunk", F.floor(F.col(order) / F.lit(float(chunk))))
        .withColumn("_before", F.lag(order).over(in_chunk))
        .where(F.col("_before").isNull() | (F.col("_before") != F.col(order)))
        .withColumn(out, F.lead(value).over(in_chunk))
    )
    by_order = Window.partitionBy("name").orderBy(order)
    borders = placed.where(F.col("_before").isNull() | F.col(out).isNull()).withColumn("_last", F.col(out).isNull())
    lasts = borders.withColumn(out, F.lead(value).over(by_order)).where("_last").drop("_last")
    return placed.where(F.col(out).isNotNull()).unionByName(lasts).drop("_chunk", "_before")
