"""Consecutive numbering of rows in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead:

1. sort globally (range partitioning, so each task holds one slice of the order) and tag each
   row with ``monotonically_increasing_id``, whose upper bits are the partition index and whose
   lower 33 bits are the row's place inside its partition;
2. pin that result with a reliable ``checkpoint()`` (in ``spark.checkpoint.dir``), so a retried
   task or a lost executor cannot renumber rows;
3. count rows per partition: a table with one row per partition, whose size is bounded by the
   partition count, not by the data;
4. turn the counts into start offsets and broadcast them back: seq = start + place.

The sort key should be fine-grained (for instance time step then platoon), so the range
partitioner can split a heavy time step across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PLACE_BITS = 33


def with_sequence(rows: DataFrame, order: Sequence[Column | str], out: str = "seq") -> DataFrame:
    """``rows`` plus ``out``: 0, 1, 2, ... in the order of ``order`` (ties in any order)."""
    tagged = rows.orderBy(*order).withColumn("_row", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_row"), _PLACE_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of ``tagged``: the window and the broadcast are bounded by it.
    starts = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    place = F.col("_row").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return (
        tagged.join(F.broadcast(starts), part == F.col("_part"))
        .withColumn(out, (F.col("_start") + place).cast("bigint"))
        .drop("_row", "_part", "_start")
    )


def dense_steps(values: DataFrame, column: str, out: str = "step") -> DataFrame:
    """Distinct non-null values of ``column`` with their 0-based ascending dense rank.

    NaN, when present, is one value and ranks last.
    """
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    return with_sequence(distinct, [F.col(column).asc()], out)
