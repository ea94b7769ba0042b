"""Speed measures of a group and ordering keys for doubles that may be null or NaN."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def speed_measures(v: str, names: Sequence[str]) -> list[Column]:
    """Row count, mean, maximum and minimum of ``v`` under the given output names.

    The count is of rows (``count(*)``), not of distinct platoons or of vehicles. ``avg`` skips
    nulls and a NaN makes it NaN; ``max`` ranks NaN above every number. All four are
    declarative aggregates, so Spark plans a partial aggregate before the shuffle.
    """
    count_name, mean_name, max_name, min_name = names
    return [
        F.count(F.lit(1)).alias(count_name),
        F.avg(v).alias(mean_name),
        F.max(v).alias(max_name),
        F.min(v).alias(min_name),
    ]


def number_rank(c: Column | str) -> Column:
    """0 for null, 1 for NaN, 2 for a number: sorts null first, then NaN, then numbers."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull(), F.lit(0)).when(F.isnan(col), F.lit(1)).otherwise(F.lit(2))
