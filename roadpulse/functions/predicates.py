"""Row predicates shared by batch and streaming plans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_moving(v: Column | str = "v") -> Column:
    """Speed is a number above zero.

    Spark orders NaN above every number, so ``NaN > 0`` is true; NaN is excluded explicitly.
    Null gives null, which a filter drops and ``count_if`` does not count.
    """
    col = F.col(v) if isinstance(v, str) else v
    return (col > F.lit(0.0)) & ~F.isnan(col)


def equals_exactly(column: str, value) -> Column:
    """Exact match of a column with a literal; a null column never matches."""
    return F.col(column) == F.lit(value)
