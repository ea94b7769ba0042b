"""Tumbling time buckets on the simulated clock.

``t`` is seconds since the run began, a plain double, so buckets are arithmetic rather than
``F.window`` on a timestamp: the bucket start is ``width * trunc(t / width)``. Truncation is
toward zero, so ``t = -5`` lands in bucket 0 and ``t = -31`` in bucket -30. ``try_cast`` makes
NaN (and values beyond the 64-bit range) give null instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_WIDTH_S = 30.0


def time_bucket(t: Column | str = "t", width: float = DEFAULT_WIDTH_S) -> Column:
    """Start of the ``width``-second bucket holding ``t``, as a double; null for null or NaN."""
    col = F.col(t) if isinstance(t, str) else t
    w = float(width)
    if w <= 0:
        raise ValueError("bucket width must be positive")
    return ((col / F.lit(w)).try_cast("bigint") * F.lit(w)).cast("double")
