"""Row filters and projections over positions and stored statistics.

Every filter is a plain Catalyst predicate, so on a Parquet scan it is pushed into the reader
(``PushedFilters``) and row groups whose min/max statistics exclude it are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.buckets import time_bucket
from roadpulse.functions.predicates import equals_exactly, is_moving

# Storage-only columns that reports never return.
STORAGE_COLUMNS: tuple[str, ...] = ("doc_id", "batch_id")

# DuckDB SQL of the moving-rows filter over a ``positions`` view.
MOVING_ONLY_SQL = """
SELECT name, dn, orig, dest, t, link, x, s, v
FROM positions
WHERE v > 0 AND CAST(v AS VARCHAR) NOT LIKE '%nan'
"""

# DuckDB SQL of the 30-second bucket of every row over a ``positions`` view.
TIME_BUCKET_SQL = """
SELECT name, dn, orig, dest, t, link, x, s, v,
       CASE WHEN CAST(t AS VARCHAR) LIKE '%nan' THEN NULL ELSE trunc(t / 30) * 30 END AS window_start
FROM positions
"""

# DuckDB SQL of the trajectory-log scan over a ``positions`` view.
POSITIONS_SCAN_SQL = """
SELECT name, dn, orig, dest, t, link, x, s, v
FROM positions
"""

# DuckDB SQL of the rows of step t = 7200 over a ``positions`` view.
SNAPSHOT_AT_SQL = """
SELECT name, dn, orig, dest, t, link, x, s, v
FROM positions
WHERE t = 7200.0
"""


def moving_only(positions: DataFrame, v: str = "v") -> DataFrame:
    """Rows whose speed is a number above zero; null, NaN, 0 and negative speeds drop out."""
    return positions.where(is_moving(v))


def snapshot_at(positions: DataFrame, t0: float, t: str = "t") -> DataFrame:
    """Rows of one time step, by exact equality of ``t``; null never matches."""
    return positions.where(equals_exactly(t, float(t0)))


def link_filter(table: DataFrame, link: str, column: str = "link") -> DataFrame:
    """Rows of one link, by exact string match (case, white space and Unicode matter)."""
    return table.where(equals_exactly(column, link))


def drop_storage_columns(table: DataFrame) -> DataFrame:
    """Remove storage ids and batch numbers from a stored table."""
    return table.drop(*[c for c in STORAGE_COLUMNS if c in table.columns])


def rename_columns(table: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename output columns, e.g. ``{"t": "time"}``."""
    return table.withColumnsRenamed(mapping)


def with_time_bucket(positions: DataFrame, width: float = 30.0, t: str = "t", out: str = "window_start") -> DataFrame:
    """Add the start of each row's tumbling bucket; all rows kept."""
    return positions.withColumn(out, time_bucket(F.col(t), width))
