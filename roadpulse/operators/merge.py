"""Keyed merge: newest row per key across stored rows and update batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASE_VERSION = -1

# DuckDB SQL of merging ``stats_batches`` into ``step_stats`` by (time, link).
UPSERT_STATS_BATCHES_SQL = """
WITH updates AS (
    SELECT time, link, vcount, vspeed, vmax, vmin
    FROM stats_batches
    QUALIFY row_number() OVER (PARTITION BY time, link ORDER BY batch_id DESC) = 1
),
stored AS (
    SELECT time, link, vcount, vspeed, vmax, vmin
    FROM step_stats
    QUALIFY row_number() OVER (PARTITION BY time, link ORDER BY doc_id DESC) = 1
)
SELECT time, link, vcount, vspeed, vmax, vmin FROM updates
UNION ALL
SELECT s.time, s.link, s.vcount, s.vspeed, s.vmax, s.vmin
FROM stored s
WHERE NOT EXISTS (
    SELECT 1 FROM stats_batches b
    WHERE b.time IS NOT DISTINCT FROM s.time AND b.link IS NOT DISTINCT FROM s.link
)
"""


def newest_per_key(rows: DataFrame, keys: Sequence[str], version: str, tiebreak: str | None = None) -> DataFrame:
    """For each key, the row with the greatest ``version`` (then the greatest ``tiebreak``).

    Rows tied on both must be identical, as the rows of one retried batch are.

    ``row_number() == 1`` over ``partitionBy(keys)``: one shuffle on the key, with a
    ``WindowGroupLimit`` on the map side that forwards one row per key and task. Null key parts
    group together and NaN equals NaN, so such keys match themselves.
    """
    order = [F.col(version).desc()] + ([F.col(tiebreak).desc_nulls_last()] if tiebreak else [])
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_newest", F.row_number().over(w)).where(F.col("_newest") == 1).drop("_newest")


def merge_updates(
    stored: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    version: str = "batch_id",
    stored_order: str | None = None,
) -> DataFrame:
    """Replace stored rows by the newest update of their key; insert keys that are new.

    Updates carry running totals, so a row is replaced whole and values are never added. Keys
    only in ``stored`` keep their row; should the store hold a key twice, the row with the
    greatest ``stored_order`` (such as the storage id) is kept. Applying the same batch twice
    changes nothing.
    """
    tie = "_stored_order"
    base = stored.select(
        *columns,
        F.lit(BASE_VERSION).cast("bigint").alias(version),
        (F.col(stored_order) if stored_order else F.lit(None)).cast("string").alias(tie),
    )
    newer = updates.select(*columns, F.col(version).cast("bigint").alias(version), F.lit(None).cast("string").alias(tie))
    return newest_per_key(base.unionByName(newer), keys, version, tie).select(*columns)
