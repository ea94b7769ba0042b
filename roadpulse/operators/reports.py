"""Read-side reports over stored statistics and raw rows, and the same answers from a log.

These answer the questions a traffic dashboard asks: the latest state of every link, the history
of one link, the overall mean speed per link, the earliest buckets, how many raw rows are stored
and what the newest one is.

Plan notes:

* "Latest per link" is ``row_number() == 1`` over ``partitionBy(link)``. Spark plans it with a
  ``WindowGroupLimit`` before and after the shuffle, so each task forwards one row per link
  rather than the link's whole history.
* Top-k reports (``first_windows``, ``newest_record``) are ``orderBy(...).limit(n)``, planned as
  ``TakeOrderedAndProject``: each task keeps its own best ``n`` and only those meet in the end.
* Mean-of-means reports keep every group at weight 1, as the stored tables hold one mean per
  group; they differ from a row-weighted mean on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.buckets import DEFAULT_WIDTH_S, time_bucket
from roadpulse.functions.measures import number_rank
from roadpulse.operators.aggregates import link_stats
from roadpulse.operators.filters import drop_storage_columns, link_filter, moving_only
from roadpulse.schemas import STEP_MEASURES, STEP_STATS_COLUMNS, WINDOW_STATS_COLUMNS

# DuckDB SQL of the latest stored per-step statistics of every link of a ``step_stats`` view.
LATEST_LINK_STATS_SQL = """
SELECT link, time AS last_time, vcount, vspeed, vmax, vmin
FROM step_stats
QUALIFY row_number() OVER (
    PARTITION BY link
    ORDER BY CASE WHEN time IS NULL THEN 0 WHEN CAST(time AS VARCHAR) LIKE '%nan' THEN 1 ELSE 2 END DESC, time DESC,
             doc_id DESC
) = 1
ORDER BY link NULLS FIRST
"""

# DuckDB SQL of the latest per-step statistics of every link, from a ``positions`` view.
LATEST_LINK_STATS_FROM_POSITIONS_SQL = """
WITH steps AS (
    SELECT t, link, count(*) AS vcount, avg(v) AS vspeed, max(v) AS vmax, min(v) AS vmin
    FROM positions
    WHERE v > 0 AND CAST(v AS VARCHAR) NOT LIKE '%nan'
    GROUP BY t, link
)
SELECT link, t AS last_time, vcount, vspeed, vmax, vmin
FROM steps
QUALIFY row_number() OVER (PARTITION BY link ORDER BY t DESC) = 1
ORDER BY link NULLS FIRST
"""

# DuckDB SQL of the stored history of link M4M5 in a ``step_stats`` view.
LINK_HISTORY_SQL = """
SELECT time, link, vcount, vspeed, vmax, vmin
FROM step_stats
WHERE link = 'M4M5'
ORDER BY time NULLS FIRST
"""

# DuckDB SQL of the sorted distinct non-null links of a ``step_stats`` view.
DISTINCT_LINKS_SQL = """
SELECT DISTINCT link FROM step_stats WHERE link IS NOT NULL ORDER BY link
"""

# DuckDB SQL of the unweighted mean of stored per-step means, per link.
OVERALL_SPEED_BY_STEP_SQL = """
SELECT link, avg(vspeed) AS avg_overall_speed FROM step_stats GROUP BY link
"""

# DuckDB SQL of the unweighted mean of stored per-bucket means, per link.
OVERALL_SPEED_BY_WINDOW_SQL = """
SELECT link, avg(avg_speed) AS avg_overall_speed FROM window_stats GROUP BY link
"""

# DuckDB SQL of the earliest 100 stored buckets of a ``window_stats`` view.
FIRST_WINDOWS_SQL = """
SELECT window_start, link, vcount, avg_speed, max_speed, min_speed
FROM window_stats
ORDER BY CASE WHEN window_start IS NULL THEN 0 WHEN CAST(window_start AS VARCHAR) LIKE '%nan' THEN 1 ELSE 2 END,
         window_start, link NULLS FIRST
LIMIT 100
"""

# DuckDB SQL of the number of stored raw rows.
RAW_COUNT_SQL = """
SELECT count(*) AS raw_data_count FROM raw_positions
"""

# DuckDB SQL of the stored raw row with the greatest storage id.
NEWEST_RECORD_SQL = """
SELECT doc_id, name, dn, orig, dest, t, link, x, s, v
FROM raw_positions
ORDER BY doc_id DESC
LIMIT 1
"""

# DuckDB SQL of the per-link means of step means and of bucket means, from a ``positions`` view.
OVERALL_SPEED_FROM_POSITIONS_SQL = """
WITH moving AS (SELECT * FROM positions WHERE v > 0 AND CAST(v AS VARCHAR) NOT LIKE '%nan'),
steps AS (SELECT link, avg(v) AS m FROM moving GROUP BY t, link),
buckets AS (SELECT link, avg(v) AS m FROM moving GROUP BY trunc(t / 30) * 30, link),
by_step AS (SELECT link, avg(m) AS by_step FROM steps GROUP BY link),
by_window AS (SELECT link, avg(m) AS by_window FROM buckets GROUP BY link)
SELECT by_step.link, by_step, by_window
FROM by_step JOIN by_window ON by_step.link IS NOT DISTINCT FROM by_window.link
"""


def latest_per_link(
    stats: DataFrame, time_col: str = "time", measures=STEP_MEASURES, tiebreak: str | None = None
) -> DataFrame:
    """For each link (null included), its row with the greatest time, ordered by link.

    Null and NaN times rank below every number (Spark alone would rank NaN highest). Among rows of
    one link and time, the one with the greatest ``tiebreak`` counts.
    """
    order = [number_rank(time_col).desc(), F.col(time_col).desc()]
    if tiebreak:
        order.append(F.col(tiebreak).desc_nulls_last())
    w = Window.partitionBy("link").orderBy(*order)
    return (
        stats.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("link", F.col(time_col).alias("last_time"), *measures)
        .orderBy(F.col("link").asc_nulls_first())
    )


def latest_link_stats(step_stats: DataFrame) -> DataFrame:
    """The answer to "what is the latest speed on each link?" from stored per-step statistics.

    A key that is stored twice counts with the row that has the greatest storage id.
    """
    return latest_per_link(step_stats, tiebreak="doc_id" if "doc_id" in step_stats.columns else None)


def latest_link_stats_from_positions(positions: DataFrame) -> DataFrame:
    """Latest per-step statistics of every link with moving traffic, straight from the log."""
    return latest_per_link(link_stats(positions))


def link_history(step_stats: DataFrame, link: str, strict: bool = False) -> DataFrame:
    """All stored rows of one link by ascending time, no limit.

    An unknown link gives no rows; with ``strict`` it raises ``LookupError`` instead (one
    ``limit(1)`` probe, not a count).
    """
    rows = drop_storage_columns(link_filter(step_stats, link)).select(*STEP_STATS_COLUMNS)
    if strict and rows.isEmpty():
        raise LookupError(f"link {link!r} not found")
    return rows.orderBy(F.col("time").asc_nulls_first())


def distinct_links(step_stats: DataFrame) -> DataFrame:
    """Sorted distinct non-null links found in the stored statistics."""
    return step_stats.select("link").where(F.col("link").isNotNull()).distinct().orderBy("link")


def overall_speed(stats: DataFrame, mean_col: str) -> DataFrame:
    """Per link (null included), the unweighted mean of stored group means."""
    return stats.groupBy("link").agg(F.avg(mean_col).alias("avg_overall_speed"))


def overall_speed_by_step(step_stats: DataFrame) -> DataFrame:
    return overall_speed(step_stats, "vspeed")


def overall_speed_by_window(window_stats: DataFrame) -> DataFrame:
    return overall_speed(window_stats, "avg_speed")


def overall_speed_from_positions(positions: DataFrame, width: float = DEFAULT_WIDTH_S) -> DataFrame:
    """Per link, the mean of step means (``by_step``) and of bucket means (``by_window``).

    One scan and a chain of shrinking aggregations, with no join: step sums and counts, then
    bucket totals (a bucket is a function of the step, so its mean is its sum over its count),
    then per link. Each group weighs 1 whatever its row count.
    """
    steps = moving_only(positions).groupBy("t", "link").agg(
        F.sum("v").alias("sv"), F.count(F.lit(1)).alias("n")
    )
    buckets = steps.groupBy(time_bucket(F.col("t"), width).alias("window_start"), "link").agg(
        F.sum("sv").alias("sv"),
        F.sum("n").alias("n"),
        F.sum(F.col("sv") / F.col("n")).alias("step_means"),
        F.count(F.lit(1)).alias("steps"),
    )
    return buckets.groupBy("link").agg(
        (F.sum("step_means") / F.sum("steps")).alias("by_step"),
        F.avg(F.col("sv") / F.col("n")).alias("by_window"),
    )


def first_windows(window_stats: DataFrame, n: int = 100) -> DataFrame:
    """The earliest ``n`` buckets by (window_start, link); null first, NaN before numbers."""
    return (
        drop_storage_columns(window_stats)
        .select(*WINDOW_STATS_COLUMNS)
        .orderBy(
            number_rank("window_start").asc(),
            F.col("window_start").asc(),
            F.col("link").asc_nulls_first(),
        )
        .limit(int(n))
    )


def raw_count(raw: DataFrame) -> DataFrame:
    """One row: the exact number of stored raw rows, 0 when there are none."""
    return raw.agg(F.count(F.lit(1)).alias("raw_data_count"))


def peek_one(table: DataFrame) -> DataFrame:
    """Any one row of a collection, all columns as stored; no row when it is empty."""
    return table.limit(1)


def newest_record(raw: DataFrame, order_col: str = "doc_id") -> DataFrame:
    """The stored row with the greatest storage id (ids begin with the write second)."""
    return raw.orderBy(F.col(order_col).desc_nulls_last()).limit(1)
