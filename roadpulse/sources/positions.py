"""Trajectory-log scan.

A finished trajectory log is read under the declared nine-field schema. A column missing from
the files reads as null; other stored columns are pruned away by the scan itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.schemas import POSITION_COLUMNS, POSITION_SCHEMA


def positions_scan(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Load a trajectory log (one row per platoon and time step) with no schema inference."""
    return spark.read.schema(POSITION_SCHEMA).format(fmt).load(location).select(*POSITION_COLUMNS)
