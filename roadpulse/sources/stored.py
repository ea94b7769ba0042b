"""Reads of stored collections (raw rows, per-step and per-bucket statistics).

A collection that has never been written reads as an empty frame with its declared schema,
so counts over it give 0 rather than an error.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def stored_table_scan(
    spark: SparkSession,
    location: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a stored collection; with ``schema``, missing columns read as null.

    ``fmt`` and ``options`` select another connector (for instance a document database).
    """
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(location)
    except AnalysisException as err:
        if schema is not None and _is_missing_path(err):
            return empty_frame(spark, schema)
        raise


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else None
    return name in {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"} or "Path does not exist" in str(err)
