"""Per-batch write status of stored stream outputs.

Each outcome of a (collection, batch) is one small file, ``<location>/collection=<c>/batch_id=<n>/<k>.json``, written
without a Spark job. Reads keep the last outcome of every batch; nothing is ever deleted.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.sinks.files import create_file, names_in
from roadpulse.sources.stored import stored_table_scan

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("collection", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("ok", T.BooleanType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)


def record_status(
    spark: SparkSession, location: str, collection: str, batch_id: int, ok: bool, error: str | None = None
) -> None:
    """Store the outcome of one batch of one collection, replacing an earlier outcome."""
    folder = f"{location.rstrip('/')}/collection={collection}/batch_id={int(batch_id)}"
    outcome = {"ok": bool(ok), "error": None if ok else (error or "unknown error")}
    attempt = len(names_in(spark, folder))
    while not create_file(spark, f"{folder}/{attempt}.json", json.dumps(outcome | {"attempt": attempt})):
        attempt += 1


def read_status(spark: SparkSession, location: str) -> DataFrame:
    """One row per (collection, batch_id): ok, and the error text when not ok."""
    stored = T.StructType([*STATUS_SCHEMA.fields, T.StructField("attempt", T.LongType(), True)])
    last = Window.partitionBy("collection", "batch_id").orderBy(F.col("attempt").desc())
    rows = stored_table_scan(spark, location, stored, fmt="json").withColumn("_place", F.row_number().over(last))
    return rows.where(F.col("_place") == 1).select(*STATUS_SCHEMA.names)
