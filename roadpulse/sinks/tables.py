"""Exactly-once table sinks on plain Parquet: append and keyed upsert.

Every write of a batch goes to a folder of its own, ``<table>/data/batch_id=<n>/attempt=<a>/``, and becomes
part of the table by an entry in its manifest (``roadpulse.sinks.manifest``). Reads see only the newest
attempt of each batch of a writer, so a batch retried after a failure, or a micro-batch replayed from a
streaming checkpoint, replaces its earlier attempt instead of adding to it.

* An **append** table reads as its base plus every batch, without a shuffle.
* An **upsert** table reads, for each key, the row written last, so a rebuild replaces what a stream wrote
  before it and gives way to what comes later. Update-mode streams emit running totals, so the newest row
  replaces the stored one; values are never added together. Null and NaN key parts match themselves.
* A table of **latest** rows reads, for each key, the row that its own columns rank first (such as an event
  time), whatever the order in which it was written.

Keyed reads resolve keys with ``row_number`` over ``partitionBy(keys)``: one shuffle on the key, with a
``WindowGroupLimit`` pre-filter on the map side. ``compact`` folds base and batches into a new base when
the number of batches grows; later reads never open the folded ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.operators.merge import newest_per_key
from roadpulse.sinks.manifest import Base, Entry, commit, current_base, entries, new_entry, switch_base
from roadpulse.sources.stored import empty_frame

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
BASE_BATCH = -1


def new_writer() -> str:
    """A writer of its own, for a rebuild that no stream's batches should replace or be replaced by."""
    return uuid.uuid4().hex


def _attempt_folder(table: str, batch: int, attempt: str) -> str:
    return f"{table}/data/{BATCH_COLUMN}={batch}/{ATTEMPT_COLUMN}={attempt}"


def write_batch(
    rows: DataFrame,
    location: str,
    batch_id: int,
    options: Mapping[str, str] | None = None,
    writer: str = "",
) -> None:
    """Store one batch; on read it supersedes earlier attempts of the same batch and ``writer``.

    Each writer numbers its batches in rising order.
    """
    table, spark = location.rstrip("/"), rows.sparkSession
    entry = new_entry(spark, table, batch_id, writer)
    rows.write.mode("errorifexists").options(**dict(options or {})).parquet(_attempt_folder(table, entry.batch, entry.attempt))
    commit(spark, table, entry)


def _rows(spark: SparkSession, table: str, schema: T.StructType, base: Base, live: Sequence[Entry]) -> DataFrame:
    """The rows of a base and of batches, with batch and attempt; only their folders are opened."""
    stored = T.StructType(
        [
            *schema.fields,
            T.StructField(BATCH_COLUMN, T.LongType(), True),
            T.StructField(ATTEMPT_COLUMN, T.StringType(), True),
        ]
    )
    folders = [_attempt_folder(table, e.batch, e.attempt) for e in live]
    if base.attempt:
        folders.append(_attempt_folder(table, BASE_BATCH, base.attempt))
    if not folders:
        return empty_frame(spark, stored)
    return spark.read.schema(stored).option("basePath", f"{table}/data").parquet(*folders)


def _table(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    table = location.rstrip("/")
    base = current_base(spark, table)
    return _rows(spark, table, schema, base, entries(spark, table, base))


def read_batches(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Every stored row of the newest attempt of each batch, with its ``batch_id``."""
    return _table(spark, location, schema).select(*schema.names, BATCH_COLUMN)


def read_last_batch(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """The rows of the batch written last (for outputs that rewrite their whole result)."""
    table = location.rstrip("/")
    live = entries(spark, table, current_base(spark, table))
    return _rows(spark, table, schema, Base(), live[-1:]).select(*schema.names)


def _with_base(batches: DataFrame, schema: T.StructType, base: DataFrame | None) -> DataFrame:
    """``base`` holds rows stored elsewhere before; they rank below all others."""
    if base is None:
        return batches
    return base.select(*schema.names).withColumn(ATTEMPT_COLUMN, F.lit("")).unionByName(batches)


def read_appended(
    spark: SparkSession, location: str, schema: T.StructType, base: DataFrame | None = None
) -> DataFrame:
    """An append table: base rows plus every batch, no key, no deduplication."""
    batches = _table(spark, location, schema).select(*schema.names, ATTEMPT_COLUMN)
    return _with_base(batches, schema, base).select(*schema.names)


def read_upserted(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    keys: Sequence[str],
    base: DataFrame | None = None,
) -> DataFrame:
    """An upsert table: one row per key, the newest written."""
    batches = _table(spark, location, schema).select(*schema.names, ATTEMPT_COLUMN)
    return newest_per_key(_with_base(batches, schema, base), keys, ATTEMPT_COLUMN).select(*schema.names)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """For each key, the row that comes first in ``order``."""
    ranked = rows.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("_place") == 1).drop("_place")


def read_latest(
    spark: SparkSession, location: str, schema: T.StructType, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """A table of latest rows: one row per key, the first in ``order``, however and whenever it was written."""
    return first_per_key(_table(spark, location, schema).select(*schema.names), keys, order)


def _start_from(spark: SparkSession, table: str, rows: DataFrame, old: Base, folded: Sequence[Entry], last: Mapping[str, int]) -> bool:
    """Write ``rows`` as a new base, read it back, and switch to it if it holds the same rows."""
    # The name sorts below every batch, so one that was on its way in the meantime still replaces base rows.
    attempt = f"b{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(_attempt_folder(table, BASE_BATCH, attempt))
    if not same_rows(rows, _rows(spark, table, rows.schema, Base(attempt=attempt), []).select(*rows.columns)):
        return False
    switch_base(spark, table, old, folded, attempt, last)
    return True


def compact(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    keys: Sequence[str] | None = None,
    order: Sequence[Column] | None = None,
) -> bool:
    """Fold base and batches of a table into one new base; later reads skip what was folded.

    ``keys`` and ``order`` are those that the table is read with. The rows are compared, repeats
    included, before the switch; if they differ, the table stays as it is and the answer is false.
    """
    table = location.rstrip("/")
    base = current_base(spark, table)
    live = entries(spark, table, base)
    if not live:
        return True
    rows = _rows(spark, table, schema, base, live)
    if keys and order:
        rows = first_per_key(rows, keys, order)
    elif keys:
        rows = newest_per_key(rows, keys, ATTEMPT_COLUMN)
    return _start_from(spark, table, rows.select(*schema.names), base, live, {})


def adopt(rows: DataFrame, location: str, last: Mapping[str, int] | None = None) -> bool:
    """Start a new table with ``rows`` as its base; ``last`` gives the newest batch in them of each writer.

    False, and no table, if the base does not read back as the same rows.
    """
    spark, table = rows.sparkSession, location.rstrip("/")
    return _start_from(spark, table, rows, current_base(spark, table), [], last or {})


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often; null equals null and NaN equals NaN."""
    sides = a.withColumn("_side", F.lit(1)).unionByName(b.withColumn("_side", F.lit(-1)))
    return sides.groupBy(*a.columns).agg(F.sum("_side").alias("_more")).where(F.col("_more") != 0).isEmpty()


def with_storage_id(rows: DataFrame, batch_id: int, written_at_s: int, id_col: str = "doc_id") -> DataFrame:
    """Prefix each row with a unique storage id, ordered by write time.

    The id is 32 lower-case hex digits: the write second (8), the batch number (8) and the row's
    ``monotonically_increasing_id`` (16), which is unique within the batch without a shuffle.
    Ids compare as text in write order across batches.
    """
    prefix = f"{int(written_at_s) & 0xFFFFFFFF:08x}{int(batch_id) & 0xFFFFFFFF:08x}"
    row_hex = F.lower(F.lpad(F.hex(F.monotonically_increasing_id()), 16, "0"))
    return rows.select(F.concat(F.lit(prefix), row_hex).alias(id_col), *rows.columns)
