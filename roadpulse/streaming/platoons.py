"""The live map: the latest known position of every platoon, kept current from the message stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.codec import decode_position, payload_text
from roadpulse.functions.measures import number_rank
from roadpulse.schemas import PLATOON_POSITION_SCHEMA, POSITION_COLUMNS
from roadpulse.sinks.tables import compact, first_per_key, read_latest
from roadpulse.sinks.writer import batch_writer
from roadpulse.streaming.outputs import STATS_TRIGGER, Trigger

PLATOON_KEYS = ("name",)


def latest_first() -> list[Column]:
    """Greatest simulated time first (NaN below numbers, null below NaN), then the record sent last."""
    return [number_rank("t").desc(), *[F.col(c).desc() for c in ("t", "sent_at", "partition", "offset")]]


def latest_positions(rows: DataFrame) -> DataFrame:
    """One row per platoon: all fields of its latest record, nulls included."""
    return first_per_key(rows, PLATOON_KEYS, latest_first())


def named_positions(records: DataFrame) -> DataFrame:
    """Decoded records that name a platoon, with the record's time and place on the topic."""
    decoded = records.select(
        decode_position(payload_text("value")).alias("record"), F.col("timestamp").alias("sent_at"), "partition", "offset"
    )
    fields = [F.col("record").getField(c).alias(c) for c in POSITION_COLUMNS]
    return decoded.select(*fields, "sent_at", "partition", "offset").where(F.col("name").isNotNull())


def start_platoon_positions(
    records: DataFrame,
    table: str,
    checkpoint: str,
    status: str | None = None,
    trigger: Trigger = STATS_TRIGGER,
    on_error: str = "raise",
    name: str | None = None,
) -> StreamingQuery:
    """Keep the latest position of every platoon current in ``table``.

    The stream holds no state: each micro-batch stores the latest row of each of its platoons, and reads pick
    the latest of those by the rows' own time. So the answer is the same for any split into batches,
    any order of arrival and any retried batch, and a late record never hides a newer position.
    """
    sink = batch_writer(table, "platoon_positions", status, on_error=on_error, prepare=latest_positions)
    writer = named_positions(records).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.queryName(name) if name else writer).trigger(**dict(trigger)).start()


def read_platoon_positions(spark: SparkSession, table: str) -> DataFrame:
    """The stored table: nine position fields and ``sent_at`` for each platoon."""
    rows = read_latest(spark, table, PLATOON_POSITION_SCHEMA, PLATOON_KEYS, latest_first())
    return rows.select(*POSITION_COLUMNS, "sent_at")


def compact_platoon_positions(spark: SparkSession, table: str) -> bool:
    """Fold the stored batches into one row per platoon, so that reads stay fast."""
    return compact(spark, table, PLATOON_POSITION_SCHEMA, PLATOON_KEYS, latest_first())
