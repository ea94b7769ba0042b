"""Structured Streaming outputs over a stream of topic records.

Each output decodes the record stream by itself (streaming queries do not share a subplan),
keeps its own checkpoint, and stores every micro-batch through the exactly-once batch writer
of ``roadpulse.sinks``:

* ``start_raw_ingest``: stateless append of every decoded record (5-second trigger);
* ``start_link_stats``: per-step statistics, update mode, keyed upsert by (time, link)
  (5-second trigger);
* ``start_window_stats``: per-bucket statistics, update mode, keyed upsert by
  (window_start, link) (10-second trigger);
* ``start_stats_console``: the whole per-step table on every trigger, complete mode, shown 20
  rows at a time and kept as a snapshot folder;
* ``start_window_stats_watermarked``: per-bucket statistics with bounded state.

Without a watermark a record of any age revises its group and state is never evicted, as the
keys contain the step. Set ``spark.sql.shuffle.partitions`` before a query first starts: the
checkpoint fixes the state partitioning. The stateful outputs use the RocksDB state store,
which keeps state on local disk rather than in executor memory, unless the session names
another provider (``disk_state``); a restarted query keeps the provider of its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.buckets import DEFAULT_WIDTH_S
from roadpulse.functions.measures import speed_measures
from roadpulse.operators.aggregates import bucket_link_stats, step_link_stats
from roadpulse.schemas import WINDOW_MEASURES
from roadpulse.sinks.tables import write_batch
from roadpulse.sinks.writer import batch_writer, query_id
from roadpulse.sources.messages import decode_messages

Trigger = Mapping[str, object]

RAW_TRIGGER: Trigger = {"processingTime": "5 seconds"}
STATS_TRIGGER: Trigger = {"processingTime": "5 seconds"}
WINDOW_TRIGGER: Trigger = {"processingTime": "10 seconds"}
CONSOLE_TRIGGER: Trigger = {"processingTime": "5 seconds"}
CATCH_UP: Trigger = {"availableNow": True}

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Timestamps are 64-bit microseconds: seconds beyond this have none.
_MAX_EVENT_SECONDS = 9.2e12


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside use the RocksDB state store unless the session names a provider: per-step
    and per-bucket state is never evicted, so it outgrows executor memory on a long stream."""
    named = spark.conf.get(STATE_PROVIDER_KEY, None) is not None
    if not named:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if not named:
            spark.conf.unset(STATE_PROVIDER_KEY)


def _start(
    frame: DataFrame,
    mode: str,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger,
    name: str | None,
    stateful: bool = False,
) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    with disk_state(frame.sparkSession) if stateful else nullcontext():
        return writer.trigger(**dict(trigger)).start()


def start_raw_ingest(
    records: DataFrame,
    table: str,
    checkpoint: str,
    status: str | None = None,
    trigger: Trigger = RAW_TRIGGER,
    on_error: str = "raise",
    name: str | None = None,
) -> StreamingQuery:
    """Append every decoded record (partition, offset, nine fields, storage id) to ``table``."""
    sink = batch_writer(table, "raw_data", status, storage_ids=True, on_error=on_error)
    return _start(decode_messages(records), "append", sink, checkpoint, trigger, name)


def start_link_stats(
    records: DataFrame,
    table: str,
    checkpoint: str,
    status: str | None = None,
    trigger: Trigger = STATS_TRIGGER,
    on_error: str = "raise",
    name: str | None = None,
) -> StreamingQuery:
    """Keep per-step statistics of all records current in ``table`` by keyed upsert."""
    stats = step_link_stats(decode_messages(records, ("t", "link", "v"), keep_identity=False))
    sink = batch_writer(table, "stats", status, on_error=on_error)
    return _start(stats, "update", sink, checkpoint, trigger, name, stateful=True)


def start_window_stats(
    records: DataFrame,
    table: str,
    checkpoint: str,
    status: str | None = None,
    width: float = DEFAULT_WIDTH_S,
    trigger: Trigger = WINDOW_TRIGGER,
    on_error: str = "raise",
    name: str | None = None,
) -> StreamingQuery:
    """Keep per-bucket statistics of all records current in ``table`` by keyed upsert."""
    stats = bucket_link_stats(decode_messages(records, ("t", "link", "v"), keep_identity=False), width)
    sink = batch_writer(table, "windowed_stats", status, on_error=on_error)
    return _start(stats, "update", sink, checkpoint, trigger, name, stateful=True)


def console_view(
    snapshot: str | None = None, rows: int = 20, truncate: bool = False
) -> Callable[[DataFrame, int], None]:
    """Show up to ``rows`` rows of each complete result, untruncated, in no set order; with
    ``snapshot``, also store every complete result there as one batch (read the last one with
    ``roadpulse.sinks.read_last_batch``)."""

    def show(batch: DataFrame, batch_id: int) -> None:
        # The state is committed only if every partition is processed, and showing rows reads just a few.
        batch.persist()
        try:
            if snapshot:
                write_batch(batch, snapshot, batch_id, writer=query_id(batch))
            else:
                batch.write.format("noop").mode("overwrite").save()
            print(f"-------- stats, batch {batch_id} --------")
            batch.show(rows, truncate=truncate)
        finally:
            batch.unpersist()

    return show


def start_stats_console(
    records: DataFrame,
    checkpoint: str,
    snapshot: str | None = None,
    rows: int = 20,
    truncate: bool = False,
    trigger: Trigger = CONSOLE_TRIGGER,
    name: str | None = None,
) -> StreamingQuery:
    """Emit the whole per-step table on every trigger (complete mode) to a console view."""
    stats = step_link_stats(decode_messages(records, ("t", "link", "v"), keep_identity=False))
    return _start(stats, "complete", console_view(snapshot, rows, truncate), checkpoint, trigger, name, stateful=True)


def event_time(t: str = "t"):
    """Seconds since the run began as a timestamp (epoch-based), null for NaN or out of range."""
    col = F.col(t)
    return F.when(~F.isnan(col) & (F.abs(col) < F.lit(_MAX_EVENT_SECONDS)), F.timestamp_seconds(col))


def watermarked_window_stats(
    decoded: DataFrame, width: float = DEFAULT_WIDTH_S, delay: str = "60 seconds"
) -> DataFrame:
    """Per-bucket link statistics on event time with a watermark.

    A bucket's state is dropped once the watermark (largest event time seen minus ``delay``)
    passes its end, and records older than the watermark are dropped. Records whose time is
    null, NaN or out of range carry no event time and are not counted.
    """
    width_s = float(width)
    span = f"{int(width_s)} seconds" if width_s.is_integer() else f"{int(width_s * 1000)} milliseconds"
    return (
        decoded.withColumn("event_time", event_time("t"))
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", span).alias("bucket"), F.col("link"))
        .agg(*speed_measures("v", WINDOW_MEASURES))
        .select(
            (F.unix_micros(F.col("bucket.start")) / F.lit(1_000_000.0)).alias("window_start"),
            "link",
            *WINDOW_MEASURES,
        )
    )


def start_window_stats_watermarked(
    records: DataFrame,
    table: str,
    checkpoint: str,
    status: str | None = None,
    width: float = DEFAULT_WIDTH_S,
    delay: str = "60 seconds",
    trigger: Trigger = WINDOW_TRIGGER,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Bounded-state per-bucket statistics; in append mode each bucket is stored once, when
    it closes. The stored table is keyed like the unbounded one, so update mode also works."""
    stats = watermarked_window_stats(decode_messages(records, ("t", "link", "v"), keep_identity=False), width, delay)
    sink = batch_writer(table, "windowed_stats", status)
    return _start(stats, output_mode, sink, checkpoint, trigger, name, stateful=True)
