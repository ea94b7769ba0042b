"""Batch jobs over a dataset folder of ``<table>.parquet`` files.

Each job takes the session and the folder, reads the tables it needs under their declared
schemas, and returns a DataFrame; jobs that store a table write it under the shared folder of
``spark.checkpoint.dir`` (or a location given by the caller) and return it read back.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import operators as ops
from roadpulse.operators import (
    audit,
    capacity,
    congestion,
    forecast,
    jams,
    quality,
    repair,
    stops,
    travel,
    trip_forecast,
    trips,
    turns,
)
from roadpulse.functions.buckets import DEFAULT_WIDTH_S
from roadpulse.functions.codec import encode_position
from roadpulse.operators.merge import merge_updates
from roadpulse.operators.sequence import with_sequence
from roadpulse.schemas import (
    POSITION_COLUMNS,
    RAW_COLUMNS,
    RAW_SCHEMA,
    STEP_KEYS,
    STEP_STATS_COLUMNS,
    STEP_STATS_SCHEMA,
    WINDOW_KEYS,
    WINDOW_STATS_SCHEMA,
)
from roadpulse.sinks.status import read_status, record_status
from roadpulse.sinks.tables import (
    adopt,
    new_writer,
    read_appended,
    read_upserted,
    with_storage_id,
    write_batch,
)
from roadpulse.sources.messages import decode_messages, read_messages
from roadpulse.sources.positions import positions_scan
from roadpulse.sources.stored import stored_table_scan
from roadpulse.workspace import fresh_dir, table_path


log = logging.getLogger(__name__)


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions_scan(spark, table_path(data_dir, "positions"))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "position_messages"))


def _step_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_table_scan(spark, table_path(data_dir, "step_stats"))


def _window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_table_scan(spark, table_path(data_dir, "window_stats"))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_table_scan(spark, table_path(data_dir, "raw_positions"), RAW_SCHEMA)


# Trajectory-log jobs.


def positions_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _positions(spark, data_dir)


def moving_only_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.moving_only(_positions(spark, data_dir))


def snapshot_at_job(spark: SparkSession, data_dir: str, t0: float = 7200.0) -> DataFrame:
    return ops.snapshot_at(_positions(spark, data_dir), t0)


def time_bucket_job(spark: SparkSession, data_dir: str, width: float = DEFAULT_WIDTH_S) -> DataFrame:
    return ops.with_time_bucket(_positions(spark, data_dir), width)


def link_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.link_stats(_positions(spark, data_dir))


def windowed_link_stats_job(spark: SparkSession, data_dir: str, width: float = DEFAULT_WIDTH_S) -> DataFrame:
    return ops.windowed_link_stats(_positions(spark, data_dir), width)


def distinct_time_steps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_time_steps(_positions(spark, data_dir))


def moving_count_per_step_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.moving_count_per_step(_positions(spark, data_dir))


def latest_link_stats_from_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_link_stats_from_positions(_positions(spark, data_dir))


def overall_speed_from_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.overall_speed_from_positions(_positions(spark, data_dir))


def link_speed_snapshot_job(spark: SparkSession, data_dir: str, t0: float = 7200.0) -> DataFrame:
    return ops.link_speed_snapshot(_positions(spark, data_dir), t0)


def positions_to_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.positions_to_json(_positions(spark, data_dir))


def publish_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages a replay publishes, numbered in publish order.

    Moving rows only, as JSON; ``seq`` runs from 0, every message of a smaller step before every
    message of a larger one. Numbering is distributed (see ``with_sequence``); the sort is on
    (t, name) so a heavy step is split across tasks.
    """
    moving = ops.moving_only(_positions(spark, data_dir))
    msgs = moving.select("t", "name", encode_position(POSITION_COLUMNS).alias("value"))
    return with_sequence(msgs, [F.col("t").asc(), F.col("name").asc()]).select("seq", "t", "value")


def moving_count_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a replay logs per step: how many moving rows it sent, zero steps included."""
    return ops.moving_count_per_step(_positions(spark, data_dir)).orderBy("t")


def link_speed_profile_job(spark: SparkSession, data_dir: str, period_s: float = 3600.0) -> DataFrame:
    return congestion.link_speed_profile(_positions(spark, data_dir), period_s)


def congested_steps_job(spark: SparkSession, data_dir: str, fraction: float = 0.5) -> DataFrame:
    return congestion.congested_steps(_positions(spark, data_dir), fraction)


def trip_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platoon: origin, destination, size, departure, arrival, wait and trip time."""
    return trips.trip_summary(_positions(spark, data_dir))


def od_trip_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin-destination pair: platoons, arrivals, vehicles and trip-time summary."""
    return trips.od_trip_stats(trips.trip_summary(_positions(spark, data_dir)))


def link_volume_job(spark: SparkSession, data_dir: str, period_s: float = 3600.0) -> DataFrame:
    """Per road link and hour: distinct platoons seen and vehicles."""
    return congestion.link_volume(_positions(spark, data_dir), period_s)


def link_travel_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every traversal of a link by a platoon, with entry and exit time and time on the link."""
    return travel.link_travel_times(_positions(spark, data_dir))


def link_travel_time_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link, how long platoons take to cross it, from all of their traversals."""
    return travel.link_travel_time_stats(travel.link_travel_times(_positions(spark, data_dir)))


def turning_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, how traffic turns from one road link into the next."""
    return turns.turning_counts(_positions(spark, data_dir))


def traffic_jams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole traffic jams over neighbouring links, with their start, end and extent."""
    return jams.traffic_jams(_positions(spark, data_dir))


def speed_forecast(spark: SparkSession, positions: DataFrame, location: str) -> DataFrame:
    """Store forecasts of link speeds and, beside them, their mean error and that of the naive forecast."""
    forecast.speed_forecast(positions).write.mode("errorifexists").parquet(f"{location}/forecasts")
    stored = spark.read.parquet(f"{location}/forecasts")
    forecast.forecast_error(stored).write.mode("errorifexists").json(f"{location}/errors")
    error = spark.read.json(f"{location}/errors").first()
    log.info("speed forecast: %s; stored in %s", error.asDict(), location)
    return stored.drop("naive_speed")


def speed_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed_forecast(spark, _positions(spark, data_dir), fresh_dir(spark, "speed_forecast"))


# Message jobs.


def repeated_payload_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_payload_report(_messages(spark, data_dir))


def late_message_report_job(spark: SparkSession, data_dir: str, tolerance_s: float = 60.0) -> DataFrame:
    return quality.late_message_report(_messages(spark, data_dir), tolerance_s)


def message_decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(_messages(spark, data_dir))


def bad_message_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bad_message_report(_messages(spark, data_dir))


def backfill_link_stats(spark: SparkSession, records: DataFrame, location: str) -> DataFrame:
    """Per-step statistics of every record (no speed filter), upserted by (time, link)."""
    stats = ops.step_link_stats(decode_messages(records, ("t", "link", "v"), keep_identity=False))
    write_batch(stats, location, 0, writer=new_writer())
    return read_upserted(spark, location, STEP_STATS_SCHEMA, STEP_KEYS)


def backfill_window_stats(spark: SparkSession, records: DataFrame, location: str) -> DataFrame:
    """Per-bucket statistics of every record (no speed filter), upserted by (window_start, link)."""
    stats = ops.bucket_link_stats(decode_messages(records, ("t", "link", "v"), keep_identity=False))
    write_batch(stats, location, 0, writer=new_writer())
    return read_upserted(spark, location, WINDOW_STATS_SCHEMA, WINDOW_KEYS)


def backfill_link_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_link_stats(spark, _messages(spark, data_dir), fresh_dir(spark, "stats"))


def backfill_window_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_window_stats(spark, _messages(spark, data_dir), fresh_dir(spark, "windowed_stats"))


# Stored-table jobs.


def latest_link_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_link_stats(_step_stats(spark, data_dir))


def link_history_job(spark: SparkSession, data_dir: str, link: str = "M4M5") -> DataFrame:
    return ops.link_history(_step_stats(spark, data_dir), link)


def distinct_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_links(_step_stats(spark, data_dir))


def overall_speed_by_step_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.overall_speed_by_step(_step_stats(spark, data_dir))


def overall_speed_by_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.overall_speed_by_window(_window_stats(spark, data_dir))


def first_windows_job(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return ops.first_windows(_window_stats(spark, data_dir), n)


def raw_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.raw_count(_raw(spark, data_dir))


def peek_one_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.peek_one(_raw(spark, data_dir))


def newest_record_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.newest_record(_raw(spark, data_dir))


def rebuild_stats_from_raw(spark: SparkSession, raw: DataFrame, location: str) -> DataFrame:
    """Per-step statistics of every stored raw row, upserted into ``location`` by key."""
    write_batch(ops.step_link_stats(raw.select("t", "link", "v")), location, 0, writer=new_writer())
    return read_upserted(spark, location, STEP_STATS_SCHEMA, STEP_KEYS)


def rebuild_stats_from_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebuild_stats_from_raw(spark, _raw(spark, data_dir), fresh_dir(spark, "stats"))


def clean_raw_table(spark: SparkSession, raw: DataFrame, location: str) -> DataFrame:
    """Write the raw rows without their copies, and the storage ids of undecodable rows to a quarantine table."""
    audit.clean_raw_rows(raw).write.mode("errorifexists").parquet(f"{location}/rows")
    audit.undecodable_rows(raw).write.mode("errorifexists").parquet(f"{location}/quarantine")
    return spark.read.parquet(f"{location}/rows")


def clean_raw_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_raw_table(spark, _raw(spark, data_dir), fresh_dir(spark, "clean_raw"))


def stats_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on which the stored statistics and the stored raw rows disagree."""
    return audit.stats_audit(_raw(spark, data_dir), _step_stats(spark, data_dir))


def fundamental_diagram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed and outflow of every link at each load seen on it."""
    return capacity.fundamental_diagram(_positions(spark, data_dir))


def stats_with_stops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-step link statistics from the stored raw rows, with the platoons that stand still between them."""
    return stops.stats_with_stops(_raw(spark, data_dir))


def repair_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with fields that only a lenient reading recovers."""
    return repair.repair_messages(_messages(spark, data_dir))


def trip_time_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip time expected at each departure beside the time the trip took."""
    return trip_forecast.trip_time_forecast(_positions(spark, data_dir))


def compact_stats_table(spark: SparkSession, stored: DataFrame, updates: DataFrame, location: str) -> DataFrame:
    """Fold stored statistics and all their micro-batches into the base of a new table, and read that.

    Batches with greater numbers can then be written to the table; they replace rows by key.
    """
    folded = merge_updates(stored, updates, STEP_KEYS, STEP_STATS_COLUMNS, version="batch_id", stored_order="doc_id")
    newest = updates.agg(F.max("batch_id")).first()[0]
    if not adopt(folded, location, {} if newest is None else {"": int(newest)}):
        raise RuntimeError(f"the new base in {location} differs from the table that it should replace")
    return read_upserted(spark, location, STEP_STATS_SCHEMA, STEP_KEYS)


def compact_stats_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    updates = stored_table_scan(spark, table_path(data_dir, "stats_batches"))
    return compact_stats_table(spark, _step_stats(spark, data_dir), updates, fresh_dir(spark, "stats"))


def upsert_stats_batches(
    spark: SparkSession, stored: DataFrame, updates: DataFrame, location: str
) -> DataFrame:
    """Merge micro-batch update rows into stored per-step statistics by (time, link) and
    write the merged table to ``location`` (returned read back).

    Re-applying a batch gives the same table: its rows are identical under the same batch id.
    """
    order = "doc_id" if "doc_id" in stored.columns else None
    merged = merge_updates(stored, updates, STEP_KEYS, STEP_STATS_COLUMNS, version="batch_id", stored_order=order)
    merged.write.mode("errorifexists").parquet(location)
    return spark.read.schema(STEP_STATS_SCHEMA).parquet(location)


def upsert_stats_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    updates = stored_table_scan(spark, table_path(data_dir, "stats_batches"))
    return upsert_stats_batches(spark, _step_stats(spark, data_dir), updates, fresh_dir(spark, "stats"))


def append_raw_batch(
    spark: SparkSession,
    stored: DataFrame,
    records: DataFrame,
    location: str,
    batch_id: int,
    status_location: str | None = None,
    written_at_s: int | None = None,
) -> DataFrame:
    """Append one batch of decoded records to a raw collection, exactly once per batch id.

    Every record gives a row (undecodable ones give null fields) with a new storage id; the
    batch replaces any earlier attempt of the same id, so appending it again adds nothing.
    """
    stamp = int(time.time()) if written_at_s is None else int(written_at_s)
    rows = with_storage_id(decode_messages(records, keep_identity=False), batch_id, stamp)
    try:
        write_batch(rows, location, batch_id)
    except Exception as err:
        if status_location:
            record_status(spark, status_location, "raw_data", batch_id, False, f"{type(err).__name__}: {err}")
        raise
    if status_location:
        record_status(spark, status_location, "raw_data", batch_id, True)
    return read_appended(spark, location, RAW_SCHEMA, base=stored.select(*RAW_COLUMNS))


def append_raw_batch_job(spark: SparkSession, data_dir: str, batch_id: int = 0) -> DataFrame:
    work = fresh_dir(spark, "raw_data")
    return append_raw_batch(
        spark, _raw(spark, data_dir), _messages(spark, data_dir), f"{work}/table", batch_id, f"{work}/status"
    )


__all__ = [name for name in dir() if name.endswith("_job")] + [
    "append_raw_batch",
    "backfill_link_stats",
    "backfill_window_stats",
    "rebuild_stats_from_raw",
    "upsert_stats_batches",
]
