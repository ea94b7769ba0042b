"""Streams equal batch: the stored tables after a stream has caught up equal the batch
computation over all records, for any split into micro-batches, a restart, a retried batch
and a late record. Inputs are small record files written by the test, one per arrival."""

import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse import operators as ops
from roadpulse.functions.codec import encode_position
from roadpulse.schemas import (
    MESSAGE_SCHEMA,
    POSITION_SCHEMA,
    RAW_STREAM_SCHEMA,
    STEP_KEYS,
    STEP_STATS_SCHEMA,
    WINDOW_KEYS,
    WINDOW_STATS_SCHEMA,
)
from roadpulse.sinks import writer
from roadpulse.sinks import read_appended, read_last_batch, read_status, read_upserted
from roadpulse.sources import decode_messages, message_stream
from roadpulse.streaming import (
    CATCH_UP,
    JobLayout,
    await_outputs,
    start_link_stats,
    start_outputs,
    start_raw_ingest,
    start_stats_console,
    start_window_stats,
    start_window_stats_watermarked,
)
from tests.helpers import rows_of, same_rows

# Made-up arrivals for the test: five on one link, the last carrying a record minutes older
# than the others.
ARRIVALS = [[(0.0, 10.0), (5.0, 20.0)], [(300.0, 30.0)], [(600.0, 30.0)], [(900.0, 5.0)], [(0.0, 40.0)]]


def land(spark, landing, arrivals, link="A", start_offset=0):
    offset = start_offset
    for i, batch in enumerate(arrivals):
        rows = []
        for t, v in batch:
            rows.append(("p", 5, "o", "d", t, link, 0.0, 0.0, v, offset))
            offset += 1
        df = spark.createDataFrame(rows, T.StructType([*POSITION_SCHEMA.fields, T.StructField("offset", T.LongType())]))
        records = df.select(
            F.lit(None).cast("binary").alias("key"),
            encode_position().cast("binary").alias("value"),
            F.lit("vehicle_positions").alias("topic"),
            F.lit(0).alias("partition"),
            F.col("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        records.coalesce(1).write.mode("errorifexists").parquet(f"{landing}/arrival={start_offset + i:04d}")
        time.sleep(0.02)
    return offset


def stream(spark, landing):
    return message_stream(spark, landing, max_files_per_trigger=1)


def batch_records(spark, landing):
    return spark.read.schema(MESSAGE_SCHEMA).parquet(landing)


def test_link_stats_stream_equals_batch_with_late_record(spark, work):
    land(spark, f"{work}/in", ARRIVALS)
    q = start_link_stats(stream(spark, f"{work}/in"), f"{work}/t", f"{work}/c", f"{work}/s", trigger=CATCH_UP)
    q.awaitTermination()
    assert q.lastProgress["batchId"] >= 4
    got = rows_of(read_upserted(spark, f"{work}/t", STEP_STATS_SCHEMA, STEP_KEYS))
    assert same_rows(got, [(0.0, "A", 2, 25.0, 40.0, 10.0), (5.0, "A", 1, 20.0, 20.0, 20.0), (300.0, "A", 1, 30.0, 30.0, 30.0),
                           (600.0, "A", 1, 30.0, 30.0, 30.0), (900.0, "A", 1, 5.0, 5.0, 5.0)])
    written = read_appended(spark, f"{work}/t", STEP_STATS_SCHEMA).count()
    assert written == 6
    expected = rows_of(ops.step_link_stats(decode_messages(batch_records(spark, f"{work}/in"))))
    assert same_rows(got, expected)
    assert {r["ok"] for r in read_status(spark, f"{work}/s").collect()} == {True}


def test_window_stats_and_restart_resume(spark, work):
    land(spark, f"{work}/in", ARRIVALS[:2])
    start_window_stats(stream(spark, f"{work}/in"), f"{work}/t", f"{work}/c", trigger=CATCH_UP).awaitTermination()
    land(spark, f"{work}/in", ARRIVALS[2:], start_offset=3)
    start_window_stats(stream(spark, f"{work}/in"), f"{work}/t", f"{work}/c", trigger=CATCH_UP).awaitTermination()
    got = rows_of(read_upserted(spark, f"{work}/t", WINDOW_STATS_SCHEMA, WINDOW_KEYS))
    expected = rows_of(ops.bucket_link_stats(decode_messages(batch_records(spark, f"{work}/in"))))
    assert same_rows(got, expected)
    assert [r for r in got if r[0] == 0.0] == [(0.0, "A", 3, round(70.0 / 3, 9), 40.0, 10.0)]


def fail_writes(monkeypatch, when):
    """Let the stored write of a batch fail where ``when(batch_id)`` says so."""
    write = writer.write_batch

    def failing(rows, location, batch_id, **options):
        if when(batch_id):
            raise OSError(f"no space left for batch {batch_id}")
        return write(rows, location, batch_id, **options)

    monkeypatch.setattr(writer, "write_batch", failing)


def test_failed_write_is_retried_without_loss_or_double(spark, work, monkeypatch):
    land(spark, f"{work}/in", ARRIVALS)
    failed = {"done": False}

    def fail_once(batch_id):
        if batch_id == 2 and not failed["done"]:
            failed["done"] = True
            return True
        return False

    fail_writes(monkeypatch, fail_once)
    q = start_raw_ingest(stream(spark, f"{work}/in"), f"{work}/t", f"{work}/c", f"{work}/s", trigger=CATCH_UP)
    with pytest.raises(Exception):
        q.awaitTermination()
    status = {(r["batch_id"], r["ok"]) for r in read_status(spark, f"{work}/s").collect()}
    assert (2, False) in status
    start_raw_ingest(stream(spark, f"{work}/in"), f"{work}/t", f"{work}/c", f"{work}/s", trigger=CATCH_UP).awaitTermination()
    raw = read_appended(spark, f"{work}/t", RAW_STREAM_SCHEMA)
    assert raw.count() == 6
    assert raw.select("partition", "offset").distinct().count() == 6
    assert raw.select("doc_id").distinct().count() == 6
    final = {(r["batch_id"], r["ok"]) for r in read_status(spark, f"{work}/s").collect()}
    assert (2, True) in final and (2, False) not in final


def test_continue_policy_records_and_moves_on(spark, work, monkeypatch):
    fail_writes(monkeypatch, lambda batch_id: batch_id == 1)
    land(spark, f"{work}/in", ARRIVALS[:3])
    q = start_link_stats(stream(spark, f"{work}/in"), f"{work}/t", f"{work}/c", f"{work}/s", trigger=CATCH_UP,
                         on_error="continue")
    q.awaitTermination()
    status = sorted((r["batch_id"], r["ok"]) for r in read_status(spark, f"{work}/s").collect())
    assert status == [(0, True), (1, False), (2, True)]


def test_watermark_drops_the_late_record(spark, work):
    land(spark, f"{work}/in", ARRIVALS)
    start_window_stats_watermarked(stream(spark, f"{work}/in"), f"{work}/t", f"{work}/c", trigger=CATCH_UP).awaitTermination()
    got = rows_of(read_upserted(spark, f"{work}/t", WINDOW_STATS_SCHEMA, WINDOW_KEYS))
    first = [r for r in got if r[0] == 0.0]
    assert first == [(0.0, "A", 2, 15.0, 20.0, 10.0)]


def test_complete_mode_console_keeps_whole_last_result(spark, work):
    land(spark, f"{work}/in", ARRIVALS)
    start_stats_console(stream(spark, f"{work}/in"), f"{work}/c", f"{work}/snap", trigger=CATCH_UP).awaitTermination()
    got = rows_of(read_last_batch(spark, f"{work}/snap", STEP_STATS_SCHEMA))
    expected = rows_of(ops.step_link_stats(decode_messages(batch_records(spark, f"{work}/in"))))
    assert same_rows(got, expected)


def test_fan_out_job_runs_all_outputs(spark, work):
    land(spark, f"{work}/in", ARRIVALS)
    layout = JobLayout(f"{work}/job")
    outputs = ("raw_data", "stats", "windowed_stats")
    queries = start_outputs(lambda: stream(spark, f"{work}/in"), layout, outputs, {o: CATCH_UP for o in outputs})
    await_outputs(queries, until="all")
    status = read_status(spark, layout.status)
    assert {r["collection"] for r in status.collect()} == set(outputs)
    per = {r[0]: r[1] for r in status.groupBy("collection").agg(F.max("batch_id")).collect()}
    counts = {r[0]: r[1] for r in status.groupBy("collection").count().collect()}
    assert all(counts[c] == per[c] + 1 for c in outputs)


def test_console_without_snapshot_runs_through_all_batches(spark, work, capsys):
    """More groups than are shown, over several partitions and batches."""
    land(spark, f"{work}/in", [[(float(5 * i + 1000 * b), 1.0) for i in range(40)] for b in range(3)])
    start_stats_console(stream(spark, f"{work}/in"), f"{work}/c", trigger=CATCH_UP).awaitTermination()
    assert "batch 2 " in capsys.readouterr().out


def test_new_checkpoint_hides_no_stored_rows(spark, work):
    land(spark, f"{work}/in", ARRIVALS)
    for checkpoint in ("c1", "c2"):
        start_raw_ingest(stream(spark, f"{work}/in"), f"{work}/t", f"{work}/{checkpoint}", trigger=CATCH_UP).awaitTermination()
    assert read_appended(spark, f"{work}/t", RAW_STREAM_SCHEMA).count() == 12


def test_default_triggers():
    from roadpulse.streaming import outputs

    triggers = [outputs.RAW_TRIGGER, outputs.STATS_TRIGGER, outputs.WINDOW_TRIGGER, outputs.CONSOLE_TRIGGER]
    assert [t["processingTime"] for t in triggers] == ["5 seconds", "5 seconds", "10 seconds", "5 seconds"]


def test_disk_state_applies_to_its_queries_only_and_yields_to_a_named_provider(spark):
    from roadpulse.streaming.outputs import ROCKSDB_PROVIDER, STATE_PROVIDER_KEY, disk_state

    before = spark.conf.get(STATE_PROVIDER_KEY, None)
    named = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    try:
        spark.conf.unset(STATE_PROVIDER_KEY)
        default = spark.conf.get(STATE_PROVIDER_KEY, None)
        with disk_state(spark):
            assert spark.conf.get(STATE_PROVIDER_KEY) == ROCKSDB_PROVIDER
        assert spark.conf.get(STATE_PROVIDER_KEY, None) == default
        spark.conf.set(STATE_PROVIDER_KEY, named)
        with disk_state(spark):
            assert spark.conf.get(STATE_PROVIDER_KEY) == named
    finally:
        spark.conf.unset(STATE_PROVIDER_KEY)
        if before is not None:
            spark.conf.set(STATE_PROVIDER_KEY, before)
