"""Replay and publish: one step per tick in ascending time, every row once, and the
distributed numbering against a brute-force ranking."""

import json
import math

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.sequence import dense_steps, with_sequence
from roadpulse.schemas import POSITION_COLUMNS, POSITION_SCHEMA
from roadpulse.sinks import read_batches, write_batch
from roadpulse.streaming.publish import publish_step, replay_publish
from roadpulse.streaming.replay import STAGED_SCHEMA, snapshot_replay
from roadpulse.sources import message_stream
from tests.helpers import norm, sort_key

NAN = float("nan")
# Made-up log: repeated rows, a NaN time, a null time, stopped and status rows.
LOG = [
    ("1", 5, "a", "b", 10.0, "L1", 0.0, 1.0, 3.0),
    ("1", 5, "a", "b", 10.0, "L1", 0.0, 1.0, 3.0),
    ("2", 5, "a", "b", 10.0, "L2", 0.0, 1.0, 0.0),
    ("1", 5, "a", "b", 0.0, "queued_at_origin", -1.0, -1.0, -1.0),
    ("2", 5, "a", "b", 5.0, "L2", 0.0, 1.0, 7.5),
    ("3", 5, "a", "b", NAN, "L3", 0.0, 1.0, 1.0),
    ("4", 5, "a", "b", None, "L3", 0.0, 1.0, 1.0),
    ("3", 5, "a", "b", 20.0, "arrived", -1.0, -1.0, -1.0),
]


def test_replay_delivers_each_step_in_its_own_tick(spark, work):
    log = spark.createDataFrame(LOG, POSITION_SCHEMA)
    out = f"{work}/out"
    staged = snapshot_replay(spark, log, work, lambda rows, k: write_batch(rows, out, k), interval_s=0.0)
    assert staged.n_steps == 5
    got = read_batches(spark, out, STAGED_SCHEMA).collect()
    assert all(r["step"] == r["batch_id"] for r in got)
    steps = {norm(r["t"]): r["step"] for r in got}
    assert steps == {0.0: 0, 5.0: 1, 10.0: 2, 20.0: 3, "NaN": 4}
    rows = sorted((tuple(norm(r[c]) for c in POSITION_COLUMNS) for r in got), key=sort_key)
    expected = sorted((tuple(norm(v) for v in r) for r in LOG if r[4] is not None), key=sort_key)
    assert rows == expected


def test_replay_publish_sends_moving_rows_per_step(spark, work):
    log = spark.createDataFrame(LOG, POSITION_SCHEMA)
    lines: list[str] = []
    replay_publish(spark, log, f"{work}/job", landing=f"{work}/topic", interval_s=0.0, log=lines.append)
    assert len(lines) == 5 and "sent 0" in lines[0]
    sent = spark.read.parquet(f"{work}/topic").collect()
    moving = [r for r in LOG if r[8] is not None and r[8] > 0 and not math.isnan(r[8]) and r[4] is not None]
    assert len(sent) == len(moving)
    decoded = sorted((tuple(norm(v) for v in json.loads(bytes(r["value"]), parse_constant=float).values()) for r in sent), key=sort_key)
    assert decoded == sorted((tuple(norm(v) for v in r) for r in moving), key=sort_key)
    assert message_stream(spark, f"{work}/topic").isStreaming


def test_a_stopped_replay_goes_on_without_losing_or_doubling_a_step(spark, work):
    log = spark.createDataFrame(LOG, POSITION_SCHEMA)
    sent: list[int] = []

    def sink(fail_at):
        def keep(rows, step):
            if step == fail_at:
                raise RuntimeError("made up for the test")
            sent.extend([step] * rows.count())

        return keep

    with pytest.raises(Exception, match="made up for the test"):
        snapshot_replay(spark, log, work, sink(2), interval_s=0.0)
    assert sent == [0, 1]
    snapshot_replay(spark, log, work, sink(None), interval_s=0.0)
    assert sent == [0, 1, 2, 2, 2, 3, 4]
    snapshot_replay(spark, log, work, sink(None), interval_s=0.0)
    assert len(sent) == 7


def test_a_retried_step_reaches_a_stream_once(spark, work):
    log = spark.createDataFrame(LOG, POSITION_SCHEMA)
    send = publish_step(landing=f"{work}/topic", log=lambda line: None)
    for step, t in enumerate([5.0, 10.0, 10.0]):
        send(log.where(F.col("t") == t), min(step, 1))
    seen: list[str] = []
    query = (
        message_stream(spark, f"{work}/topic")
        .writeStream.foreachBatch(lambda rows, _: seen.extend(bytes(r.value).decode() for r in rows.collect()))
        .option("checkpointLocation", f"{work}/reader")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert sorted(json.loads(text)["t"] for text in seen) == [5.0, 10.0, 10.0]


def test_sequence_matches_brute_force_ranking(spark):
    df = spark.range(0, 20000, numPartitions=13).select(
        (F.col("id") % 97).cast("double").alias("t"), F.col("id").cast("string").alias("name")
    )
    got = with_sequence(df, [F.col("t").asc(), F.col("name").asc()]).collect()
    assert sorted(r["seq"] for r in got) == list(range(20000))
    by_seq = sorted(got, key=lambda r: r["seq"])
    assert [(r["t"], r["name"]) for r in by_seq] == sorted((r["t"], r["name"]) for r in got)


def test_dense_steps_rank_distinct_values(spark):
    df = spark.createDataFrame([(3.0,), (1.0,), (3.0,), (None,), (NAN,), (2.0,)], "t double")
    got = sorted(((norm(r["t"]), r["step"]) for r in dense_steps(df, "t").collect()), key=lambda r: r[1])
    assert got == [(1.0, 0), (2.0, 1), (3.0, 2), ("NaN", 3)]


def test_publish_order_numbers_moving_rows_by_step(spark, data_root):
    from roadpulse.functions.codec import decode_position
    from roadpulse.plans.batch import publish_order_job

    msgs = publish_order_job(spark, f"{data_root}/odd")
    got = msgs.select("seq", "t", decode_position(F.col("value")).alias("d")).collect()
    assert sorted(r["seq"] for r in got) == list(range(len(got)))
    ts = [r["t"] for r in sorted(got, key=lambda r: r["seq"])]
    assert all(a <= b for a, b in zip(ts, ts[1:]))
    assert all(r["d"]["v"] > 0 and not math.isnan(r["d"]["v"]) and r["d"]["t"] == r["t"] for r in got)
    moving = spark.read.parquet(f"{data_root}/odd/positions.parquet").where("v > 0 AND NOT isnan(v)").count()
    assert len(got) == moving
