"""Catching up with an archived topic takes one micro-batch for each arrival, however many files hold it."""

import pytest
from pyspark.sql import functions as F

from roadpulse.plans import streams
from roadpulse.sinks.files import names_in

#: Each job with the folder of a checkpoint and the micro-batches it needs for two topic partitions.
JOBS = [
    (streams.stream_batch_status_job, "job/checkpoints/stats", 2),
    (streams.traffic_stream_job_job, "job/checkpoints/console", 2),
    (streams.stream_stats_complete_job, "checkpoint", 2),
    (streams.stream_link_stats_job, "checkpoint", 2),
    (streams.stream_window_stats_job, "checkpoint", 2),
    # The last one has no rows: it closes buckets.
    (streams.stream_window_stats_watermarked_job, "checkpoint", 3),
    (streams.stream_platoon_positions_job, "checkpoint", 2),
    (streams.stream_raw_ingest_job, "checkpoint", 2),
]


def write_topic(spark, data_dir, partitions):
    payload = F.format_string('{"name": "p%d", "t": %d.0, "link": "A", "v": 1.5}', "id", "id")
    records = spark.range(0, 400, numPartitions=4).select(
        F.lit(None).cast("binary").alias("key"),
        payload.cast("binary").alias("value"),
        F.lit("vehicle_positions").alias("topic"),
        (F.col("id") % partitions).cast("int").alias("partition"),
        F.col("id").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    records.write.parquet(f"{data_dir}/position_messages.parquet")


def batches_in(spark, checkpoint):
    return len([n for n in names_in(spark, f"{checkpoint}/commits") if n.isdigit()])


@pytest.mark.parametrize("job, checkpoint, batches", JOBS, ids=[job.__name__ for job, *_ in JOBS])
def test_more_files_make_no_more_batches(spark, work, monkeypatch, job, checkpoint, batches):
    write_topic(spark, f"{work}/data", 2)
    monkeypatch.setattr(streams, "fresh_dir", lambda spark, label: f"{work}/run")
    assert job(spark, f"{work}/data").count() > 0
    arrivals = [names_in(spark, f"{work}/run/landing/slice={p}") for p in (0, 1)]
    assert all(sum(n.endswith(".parquet") for n in names) > 1 for names in arrivals)
    assert batches_in(spark, f"{work}/run/{checkpoint}") == batches


#: Each job with the folder of a checkpoint and the rows it returns for 400 messages of as many platoons and steps.
MANY_PARTITIONS = [
    (streams.traffic_stream_job_job, "job/checkpoints/console", 3),
    (streams.stream_stats_complete_job, "checkpoint", 400),
    (streams.stream_link_stats_job, "checkpoint", 400),
    (streams.stream_window_stats_job, "checkpoint", 14),
    (streams.stream_window_stats_watermarked_job, "checkpoint", 11),
    (streams.stream_platoon_positions_job, "checkpoint", 400),
    (streams.stream_raw_ingest_job, "checkpoint", 400),
]


@pytest.mark.parametrize("job, checkpoint, rows", MANY_PARTITIONS, ids=[job.__name__ for job, *_ in MANY_PARTITIONS])
def test_more_partitions_make_no_more_than_a_few_batches(spark, work, monkeypatch, job, checkpoint, rows):
    write_topic(spark, f"{work}/data", 11)
    monkeypatch.setattr(streams, "fresh_dir", lambda spark, label: f"{work}/run")
    assert job(spark, f"{work}/data").count() == rows
    assert batches_in(spark, f"{work}/run/{checkpoint}") <= streams.MAX_ARRIVALS + 1
