"""Stream jobs that catch up with a topic archived as one finished table.

These jobs first lay the archive out as a landing folder that grows arrival by arrival -- one file set
per topic partition or, if there are many, per few of them, written one after another, so groups span micro-batches -- and then run the
library's stream jobs over it with catch-up triggers, reading the stored results back. A micro-batch
takes as many files as the largest arrival has: a larger archive makes larger micro-batches and not more of
them, each of which would read and write state and rewrite complete results.
The per-record outputs stop after all but the last arrival and resume from their checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.schemas import (
    POSITION_COLUMNS,
    RAW_STREAM_SCHEMA,
    STEP_KEYS,
    STEP_STATS_SCHEMA,
    WINDOW_KEYS,
    WINDOW_STATS_SCHEMA,
)
from roadpulse.sinks.files import names_in
from roadpulse.sinks.tables import read_appended, read_last_batch, read_upserted
from roadpulse.sources.messages import message_stream, read_messages
from roadpulse.streaming.job import JobLayout, await_outputs, job_summary, start_outputs, stored_status
from roadpulse.streaming.outputs import (
    CATCH_UP,
    start_link_stats,
    start_raw_ingest,
    start_stats_console,
    start_window_stats,
    start_window_stats_watermarked,
)
from roadpulse.streaming.platoons import read_platoon_positions, start_platoon_positions
from roadpulse.workspace import fresh_dir, table_path


#: Every arrival is a pass over the archive and a micro-batch over all state, so a topic with more partitions has no more of them.
MAX_ARRIVALS = 4


def topic_partitions(spark: SparkSession, data_dir: str) -> list[int]:
    records = read_messages(spark, table_path(data_dir, "position_messages"))
    return sorted(r[0] for r in records.select("partition").distinct().collect())


def topic_arrivals(spark: SparkSession, data_dir: str) -> list[list[int]]:
    """The partitions of the topic, dealt to at most ``MAX_ARRIVALS`` arrivals in their order."""
    partitions = topic_partitions(spark, data_dir)
    size = max(1, -(-len(partitions) // MAX_ARRIVALS))
    return [partitions[i : i + size] for i in range(0, len(partitions), size)]


def land_topic(spark: SparkSession, data_dir: str, landing: str, arrivals: list[list[int]]) -> None:
    """Write the records of each given arrival, a list of topic partitions, to a folder of its own under ``landing``."""
    records = read_messages(spark, table_path(data_dir, "position_messages"))
    for partitions in arrivals:
        arrived = records.where(F.col("partition").isin(partitions))
        arrived.write.mode("errorifexists").parquet(f"{landing}/slice={partitions[0]}")


def _work(spark: SparkSession) -> dict[str, str]:
    root = fresh_dir(spark, "stream")
    return {
        "root": root,
        "landing": f"{root}/landing",
        "table": f"{root}/table",
        "checkpoint": f"{root}/checkpoint",
        "status": f"{root}/status",
    }


def _stream(spark: SparkSession, landing: str) -> DataFrame:
    arrivals = [names_in(spark, f"{landing}/{name}") for name in names_in(spark, landing)]
    files = max([sum(n.endswith(".parquet") for n in names) for names in arrivals], default=1)
    return message_stream(spark, landing, max_files_per_trigger=files)


def _landed(spark: SparkSession, data_dir: str) -> dict[str, str]:
    work = _work(spark)
    land_topic(spark, data_dir, work["landing"], topic_arrivals(spark, data_dir))
    return work


def _with_restart(
    spark: SparkSession, data_dir: str, start: Callable[[DataFrame, dict[str, str]], StreamingQuery]
) -> dict[str, str]:
    """Run a query over all but the last arrival, let it stop, land the rest and resume."""
    work = _work(spark)
    arrivals = topic_arrivals(spark, data_dir)
    land_topic(spark, data_dir, work["landing"], arrivals[:-1])
    start(_stream(spark, work["landing"]), work).awaitTermination()
    land_topic(spark, data_dir, work["landing"], arrivals[-1:])
    start(_stream(spark, work["landing"]), work).awaitTermination()
    return work


def stream_raw_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _with_restart(
        spark, data_dir, lambda s, w: start_raw_ingest(s, w["table"], w["checkpoint"], w["status"], trigger=CATCH_UP)
    )
    return read_appended(spark, work["table"], RAW_STREAM_SCHEMA).select("partition", "offset", *POSITION_COLUMNS)


def stream_link_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _with_restart(
        spark, data_dir, lambda s, w: start_link_stats(s, w["table"], w["checkpoint"], w["status"], trigger=CATCH_UP)
    )
    return read_upserted(spark, work["table"], STEP_STATS_SCHEMA, STEP_KEYS)


def stream_window_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _with_restart(
        spark, data_dir, lambda s, w: start_window_stats(s, w["table"], w["checkpoint"], w["status"], trigger=CATCH_UP)
    )
    return read_upserted(spark, work["table"], WINDOW_STATS_SCHEMA, WINDOW_KEYS)


def stream_platoon_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _with_restart(
        spark, data_dir, lambda s, w: start_platoon_positions(s, w["table"], w["checkpoint"], w["status"], trigger=CATCH_UP)
    )
    return read_platoon_positions(spark, work["table"])


def stream_stats_complete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _landed(spark, data_dir)
    snapshot = f"{work['root']}/console"
    start_stats_console(_stream(spark, work["landing"]), work["checkpoint"], snapshot, trigger=CATCH_UP).awaitTermination()
    return read_last_batch(spark, snapshot, STEP_STATS_SCHEMA)


def stream_window_stats_watermarked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _landed(spark, data_dir)
    start_window_stats_watermarked(
        _stream(spark, work["landing"]), work["table"], work["checkpoint"], work["status"], trigger=CATCH_UP
    ).awaitTermination()
    return read_upserted(spark, work["table"], WINDOW_STATS_SCHEMA, WINDOW_KEYS)


def _run_job(spark: SparkSession, data_dir: str, console: bool) -> JobLayout:
    work = _landed(spark, data_dir)
    layout = JobLayout(f"{work['root']}/job")
    outputs = ("raw_data", "stats", "windowed_stats") + (("console",) if console else ())
    queries = start_outputs(lambda: _stream(spark, work["landing"]), layout, outputs, {o: CATCH_UP for o in outputs})
    await_outputs(queries, until="all")
    return layout


def stream_batch_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_status(spark, _run_job(spark, data_dir, console=False))


def traffic_stream_job_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_summary(spark, _run_job(spark, data_dir, console=True))
