"""The consumer job: several stored outputs off one record stream, run together.

Each output reads the source by itself and keeps its own checkpoint under one job folder:

    <location>/raw_data, <location>/stats, <location>/windowed_stats   stored tables
    <location>/status                                                per-batch write status
    <location>/checkpoints/<output>                                  offsets and state
    <location>/console                                               last complete result

The job runs until any output stops (the default) and then stops the others; a failed output
re-raises its error. With catch-up triggers (``availableNow``), ``until="all"`` lets every
output drain the backlog.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.schemas import RAW_STREAM_SCHEMA, STEP_KEYS, STEP_STATS_SCHEMA, WINDOW_KEYS, WINDOW_STATS_SCHEMA
from roadpulse.sinks.status import read_status
from roadpulse.sinks.tables import read_appended, read_upserted
from roadpulse.streaming.outputs import (
    CONSOLE_TRIGGER,
    RAW_TRIGGER,
    STATS_TRIGGER,
    WINDOW_TRIGGER,
    Trigger,
    start_link_stats,
    start_raw_ingest,
    start_stats_console,
    start_window_stats,
)


@dataclass(frozen=True)
class JobLayout:
    """Folders of one consumer job."""

    location: str

    def table(self, output: str) -> str:
        return f"{self.location.rstrip('/')}/{output}"

    def checkpoint(self, output: str) -> str:
        return f"{self.location.rstrip('/')}/checkpoints/{output}"

    @property
    def status(self) -> str:
        return f"{self.location.rstrip('/')}/status"

    @property
    def console(self) -> str:
        return f"{self.location.rstrip('/')}/console"


def start_outputs(
    source: Callable[[], DataFrame],
    layout: JobLayout,
    outputs: tuple[str, ...] = ("raw_data", "stats", "windowed_stats"),
    triggers: dict[str, Trigger] | None = None,
    on_error: str = "raise",
) -> dict[str, StreamingQuery]:
    """Start one query per output; ``source()`` builds a fresh record stream for each."""
    trig = {"raw_data": RAW_TRIGGER, "stats": STATS_TRIGGER, "windowed_stats": WINDOW_TRIGGER, "console": CONSOLE_TRIGGER}
    trig.update(triggers or {})
    started: dict[str, StreamingQuery] = {}
    try:
        for out in outputs:
            common = {"checkpoint": layout.checkpoint(out), "trigger": trig[out]}
            if out == "raw_data":
                q = start_raw_ingest(source(), layout.table(out), status=layout.status, on_error=on_error, **common)
            elif out == "stats":
                q = start_link_stats(source(), layout.table(out), status=layout.status, on_error=on_error, **common)
            elif out == "windowed_stats":
                q = start_window_stats(source(), layout.table(out), status=layout.status, on_error=on_error, **common)
            elif out == "console":
                q = start_stats_console(source(), snapshot=layout.console, **common)
            else:
                raise ValueError(f"unknown output {out!r}")
            started[out] = q
    except Exception:
        for q in started.values():
            q.stop()
        raise
    return started


def await_outputs(queries: dict[str, StreamingQuery], until: str = "any", poll_s: float = 0.5) -> None:
    """Block until one output stops (``until="any"``) or all do (``"all"``), then stop the rest.

    An output that failed re-raises its error after the others are stopped.
    """
    if until not in ("any", "all"):
        raise ValueError("until must be 'any' or 'all'")
    try:
        while True:
            stopped = [name for name, q in queries.items() if not q.isActive]
            for name in stopped:
                err = queries[name].exception()
                if err is not None:
                    raise err
            if (until == "any" and stopped) or len(stopped) == len(queries):
                return
            for q in queries.values():
                if q.isActive:
                    q.awaitTermination(poll_s)
                    break
            else:
                time.sleep(poll_s)
    finally:
        for q in queries.values():
            if q.isActive:
                q.stop()


def run_traffic_stream_job(
    source: Callable[[], DataFrame],
    location: str,
    console: bool = False,
    triggers: dict[str, Trigger] | None = None,
    until: str = "any",
    on_error: str = "raise",
) -> dict[str, StreamingQuery]:
    """Start the raw, per-step and per-bucket outputs (and the console view if asked) and wait."""
    outputs = ("raw_data", "stats", "windowed_stats") + (("console",) if console else ())
    queries = start_outputs(source, JobLayout(location), outputs, triggers, on_error)
    await_outputs(queries, until)
    return queries


def stored_raw(spark: SparkSession, layout: JobLayout) -> DataFrame:
    return read_appended(spark, layout.table("raw_data"), RAW_STREAM_SCHEMA)


def stored_stats(spark: SparkSession, layout: JobLayout) -> DataFrame:
    return read_upserted(spark, layout.table("stats"), STEP_STATS_SCHEMA, STEP_KEYS)


def stored_window_stats(spark: SparkSession, layout: JobLayout) -> DataFrame:
    return read_upserted(spark, layout.table("windowed_stats"), WINDOW_STATS_SCHEMA, WINDOW_KEYS)


def stored_status(spark: SparkSession, layout: JobLayout) -> DataFrame:
    return read_status(spark, layout.status)


def job_summary(spark: SparkSession, layout: JobLayout) -> DataFrame:
    """Rows stored and batches written per output, from the stored tables and status log."""
    status = stored_status(spark, layout).groupBy("collection").agg(
        F.count(F.lit(1)).alias("batches"), F.count_if(~F.col("ok")).alias("failed_batches")
    )
    sizes = (
        stored_raw(spark, layout).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("raw_data").alias("collection"), "rows")
        .unionByName(stored_stats(spark, layout).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("stats").alias("collection"), "rows"))
        .unionByName(stored_window_stats(spark, layout).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("windowed_stats").alias("collection"), "rows"))
    )
    return sizes.join(status, "collection", "left").select("collection", "rows", "batches", "failed_batches")
