"""Replay jobs over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.schemas import POSITION_COLUMNS
from roadpulse.sinks.tables import read_batches, write_batch
from roadpulse.sources.positions import positions_scan
from roadpulse.streaming.replay import STAGED_SCHEMA, snapshot_replay
from roadpulse.workspace import fresh_dir, table_path


def snapshot_replay_job(spark: SparkSession, data_dir: str, interval_s: float = 0.0) -> DataFrame:
    """Replay the whole trajectory log, one step per tick, and return what was delivered.

    Each tick's rows are stored as one batch, so the result shows the step of every row and
    the batch (tick) it arrived in is ``step``. The interval defaults to 0 (ticks back to back);
    pass 1.0 for the live pace.
    """
    work = fresh_dir(spark, "replay")
    out = f"{work}/delivered"

    def keep(rows: DataFrame, step: int) -> None:
        write_batch(rows, out, step)

    snapshot_replay(spark, positions_scan(spark, table_path(data_dir, "positions")), work, keep, interval_s)
    return read_batches(spark, out, STAGED_SCHEMA).select("step", *POSITION_COLUMNS)
