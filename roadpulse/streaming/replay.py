"""Replay a finished trajectory log as a stream: one time step per tick, in ascending time.

Plan:

1. count rows per distinct step and number the steps (dense rank of ``t``, NaN last, null left
   out) with the distributed sequence of ``roadpulse.operators.sequence``, never a single-task
   window;
2. write the log once under the job folder, partitioned into *blocks* of consecutive steps
   sized to about ``target_rows`` rows each (one step per block when steps are large), sorted
   by step inside each file so Parquet row-group statistics isolate a step;
3. drive delivery with the ``rate-micro-batch`` source: micro-batch ``k`` is tick ``k``, and its
   ``foreachBatch`` reads only step ``k`` -- one block folder, pruned to the step -- and hands
   it to the caller's sink.

A stream-static join would not do: Spark does not apply dynamic partition pruning under a
streaming leaf, so every tick would scan the whole log. The clock's checkpoint records the ticks
done, so a stopped replay resumes at the next step. The clock never ends by itself;
``snapshot_replay`` stops the query after the last step.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators.sequence import with_sequence
from roadpulse.schemas import POSITION_COLUMNS, POSITION_SCHEMA
from roadpulse.sinks.files import create_file, names_in, read_file

DEFAULT_INTERVAL_S = 1.0
TARGET_BLOCK_ROWS = 4_000_000

STAGED_SCHEMA = T.StructType([T.StructField("step", T.LongType(), True), *POSITION_SCHEMA.fields])


@dataclass(frozen=True)
class StagedLog:
    """A log written for replay: ``location/block=<b>/`` holds steps ``b*per_block ...``."""

    location: str
    n_steps: int
    steps_per_block: int

    def step(self, spark: SparkSession, k: int) -> DataFrame:
        """The rows of step ``k``: one block folder, filtered (and row-group pruned) to ``k``."""
        block = f"{self.location.rstrip('/')}/block={int(k) // self.steps_per_block}"
        return spark.read.schema(STAGED_SCHEMA).parquet(block).where(F.col("step") == F.lit(int(k)))


def stage_log(
    spark: SparkSession, positions: DataFrame, location: str, target_rows: int = TARGET_BLOCK_ROWS
) -> StagedLog:
    """Number the steps and write the log in step blocks under ``location`` (a new folder)."""
    per_step = positions.where(F.col("t").isNotNull()).groupBy("t").agg(F.count(F.lit(1)).alias("rows"))
    steps = with_sequence(per_step, [F.col("t").asc()], "step")
    totals = steps.agg(F.count(F.lit(1)).alias("n"), F.sum("rows").alias("rows")).first()
    n_steps, total_rows = int(totals["n"]), int(totals["rows"] or 0)
    per_block = max(1, int(target_rows * n_steps // max(total_rows, 1)))
    lookup = steps.select("t", "step", (F.col("step") / F.lit(per_block)).cast("bigint").alias("block"))
    staged = positions.join(lookup, "t").select("block", "step", *POSITION_COLUMNS)
    (
        staged.repartitionByRange("block", "step", "name")
        .sortWithinPartitions("step")
        .write.mode("errorifexists")
        .partitionBy("block")
        .parquet(location)
    )
    return StagedLog(location, n_steps, per_block)


def tick_stream(spark: SparkSession, interval_s: float = DEFAULT_INTERVAL_S) -> DataFrame:
    """One row per micro-batch; micro-batch ``k`` carries the value ``k``."""
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .option("numPartitions", 1)
        .option("advanceMillisPerBatch", max(1, int(interval_s * 1000)))
        .load()
    )


def replay_staged(
    spark: SparkSession,
    staged: StagedLog,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval_s: float = DEFAULT_INTERVAL_S,
    poll_s: float = 0.2,
) -> StreamingQuery:
    """Deliver step ``k`` to ``sink(rows, k)`` on tick ``k``, then stop after the last step."""

    def deliver(_: DataFrame, batch_id: int) -> None:
        if batch_id < staged.n_steps:
            sink(staged.step(spark, batch_id), batch_id)

    trigger = f"{int(interval_s * 1000)} milliseconds" if interval_s > 0 else "0 seconds"
    query = (
        tick_stream(spark, interval_s)
        .writeStream.foreachBatch(deliver)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger)
        .start()
    )
    try:
        while query.isActive:
            progress = query.lastProgress
            if progress is not None and int(progress["batchId"]) >= staged.n_steps - 1:
                break
            query.awaitTermination(poll_s)
        err = query.exception()
        if err is not None:
            raise err
    finally:
        if query.isActive:
            query.stop()
    return query


def snapshot_replay(
    spark: SparkSession,
    positions: DataFrame,
    location: str,
    sink: Callable[[DataFrame, int], None],
    interval_s: float = DEFAULT_INTERVAL_S,
) -> StagedLog:
    """Stage the log under ``location`` and replay it step by step into ``sink``.

    Called again with the same ``location``, it goes on where it stopped: the staged log is described in a
    file that appears once all of it is written, and the clock remembers the steps done. A step whose
    ``sink`` failed is delivered again, with the same number.
    """
    root = location.rstrip("/")
    if "staged.json" in names_in(spark, root):
        staged = StagedLog(**json.loads(read_file(spark, f"{root}/staged.json")))
    else:
        staged = stage_log(spark, positions, f"{root}/staged-{uuid.uuid4().hex[:12]}")
        create_file(spark, f"{root}/staged.json", json.dumps(asdict(staged)))
    if staged.n_steps:
        replay_staged(spark, staged, sink, f"{root}/clock", interval_s)
    return staged
