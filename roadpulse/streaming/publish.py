"""Publish a finished trajectory log to the position topic, one time step after another.

The replay (``roadpulse.streaming.replay``) hands each step to ``publish_step``, which keeps the
moving rows, encodes each as one keyless JSON message and writes them to the topic: the Kafka
sink when a broker is given, otherwise a landing folder with one folder per step (which
``roadpulse.sources.message_stream`` can read back as a stream). A step appears there whole and once: a
retried step whose messages have landed already is not sent again. The step's write completes
before the next tick, so each step is flushed before the next one starts, and the moving count
of every step -- 0 included -- is logged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.codec import encode_position
from roadpulse.operators.filters import moving_only
from roadpulse.schemas import POSITION_COLUMNS
from roadpulse.sinks.files import move_folder
from roadpulse.sources.messages import DEFAULT_TOPIC
from roadpulse.streaming.replay import DEFAULT_INTERVAL_S, StagedLog, snapshot_replay

SEND_RETRIES = 5


def land_messages(messages: DataFrame, landing: str, step: int) -> bool:
    """Add the messages of one step to a landing folder; false if that step has landed before.

    They are written beside the landing folder and moved into it in one go, so that a stream which
    watches it never sees a part of a step, or files of a failed attempt.
    """
    root = landing.rstrip("/")
    waiting = f"{root}-waiting/{uuid.uuid4().hex}"
    messages.write.mode("errorifexists").parquet(waiting)
    return move_folder(messages.sparkSession, waiting, f"{root}/step={int(step)}")


def kafka_writer_options(servers: str, topic: str = DEFAULT_TOPIC, retries: int = SEND_RETRIES) -> dict[str, str]:
    """Options of the Kafka sink: keyless records, bounded retries, all replicas acknowledge."""
    return {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.retries": str(int(retries)),
        "kafka.acks": "all",
    }


def step_messages(rows: DataFrame) -> DataFrame:
    """The messages of one step: moving rows only, each as one JSON ``value``."""
    return moving_only(rows).select(encode_position(POSITION_COLUMNS).cast("binary").alias("value"))


def publish_step(
    landing: str | None = None,
    kafka: dict[str, str] | None = None,
    log: Callable[[str], None] = print,
) -> Callable[[DataFrame, int], None]:
    """Build the per-step sink: write the step's messages, then log how many were sent."""
    if (landing is None) == (kafka is None):
        raise ValueError("give exactly one of landing or kafka")

    def send(rows: DataFrame, step: int) -> None:
        msgs = step_messages(rows).persist()
        try:
            if kafka is not None:
                msgs.write.format("kafka").options(**kafka).save()
            else:
                land_messages(msgs, landing, step)
            sent = msgs.count()
        finally:
            msgs.unpersist()
        t = rows.agg(F.max("t")).first()[0]
        log(f"step {step} (t={t}): sent {sent} moving platoons")

    return send


def replay_publish(
    spark: SparkSession,
    positions: DataFrame,
    location: str,
    landing: str | None = None,
    kafka: dict[str, str] | None = None,
    interval_s: float = DEFAULT_INTERVAL_S,
    log: Callable[[str], None] = print,
) -> StagedLog:
    """Replay ``positions`` step by step, publishing the moving rows of each step.

    With Kafka, a broker that cannot be reached fails the step's write, which stops the replay.
    """
    return snapshot_replay(spark, positions, location, publish_step(landing, kafka, log), interval_s)
