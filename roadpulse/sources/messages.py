"""Position messages: topic records, read in batch or as a stream, and their decoding.

Records carry the Kafka source layout (key, value, topic, partition, offset, timestamp,
timestampType). The same record layout is read from three places:

* a Kafka topic, with ``kafka_message_stream`` (needs the Spark Kafka connector on the
  classpath);
* a landing folder of record files (what a topic archiver writes), with ``message_stream``;
* a finished table of records, in batch, with ``read_messages``.

``decode_messages`` works on any of them, batch or streaming.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.codec import decode_position, payload_text
from roadpulse.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS

DEFAULT_TOPIC = "vehicle_positions"


def read_messages(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """A finished table of topic records, in batch."""
    return spark.read.schema(MESSAGE_SCHEMA).format(fmt).load(location)


def message_stream(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the record files of a landing folder (or glob), oldest file first.

    The file source records which files each micro-batch took in the query's checkpoint, so a
    restarted query resumes after the last committed batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(location)


def kafka_options(
    servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Options of the Kafka source: one topic, starting at the newest offset by default.

    ``maxOffsetsPerTrigger`` bounds a micro-batch so a backlog is worked off in slices rather
    than in one oversized batch.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if extra:
        opts.update({str(k): str(v) for k, v in extra.items()})
    return opts


def kafka_message_stream(spark: SparkSession, **options) -> DataFrame:
    """Subscribe to a Kafka topic; see ``kafka_options`` for the arguments."""
    return spark.readStream.format("kafka").options(**kafka_options(**options)).load()


def decode_messages(
    records: DataFrame,
    fields: Iterable[str] | None = None,
    keep_identity: bool = True,
) -> DataFrame:
    """One row per record: ``partition``, ``offset`` and the decoded position fields.

    Other record metadata is dropped. An undecodable payload gives null fields and the row
    stays. ``fields`` narrows the parse to the columns a plan needs.
    """
    wanted = set(POSITION_COLUMNS if fields is None else fields)
    names = [n for n in POSITION_COLUMNS if n in wanted]
    ident = ["partition", "offset"] if keep_identity else []
    staged = records.select(*ident, decode_position(payload_text("value"), names).alias("record"))
    return staged.select(*ident, *[F.col("record").getField(n).alias(n) for n in names])
