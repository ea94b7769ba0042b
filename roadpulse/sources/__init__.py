"""Sources: trajectory logs, topic records (batch, landing folder, Kafka), stored tables and replay."""

from roadpulse.sources.messages import (
    DEFAULT_TOPIC,
    decode_messages,
    kafka_message_stream,
    kafka_options,
    message_stream,
    read_messages,
)
from roadpulse.sources.positions import positions_scan
from roadpulse.sources.stored import empty_frame, stored_table_scan

__all__ = [
    "DEFAULT_TOPIC",
    "decode_messages",
    "empty_frame",
    "kafka_message_stream",
    "kafka_options",
    "message_stream",
    "positions_scan",
    "read_messages",
    "stored_table_scan",
]
