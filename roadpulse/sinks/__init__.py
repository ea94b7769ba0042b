"""Sinks: exactly-once append and keyed-upsert tables, per-batch status, stream batch writer."""

from roadpulse.sinks.status import STATUS_SCHEMA, read_status, record_status
from roadpulse.sinks.tables import (
    BATCH_COLUMN,
    adopt,
    compact,
    new_writer,
    newest_per_key,
    read_appended,
    read_batches,
    read_last_batch,
    read_latest,
    read_upserted,
    with_storage_id,
    write_batch,
)
from roadpulse.sinks.writer import Destination, batch_writer

__all__ = [
    "BATCH_COLUMN",
    "Destination",
    "STATUS_SCHEMA",
    "adopt",
    "batch_writer",
    "compact",
    "newest_per_key",
    "read_appended",
    "read_batches",
    "read_status",
    "read_upserted",
    "new_writer",
    "record_status",
    "with_storage_id",
    "write_batch",
    "read_last_batch",
    "read_latest",
]
