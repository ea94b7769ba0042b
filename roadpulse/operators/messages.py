"""Operators between position rows and message payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.codec import decode_position, encode_position, no_position_field, payload_text
from roadpulse.schemas import POSITION_COLUMNS


def positions_to_json(positions: DataFrame) -> DataFrame:
    """One self-describing JSON message per row (``value``), nulls kept, no speed filter."""
    return positions.select(encode_position(POSITION_COLUMNS).alias("value"))


def bad_message_report(records: DataFrame) -> DataFrame:
    """Records whose payload yields no position field: null, empty, malformed or cut-off
    values, top-level arrays and objects with none of the field names (smoke messages)."""
    text = payload_text("value")
    return (
        records.select("partition", "offset", "timestamp", text.alias("payload"))
        .where(no_position_field(decode_position(F.col("payload"))))
    )
