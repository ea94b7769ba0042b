"""Column expressions: payload codec, time buckets, predicates and measures."""

from roadpulse.functions.buckets import time_bucket
from roadpulse.functions.codec import (
    decode_position,
    encode_position,
    no_position_field,
    payload_text,
    position_schema,
)
from roadpulse.functions.measures import number_rank, speed_measures
from roadpulse.functions.predicates import equals_exactly, is_moving

__all__ = [
    "decode_position",
    "encode_position",
    "equals_exactly",
    "is_moving",
    "no_position_field",
    "number_rank",
    "payload_text",
    "position_schema",
    "speed_measures",
    "time_bucket",
]
