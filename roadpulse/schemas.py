"""Declared schemas of the position record, the message record and the stored tables.

Positions are never schema-inferred: every reader and decoder applies these types, so a
missing column reads as null and an unexpected one is ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of one platoon sample, in export order, all nullable.
POSITION_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("name", T.StringType()),
    ("dn", T.IntegerType()),
    ("orig", T.StringType()),
    ("dest", T.StringType()),
    ("t", T.DoubleType()),
    ("link", T.StringType()),
    ("x", T.DoubleType()),
    ("s", T.DoubleType()),
    ("v", T.DoubleType()),
)
POSITION_COLUMNS: tuple[str, ...] = tuple(name for name, _ in POSITION_FIELDS)
POSITION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in POSITION_FIELDS])

# A message record as a topic source delivers it (the Kafka source layout).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Per-step statistics: key (time, link).
STEP_KEYS: tuple[str, ...] = ("time", "link")
STEP_STATS_SCHEMA = T.StructType(
    [
        T.StructField("time", T.DoubleType(), True),
        T.StructField("link", T.StringType(), True),
        T.StructField("vcount", T.LongType(), True),
        T.StructField("vspeed", T.DoubleType(), True),
        T.StructField("vmax", T.DoubleType(), True),
        T.StructField("vmin", T.DoubleType(), True),
    ]
)
STEP_STATS_COLUMNS: tuple[str, ...] = tuple(STEP_STATS_SCHEMA.names)
STEP_MEASURES: tuple[str, ...] = ("vcount", "vspeed", "vmax", "vmin")

# Per-bucket statistics: key (window_start, link). Same measures, other names.
WINDOW_KEYS: tuple[str, ...] = ("window_start", "link")
WINDOW_STATS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.DoubleType(), True),
        T.StructField("link", T.StringType(), True),
        T.StructField("vcount", T.LongType(), True),
        T.StructField("avg_speed", T.DoubleType(), True),
        T.StructField("max_speed", T.DoubleType(), True),
        T.StructField("min_speed", T.DoubleType(), True),
    ]
)
WINDOW_STATS_COLUMNS: tuple[str, ...] = tuple(WINDOW_STATS_SCHEMA.names)
WINDOW_MEASURES: tuple[str, ...] = ("vcount", "avg_speed", "max_speed", "min_speed")

# Stored raw rows: a storage id followed by the nine decoded fields.
RAW_SCHEMA = T.StructType([T.StructField("doc_id", T.StringType(), True), *POSITION_SCHEMA.fields])
RAW_COLUMNS: tuple[str, ...] = tuple(RAW_SCHEMA.names)

# Decoded message rows: the record's own identity followed by the nine fields.
DECODED_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        *POSITION_SCHEMA.fields,
    ]
)

# Raw rows stored by the ingest stream: storage id, record identity, nine fields.
RAW_STREAM_SCHEMA = T.StructType([T.StructField("doc_id", T.StringType(), True), *DECODED_SCHEMA.fields])

# Latest known position of a platoon, with the record it came from.
PLATOON_POSITION_SCHEMA = T.StructType(
    [
        *POSITION_SCHEMA.fields,
        T.StructField("sent_at", T.TimestampType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
    ]
)

# Latest statistics per link, as reported.
LATEST_COLUMNS: tuple[str, ...] = ("link", "last_time", "vcount", "vspeed", "vmax", "vmin")
