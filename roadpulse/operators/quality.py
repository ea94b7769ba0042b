"""Topic quality reports: repeated payloads and late messages.

Both run on the record table (or a landing folder read in batch) before or beside ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.codec import decode_position, payload_text

# Records per offset chunk in the late-message scan; bounds the rows one window task sorts.
OFFSET_CHUNK = 1 << 16

# DuckDB SQL of payloads that occur more than once in a ``position_messages`` view.
REPEATED_PAYLOAD_REPORT_SQL = """
SELECT decode(value) AS payload, count(*) AS copies,
       min({'p': "partition", 'o': "offset"}).p AS first_partition,
       min({'p': "partition", 'o': "offset"}).o AS first_offset,
       max({'p': "partition", 'o': "offset"}).p AS last_partition,
       max({'p': "partition", 'o': "offset"}).o AS last_offset
FROM position_messages
WHERE value IS NOT NULL
GROUP BY value
HAVING count(*) > 1
"""


def repeated_payload_report(records: DataFrame) -> DataFrame:
    """Payloads sent more than once (retried sends, rows exported twice), one row each.

    One aggregation keyed by the payload bytes with partial aggregation before the shuffle, so
    a payload repeated very often is pre-counted in every task; no list of copies is built.
    """
    first = F.min(F.struct("partition", "offset"))
    last = F.max(F.struct("partition", "offset"))
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), first.alias("first"), last.alias("last"))
        .where(F.col("copies") > 1)
        .select(
            payload_text("value").alias("payload"),
            "copies",
            F.col("first.partition").alias("first_partition"),
            F.col("first.offset").alias("first_offset"),
            F.col("last.partition").alias("last_partition"),
            F.col("last.offset").alias("last_offset"),
        )
    )


def late_message_report(records: DataFrame, tolerance_s: float = 60.0, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Records whose ``t`` is more than ``tolerance_s`` older than the largest ``t`` of any
    earlier record (smaller offset) in the same topic partition.

    The running maximum is computed without putting a whole topic partition into one task:
    offsets are cut into chunks of ``chunk`` records; a small table gives each chunk the maximum
    of all earlier chunks, and a window bounded by the chunk gives the maximum earlier in the
    chunk. Null and NaN ``t`` never count as late and do not raise the maximum.
    """
    decoded = records.select(
        "partition", "offset", "timestamp", decode_position(payload_text("value"), ["t"]).getField("t").alias("t")
    )
    usable = F.when(~F.isnan("t"), F.col("t"))
    tagged = decoded.withColumn("chunk", F.floor(F.col("offset") / F.lit(int(chunk)))).withColumn("t_num", usable)
    chunk_max = tagged.groupBy("partition", "chunk").agg(F.max("t_num").alias("chunk_max"))
    before_chunk = chunk_max.select(
        "partition",
        "chunk",
        F.max("chunk_max")
        .over(Window.partitionBy("partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("prior_chunks_max"),
    )
    in_chunk = Window.partitionBy("partition", "chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    scanned = tagged.withColumn("prior_in_chunk", F.max("t_num").over(in_chunk)).join(
        before_chunk, ["partition", "chunk"], "left"
    )
    prior = F.greatest(F.col("prior_chunks_max"), F.col("prior_in_chunk"))
    return (
        scanned.withColumn("prior_max_t", prior)
        .where(F.col("t_num") < F.col("prior_max_t") - F.lit(float(tolerance_s)))
        .select(
            "partition",
            "offset",
            "timestamp",
            "t",
            "prior_max_t",
            (F.col("prior_max_t") - F.col("t")).alias("lateness_s"),
        )
    )
