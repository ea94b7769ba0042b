"""The live map of platoons: the same rows for any split, order, restart or repeated batch."""

import json
import random
from datetime import datetime

from roadpulse.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS
from roadpulse.sinks import batch_writer
from roadpulse.sources import message_stream
from roadpulse.streaming import CATCH_UP
from roadpulse.streaming.platoons import (
    compact_platoon_positions,
    latest_positions,
    named_positions,
    read_platoon_positions,
    start_platoon_positions,
)
from tests.helpers import norm, rows_of, same_rows


def made_up_records():
    """Records with ties, late and repeated messages, missing and NaN times and missing names."""
    draw, records = random.Random(5), []
    for offset in range(300):
        t = draw.choice([None, float("nan"), *range(0, 40, 5)])
        row = {"name": draw.choice(["a", "A", "b ", "é", None, "only late"]), "t": t, "v": draw.choice([None, float(offset)])}
        sent = datetime(2024, 1, 1, 0, 0, draw.randrange(4))
        records.append((None, json.dumps(row).encode(), "vehicle_positions", draw.randrange(3), offset // 2, sent, 0))
    return records + [(None, b"broken", "vehicle_positions", 9, 0, datetime(2024, 1, 1), 0)]


def latest(records):
    best = {}
    for _, value, _, partition, offset, sent, _ in records[:-1]:
        row = json.loads(value)
        t = row["t"]
        rank = (0, 0) if t is None else (1, 0) if t != t else (2, t)
        if row["name"] is not None:
            best[row["name"]] = max(best.get(row["name"], ((),)), ((rank, sent, partition, offset), row, sent), key=lambda b: b[0])
    return [tuple(norm(row.get(c)) for c in POSITION_COLUMNS) + (sent,) for _, row, sent in best.values()]


def test_latest_positions_do_not_depend_on_arrival(spark, work):
    records = made_up_records()
    # A place on the topic holds one record.
    records = list({(r[3], r[4]): r for r in records}.values())
    for seed, parts in ((1, 1), (2, 4)):
        random.Random(seed).shuffle(shuffled := records[:-1])
        root = f"{work}/{seed}"
        for part in range(parts):
            arrival = spark.createDataFrame(shuffled[part::parts], MESSAGE_SCHEMA)
            arrival.coalesce(1).write.parquet(f"{root}/in/part={part}")
            stream = message_stream(spark, f"{root}/in", max_files_per_trigger=1)
            start_platoon_positions(stream, f"{root}/table", f"{root}/checkpoint", trigger=CATCH_UP).awaitTermination()
        got = rows_of(read_platoon_positions(spark, f"{root}/table"))
        assert same_rows(got, latest(records))
        # An old batch that is stored again later changes nothing, before or after compaction.
        again = batch_writer(f"{root}/table", "platoon_positions", prepare=latest_positions)
        again(named_positions(spark.createDataFrame(shuffled[:50], MESSAGE_SCHEMA)), 0)
        assert same_rows(rows_of(read_platoon_positions(spark, f"{root}/table")), got)
        assert compact_platoon_positions(spark, f"{root}/table")
        assert same_rows(rows_of(read_platoon_positions(spark, f"{root}/table")), got)
