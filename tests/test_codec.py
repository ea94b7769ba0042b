"""Payload decoding and encoding.

Decoding is checked against a brute-force Python decoder that follows the message rules
field by field, over every record of the odd copy of the topic; encoding is checked by an exact
round trip of every trajectory row.
"""

import json
import math

import pytest
from pyspark.sql import functions as F

from roadpulse.functions.buckets import time_bucket
from roadpulse.functions.codec import decode_position, payload_text
from roadpulse.operators import bad_message_report, positions_to_json
from roadpulse.schemas import POSITION_FIELDS, POSITION_SCHEMA
from roadpulse.sources import decode_messages, positions_scan, read_messages
from tests.helpers import norm

_SPECIAL = {"NaN": math.nan, "+INF": math.inf, "+Infinity": math.inf, "Infinity": math.inf,
            "-INF": -math.inf, "-Infinity": -math.inf}


def brute_force_decode(payload: bytes | None) -> tuple:
    """Nine fields from one payload, following the decode rules one by one."""
    nothing = (None,) * len(POSITION_FIELDS)
    if payload is None:
        return nothing
    try:
        obj = json.loads(payload.decode("utf-8"), parse_constant=lambda token: float(token))
    except (ValueError, UnicodeDecodeError):
        return nothing
    if not isinstance(obj, dict):
        return nothing
    out = []
    for name, dtype in POSITION_FIELDS:
        value = obj.get(name)
        kind = dtype.typeName()
        if value is None:
            out.append(None)
        elif kind == "string":
            if isinstance(value, str):
                out.append(value)
            elif isinstance(value, bool):
                out.append("true" if value else "false")
            elif isinstance(value, int):
                out.append(str(value))
            else:
                out.append(json.dumps(value, separators=(",", ":")))
        elif kind == "integer":
            ok = isinstance(value, int) and not isinstance(value, bool) and -(2**31) <= value < 2**31
            out.append(value if ok else None)
        else:
            if isinstance(value, bool):
                out.append(None)
            elif isinstance(value, (int, float)):
                out.append(float(value))
            elif isinstance(value, str) and value in _SPECIAL:
                out.append(_SPECIAL[value])
            else:
                out.append(None)
    return tuple(out)


@pytest.fixture(scope="module")
def odd_messages(spark, data_root):
    return read_messages(spark, f"{data_root}/odd/position_messages.parquet")


def test_decode_matches_brute_force_on_every_record(odd_messages):
    got = {(r["partition"], r["offset"]): tuple(norm(v) for v in r[2:]) for r in decode_messages(odd_messages).collect()}
    raw = odd_messages.select("partition", "offset", "value").collect()
    assert len(got) == len(raw)
    mismatches = []
    for r in raw:
        expected = tuple(norm(v) for v in brute_force_decode(r["value"]))
        if got[(r["partition"], r["offset"])] != expected:
            mismatches.append((r["partition"], r["offset"], r["value"][:120] if r["value"] else None))
    assert mismatches == []


def test_decode_edge_payloads(spark):
    # Made-up payloads covering each decode rule.
    payloads = [
        '{"t":5,"link":"A","v":3,"zz":1}',
        '{"t":5,"link":"A","v":"12"}',
        '{"name":7,"dn":5.0,"t":5,"link":"A","v":3}',
        '{"T":5,"link":"A","v":3}',
        '{"t":5,"link":"A","v":NaN}',
        '{"t":5,"link":" a\\u00e9 ","v":null}',
        "not json",
        '{"t":5,"link":"A"',
        '[{"t":5}]',
        '{"msg": "hello"}',
        "",
        None,
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    got = [tuple(norm(v) for v in r) for r in df.select(decode_position(F.col("p")).alias("d")).select("d.*").collect()]
    want = [tuple(norm(v) for v in brute_force_decode(None if p is None else p.encode())) for p in payloads]
    assert got == want
    assert got[2][0] == "7" and got[2][1] is None
    assert got[5][5] == " aé "


def test_bad_message_report_lists_exactly_the_empty_decodes(odd_messages):
    report = bad_message_report(odd_messages)
    listed = {(r["partition"], r["offset"]) for r in report.collect()}
    expected = {
        (r["partition"], r["offset"])
        for r in odd_messages.select("partition", "offset", "value").collect()
        if all(v is None for v in brute_force_decode(r["value"]))
    }
    assert listed == expected
    payloads = {r["payload"] for r in report.collect()}
    assert '{"msg": "hello"}' in payloads and None in payloads


def test_json_export_round_trips_every_row(spark, data_root):
    pos = positions_scan(spark, f"{data_root}/odd/positions.parquet")
    encoded = positions_to_json(pos)
    assert encoded.count() == pos.count()
    back = encoded.select(decode_position(F.col("value")).alias("d")).select("d.*")
    assert back.schema == POSITION_SCHEMA
    a = sorted(tuple(norm(v, 15) for v in r) for r in pos.collect())
    b = sorted(tuple(norm(v, 15) for v in r) for r in back.collect())
    assert a == b
    sample = json.loads(encoded.first()["value"], parse_constant=float)
    assert list(sample) == [n for n, _ in POSITION_FIELDS]


def test_json_export_keeps_nulls(spark):
    row = spark.createDataFrame([(None, None, "a", "b", 1.0, "L", None, None, float("nan"))], POSITION_SCHEMA)
    value = positions_to_json(row).first()["value"]
    obj = json.loads(value, parse_constant=float)
    assert obj["name"] is None and obj["dn"] is None and "x" in obj
    assert math.isnan(float(obj["v"]))


def test_payload_text_keeps_null(spark):
    df = spark.createDataFrame([(None,), (bytearray(b"{}"),)], "value binary")
    assert [r[0] for r in df.select(payload_text("value")).collect()] == [None, "{}"]


@pytest.mark.parametrize(
    "t,bucket",
    [(29.999, 0.0), (30.0, 30.0), (-5.0, 0.0), (-31.0, -30.0), (3e9, 3e9), (float("nan"), None), (None, None), (0.0, 0.0)],
)
def test_time_bucket_truncates_toward_zero(spark, t, bucket):
    df = spark.createDataFrame([(t,)], "t double")
    assert df.select(time_bucket("t")).first()[0] == bucket


def test_text_that_is_not_json_gives_no_fields(spark):
    from roadpulse.functions.codec import decode_position

    payloads = [("{'t':5.0,'link':'A'}",), ('{"t":5.0,"link":"A"} xyz',), (' {"t":5.0,"link":"it\'s"}\n',)]
    decoded = spark.createDataFrame(payloads, "value string").select(decode_position(F.col("value")).alias("p")).select("p.t")
    assert [r.t for r in decoded.collect()] == [None, None, 5.0]


def test_text_after_the_first_object_is_not_json(spark):
    # Payloads made up for the test.
    bad = ['{"t":1.5,"link":"a"} x}', '{"t":1.5}{"t":2}', '{"t":1.5},{"t":2}', '{"t":1.5}] }', '{"t":1.5}}', '{"t":1,}', "{'t':1}"]
    good = ['{"t":1.5}', ' {"t":1.5}\n', '{"t":1.5,"note":"} x}"}', '{"t":1.5,"lane":{"t":[2]}}']
    rows = spark.createDataFrame([(text,) for text in bad + good], "value string")
    got = [r.t for r in rows.select(decode_position(F.col("value")).getField("t").alias("t")).collect()]
    assert got == [None] * len(bad) + [1.5] * len(good)
    listed = rows.selectExpr("0 AS partition", "0L AS offset", "timestamp'2024-01-01' AS timestamp", "value")
    assert sorted(r.payload for r in bad_message_report(listed).collect()) == sorted(bad)
