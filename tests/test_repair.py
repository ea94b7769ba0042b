"""Lenient reading of messages; all payloads are made up for the test."""

import json
import random

from roadpulse.operators.repair import repair_messages
from roadpulse.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS
from tests.helpers import rows_of

FULL = {"name": "7", "dn": 5, "orig": "a", "dest": "b", "t": 1.5, "link": "L", "x": 2.0, "s": 3.0, "v": 4.0}


def repaired(spark, payloads):
    rows = [(None, p.encode() if p is not None else None, "t", 0, i, None, 0) for i, p in enumerate(payloads)]
    got = rows_of(repair_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)))
    return {row[1]: (dict(zip(POSITION_COLUMNS, row[2:11])), row[11]) for row in got}


def changed(**fields):
    return json.dumps(FULL | fields)


def test_fields_that_can_be_read_leniently(spark):
    cases = [
        (changed(t=" 1.5 "), {}, 1),
        (changed(dn=5.0), {}, 1),
        (changed(dn="5", v="4e0"), {}, 2),
        (json.dumps([FULL]), {}, 9),
        (f" [ {changed(dn=5.0)} ] ", {}, 9),
        ('{"T": 3, "t2": 4, "LINK": " é ", "Link": "second"}', dict.fromkeys(FULL) | {"t": 3.0, "link": " é "}, 2),
        ('{"V": NaN, "DN": "-2"}', dict.fromkeys(FULL) | {"v": "NaN", "dn": -2}, 2),
        ('{"Name": 7}', dict.fromkeys(FULL) | {"name": "7"}, 1),
    ]
    got = repaired(spark, [payload for payload, _, _ in cases])
    assert got == {i: (fields or FULL, n) for i, (_, fields, n) in enumerate(cases)}


def test_payloads_that_gain_nothing(spark):
    cases = [None, "", "x", "5", "[]", "[5]", "[null]", "{}", json.dumps(FULL), json.dumps([FULL, FULL]), changed(dn="5")[:-1]]
    cases += [json.dumps([[FULL]]), json.dumps([FULL]) + " x", json.dumps([FULL])[:-1], '{"T":1} {"T":2}', '{"T":1}, {"T":2}', '{"T":1}],[{"T":2}']
    cases += [changed(dn=5.5), changed(dn=3e9), changed(dn="five"), changed(t="01"), changed(t="1 2"), changed(t=None, T=5), changed(t=True), changed(t="")]
    assert repaired(spark, cases) == {}


def test_random_spellings(spark):
    draw = random.Random(4)
    payloads, expected = [], {}
    for i in range(200):
        fields, gained = {}, 0
        for name, value in FULL.items():
            spelled = name.upper() if draw.random() < 0.2 else name
            quoted = not isinstance(value, str) and draw.random() < 0.2
            fields[spelled] = str(value) if quoted else value
            gained += quoted or spelled != name
        payloads.append(json.dumps(fields))
        if gained:
            expected[i] = FULL, gained
    assert repaired(spark, payloads) == expected
