"""Repair of topic messages whose fields strict decoding turns into nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.codec import decode_position, payload_text
from roadpulse.schemas import POSITION_FIELDS

_NUMBER = r"^[ \t\n\r]*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?[ \t\n\r]*$"
_NOT_A_NUMBER = r'^"?NaN"?$'
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def only_object(text: Column) -> Column:
    """Names and values, as text, of the JSON object that ``text`` holds alone or as the only element of an array.

    Null for anything else. A mark after the payload shows that it is complete and has no text behind it.
    """
    listed = F.when(text.rlike(r"^[ \t\n\r]*\["), text).otherwise(F.concat(F.lit("["), text, F.lit("]")))
    values = F.from_json(
        F.concat(F.lit("["), listed, F.lit(',[{"end":"end"}]]')),
        T.ArrayType(T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
        {"allowSingleQuotes": "false"},
    )
    return F.when((F.size(values) == 2) & (F.size(F.get(values, F.lit(0))) == 1), F.get(F.get(values, F.lit(0)), F.lit(0)))


def lenient_value(entries: Column, name: str, kind: T.DataType) -> Column:
    """The field ``name`` from the entries of an object: spelled exactly, else the first in any ASCII case."""
    exact = F.filter(entries, lambda e: e["key"] == name)
    alike = F.filter(entries, lambda e: F.translate(e["key"], _UPPER, _LOWER) == name)
    text = F.when(F.size(exact) > 0, F.element_at(exact, -1)["value"]).otherwise(F.get(alike, F.lit(0))["value"])
    if isinstance(kind, T.StringType):
        return text
    number = F.when(text.rlike(_NUMBER), F.trim(F.translate(text, "\t\n\r", "   ")).try_cast("double"))
    if isinstance(kind, T.IntegerType):
        whole = (number == F.floor(number)) & number.between(-(2**31), 2**31 - 1)
        return F.when(whole, number.try_cast("int"))
    return F.when(text.rlike(_NOT_A_NUMBER), F.lit(float("nan"))).otherwise(number)


def repair_messages(records: DataFrame) -> DataFrame:
    """Records in which a lenient reading finds fields that strict decoding leaves null.

    ``partition, offset``, the nine position fields after repair, and ``repaired``, the number of fields gained. Accepted are
    names in another case, quoted numbers, whole numbers written as ``5.0`` and an object inside an array. What
    strict decoding reads stays as it is. Only records with a null field are read a second time.
    """
    names = [name for name, _ in POSITION_FIELDS]
    text = payload_text("value")
    strict = records.select("partition", "offset", text.alias("text"), decode_position(text).alias("strict"))
    gaps = F.array_contains(F.array(*[F.col("strict")[n].isNull() for n in names]), True)
    entries = F.map_entries(only_object(F.col("text")))
    opened = strict.where(gaps).select("partition", "offset", "strict", entries.alias("entries")).where("entries IS NOT NULL")
    read = opened.select(
        "partition", "offset", "strict", *[F.coalesce(F.col("strict")[n], lenient_value(F.col("entries"), n, k)).alias(n) for n, k in POSITION_FIELDS]
    )
    gained = sum((F.col("strict")[n].isNull() & F.col(n).isNotNull()).cast("bigint") for n in names)
    return read.withColumn("repaired", gained).where("repaired > 0").drop("strict")
