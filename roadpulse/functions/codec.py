"""Message payload codec: bytes to text, JSON text to a position struct, and back.

All three are Spark's own JSON expressions, so they stay inside whole-stage code generation.
Decoding is permissive: a payload that is not a JSON object, or is cut off, gives a null struct
(nine null fields) and the row stays; a field of the wrong type is null on its own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.schemas import POSITION_COLUMNS, POSITION_FIELDS, POSITION_SCHEMA

_END_MARK = "_end_of_payload"


def payload_text(value: Column | str = "value") -> Column:
    """The message bytes read as UTF-8 text; null stays null."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def position_schema(fields: Iterable[str] | None = None) -> T.StructType:
    """The declared position schema, or the part of it holding ``fields``.

    A narrower schema parses fewer values per message; per-field decode rules do not
    depend on the other fields, so the kept fields decode exactly as under the full schema.
    """
    if fields is None:
        return POSITION_SCHEMA
    wanted = set(fields)
    return T.StructType([T.StructField(n, t, True) for n, t in POSITION_FIELDS if n in wanted])


def decode_position(text: Column, fields: Iterable[str] | None = None) -> Column:
    """Parse JSON text into a position struct under the fixed schema.

    Field names match case-sensitively, unknown fields are ignored, the bare token NaN and the
    string "NaN" read as NaN, and a number in a string field keeps its text. Strings in single quotes
    and text after the object are not JSON: such a payload gives a null struct.

    The parser stops at the end of the first value, so the text is read as the first element of an array
    that ends with a mark: anything after the object breaks the array or moves the mark.
    """
    schema = position_schema(fields)
    marked = T.StructType([*schema.fields, T.StructField(_END_MARK, T.BooleanType(), True)])
    closed = F.concat(F.lit("["), text, F.lit(f',{{"{_END_MARK}":true}}]'))
    values = F.from_json(closed, T.ArrayType(marked), {"allowSingleQuotes": "false"})
    whole = (F.size(values) == 2) & values[1][_END_MARK]
    return F.when(whole, F.struct(*[values[0][name].alias(name) for name in schema.names]))


def encode_position(columns: Iterable[str] = POSITION_COLUMNS) -> Column:
    """One self-describing JSON object per row; nulls are written as null, not omitted."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def no_position_field(decoded: Column, fields: Iterable[str] = POSITION_COLUMNS) -> Column:
    """True when a decoded struct carries none of the position fields."""
    checks = [decoded.getField(n).isNull() for n in fields]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return F.coalesce(out, F.lit(True))
