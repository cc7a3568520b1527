"""JSON encoding and strict decoding of planet messages.

Spark's own JSON reader forgives too much for a feed that is to be monitored: it
accepts text after the object, numbers as text and incomplete dates. Payloads
are therefore checked in Arrow batches, and only fields of the right kind reach
the typed reader.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from datetime import datetime
from decimal import Decimal, InvalidOperation

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import STREAM_COLUMNS, STREAM_SCHEMA

_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_DAY_FIRST = re.compile(r"[0-9]{2}/[0-9]{2}/[0-9]{4}")
_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")

PIECE = 500  # payloads whose results a Python worker holds at once


def decode_payload(value: Column) -> Column:
    """Message bytes as UTF-8 text."""
    return value.cast("string")


def _constant(name: str) -> float:
    """NaN is a number of the feed; infinities aren't JSON."""
    if name != "NaN":
        raise ValueError(name)
    return float(name)


def _integer(digits: str) -> int | float:
    """An integer of any length; those beyond all fields are numbers like 1e999."""
    return int(digits) if len(digits) < 400 else float(digits)


class _Written(float):
    """A number together with its digits, which tell exactly whether it is whole."""

    def __new__(cls, digits: str) -> _Written:
        number = super().__new__(cls, digits)
        number.digits = digits
        return number


def _load(value: bytes | None, parse_float=float) -> dict | None:
    """The one complete JSON object that the bytes hold, or None; NaN is a number."""
    try:
        found = json.loads((value or b"").decode("utf-8", "replace"), parse_constant=_constant, parse_int=_integer,
                           parse_float=parse_float)
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def _fits(value: object, kind: str) -> bool:
    if kind == "string":
        return isinstance(value, str)
    if kind == "date":
        return isinstance(value, str) and bool(_DATE.fullmatch(value))
    if isinstance(value, bool):
        return False
    if kind == "int":
        return isinstance(value, int) and -(1 << 31) <= value < 1 << 31
    return isinstance(value, (int, float))


def _in_pieces(batches: Iterator[pa.Array], result: Callable[[bytes | None], object], kind: pa.DataType) -> Iterator[pa.Array]:
    """The result for each payload, handed on piece by piece: a worker never holds those of a whole batch."""
    for values in batches:
        for start in range(0, len(values), PIECE):
            yield pa.array([result(v.as_py()) for v in values[start:start + PIECE]], kind)
        del values  # before the next batch is read


def object_keys(value: Column) -> Column:
    """The distinct top-level keys of a payload, or NULL if it isn't one complete JSON object."""
    def found(payload: bytes | None) -> list[str] | None:
        fields = _load(payload)
        # Half of a surrogate pair is valid in JSON but not in UTF-8.
        return None if fields is None else list(dict.fromkeys(k.encode("utf-8", "replace").decode() for k in fields))

    @F.arrow_udf("array<string>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _in_pieces(batches, found, pa.list_(pa.string()))
    return keys(value)


def parse_fields(value: Column, schema: T.StructType = STREAM_SCHEMA) -> Column:
    """Typed struct of the schema's fields, from a payload's bytes.

    Keys match names exactly and other keys are ignored. A field is NULL when it is
    missing, null or of the wrong kind: integers need a JSON integer of 32 bits,
    doubles a JSON number or NaN, dates text as yyyy-MM-dd, strings text. The struct
    is NULL for anything but one complete JSON object.
    """
    kinds = {f.name: f.dataType.simpleString() for f in schema.fields}

    def fitting(payload: bytes | None) -> str | None:
        fields = _load(payload)
        return None if fields is None else json.dumps({k: v for k, v in fields.items() if k in kinds and _fits(v, kinds[k])})

    @F.arrow_udf("string")
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _in_pieces(batches, fitting, pa.string())
    # Otherwise a filter on a field would check each payload again, in a second Python worker for each task.
    return F.from_json(checked.asNondeterministic()(value), schema)


def _whole(digits: str) -> int | None:
    """The 32-bit integer that a JSON number such as 2023.0 or 2.023e3 stands for, if it is one."""
    if not -(1 << 31) <= float(digits) < 1 << 31:
        return None
    try:
        number = Decimal(digits)
    except InvalidOperation:  # an exponent beyond all bounds
        return None
    return int(number) if number == number.to_integral_value() else None


def _mended(value: object, kind: str) -> object:
    """What a value of the wrong kind plainly stands for in a field of this kind, or None."""
    if kind == "date" and isinstance(value, str) and _DAY_FIRST.fullmatch(value):
        try:
            return datetime.strptime(value, "%d/%m/%Y").date().isoformat()
        except ValueError:
            return None
    if kind not in ("int", "double"):
        return None
    if isinstance(value, str) and _NUMBER.fullmatch(value.strip(" ")):
        value = _Written(value.strip(" "))
        return _whole(value.digits) if kind == "int" else value
    return _whole(value.digits) if kind == "int" and isinstance(value, _Written) else None


def _mend(found: dict, kinds: dict[str, str]) -> tuple[dict, list[str]]:
    """(fields with values that fit, names of those that strict decoding would lose)."""
    spelled: dict[str, list[str]] = {}
    for key in found:
        if key.isascii():
            spelled.setdefault(key.upper(), []).append(key)
    fields, mended = {}, []
    for name, kind in kinds.items():
        keys = [name] if name in found else spelled.get(name.upper(), [])
        if len(keys) != 1:
            continue
        value = found[keys[0]]
        fits = _fits(value, kind)
        if not fits:
            value = _mended(value, kind)
        if value is not None:
            fields[name] = value
            if not fits or keys[0] != name:
                mended.append(name)
    return fields, mended


def repair_fields(value: Column, schema: T.StructType = STREAM_SCHEMA) -> Column:
    """Struct of ``json`` and ``repaired``, or NULL for anything but one complete JSON object.

    ``json`` holds the payload's fields as strict decoding wants them, ``repaired``
    the names of those it would lose. A key may differ from its field in the case of
    ASCII letters if no other does; integers may be written 2023.0 or 2.023e3, numbers
    as text, dates as dd/MM/yyyy.
    """
    kinds = {f.name: f.dataType.simpleString() for f in schema.fields}

    def repaired(payload: bytes | None) -> dict | None:
        found = _load(payload, _Written)
        if found is None:
            return None
        fields, names = _mend(found, kinds)
        return {"json": json.dumps(fields), "repaired": names}

    @F.arrow_udf("json string, repaired array<string>")
    def mended(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _in_pieces(batches, repaired, pa.struct([("json", pa.string()), ("repaired", pa.list_(pa.string()))]))
    return mended(value)


def outcome(value: Column, keys: list[str] = STREAM_COLUMNS) -> Column:
    """First decoding outcome that applies: null_value, empty, not_json, complete, partial."""
    found = object_keys(value)
    has_all = F.size(F.array_except(F.array(*[F.lit(k) for k in keys]), found)) == 0
    return (F.when(value.isNull(), "null_value")
            .when(F.octet_length(value) == 0, "empty")
            .when(found.isNull(), "not_json")
            .when(has_all, "complete")
            .otherwise("partial"))


def encode_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One JSON object per row with every listed column as a key.

    NULL is an explicit null, dates are yyyy-MM-dd text, integers are JSON
    integers, doubles are numbers that parse back to the same double, and NaN
    is the bare token NaN (the generator would quote it).
    """
    columns = columns or df.columns
    doubles = [c for c in columns
               if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))]
    text = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    if doubles:
        text = F.regexp_replace(text, '"(' + "|".join(doubles) + ')":"NaN"', '"$1":NaN')
    return text
