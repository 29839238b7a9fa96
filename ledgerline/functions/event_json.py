"""Binding raw event lines to the envelope ``{"eventDate", "eventType", "eventBody"}``.

This is the one place where Python runs per row, on Arrow batches.  Spark's JSON reader
re-prints numbers through a double (``20.40`` becomes ``20.4``) and cannot tell a string ``"5"`` from the
number ``5``; the body's values must keep their JSON text as written, so they are cut out of the line.

Result per line: ``event_date``, ``event_type``, ``fields`` (a map of text values sorted by key, only for
accepted events) and ``reason``, the first of

* ``bad_json``   - not exactly one JSON object (blank, truncated, invalid UTF-8, arrays, trailing text);
* ``bad_type``   - eventType missing or not a string of ``[A-Za-z0-9_]+``;
* ``bad_body``   - eventBody missing, null, or neither an object nor a string holding one;
* ``empty_body`` - the body object has no keys;
* ``bad_key``    - a body key is not ``[A-Za-z0-9_]+``.

Body values become text: strings as they are, JSON null as NULL, numbers as written, booleans as
``true``/``false``, objects and arrays as written, without blanks outside strings.  With a repeated key the last value wins.
"""

from __future__ import annotations

import sys

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql import types as T

#: Allowed event types and body keys: they become table and column names.
_SURROGATES = re.compile(r"[\ud800-\udfff]")
NAME_PATTERN = re.compile(r"[A-Za-z0-9_]+")

# Ship this module's functions to the Python workers by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARSED_SCHEMA = T.StructType([
    T.StructField("event_date", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
    T.StructField("reason", T.StringType()),
])


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


class _Number(str):
    """A number as it is written, told from a string by its type."""


class _Decoder(json.JSONDecoder):
    """Numbers stay text; a class of its own to be pickled, which the standard decoder cannot be."""

    def __init__(self):
        super().__init__(parse_int=_Number, parse_float=_Number, parse_constant=_reject_constant)

    def __reduce__(self):
        return type(self), ()


_DECODER = _Decoder()
#: Types of body values that are text already.
_TEXTS = frozenset((str, _Number, type(None)))
_BLANKS = re.compile(r"[ \t\n\r]*")
_STRING_OR_BLANKS = re.compile(r'("[^"\\]*(?:\\.[^"\\]*)*")|[ \t\n\r]+')


def _members(text: str) -> dict[str, str] | None:
    """The members of a JSON object, each value as the text it was written with; None for any other JSON value.

    With a repeated key the last value wins.  Text that is not one JSON value raises ``ValueError``.
    """
    if not isinstance(_DECODER.decode(text), dict):
        return None
    members, at = {}, _BLANKS.match(text, text.index("{") + 1).end()
    while text[at] != "}":
        key, at = _DECODER.raw_decode(text, at)
        colon = _BLANKS.match(text, at).end()
        start = _BLANKS.match(text, colon + 1).end()
        _, end = _DECODER.raw_decode(text, start)
        members[key] = text[start:end]
        at = _BLANKS.match(text, end).end()
        if text[at] == ",":
            at = _BLANKS.match(text, at + 1).end()
    return members


def _clean(text: str) -> str:
    """Replace lone surrogates (from ``\\ud800``-style escapes), which have no UTF-8 form."""
    return _SURROGATES.sub("\ufffd", text)


def _string(value, escaped: bool) -> str | None:
    """The value when it is a JSON string, else None."""
    if type(value) is not str:
        return None
    return _clean(value) if escaped else value


def _value(value, escaped: bool) -> str | None:
    """A string, number, boolean or null as text."""
    if value is True or value is False:
        return "true" if value else "false"
    return _clean(value) if escaped and value is not None else value


def _parse(raw: bytes | None, orders: dict) -> tuple:
    """(event_date, event_type, keys in order or None, their values or None, reason or None) for one raw line.

    ``orders`` remembers the keys of bodies met before in their order, as most events of a type have the same.
    """
    try:
        text = str(raw or b"", "utf-8")
        envelope = _DECODER.decode(text)
    except (ValueError, RecursionError):
        envelope = None
    if not isinstance(envelope, dict):
        return None, None, None, None, "bad_json"
    escaped = "\\u" in text
    event_date, event_type = (_string(envelope.get(c), escaped) for c in ("eventDate", "eventType"))
    if event_type is None or not NAME_PATTERN.fullmatch(event_type):
        return event_date, event_type, None, None, "bad_type"
    sent = body = envelope.get("eventBody")
    if type(sent) is str:
        try:
            body = _DECODER.decode(sent)
        except (ValueError, RecursionError):
            body = None
    if not isinstance(body, dict):
        return event_date, event_type, None, None, "bad_body"
    if not body:
        return event_date, event_type, None, None, "empty_body"
    written = tuple(body)
    if written not in orders:
        orders[written] = sorted(written) if all(map(NAME_PATTERN.fullmatch, written)) else None
    keys = orders[written]
    if keys is None:
        return event_date, event_type, None, None, "bad_key"
    values = [body[key] for key in keys]
    if escaped or not _TEXTS.issuperset(map(type, values)):
        if any(isinstance(value, (dict, list)) for value in values):
            # Decoding has lost how a nested value was written; cut it out of the text.
            members = _members(sent if type(sent) is str else _members(text)["eventBody"])
            values = [_STRING_OR_BLANKS.sub(r"\1", members[key]) if isinstance(value, (dict, list)) else value
                      for key, value in zip(keys, values)]
        values = [_value(value, escaped) for value in values]
    return event_date, event_type, keys, values, None


def parse_event(raw: bytes | None) -> tuple[str | None, str | None, list | None, str | None]:
    """(event_date, event_type, sorted fields or None, reason or None) for one raw line."""
    event_date, event_type, keys, values, reason = _parse(raw, {})
    fields = None if keys is None else [{"key": key, "value": value} for key, value in zip(keys, values)]
    return event_date, event_type, fields, reason


@F.arrow_udf(PARSED_SCHEMA)
def _parse_batch(events: pa.Array) -> pa.Array:
    orders, keys, values, ends, rows = {}, [], [], [0], []
    for raw in events.field("value").to_pylist():
        event_date, event_type, own_keys, own_values, reason = _parse(raw, orders)
        if own_keys is not None:
            keys += own_keys
            values += own_values
        ends.append(len(keys))
        rows.append((event_date, event_type, reason))
    dates, types, reasons = (pa.array(column, pa.string()) for column in (zip(*rows) if rows else ([], [], [])))
    fields = pa.MapArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys, pa.string()), pa.array(values, pa.string()),
                                     mask=reasons.is_valid())
    return pa.StructArray.from_arrays([dates, types, fields, reasons], ["event_date", "event_type", "fields", "reason"])


#: Marked non-deterministic only so that the optimizer neither copies the parser into pushed-down filters
#: nor evaluates it twice; for a given line it always returns the same result.
_PARSE = _parse_batch.asNondeterministic()


def parse_envelope(value: Column, position: list[Column] | None = None) -> Column:
    """Struct of event_date, event_type, fields (key/value map) and reason for a binary or text line.

    Select it into a column once and read its fields in a later projection (see :func:`unpack`), so that
    the parser runs once per line.  ``position`` (the message's partition and offset) travels with the line
    into the parser.
    """
    return _PARSE(F.struct(*(position or []), value.cast("binary").alias("value")))


def unpack(parsed: Column) -> list[Column]:
    """event_date, event_type, fields as MAP<STRING,STRING>, reason."""
    return [parsed["event_date"].alias("event_date"), parsed["event_type"].alias("event_type"),
            parsed["fields"].alias("fields"), parsed["reason"].alias("reason")]
