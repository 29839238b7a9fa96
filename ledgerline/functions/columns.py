"""Column-level helpers.  All of them are built-in Spark expressions, so they stay inside generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def utf8_text(col: Column) -> Column:
    """Bytes decoded as UTF-8; each invalid sequence becomes U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def utf8_bytes(col: Column) -> Column:
    """Text encoded as UTF-8 bytes."""
    return F.encode(col, "UTF-8")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def last_header_value(headers: Column, name: str) -> Column:
    """Value of the last ``headers`` element whose key is exactly ``name``; NULL when there is none.

    Kafka headers are an ordered list in which names may repeat, so this is the equivalent of the
    consumer API's ``lastHeader(name)``.  ``try_element_at`` returns NULL on an empty match list.
    """
    matches = F.filter(headers, lambda h: h["key"] == F.lit(name))
    return F.try_element_at(matches, F.lit(-1))["value"]


def header_equals(headers: Column, name: str, value: bytes) -> Column:
    """True when the last header called ``name`` holds exactly ``value``; never NULL."""
    return F.coalesce(last_header_value(headers, name) == F.lit(bytearray(value)), F.lit(False))


def divide_whole(total: Column, count: Column) -> Column:
    """Integer division that drops the fraction (exact, via decimals); NULL instead of an error when
    ``count`` is 0."""
    exact = total.cast("decimal(38,0)") / count.cast("decimal(38,0)")
    return F.when(count != 0, exact.cast("bigint"))
