"""Personal data replaced by tokens that keep the links between tables.

A token is the HMAC-SHA-256 of a value's text under a secret, written with Spark's own hash functions.  Equal values get equal
tokens in every table and in later exports; without the secret nobody can make or check one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns and event fields that identify a person or an account, and those that name somebody.
TOKENIZED = ("uid", "acct_no", "card_no", "cert_no", "contact")
NAMES = ("cust_name", "legal_name")

#: Bytes that HMAC combines with a key of one hash block.
BLOCK, INNER, OUTER = 64, 0x36, 0x5C


def token(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of the value's UTF-8 text, in lower-case hexadecimal; NULL stays NULL."""
    key = secret.encode()
    if not 0 < len(key) <= BLOCK:
        raise ValueError(f"a secret has 1 to {BLOCK} bytes")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key.ljust(BLOCK, b"\0"))) for pad in (INNER, OUTER))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def _masked(name: str, value: Column, secret: str) -> Column:
    if name in NAMES:
        return F.lit(None).cast("string")
    if name == "contact":  # placeholders say that there is none
        return F.when((value == "-") | (F.trim(value) == ""), value).otherwise(token(value, secret))
    return token(value, secret)


def mask_columns(df: DataFrame, secret: str) -> DataFrame:
    """``df`` with tokens for :data:`TOKENIZED` columns and NULL for :data:`NAMES`; all rows are kept."""
    return df.select(*[_masked(c, F.col(c), secret).alias(c) if c in TOKENIZED + NAMES else F.col(c) for c in df.columns])


def mask_fields(events: DataFrame, secret: str) -> DataFrame:
    """The same for the text fields of events (``fields``, a map)."""
    def masked(name: Column, value: Column) -> Column:
        out = value
        for field in TOKENIZED + NAMES:
            out = F.when(name == field, _masked(field, value, secret)).otherwise(out)
        return out

    return events.withColumn("fields", F.transform_values("fields", masked))
