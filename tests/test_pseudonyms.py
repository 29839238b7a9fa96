"""Tokens are real HMACs, keep the links between tables, and hide every name."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.pseudonyms import mask_columns, mask_fields, token


def of(value: str, secret: str = "export") -> str:
    return hmac.new(secret.encode(), value.encode(), hashlib.sha256).hexdigest()


def test_tokens_and_placeholders(spark):
    """Made-up customers."""
    rows = [("u1", "李雷", "13800000000", 1), ("u1", None, " ", 2), (None, "x", "-", 3), ("", "y", None, 4), ("é", "z", "", 5)]
    found = mask_columns(spark.createDataFrame(rows, "uid string, cust_name string, contact string, n int"), "export")
    assert [tuple(r) for r in found.orderBy("n").collect()] == [
        (of("u1"), None, of("13800000000"), 1), (of("u1"), None, " ", 2), (None, None, "-", 3), (of(""), None, None, 4),
        (of("é"), None, "", 5)]
    fields = mask_fields(spark.createDataFrame([({"uid": "u1", "legal_name": "x", "shop_code": "s", "card_no": None},)],
                                               "fields map<string,string>"), "export").first()["fields"]
    assert fields == {"uid": of("u1"), "legal_name": None, "shop_code": "s", "card_no": None}
    with pytest.raises(ValueError):
        token(F.lit("a"), "")
