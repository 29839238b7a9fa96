"""New columns for events that do not load, their recovery from quarantine, and the payment feed across a restart."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerline.operators import events as EV
from ledgerline.plans import events

KNOWN = {"shop": [EV.DetailColumn("uid", "STRING", 1, False), EV.DetailColumn("tran_amt", "DECIMAL(18,2)", 4, True)]}


def test_proposed_columns(spark):
    """Made-up events: the narrowest type that fits every value, codes with leading zeros stay text."""
    rows = [("fx", {"n": "5", "amt": "1.5", "day": "2026-03-01", "code": "007", "some": None, "big": "1"}),
            ("fx", {"n": "-12", "amt": "3", "day": "2026-02-28", "code": "12", "big": "9999999999", "some": None}),
            ("fx", {"n": "0", "amt": "0.25", "day": "2026-01-01", "code": "1", "late": "2026/03/01", "big": "3"}),
            ("Shop", {"n": ""}), ("shop", {"uid": "1", "note": "x", "a_note": "7"}), ("shop", {"uid": "2"})]
    cleaned = spark.createDataFrame(rows, "event_type string, fields map<string,string>")
    found = [tuple(r) for r in EV.propose_columns(cleaned, KNOWN).orderBy("event_type", "ordinal").collect()]
    assert found == [("Shop", "n", "STRING", 1, False),
                     ("fx", "amt", "DECIMAL(18,2)", 1, False), ("fx", "big", "DECIMAL(18,2)", 2, False),
                     ("fx", "code", "STRING", 3, False), ("fx", "day", "DATE", 4, False), ("fx", "late", "STRING", 5, True),
                     ("fx", "n", "INT", 6, False), ("fx", "some", "STRING", 7, True)]
    extra = EV.extra_columns(cleaned, KNOWN).orderBy("ordinal").collect()
    assert [tuple(r) for r in extra] == [("shop", "a_note", "STRING", 5, True), ("shop", "note", "STRING", 6, True)]
    assert EV.extra_columns(cleaned, {}).count() == 0


def test_all_events_of_new_types_load_with_the_proposed_columns(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        known = spark.read.parquet(f"{data_dir}/detail_columns.parquet")
        proposed = events.propose_detail_columns(spark, data_dir)
        catalog = EV.read_catalog(known.unionByName(proposed))
        new = set(catalog) - set(EV.read_catalog(known))
        cleaned = events.clean_event_values(spark, data_dir).where(F.col("event_type").isin(*new))
        assert new and cleaned.count()
        assert EV.with_load_reason(cleaned, catalog).where("load_reason is not null").count() == 0
