"""Event parsing, renaming, cleaning, load checks and statements on hand-made events."""

import datetime as dt
import decimal
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.event_json import parse_envelope, parse_event
from ledgerline.operators import events as EV
from ledgerline.plans.events import load_shop_detail


def test_parse_reasons_in_order():
    assert parse_event(b"")[3] == "bad_json"
    assert parse_event(b'{"eventType":"shop","eventBody":{"a":"1"}')[3] == "bad_json"
    assert parse_event(b'[1]')[3] == "bad_json"
    assert parse_event(b'{"eventType":"a*b","eventBody":{"uid":"1"}}')[3] == "bad_type"
    assert parse_event(b'{"eventBody":{"uid":"1"}}')[3] == "bad_type"
    assert parse_event(b'{"eventType":5,"eventBody":{"uid":"1"}}')[3] == "bad_type"
    assert parse_event(b'{"eventType":"shop "}')[3] == "bad_type"
    assert parse_event(b'{"eventType":"shop"}')[3] == "bad_body"
    assert parse_event(b'{"eventType":"shop","eventBody":[1]}')[3] == "bad_body"
    assert parse_event(b'{"eventType":"shop","eventBody":null}')[3] == "bad_body"
    assert parse_event(b'{"eventType":"shop","eventBody":"not json"}')[3] == "bad_body"
    assert parse_event(b'{"eventType":"shop","eventBody":{}}')[3] == "empty_body"
    assert parse_event(b'{"eventType":"shop","eventBody":{"a b":"1"}}')[3] == "bad_key"


def test_parse_values_keep_their_json_text():
    date, etype, fields, reason = parse_event(
        '{"eventDate":"2024-01-05","eventType":"shop","eventBody":{"n":20.40,"b":true,"o":{"x": 1},'
        '"z":null,"a":"1","a":"2","s":"O\'Neil"}}'.encode())
    assert (date, etype, reason) == ("2024-01-05", "shop", None)
    assert fields == [{"key": "a", "value": "2"}, {"key": "b", "value": "true"}, {"key": "n", "value": "20.40"},
                      {"key": "o", "value": '{"x":1}'}, {"key": "s", "value": "O'Neil"},
                      {"key": "z", "value": None}]
    assert parse_event(b'{"eventType":"shop","eventBody":"{\\"uid\\":\\"1\\"}"}')[2] == [{"key": "uid", "value": "1"}]


# Made-up events, one per rule of the load.
EVENTS = [
    (0, 0, '{"eventType":"shop","eventBody":{"uid":"1","shop_name":"O\'Neil"}}'),
    (0, 1, '{"eventType":"sa","eventBody":{"uid":"1","tran_date_date":"2024-01-02","tran_date":"old"}}'),
    (0, 2, '{"eventType":"shop","eventBody":{"uid":"1","tran_date_date":"x"}}'),
    (0, 3, '{"eventType":"sa","eventBody":{"uid":"1","tran_date":"2024-01-02"}}'),
    (0, 4, '{"eventType":"sa","eventBody":{"uid":"1","tran_date_date":null}}'),
    (0, 5, '{"eventType":"shop","eventBody":{"uid":"1","tran_amt":"1,12.50"}}'),
    (0, 6, '{"eventType":"shop","eventBody":{"uid":"1","tran_amt":"12.505"}}'),
    (0, 7, '{"eventType":"shop","eventBody":{"uid":null}}'),
    (0, 8, '{"eventType":"Shop","eventBody":{"uid":"1"}}'),
    (0, 9, '{"eventType":"shop","eventBody":{"uid":"1","score_num":"-7","tran_amt":"-3.5","etl_dt":"2024-02-29",'
           '"tran_date":"2024-01-05"}}'),
    (0, 10, '{"eventType":"shop","eventBody":{"uid":"1","etl_dt":"2024-02-30"}}'),
    (0, 11, '{"eventType":"shop","eventBody":{"uid":"1","extra":"x"}}'),
    (0, 12, '{"eventType":"shop","eventBody":{"uid":"1","score_num":"99999999999"}}'),
    (0, 13, '{"eventType":"shop","eventBody":{"uid":"a\\\\b","shop_name":"x,y"}}'),
]

CATALOG = {
    "shop": [EV.DetailColumn(n, t, i, nb) for i, (n, t, nb) in enumerate([
        ("tran_date", "DATE", True), ("shop_name", "STRING", True), ("uid", "STRING", False),
        ("score_num", "INT", True), ("tran_amt", "DECIMAL(18,2)", True), ("etl_dt", "DATE", True)], 1)],
    "sa": [EV.DetailColumn(n, t, i, nb) for i, (n, t, nb) in enumerate([
        ("uid", "STRING", False), ("tran_date", "DATE", True)], 1)],
}


def _pipeline(spark):
    lines = spark.createDataFrame(EVENTS, "partition int, offset long, value string") \
        .withColumn("value", F.encode("value", "UTF-8"))
    parsed = EV.parse_events(lines)
    checked = EV.with_load_reason(EV.cleaned_events(parsed), CATALOG)
    return parsed, checked


def test_rename_clean_and_load_reasons(spark):
    parsed, checked = _pipeline(spark)
    rows = {r.offset: (r.fields, r.load_reason) for r in checked.collect()}
    assert rows[0] == ({"shop_name": "ONeil", "uid": "1"}, None)
    assert rows[1] == ({"tran_date": "2024-01-02", "uid": "1"}, None)
    assert rows[2][1] == "unknown_field"
    assert rows[3] == ({"tran_date": "2024-01-02", "uid": "1"}, None)
    assert rows[4] == ({"tran_date": None, "uid": "1"}, None)
    assert rows[5][1] == "bad_value" and rows[6][1] == "bad_value" and rows[10][1] == "bad_value"
    assert rows[12][1] == "bad_value"
    assert rows[7][1] == "null_required"
    assert rows[8][1] == "no_schema"
    assert rows[9][1] is None
    assert rows[11][1] == "unknown_field"
    loaded = EV.loaded_events(checked)
    rejects = EV.rejected_events(parsed, CATALOG)
    assert loaded.count() + rejects.count() == len(EVENTS)


def test_typed_rows_and_statements(spark):
    _, checked = _pipeline(spark)
    typed = EV.typed_rows(EV.loaded_events(checked), CATALOG, "shop").where("offset = 9").first()
    assert typed.score_num == -7 and typed.tran_amt == decimal.Decimal("-3.50")
    assert typed.etl_dt == dt.date(2024, 2, 29) and typed.shop_name is None
    statements = {r.offset: r.statement for r in EV.insert_statements(checked).collect()}
    assert statements[0] == "INSERT INTO dm.dm_v_tr_shop_mx (shop_name,uid) VALUES('ONeil','1')"
    assert statements[4] == "INSERT INTO dm.dm_v_tr_sa_mx (tran_date,uid) VALUES(NULL,'1')"
    assert statements[13] == "INSERT INTO dm.dm_v_tr_shop_mx (shop_name,uid) VALUES('x,y','a\\\\b')"


def test_every_event_is_loaded_or_rejected(spark, small_dir):
    from ledgerline.plans import events as P
    n_events = P.parse_event_envelopes(spark, small_dir).count()
    assert P.load_events(spark, small_dir).count() + P.event_rejects(spark, small_dir).count() == n_events


def test_quantiles_respect_the_rank_error(spark, small_dir):
    from ledgerline.plans import events as P
    shop = P.load_shop_detail(spark, small_dir).where("tran_date is not null and tran_amt is not null")
    amounts = {}
    for r in shop.select("tran_date", "tran_amt").collect():
        amounts.setdefault(r.tran_date, []).append(r.tran_amt)
    for r in P.approx_tran_amt_quantiles(spark, small_dir).collect():
        values = amounts[r.tran_date]
        assert r.n_values == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            at_most = sum(1 for v in values if v <= got)
            under = sum(1 for v in values if v < got)
            low, high = math.floor((q - 0.01) * len(values)), math.ceil((q + 0.01) * len(values))
            # With repeated amounts the returned value covers the ranks under+1 .. at_most.
            assert at_most >= low and under <= high


def test_conversions_accept_exact_formats_only(spark):
    cases = [("DATE", "2024-02-29", True), ("DATE", "2024-2-29", False), ("DATE", " 2024-02-29", False),
             ("INT", "-12", True), ("INT", "+12", False), ("INT", "2147483648", False), ("BIGINT", "2147483648", True),
             ("DECIMAL(18,2)", "1.5", True), ("DECIMAL(18,2)", "1.", False), ("DECIMAL(18,2)", "1,12.50", False),
             ("DOUBLE", "1e3", True), ("DOUBLE", "1e", False), ("BOOLEAN", "true", True), ("BOOLEAN", "True", False),
             ("TIMESTAMP", "2024-01-05 10:00:00", True), ("TIMESTAMP", "2024-01-05T10:00:00", False),
             ("STRING", " x ", True)]
    df = spark.createDataFrame([(i, v) for i, (_, v, _) in enumerate(cases)], "i int, v string")
    checks = [EV.convert(F.col("v"), t)[1].alias(f"c{i}") for i, (t, _, _) in enumerate(cases)]
    row = df.select(*checks).collect()
    got = [row[i][f"c{i}"] for i in range(len(cases))]
    assert got == [ok for _, _, ok in cases]


def test_nested_values_keep_their_text():
    line = r'{"eventType":"shop","eventBody":{"a": {"x" : "caf\u00e9 \" y", "x": [1.50, "a\/b"]}, "b":1e5, "b" : 2.0 }}'
    assert parse_event(line.encode())[2] == [
        {"key": "a", "value": r'{"x":"caf\u00e9 \" y","x":[1.50,"a\/b"]}'}, {"key": "b", "value": "2.0"}]


def test_events_parsed_in_batches_equal_those_parsed_alone(spark):
    """Made-up lines, all kinds of values and rejects among them; the fields come out of the parser as a map."""
    lines = [b'{"eventType":"a","eventBody":{"y":"it\'s","x":1.50,"z":null}}', b"", b'{"eventType":"a","eventBody":{}}', None,
             b'{"eventType":"a","eventBody":{"z":[1, "a b"],"x":true,"y":"\\ud800"}}', b'{"eventType":"a","eventBody":{"a b":1}}',
             b'{"eventDate":"d","eventType":"b","eventBody":"{\\"y\\": 2}"}']
    df = spark.createDataFrame([(0, i, line) for i, line in enumerate(lines)], "partition int, offset long, value binary")
    assert isinstance(df.select(parse_envelope(F.col("value")).alias("p")).schema["p"].dataType["fields"].dataType, T.MapType)
    for rows in (df, df.where("offset in (1, 3)"), df.limit(0)):
        for r in EV.parse_events(rows).collect():
            date, event_type, fields, reason = parse_event(lines[r["offset"]])
            fields = None if fields is None else [(f["key"], f["value"]) for f in fields]
            found = None if r["fields"] is None else list(r["fields"].items())
            assert (r["event_date"], r["event_type"], found, r["reason"]) == (date, event_type, fields, reason)


def test_lines_that_cannot_be_of_a_type_are_left_out_before_parsing(spark, small_dir, scratch_dir):
    # Made up for this test; the second payment spells its type with an escape.
    lines = ['{"eventType":"shop","eventBody":{"uid":"1"}}', '{"eventType":"\\u0073hop","eventBody":{"uid":"2"}}',
             '{"eventType":"sa","eventBody":{"uid":"3"}}', '{"eventType":"sa","eventBody":{"uid":"shop"}}', "", None]
    lines = [(i, line) for i, line in enumerate(lines)]
    topic = spark.createDataFrame(lines, "offset long, line string").select(
        F.lit(0).alias("partition"), "offset", F.col("line").cast("binary").alias("value"))
    assert {r.offset for r in topic.where(EV.may_be_type(F.col("value"), "shop")).collect()} == {0, 1, 3}
    topic.write.parquet(f"{scratch_dir}/txn_messages.parquet")
    spark.read.parquet(f"{small_dir}/detail_columns.parquet").write.parquet(f"{scratch_dir}/detail_columns.parquet")
    assert {(r.offset, r.uid) for r in load_shop_detail(spark, scratch_dir).collect()} == {(0, "1"), (1, "2")}
