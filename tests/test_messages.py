"""Message routing, deduplication, ranks and statistics on hand-made messages and brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerline.operators import messages as M


def _msg(offset, value, headers, partition=0, ts=None, key=b"k"):
    ts = ts or dt.datetime(2026, 3, 1) + dt.timedelta(minutes=offset)
    hs = None if headers is None else [(k, None if v is None else bytearray(v)) for k, v in headers]
    return (bytearray(key) if key is not None else None, None if value is None else bytearray(value), "transaction",
            partition, offset, ts, 0, hs)


# Made-up messages: each covers one rule of the header routing and of the deduplication.
ROUTING = [
    (_msg(0, b"a", []), 1),
    (_msg(1, b"b", [("groupId", b"1")]), 2),
    (_msg(2, b"a", [("groupId", b"1")]), 99),
    (_msg(3, b"c", [("groupId", b"1"), ("groupId", b"2")]), 3),
    (_msg(4, b"d", [("groupId", b"2"), ("groupId", b"1")]), 4),
    (_msg(5, b"e", [("groupId", b"01")]), 5),
    (_msg(6, b"f", [("groupid", b"1")]), 6),
    (_msg(7, b"g", [("groupId", b"1"), ("groupId", None)]), 6),
    (_msg(8, None, []), 99),
]


def _random_topic(seed=7, n=400):
    rnd = random.Random(seed)
    rows, offsets = [], {p: 0 for p in range(4)}
    for _ in range(n):
        p = rnd.randrange(4)
        offsets[p] += rnd.randrange(1, 4)
        value = None if rnd.random() < 0.05 else rnd.choice([b"hot"] * 5 + [bytes([65 + rnd.randrange(40)])])
        ts = dt.datetime(2026, 3, 1) + dt.timedelta(minutes=rnd.randrange(0, 3000))
        rows.append(_msg(offsets[p], value, [], partition=p, ts=ts))
    return rows


def test_archive_lines_split_at_every_line_break(spark):
    values = spark.createDataFrame([("a\r\nb",), ("",), ("c\n",), ("d\re",), (" x ",)], "value string")
    assert sorted(r.line for r in M.archive_lines(values).collect()) == sorted(
        ["a", "b", "", "c", "", "d", "e", " x "])


def test_approximate_daily_counts_stay_within_five_percent(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/txn_messages.parquet")
    est = M.approx_distinct_by_day(M.non_null(df), F.col("value"))
    exact = M.non_null(df).groupBy(M.utc_day(F.col("timestamp")).alias("day")).agg(
        F.countDistinct("value").alias("exact"))
    for r in est.join(exact, "day").collect():
        assert abs(r.est - r.exact) <= 0.05 * r.exact


def test_dedup_is_idempotent_and_special_is_a_subset(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/txn_messages.parquet")
    once = M.dedup(df)
    assert once.exceptAll(M.dedup(once)).count() == 0 and M.dedup(once).count() == once.count()
    firsts = M.first_occurrences(df, with_special=True)
    special = M.special_archive(firsts).select("partition", "offset")
    assert special.exceptAll(once.select("partition", "offset")).count() == 0
    assert once.count() == df.where("value is not null").select("value").distinct().count()


def test_active_customer_estimates_stay_within_five_percent(spark, small_dir):
    from ledgerline.plans.messages import approx_active_customers_by_day
    from ledgerline.functions.columns import utc_day, utf8_text
    df = spark.read.parquet(f"{small_dir}/txn_messages.parquet").where("key is not null")
    exact = df.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.countDistinct(utf8_text(F.col("key"))).alias("exact"))
    rows = approx_active_customers_by_day(spark, small_dir).join(exact, "day").collect()
    assert rows and all(abs(r.est_customers - r.exact) <= 0.05 * r.exact for r in rows)


def test_special_payloads_take_the_second_write_time(spark):
    firsts = spark.createDataFrame([(0, False), (1, True)], "offset long, is_special boolean")
    got = {r.offset: r.latency_ms for r in M.with_latency(firsts, main_ms=7, special_ms=3).collect()}
    assert got == {0: 7, 1: 3}
