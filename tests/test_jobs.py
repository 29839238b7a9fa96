"""Batch jobs against real stores: JDBC (embedded Derby), Parquet folders and text archives."""

import os

import pytest
from pyspark.sql import functions as F
from ledgerline.operators import contacts as C
from ledgerline.operators import messages as M
from ledgerline.operators import snapshots as S
from ledgerline.plans import contacts, messages
from ledgerline.sources.warehouse import Store, read_table, strip_table_prefix

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}


def test_strip_prefix_only_removes_a_real_prefix(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`t.a` int, `b` int, `t.` int")
    assert strip_table_prefix(df, "t").columns == ["a", "b", "t."]
    clash = spark.createDataFrame([(1, 2)], "`t.a` int, `a` int")
    try:
        strip_table_prefix(clash, "t")
        raise AssertionError("a name collision must fail")
    except ValueError:
        pass


def test_upsert_one_snapshot_at_a_time_equals_all_at_once(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/pri_cust_asset_acct_info.parquet")
    dates = sorted(r.etl_dt for r in df.select("etl_dt").distinct().collect())
    current = df.limit(0)
    for d in dates:
        current = S.upsert_snapshot(current, df.where(df.etl_dt == d), "acct_no", "bal")
    assert sorted(current.collect(), key=repr) == sorted(S.latest_per_key(df, "acct_no", "bal").collect(), key=repr)


def test_card_conform_drops_nothing_valid(spark, small_dir):
    cards = contacts.consolidate_contacts(spark, small_dir)
    assert cards.where("uid is null").count() == 0
    assert C.conform_cards(cards).count() == cards.count()


def test_write_latency_stamps_every_new_payload(spark, small_dir):
    stamped = messages.write_latency_per_message(spark, small_dir)
    firsts = M.dedup(spark.read.parquet(f"{small_dir}/txn_messages.parquet"))
    assert stamped.count() == firsts.count()
    assert stamped.where("latency_ms is null or latency_ms < 0").count() == 0
    per_kind = {r.is_special: r.n for r in stamped.groupBy("is_special").agg(
        F.countDistinct("latency_ms").alias("n"))
        .collect()}
    assert all(n == 1 for n in per_kind.values())


def test_jdbc_reads_in_parallel_ranges(spark, small_dir):
    from ledgerline.sources.warehouse import append_table
    url = f"jdbc:derby:memory:ranges{os.getpid()};create=true"
    store = Store("jdbc", url, DERBY)
    stars = spark.read.parquet(f"{small_dir}/pri_star_info.parquet").select("star_level", "uid")
    append_table(stars, store, "stars", mode="overwrite")
    parallel = read_table(spark, store, "stars", partition_column="star_level", bounds=(-1, 10), num_partitions=4)
    assert parallel.rdd.getNumPartitions() == 4
    assert sorted(parallel.collect()) == sorted(stars.collect())
