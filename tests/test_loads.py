"""Copies in ranges and loads that can be repeated, in files and in an embedded database."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import warehouse
from ledgerline.sources.warehouse import Store, append_table, read_table

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}


def database(name: str) -> Store:
    return Store("jdbc", f"jdbc:derby:memory:{name}{os.getpid()};create=true", DERBY)


@pytest.fixture()
def skewed(spark):
    """Made-up accounts: one customer has a third of all rows, and every row is there twice."""
    rows = [(f"u{i:03}" if i % 3 else "u500'", i % 7) for i in range(900)]
    return spark.createDataFrame(rows + rows, "uid string, bal int").withColumn("n", F.monotonically_increasing_id() % 900)


def test_ranges_of_given_tables(spark, odd_dir, small_dir):
    for data_dir in (small_dir, odd_dir):
        ranges = warehouse.parallel_table_copy(spark, data_dir).collect()
        whole = {r.table_name: r for r in warehouse.replicate_tables(spark, data_dir).collect()}
        for table, total in whole.items():
            own = [r for r in ranges if r.table_name == table]
            assert sum(r.rows_read for r in own) == total.rows_read
            assert sum(r.rows_written for r in own) == total.rows_written
            rows = read_table(spark, Store("parquet", data_dir), table)
            most = rows.groupBy(rows.columns[0]).count().agg(F.max("count")).first()[0]
            assert max(r.rows_read for r in own) <= 0.3 * total.rows_read + most


def test_account_versions(spark, scratch_dir):
    """Made-up snapshots: a change of balance, an absence, a change of owner, and two rows for one account."""
    days = [dt.date(2026, month, 28) for month in (1, 2, 3, 4)]
    rows = [("a", "u", 5, days[0]), ("a", "u", 5, days[1]), ("a", "u", 6, days[2]), ("a", "u", 5, days[3]),
            ("b", "u", None, days[0]), ("b", "u", None, days[0]), ("b", "u", None, days[2]), ("b", "v", None, days[3]),
            ("c", "w", 1, days[1]), ("c", "v", 2, days[1]), ("c", "u", 2, days[1])]
    table = spark.createDataFrame(rows, "acct_no string, uid string, bal int, etl_dt date")
    from ledgerline.operators.history import account_versions
    found = {tuple(r)[1:] for r in account_versions(table, "t", "acct_no", "bal").collect()}
    assert {(a, u, b if b is None else int(b), start, end) for a, u, b, start, end in found} == {
        ("a", "u", 5, days[0], days[2]), ("a", "u", 6, days[2], days[3]), ("a", "u", 5, days[3], None),
        ("b", "u", None, days[0], days[1]), ("b", "u", None, days[2], days[3]), ("b", "v", None, days[3], None),
        ("c", "u", 2, days[1], days[2])}
