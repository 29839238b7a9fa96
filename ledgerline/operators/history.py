"""History of accounts from their snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def account_versions(df: DataFrame, table: str, key: str, amount: str) -> DataFrame:
    """One row for each time that an account kept its owner and balance over successive snapshots of ``table``.

    ``source_table, acct_no, uid, bal, valid_from, valid_to``; a version is valid from its first snapshot until the next one
    that lacks it, and ``valid_to`` is NULL while it lasts.  When a snapshot has several rows for an account, the largest
    balance counts, then the smallest owner.  An account that comes back after an absence starts a new version.
    """
    # A table has one snapshot a day at most, so its dates make a short list.
    dates = sorted(row[0] for row in df.select("etl_dt").distinct().collect())
    calendar = F.broadcast(df.sparkSession.createDataFrame(
        [(date, number, after) for number, (date, after) in enumerate(zip(dates, [*dates[1:], None]))],
        "etl_dt date, number int, next_dt date"))
    best = F.struct(F.col(amount).isNull(), -F.col(amount), "uid")
    states = (df.groupBy(F.col(key).alias("acct_no"), "etl_dt")
              .agg(F.min_by(F.struct("uid", F.col(amount).alias("bal")), best).alias("s"))
              .select("acct_no", "etl_dt", "s.uid", F.col("s.bal").cast("decimal(18,2)").alias("bal")).join(calendar, "etl_dt"))
    # Within a version, the snapshot's number grows as fast as the count of rows with this state.
    by_state = Window.partitionBy("acct_no", "uid", "bal").orderBy("number")
    runs = states.withColumn("run", F.col("number") - F.row_number().over(by_state))
    return runs.groupBy("acct_no", "uid", "bal", "run").agg(
        F.min("etl_dt").alias("valid_from"), F.max_by("next_dt", "number").alias("valid_to")).select(
        F.lit(table).alias("source_table"), "acct_no", "uid", "bal", "valid_from", "valid_to")
