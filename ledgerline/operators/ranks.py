"""Exact ranks over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import shared_dir


def counts_before(df: DataFrame, value: str) -> DataFrame:
    """Per distinct value: ``n``, the rows that have it, and ``before``, the rows with smaller values.

    Counts of distinct values are spread over partitions by range.  Each partition adds up its own, and only one total for
    each partition is summed in order.  A NULL comes before all other values.
    """
    shared_dir(df.sparkSession)
    ranges = (df.groupBy(value).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(value)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("_range").agg(F.sum("n").alias("total"))
              .select("_range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start")))
    smaller = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.withColumn("_own", F.coalesce(F.sum("n").over(smaller), F.lit(0))).join(starts, "_range")
            .select(value, "n", (F.col("start") + F.col("_own")).alias("before")))


def band_starts(df: DataFrame, value: str, number: int) -> list[tuple[int, object]]:
    """At most ``number`` bands of similar size, each with its smallest value, in order.

    A value's band is ``floor(number * b / n)`` where ``b`` of the ``n`` rows have smaller values.  Equal values are in one
    band, so a band holds no more than its share and the rows of one value.
    """
    total = df.count()
    band = F.floor(F.col("before") * number / F.lit(max(total, 1)).cast("decimal(20,0)")).cast("int").alias("band")
    return sorted(tuple(row) for row in counts_before(df.select(value), value).select(value, band)
                  .groupBy("band").agg(F.min(value)).collect())


def band(value: str, starts: list[tuple[int, object]]) -> Column:
    """The band of a value, 0 below all others."""
    return F.greatest(F.lit(0), F.lit(0), *[F.when(F.col(value) >= F.lit(start), number) for number, start in starts])
