"""Assignment of rows to shards by jump consistent hashing (Lamping and Veach, 2014).

The key and the number of shards decide the shard, without a table of ranges.  When shards are appended, a row either
stays where it is or moves into one of the new shards, and only the necessary fraction moves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.llm.words import saved

#: About how many rows of one shard a task numbers at a time.
ROWS_PER_CHUNK = 1_000_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards`` - 1, of each 64-bit key."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    state = np.asarray(keys).astype(np.int64).view(np.uint64).copy()
    shard, following = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = following[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        spread = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        following[moving] = ((shard[moving] + 1) * spread).astype(np.int64)
        moving = moving[following[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a column of any type; equal keys, nulls included, share a shard."""
    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(), shards))

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, shards: int, key_column: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard``, ``grown_shard`` (with one more shard) and ``slot``, the row's place in its shard.

    Slots count from 0 without gaps.  Each shard is numbered in chunks of hashed keys, whose sizes are counted first,
    so no task sorts a whole shard.  Rows with equal keys are numbered in any order.  Columns of these names are
    replaced.
    """
    placed = rows.withColumns({"shard": shard_of(F.col(key_column), shards),
                               "grown_shard": shard_of(F.col(key_column), shards + 1)})
    chunks = max(32, rows.count() // ROWS_PER_CHUNK)
    # All columns spread the rows, so that a key that many different rows share is numbered by many tasks.
    placed = saved(placed.withColumn("slot", F.pmod(F.xxhash64(*rows.columns), F.lit(chunks))))
    sizes = placed.groupBy("shard", "slot").count()
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "slot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "slot").orderBy(key_column)
    numbered = placed.withColumn("place", F.row_number().over(within) - 1)
    return (numbered.join(F.broadcast(starts), ["shard", "slot"])
            .select(*[c for c in rows.columns if c not in ("shard", "grown_shard", "slot")],
                    "shard", "grown_shard", (F.col("start") + F.col("place")).alias("slot")))
