"""Deduplication within a horizon: a payload is dropped only when an identical payload was kept within the horizon
before it in event time.

Messages are judged in event-time order, whatever order they arrive in and however late.  Decisions are logged, one for each
payload (as SHA-256) and time, under ``decisions/batch_id=N/bucket=B``.  Micro-batch ``N`` judges its own messages, and again
the later ones of the same payloads, because a late message can change them.  It logs only what is new or has changed, so the
log grows with the distinct payloads and times and not with the number of batches.  The latest decision counts.

Payloads are spread over buckets.  Of each bucket a micro-batch reads what is not older than its own oldest message there, less
the horizon; one very late message therefore costs one bucket's history.  A repeated batch replaces its own folder, so a
restart gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import messages as M

HORIZON_SECONDS = 600

#: Buckets of the log, by the beginning of the payload's hash.
BUCKET_DIGITS = 1


WAS = "struct<partition:int,offset:long,kept:boolean>"
LOG = "payload string, ts_us long, partition int, offset long, kept boolean, batch_id int, bucket string"


def _judge(horizon_us: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Decide on rows sorted by payload and time; ``kept`` is true on arrival for rows that are decided already.

    Only the last kept time is remembered, so a payload with very many copies needs no more memory than others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        payload = last = None
        for batch in batches:
            decisions = []
            for key, ts, kept in zip(*(batch[c].to_pylist() for c in ("payload", "ts_us", "kept"))):
                if key != payload:
                    payload, last = key, None
                kept = kept or last is None or ts - last > horizon_us
                if kept:
                    last = ts
                decisions.append(kept)
            yield batch.set_column(batch.schema.get_field_index("kept"), "kept", pa.array(decisions, pa.bool_()))

    return run


def _latest(decisions: DataFrame) -> DataFrame:
    """The last decision on each payload and time."""
    last = F.max_by(F.struct("partition", "offset", "kept"), "batch_id").alias("last")
    return decisions.groupBy("payload", "ts_us").agg(last).select("payload", "ts_us", "last.*")


def _bucket() -> Column:
    return F.substring("payload", 1, BUCKET_DIGITS)


def _decision() -> Column:
    return F.struct("partition", "offset", "kept")


def _earlier(decisions: DataFrame, new: DataFrame, horizon_us: int) -> DataFrame:
    """What earlier batches know about the payloads of ``new``: messages kept shortly before the first new one, which
    stay kept, and all later messages, to be judged again."""
    begins = new.groupBy("payload").agg(F.min("ts_us").alias("begin"))
    oldest = begins.groupBy(_bucket().alias("bucket")).agg(F.min("begin").alias("begin")).collect()
    recent = reduce(or_, [(F.col("bucket") == row["bucket"]) & (F.col("ts_us") >= row["begin"] - horizon_us)
                          for row in oldest], F.lit(False))
    near = decisions.where(recent).join(begins, "payload").where(F.col("ts_us") >= F.col("begin") - horizon_us)
    before = F.col("ts_us") < F.col("begin")
    return (_latest(near).join(begins, "payload").where(~before | F.col("kept"))
            .select("payload", "ts_us", "partition", "offset", _decision().alias("was"), before.alias("kept")))


def run_horizon_dedup(stream: DataFrame, out: str, checkpoint: str, horizon_seconds: int = HORIZON_SECONDS,
                      trigger: dict | None = None, wait: bool = True):
    horizon_us = horizon_seconds * 1_000_000

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch
        if batch_id:
            known = batch.sparkSession.read.schema(LOG).parquet(f"{out}/decisions").where(F.col("batch_id") < batch_id)
            rows = batch.unionByName(_earlier(known, batch, horizon_us))
        # Of copies with equal times only the first can be kept.
        firsts = rows.groupBy("payload", "ts_us").agg(
            F.min(F.struct("partition", "offset")).alias("first"), F.max("kept").alias("kept"), F.max("was").alias("was"))
        (firsts.select("payload", "ts_us", "first.*", "kept", "was")
         .repartition("payload").sortWithinPartitions("payload", "ts_us")
         .mapInArrow(_judge(horizon_us), f"payload string, ts_us long, partition int, offset long, kept boolean, was {WAS}")
         .where(~F.col("was").eqNullSafe(_decision())).drop("was").withColumn("bucket", _bucket())
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{out}/decisions/batch_id={batch_id}"))

    rows = M.non_null(stream).select(F.sha2("value", 256).alias("payload"), F.unix_micros("timestamp").alias("ts_us"),
                                     "partition", "offset", F.lit(None).cast(WAS).alias("was"), F.lit(False).alias("kept"))
    query = (rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    if wait:
        query.awaitTermination()
    return query


def kept_messages(spark: SparkSession, out: str) -> DataFrame:
    """partition, offset, timestamp of every kept message."""
    return _latest(spark.read.schema(LOG).parquet(f"{out}/decisions")).where("kept").select(
        "partition", "offset", F.timestamp_micros("ts_us").alias("timestamp"))
