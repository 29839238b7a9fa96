"""Which messages of a stream are the first with their payload, remembered across micro-batches and restarts.

The state holds 28 bytes for each payload: 16 of its SHA-256, and the position of its first copy.  Payloads are spread over a
fixed number of buckets by their hash, and a bucket's payloads are kept together, so the state is read and written once a
bucket rather than once a payload.  Choose more buckets for a topic that will hold very many payloads: a micro-batch
rewrites the buckets that it touches, and a few thousand payloads in each is a good size.

Copies within an Arrow batch are folded before the shuffle.  A payload that is sent again and again costs one row for each of
them, and its text travels once.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from ledgerline.operators import messages as M

#: Groups that payloads are spread over; fixed for the life of a checkpoint.
BUCKETS = 1024

#: Copies listed in one row of the result.
COPIES_PER_ROW = 10_000

#: Bytes of captured topic files for each task that shares the state, and buckets in such a task.
FILE_BYTES_PER_TASK, BUCKETS_PER_TASK = 32 << 20, 128

PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_PAYLOAD = struct.Struct("<16siq")

_MESSAGE = "value binary, key binary, partition int, offset long, ts_us long, is_special boolean"
_COPIES = "copies array<struct<partition:int,offset:long,ts_us:long>>"
_FOLDED = f"bucket int, payload binary, {_MESSAGE}, {_COPIES}"
_JUDGED = f"is_new boolean, {_MESSAGE}, {_COPIES}"


@dataclass(frozen=True)
class StateSize:
    """Over how many buckets, and tasks that hold them, payloads are spread; both are fixed for the life of a checkpoint.

    Without ``tasks`` the session's number of shuffle partitions holds.
    """

    buckets: int = BUCKETS
    tasks: int | None = None


def state_size(spark: SparkSession, file_bytes: int) -> StateSize:
    """The size for a captured topic of so many bytes: what a task reads, and the payloads of a bucket, stay the same however
    large the topic is."""
    tasks = -(-file_bytes // FILE_BYTES_PER_TASK)
    return StateSize(max(BUCKETS, tasks * BUCKETS_PER_TASK), max(int(spark.conf.get(PARTITIONS)), tasks))


@contextmanager
def keyed_state(spark: SparkSession, tasks: int | None = None):
    """Start a query with keyed state inside this block: such state needs RocksDB, whatever the session's setting is, and is
    shared by ``tasks`` tasks."""
    settings = {STATE_STORE: ROCKS_DB} | ({PARTITIONS: str(tasks)} if tasks else {})
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _add(firsts: dict[bytes, dict], row: dict) -> None:
    """Take one more row of a payload: the smallest position stays first, the other joins the copies."""
    first = firsts.setdefault(row["payload"], row)
    if first is not row:
        if (row["partition"], row["offset"]) < (first["partition"], first["offset"]):
            first, row = row, first
            firsts[first["payload"]] = first
        if len(first["copies"]) < len(row["copies"]):
            first["copies"], row["copies"] = row["copies"], first["copies"]
        first["copies"] += [*row["copies"], _place(row)]


def _place(row: dict) -> dict:
    return {c: row[c] for c in ("partition", "offset", "ts_us")}


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each payload of a batch: its copy with the smallest position, and the places of the others."""
    copy = pa.struct([("partition", pa.int32()), ("offset", pa.int64()), ("ts_us", pa.int64())])
    for batch in batches:
        firsts: dict[bytes, dict] = {}
        for row in batch.to_pylist():
            _add(firsts, {**row, "copies": []})
        yield pa.RecordBatch.from_pylist(list(firsts.values()), batch.schema.append(pa.field("copies", pa.list_(copy))))


class _FirstCopies(StatefulProcessor):
    """The payloads of one bucket."""

    def init(self, handle) -> None:
        self.seen = handle.getValueState("seen", "payloads binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        packed = self.seen.get()[0] if self.seen.exists() else b""
        known = {payload: position for payload, *position in _PAYLOAD.iter_unpack(packed)}
        new: dict[bytes, dict] = {}
        again: dict[bytes, list[dict]] = {}
        for frame in rows:
            for row in frame.to_dict("records"):
                row["copies"] = list(row["copies"])
                if row["payload"] in known:
                    again.setdefault(row["payload"], []).extend([*row["copies"], _place(row)])
                else:
                    _add(new, row)
        if new:
            self.seen.update((packed + b"".join(_PAYLOAD.pack(p, r["partition"], r["offset"]) for p, r in new.items()),))
        out = []
        for payload, copies in again.items():
            partition, offset = known[payload]
            out += [{"is_new": False, "partition": partition, "offset": offset, "copies": copies[at:at + COPIES_PER_ROW]}
                    for at in range(0, len(copies), COPIES_PER_ROW)]
        for row in new.values():
            out.append({**row, "is_new": True, "copies": row["copies"][:COPIES_PER_ROW]})
            out += [{"is_new": False, "partition": row["partition"], "offset": row["offset"],
                     "copies": row["copies"][at:at + COPIES_PER_ROW]}
                    for at in range(COPIES_PER_ROW, len(row["copies"]), COPIES_PER_ROW)]
        columns = ["is_new", "value", "key", "partition", "offset", "ts_us", "is_special", "copies"]
        yield pd.DataFrame(out, columns=columns).astype({"ts_us": "Int64", "is_special": "boolean"})

    def close(self) -> None:
        pass


def judged_payloads(stream: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Every payload that a micro-batch brings, with the position of its first copy and the copies to skip.

    ``is_new`` marks payloads never seen before; these rows carry the first copy's value, key, time and tag.  The first copy is
    that of the earliest micro-batch, then the one with the smallest (partition, offset).  ``copies`` lists the other messages
    of the micro-batch with this payload; a long list continues in rows that are not new.  NULL values are dropped.  Start
    the query inside :func:`keyed_state`.
    """
    payload = F.unhex(F.substring(F.sha2("value", 256), 1, 32))
    rows = M.non_null(stream).select(
        F.pmod(F.xxhash64("value"), F.lit(buckets)).cast("int").alias("bucket"), payload.alias("payload"), "value", "key",
        "partition", "offset", F.unix_micros("timestamp").alias("ts_us"), M.is_special().alias("is_special"))
    return (rows.mapInArrow(_fold, _FOLDED).groupBy("bucket")
            .transformWithStateInPandas(_FirstCopies(), _JUDGED, "append", "none"))
