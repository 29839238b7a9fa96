"""Batch operators over topic messages in Kafka row shape.

Rows have ``key, value, topic, partition, offset, timestamp, timestampType, headers``; ``(partition,
offset)`` identifies a message.  Copies are messages with byte-identical ``value``; the first occurrence of
a value is its copy with the smallest ``(partition, offset)``.

Skew: one payload may be repeated very often and one Kafka partition holds a large share of a topic, so
nothing here puts a whole value group or a whole Kafka partition into one task.  First occurrences come
from a partial ``min_by`` aggregation; ranks and running maxima are computed per chunk of offsets and
stitched together with a prefix over the (small) per-chunk summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import (MICROS_PER_SECOND, divide_whole, header_equals, last_header_value,
                                          utc_day, utf8_bytes, utf8_text)

MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "headers")
#: Header that tags a message for a consumer group, and the tag value that routes it to the special archive.
GROUP_HEADER = "groupId"
SPECIAL_GROUP = b"1"
#: Topic that replayed archive lines are published to.
TOPIC = "transaction"
#: Offsets per chunk when ranking inside a value group or a Kafka partition; bounds the rows per task.
CHUNK_OFFSETS = 1 << 20
#: Line breaks of the text archive as a reader splits them: CR LF, a lone LF or a lone CR.
LINE_BREAK = "\r\n|\r|\n"


def is_special(headers: Column | None = None) -> Column:
    """The message's last groupId header is exactly the byte '1'."""
    return header_equals(F.col("headers") if headers is None else headers, GROUP_HEADER, SPECIAL_GROUP)


def group_value(headers: Column | None = None) -> Column:
    """Text of the last groupId header; NULL when there is none."""
    return utf8_text(last_header_value(F.col("headers") if headers is None else headers, GROUP_HEADER))


def non_null(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("value").isNotNull())


def first_occurrences(messages: DataFrame, with_special: bool = False,
                      carry: tuple[str, ...] | None = None) -> DataFrame:
    """One row per distinct non-NULL value: the first copy's columns, ``copies`` and, when asked,
    ``is_special`` of the first copy and ``special_copies`` over all copies.

    ``carry`` names the columns kept from the first copy (all by default); the rest are not shuffled.
    """
    keep = set(carry or messages.columns) | {"value", "partition", "offset"} | ({"headers"} if with_special else set())
    messages = messages.select(*[c for c in messages.columns if c in keep])
    rest = [c for c in messages.columns if c != "value"]
    aggs = [F.min_by(F.struct(*rest), F.struct("partition", "offset")).alias("_first"),
            F.count(F.lit(1)).alias("copies")]
    source = non_null(messages)
    if with_special:
        source = source.withColumn("_special", is_special())
        aggs.append(F.sum(F.col("_special").cast("long")).alias("special_copies"))
    grouped = source.groupBy("value").agg(*aggs)
    cols = [F.col("value") if c == "value" else F.col("_first")[c].alias(c) for c in messages.columns]
    extra = ["copies"]
    if with_special:
        extra += [is_special(F.col("_first")["headers"]).alias("is_special"), "special_copies"]
    return grouped.select(*cols, *extra)


def dedup(messages: DataFrame) -> DataFrame:
    """The first occurrence of every distinct non-NULL payload, original columns only.

    Written as ``row_number() = 1``, which Spark plans with a partial group limit before the shuffle: each
    map task forwards at most one copy per payload, so a payload with very many copies costs one row per
    task in the exchange.
    """
    first = Window.partitionBy(F.sha2("value", 256)).orderBy("partition", "offset")
    return (non_null(messages).withColumn("_copy_no", F.row_number().over(first))
            .where(F.col("_copy_no") == 1).select(*messages.columns))


def copy_ranks(messages: DataFrame, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """Every non-NULL message with its 1-based rank among the copies of its value and the first copy.

    Payloads travel as their SHA-256.  Ranks are computed inside (payload, partition, offset chunk) groups and shifted by the number of copies
    in earlier chunks, which a window over the per-chunk counts supplies.
    """
    rows = non_null(messages).select(F.sha2("value", 256).alias("payload"), "partition", "offset",
                                     F.floor(F.col("offset") / F.lit(chunk_offsets)).alias("chunk"))
    keys = ["payload", "partition", "chunk"]
    local = rows.withColumn("local_no", F.row_number().over(Window.partitionBy(*keys).orderBy("offset")))
    per_chunk = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("offset").alias("chunk_first"))
    earlier = Window.partitionBy("payload").orderBy("partition", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.select(*keys, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                                 F.min(F.struct("partition", "chunk_first")).over(Window.partitionBy("payload"))
                                 .alias("_first"))
    copy_no = (F.col("n_before") + F.col("local_no")).cast("bigint")
    return local.join(per_chunk, keys).select(
        "partition", "offset", copy_no.alias("copy_no"), (copy_no > 1).alias("is_duplicate"),
        F.col("_first")["partition"].alias("first_partition"),
        F.col("_first")["chunk_first"].alias("first_offset"))


def prior_max_timestamp(messages: DataFrame, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """partition, offset, timestamp and prior_max: the largest timestamp at a smaller offset of the same
    Kafka partition (NULL for the first message)."""
    rows = messages.select("partition", "offset", "timestamp",
                           F.floor(F.col("offset") / F.lit(chunk_offsets)).alias("chunk"))
    within = Window.partitionBy("partition", "chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("local_prior", F.max("timestamp").over(within))
    earlier = Window.partitionBy("partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (rows.groupBy("partition", "chunk").agg(F.max("timestamp").alias("chunk_max"))
              .select("partition", "chunk", F.max("chunk_max").over(earlier).alias("prefix_max")))
    return local.join(chunks, ["partition", "chunk"]).select(
        "partition", "offset", "timestamp", F.greatest("local_prior", "prefix_max").alias("prior_max"))


def late_messages(messages: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Messages whose timestamp lags the partition's earlier maximum by more than the threshold."""
    prior = prior_max_timestamp(messages)
    lag_micros = F.unix_micros("prior_max") - F.unix_micros("timestamp")
    return (prior.where(lag_micros > F.lit(threshold_seconds * MICROS_PER_SECOND))
            .select("partition", "offset", "timestamp", "prior_max",
                    F.floor(lag_micros / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("lag_seconds")))


def special_messages(messages: DataFrame) -> DataFrame:
    """Every message (repeats and NULL values included) tagged for group 1 by its last groupId header."""
    return messages.where(is_special()).select("partition", "offset", "value")


def special_archive(firsts: DataFrame) -> DataFrame:
    """First occurrences that are special by their own headers: partition, offset, value as text."""
    return firsts.where(F.col("is_special")).select("partition", "offset", utf8_text(F.col("value")).alias("value"))


def special_lost_to_dedup(firsts: DataFrame) -> DataFrame:
    """Values whose first copy is not special while a later copy is."""
    return (firsts.where(~F.col("is_special") & (F.col("special_copies") > 0))
            .select(F.col("partition").alias("first_partition"), F.col("offset").alias("first_offset"),
                    F.col("special_copies").cast("bigint").alias("n_special_copies"),
                    utf8_text(F.col("value")).alias("value")))


def group_routing_counts(firsts: DataFrame) -> DataFrame:
    """First occurrences per text of their last groupId header (NULL its own group)."""
    return (firsts.select(group_value(F.col("headers")).alias("group_value"))
            .groupBy("group_value").agg(F.count(F.lit(1)).cast("bigint").alias("n_first")))


def with_latency(firsts: DataFrame, main_ms: int, special_ms: int) -> DataFrame:
    """Stamp new payloads with the wall-clock milliseconds of their archive write: the main archive's for
    ordinary payloads; for special ones the special archive's write time replaces it."""
    measured = F.when(F.col("is_special"), F.lit(special_ms)).otherwise(F.lit(main_ms))
    return firsts.withColumn("latency_ms", measured.cast("bigint"))


def latency_summary(firsts: DataFrame, latency: str = "latency_ms") -> DataFrame:
    """n, total, integer average, max and min of the latency column; n is 0 and the rest NULL when empty."""
    stats = firsts.agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                       F.sum(latency).cast("bigint").alias("total"),
                       F.max(latency).cast("bigint").alias("max_ms"),
                       F.min(latency).cast("bigint").alias("min_ms"))
    return stats.select("n", "total", divide_whole(F.col("total"), F.col("n")).alias("avg_ms"), "max_ms", "min_ms")


def volume_by_day(messages: DataFrame, firsts: DataFrame) -> DataFrame:
    """Per UTC day: all messages, NULL values, first occurrences (judged over the whole table), repeats and
    special first occurrences.  Both inputs are reduced to one common shape and summed in one aggregation."""
    zero = F.lit(0).cast("long")
    every = messages.select(utc_day(F.col("timestamp")).alias("day"), F.lit(1).cast("long").alias("m"),
                            F.col("value").isNull().cast("long").alias("z"), zero.alias("f"), zero.alias("s"))
    first = firsts.select(utc_day(F.col("timestamp")).alias("day"), zero.alias("m"), zero.alias("z"),
                          F.lit(1).cast("long").alias("f"), F.col("is_special").cast("long").alias("s"))
    per_day = every.unionByName(first).groupBy("day").agg(
        F.sum("m").alias("n_messages"), F.sum("z").alias("n_null"), F.sum("f").alias("n_first"),
        F.sum("s").alias("n_special"))
    return per_day.where(F.col("n_messages") > 0).select(
        "day", "n_messages", "n_null", "n_first",
        (F.col("n_messages") - F.col("n_null") - F.col("n_first")).alias("n_repeat"), "n_special")


def most_repeated(firsts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` values with the most copies (at least two), ties by first position; ranked from 1."""
    top = (firsts.where(F.col("copies") >= 2)
           .orderBy(F.col("copies").desc(), F.col("partition"), F.col("offset")).limit(n))
    order = Window.orderBy(F.col("copies").desc(), F.col("partition"), F.col("offset"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), utf8_text(F.col("value")).alias("value"),
                      F.col("copies").cast("bigint").alias("copies"),
                      F.col("partition").alias("first_partition"), F.col("offset").alias("first_offset"))


def top_senders(firsts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` message keys (customer uids) with the most first occurrences, ranked from 1."""
    counts = (firsts.where(F.col("key").isNotNull()).select(utf8_text(F.col("key")).alias("uid"))
              .groupBy("uid").agg(F.count(F.lit(1)).cast("bigint").alias("n_messages")))
    top = counts.orderBy(F.col("n_messages").desc(), F.col("uid")).limit(n)
    order = Window.orderBy(F.col("n_messages").desc(), F.col("uid"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "uid", "n_messages")


def archive_lines(values: DataFrame, text: str = "value") -> DataFrame:
    """Lines a text archive of these payloads yields when read back: one per CR LF, LF or CR piece."""
    return values.select(F.explode(F.split(F.col(text), LINE_BREAK, -1)).alias("line"))


def replay_messages(lines: DataFrame, topic: str = TOPIC) -> DataFrame:
    """One message per archive line: no key, the line's UTF-8 bytes, the topic, no headers."""
    return lines.select(F.lit(None).cast("binary").alias("key"), utf8_bytes(F.col("line")).alias("value"),
                        F.lit(topic).alias("topic"))


def new_after_replay(replayed: DataFrame, messages: DataFrame) -> DataFrame:
    """Replayed lines a second ingest accepts: distinct lines whose bytes equal no earlier payload."""
    seen = non_null(messages).select("value").distinct()
    return (replayed.select("value").distinct().join(seen, "value", "left_anti")
            .select(utf8_text(F.col("value")).alias("line")))


def approx_distinct_by_day(df: DataFrame, what: Column, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: rows and a HyperLogLog++ estimate of distinct ``what`` (relative std. error ``rsd``)."""
    return (df.select(utc_day(F.col("timestamp")).alias("day"), what.alias("_what"))
            .groupBy("day").agg(F.count(F.lit(1)).cast("bigint").alias("n_messages"),
                                F.approx_count_distinct("_what", rsd).cast("double").alias("est")))
