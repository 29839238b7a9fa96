"""Batch queries over the captured transaction topic: deduplication, routing, archives, audits, volumes."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import utf8_text
from ledgerline.operators import messages as M
from ledgerline.session import run_dir
from ledgerline.sources.archive import append_lines
from ledgerline.sources.warehouse import read_parquet_table

MESSAGES_TABLE = "txn_messages"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, MESSAGES_TABLE)


def _firsts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.first_occurrences(_messages(spark, data_dir), with_special=True,
                               carry=("key", "partition", "offset", "timestamp", "headers"))


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first occurrence of each distinct payload, all eight message columns."""
    return M.dedup(_messages(spark, data_dir))


def flag_duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its copy number and the position of its payload's first occurrence."""
    return M.copy_ranks(_messages(spark, data_dir))


def filter_special_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages tagged for group 1, before deduplication."""
    return M.special_messages(_messages(spark, data_dir))


def special_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content of the special archive: new payloads whose first copy is tagged for group 1."""
    return M.special_archive(_firsts(spark, data_dir))


def _special_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.archive_lines(special_archive(spark, data_dir))


def main_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the main archive as a reader gets them back."""
    firsts = _firsts(spark, data_dir)
    return M.archive_lines(firsts.select(utf8_text(F.col("value")).alias("value")))


def special_lost_to_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads kept out of the special archive because only a later copy carried the tag."""
    return M.special_lost_to_dedup(_firsts(spark, data_dir))


def group_routing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New payloads per groupId header value."""
    return M.group_routing_counts(_firsts(spark, data_dir))


def ingest_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of messages, empty messages, new payloads, repeats and special payloads."""
    return M.volume_by_day(_messages(spark, data_dir), _firsts(spark, data_dir))


def most_repeated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty payloads with the most copies."""
    return M.most_repeated(_firsts(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose event time lags their partition's earlier maximum by over an hour."""
    return M.late_messages(_messages(spark, data_dir))


def top_customers_by_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten message keys with the most distinct payloads."""
    return M.top_senders(_firsts(spark, data_dir))


def approx_distinct_payloads_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: messages and an estimate of distinct payloads (HyperLogLog++)."""
    est = M.approx_distinct_by_day(M.non_null(_messages(spark, data_dir)), F.col("value"))
    return est.select("day", "n_messages", F.col("est").alias("est_distinct"))


def approx_active_customers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: an estimate of distinct customers (message keys) sending events."""
    keyed = _messages(spark, data_dir).where(F.col("key").isNotNull())
    return M.approx_distinct_by_day(keyed, utf8_text(F.col("key"))).select("day", F.col("est").alias("est_customers"))


def replay_special_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the replay job publishes: one per line of the special archive, no key, no headers."""
    return M.replay_messages(_special_lines(spark, data_dir))


def replay_and_reingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed lines that a second ingest accepts as new payloads."""
    replayed = replay_special_archive(spark, data_dir)
    return M.new_after_replay(replayed, _messages(spark, data_dir))


def write_latency_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archives for real and stamp each new payload with the wall-clock milliseconds of its write.

    Spark writes a whole batch at once, so every payload gets its batch's write time: the main archive's for
    ordinary payloads and the special archive's for special ones (the second write's time replaces the
    first, as the per-message consumer reports it).  The archives go to a new folder in the shared folder.
    """
    firsts = _firsts(spark, data_dir).select("partition", "offset", "value", "is_special").persist()
    try:
        firsts.count()
        folder = run_dir(spark, "archive")
        t0 = time.perf_counter()
        append_lines(firsts, f"{folder}/main")
        t1 = time.perf_counter()
        append_lines(firsts.where(F.col("is_special")), f"{folder}/special")
        t2 = time.perf_counter()
        result = M.with_latency(firsts, int((t1 - t0) * 1000), int((t2 - t1) * 1000)).select(
            "partition", "offset", "is_special", "latency_ms")
        # A reliable checkpoint in the shared folder keeps the measured figures fixed once the cache is gone.
        return result.checkpoint(eager=True)
    finally:
        firsts.unpersist()


# DuckDB statements of what the message queries return, over views named like the tables.
MESSAGES_CTE = """
WITH m AS (SELECT *, coalesce((list_filter(headers, lambda h: h.key = 'groupId'))[-1].value = '1'::BLOB, false) AS sp
           FROM txn_messages),
f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY value ORDER BY "partition", "offset")
                                    AS rn FROM m WHERE value IS NOT NULL) WHERE rn = 1)
"""

DEDUP_MESSAGES_SQL = MESSAGES_CTE + """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType", headers FROM f"""

FLAG_DUPLICATE_MESSAGES_SQL = """
SELECT "partition", "offset", (row_number() OVER w)::BIGINT AS copy_no, row_number() OVER w > 1 AS is_duplicate,
       first_value("partition") OVER w AS first_partition, first_value("offset") OVER w AS first_offset
FROM txn_messages WHERE value IS NOT NULL
WINDOW w AS (PARTITION BY value ORDER BY "partition", "offset")"""

FILTER_SPECIAL_MESSAGES_SQL = MESSAGES_CTE + 'SELECT "partition", "offset", value FROM m WHERE sp'

SPECIAL_ARCHIVE_SQL = MESSAGES_CTE + 'SELECT "partition", "offset", decode(value) AS value FROM f WHERE sp'

MAIN_ARCHIVE_LINES_SQL = MESSAGES_CTE + r"""
SELECT unnest(regexp_split_to_array(decode(value), '\r\n|\r|\n')) AS line FROM f"""

SPECIAL_LOST_TO_DEDUP_SQL = MESSAGES_CTE + """,
g AS (SELECT value, count(*) FILTER (WHERE sp) AS nsp FROM m WHERE value IS NOT NULL GROUP BY value)
SELECT f."partition" AS first_partition, f."offset" AS first_offset, g.nsp::BIGINT AS n_special_copies,
       decode(f.value) AS value
FROM f JOIN g USING (value) WHERE NOT f.sp AND g.nsp > 0"""

GROUP_ROUTING_COUNTS_SQL = MESSAGES_CTE + """
SELECT decode((list_filter(headers, lambda h: h.key = 'groupId'))[-1].value) AS group_value, count(*)::BIGINT AS n_first
FROM f GROUP BY 1"""

INGEST_VOLUME_BY_DAY_SQL = MESSAGES_CTE + """,
a AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS n_messages, count(*) FILTER (WHERE value IS NULL) AS n_null
      FROM txn_messages GROUP BY 1),
b AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS n_first, count(*) FILTER (WHERE sp) AS n_special
      FROM f GROUP BY 1)
SELECT a.day, a.n_messages::BIGINT AS n_messages, a.n_null::BIGINT AS n_null, coalesce(b.n_first, 0)::BIGINT AS n_first,
       (a.n_messages - a.n_null - coalesce(b.n_first, 0))::BIGINT AS n_repeat, coalesce(b.n_special, 0)::BIGINT AS n_special
FROM a LEFT JOIN b USING (day)"""

MOST_REPEATED_PAYLOADS_SQL = MESSAGES_CTE + """,
c AS (SELECT value, count(*) AS copies FROM txn_messages WHERE value IS NOT NULL GROUP BY value)
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY copies DESC, "partition", "offset"))::INT AS rank, decode(value) AS value,
         copies::BIGINT AS copies, "partition" AS first_partition, "offset" AS first_offset
  FROM f JOIN c USING (value) WHERE copies >= 2) WHERE rank <= 20"""

LATE_MESSAGES_SQL = """
SELECT "partition", "offset", "timestamp", prior_max,
       ((epoch_us(prior_max) - epoch_us("timestamp")) // 1000000)::BIGINT AS lag_seconds
FROM (SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM txn_messages)
WHERE epoch_us(prior_max) - epoch_us("timestamp") > 3600000000"""

TOP_CUSTOMERS_BY_MESSAGES_SQL = MESSAGES_CTE + """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY count(*) DESC, decode(key)))::INT AS rank, decode(key) AS uid,
         count(*)::BIGINT AS n_messages
  FROM f WHERE key IS NOT NULL GROUP BY decode(key)) WHERE rank <= 10"""

SPECIAL_LINES_CTE = MESSAGES_CTE + r""",
lines AS (SELECT unnest(regexp_split_to_array(decode(value), '\r\n|\r|\n')) AS line FROM f WHERE sp)
"""

REPLAY_SPECIAL_ARCHIVE_SQL = SPECIAL_LINES_CTE + """
SELECT NULL::BLOB AS key, encode(line) AS value, 'transaction' AS topic FROM lines"""

REPLAY_AND_REINGEST_SQL = SPECIAL_LINES_CTE + """
SELECT DISTINCT line FROM lines
WHERE encode(line) NOT IN (SELECT value FROM txn_messages WHERE value IS NOT NULL)"""
