"""Queries of the event load: parsing, cleaning, routing, typed detail tables, quarantine and rollups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import events as EV
from ledgerline.operators import messages as M
from ledgerline.operators.holdings import rfm_scores, unusual_payments
from ledgerline.plans.jobs import (CUSTOMER_TABLES, load_events_job, pseudonymized_export_job,
                                   recover_events_job)
from ledgerline.session import run_dir
from ledgerline.sources.warehouse import Store, read_parquet_table, read_table

#: Relative rank error allowed for the amount quantiles is 0.01; 1/accuracy stays well below it.
QUANTILE_ACCURACY = 10_000


def _parsed(spark: SparkSession, data_dir: str, event_type: str | None = None) -> DataFrame:
    """Every event; given a type, lines that cannot be of that type are left out before they are shuffled and parsed."""
    messages = read_parquet_table(spark, data_dir, "txn_messages")
    if event_type is not None:
        messages = messages.where(EV.may_be_type(F.col("value"), event_type))
    return EV.parse_events(M.dedup(messages))


def _catalog(spark: SparkSession, data_dir: str) -> dict:
    return EV.read_catalog(read_parquet_table(spark, data_dir, "detail_columns"))


def _checked(spark: SparkSession, data_dir: str, event_type: str | None = None) -> tuple[DataFrame, dict]:
    catalog = _catalog(spark, data_dir)
    return EV.with_load_reason(EV.cleaned_events(_parsed(spark, data_dir, event_type)), catalog), catalog


def parse_event_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event bound to its envelope, with its body as key/value text or the reason it is unusable."""
    return _parsed(spark, data_dir).select("partition", "offset", "event_date", "event_type", "fields", "reason")


def event_body_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per accepted event and body key, raw text values."""
    return EV.body_fields(_parsed(spark, data_dir))


def rename_sa_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sa events with tran_date_date moved to tran_date."""
    renamed = EV.rename_fields(EV.accepted(_parsed(spark, data_dir)).where(F.col("event_type") == F.lit("sa")))
    return renamed.select("partition", "offset", "fields")


def clean_event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events renamed and with single quotes deleted from their values."""
    return EV.cleaned_events(_parsed(spark, data_dir)).select("partition", "offset", "event_type", "fields")


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that load into a detail table, with their table name and cleaned fields."""
    return EV.loaded_events(_checked(spark, data_dir)[0])


def event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: every event that does not load, with its text and first failing reason."""
    return EV.rejected_events(_parsed(spark, data_dir), _catalog(spark, data_dir))


def event_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected events per reason."""
    return event_rejects(spark, data_dir).groupBy("reason").agg(F.count(F.lit(1)).cast("bigint").alias("n_events"))


def detail_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded events per detail table."""
    return (load_events(spark, data_dir).groupBy("target_table", "event_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))


def _detail(event_type: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        checked, catalog = _checked(spark, data_dir, event_type)
        return EV.typed_rows(EV.loaded_events(checked), catalog, event_type)
    query.__name__ = query.__qualname__ = f"load_{event_type}_detail"
    query.__doc__ = f"Typed rows of detail table dm.dm_v_tr_{event_type}_mx."
    return query


load_shop_detail = _detail("shop")
load_sa_detail = _detail("sa")
load_atm_detail = _detail("atm")
load_bill_detail = _detail("bill")


def export_load_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """One INSERT statement per accepted event."""
    return EV.insert_statements(EV.cleaned_events(_parsed(spark, data_dir)))


def event_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys each event type carries, how often, how often NULL and how long."""
    return EV.field_profile(event_body_fields(spark, data_dir))


def shop_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant takings per day and shop."""
    shop = load_shop_detail(spark, data_dir)
    return shop.groupBy("tran_date", "shop_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_txn"),
        F.sum("tran_amt").cast("decimal(38,2)").alias("total_amt"),
        F.countDistinct("uid").cast("bigint").alias("n_customers"))


def _event_uids(spark: SparkSession, data_dir: str) -> DataFrame:
    loaded = load_events(spark, data_dir)
    return loaded.select(F.try_element_at("fields", F.lit("uid")).alias("uid"), "event_type") \
        .where(F.col("uid").isNotNull())


def events_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded events per customer and event type."""
    return (_event_uids(spark, data_dir).groupBy("uid", "event_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_events")))


def orphan_event_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids of loaded events that have no base record."""
    counts = _event_uids(spark, data_dir).groupBy("uid").agg(F.count(F.lit(1)).cast("bigint").alias("n_events"))
    base = read_parquet_table(spark, data_dir, "pri_cust_base_info").select("uid").distinct()
    return counts.join(base, "uid", "left_anti")


def approx_tran_amt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: merchant payments and approximate median, 90th and 99th percentile of their amounts."""
    shop = load_shop_detail(spark, data_dir).where(F.col("tran_date").isNotNull() & F.col("tran_amt").isNotNull())
    q = F.percentile_approx("tran_amt", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return shop.groupBy("tran_date").agg(F.count(F.lit(1)).cast("bigint").alias("n_values"), q.alias("_q")) \
        .select("tran_date", "n_values", *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                                           for i, n in enumerate(("p50", "p90", "p99"))])


def propose_detail_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows for the event types that have no detail table yet."""
    return EV.propose_columns(EV.cleaned_events(_parsed(spark, data_dir)), _catalog(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and amount of each customer's merchant payments, each with a score from 1 to 5."""
    return rfm_scores(load_shop_detail(spark, data_dir))


def unusual_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant payments far above what the same customer paid before."""
    times = read_parquet_table(spark, data_dir, "txn_messages").select("partition", "offset", "timestamp")
    payments = load_shop_detail(spark, data_dir).select("partition", "offset", "uid", "tran_amt")
    return unusual_payments(payments.join(times, ["partition", "offset"]))


def recover_quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined events that load once the detail tables are extended to fit them."""
    target, columns = run_dir(spark, "detail"), read_parquet_table(spark, data_dir, "detail_columns")
    load_events_job(spark, M.dedup(read_parquet_table(spark, data_dir, "txn_messages")), columns, target, load_id="first")
    return recover_events_job(spark, target, columns, load_id="recovered")


#: Secret of the export that the query makes; give the job one of your own.
SAMPLE_SECRET = "export"


def pseudonymized_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer token, its rows in each table of a pseudonymized export."""
    target = Store("parquet", run_dir(spark, "export"))
    pseudonymized_export_job(spark, Store("parquet", data_dir), target, load_events(spark, data_dir), SAMPLE_SECRET)
    names = dict(zip((*CUSTOMER_TABLES, "events"), ("n_base", "n_contacts", "n_accounts", "n_loans", "n_cards", "n_plans",
                                                    "n_ratings", "n_events")))
    uid = lambda table: F.try_element_at("fields", F.lit("uid")) if table == "events" else F.col("uid")
    rows = [read_table(spark, target, table).select(uid(table).alias("uid_token"), F.lit(name).alias("kind"))
            for table, name in names.items()]
    return (reduce(DataFrame.unionByName, rows).where(F.col("uid_token").isNotNull()).groupBy("uid_token")
            .agg(*[F.count_if(F.col("kind") == name).alias(name) for name in names.values()]))


# DuckDB statements of what the event queries return, over views named like the tables.  The event load is
# restated with DuckDB's JSON functions: envelope checks, last value per repeated key, the sa rename, quote
# deletion, the catalog checks and the typed projection.  DuckDB re-prints numbers, so a number's text is
# taken from the body as written.
EVENT_LOAD_CTE = r"""
WITH m AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY "partition", "offset") AS rn
           FROM txn_messages WHERE value IS NOT NULL),
f AS (SELECT "partition" AS p, "offset" AS o, decode(value) AS v FROM m WHERE rn = 1),
k AS (SELECT p, o, v, json_valid(v) AS ok FROM f),
t AS (SELECT *, CASE WHEN ok THEN json_type(v) END AS vt, CASE WHEN ok THEN json_type(v, '$.eventType') END AS tt,
             CASE WHEN ok THEN v->>'$.eventType' END AS et, CASE WHEN ok THEN json_type(v, '$.eventBody') END AS bt,
             CASE WHEN ok THEN v->>'$.eventBody' END AS bs FROM k),
b AS (SELECT *, CASE WHEN bt = 'OBJECT' THEN bs
                     WHEN bt = 'VARCHAR' AND json_valid(bs) THEN CASE WHEN json_type(bs) = 'OBJECT' THEN bs END
                END AS body FROM t),
r AS (SELECT *, CASE WHEN NOT ok OR vt <> 'OBJECT' THEN 'bad_json'
                     WHEN tt IS DISTINCT FROM 'VARCHAR' OR NOT regexp_full_match(et, '[A-Za-z0-9_]+') THEN 'bad_type'
                     WHEN body IS NULL THEN 'bad_body'
                     WHEN len(json_keys(body)) = 0 THEN 'empty_body'
                     WHEN len(list_filter(json_keys(body), lambda x: NOT regexp_full_match(x, '[A-Za-z0-9_]+'))) > 0
                       THEN 'bad_key' END AS reason FROM b),
e AS (SELECT r.p, r.o, r.et, j.key, j.id,
             CASE WHEN j.type = 'NULL' THEN NULL WHEN j.type = 'VARCHAR' THEN j.value->>'$'
                  WHEN j.type IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
                    THEN coalesce(regexp_extract_all(CASE WHEN r.bt = 'VARCHAR' THEN r.body ELSE r.v END, '"' || j.key || '"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)[-1],
                                  j.value::VARCHAR)
                  ELSE j.value::VARCHAR END AS val
      FROM r, json_each(r.body) AS j WHERE r.reason IS NULL),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY p, o, key ORDER BY id DESC) AS last FROM e) WHERE last = 1),
s AS (SELECT *, bool_or(key = 'tran_date_date') OVER (PARTITION BY p, o) AS has_old FROM l),
c AS (SELECT p, o, et, CASE WHEN et = 'sa' AND key = 'tran_date_date' THEN 'tran_date' ELSE key END AS key,
             replace(val, '''', '') AS val
      FROM s WHERE NOT (et = 'sa' AND has_old AND key = 'tran_date')),
fv AS (SELECT c.*, d.data_type, d.column_name IS NOT NULL AS known,
              CASE WHEN c.val IS NULL OR d.data_type IS NULL OR d.data_type = 'STRING' THEN true
                   WHEN d.data_type = 'DATE' THEN regexp_full_match(c.val, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                  AND try_strptime(c.val, '%Y-%m-%d') IS NOT NULL
                   WHEN d.data_type = 'INT' THEN regexp_full_match(c.val, '-?[0-9]+') AND TRY_CAST(c.val AS INTEGER) IS NOT NULL
                   ELSE regexp_full_match(c.val, '-?[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(c.val AS DECIMAL(18,2)) IS NOT NULL
              END AS good
       FROM c LEFT JOIN (SELECT DISTINCT event_type, column_name, data_type FROM detail_columns) d
         ON d.event_type = c.et AND d.column_name = c.key),
ev AS (SELECT p, o, et, bool_or(NOT known) AS unknown, bool_or(NOT good) AS bad FROM fv GROUP BY p, o, et),
req AS (SELECT ev.p, ev.o, bool_or(fv.val IS NULL) AS missing
        FROM ev JOIN (SELECT DISTINCT event_type, column_name FROM detail_columns WHERE NOT nullable) q ON q.event_type = ev.et
        LEFT JOIN fv ON fv.p = ev.p AND fv.o = ev.o AND fv.key = q.column_name GROUP BY ev.p, ev.o),
chk AS (SELECT ev.p, ev.o, ev.et,
               CASE WHEN ev.et NOT IN (SELECT event_type FROM detail_columns) THEN 'no_schema'
                    WHEN ev.unknown THEN 'unknown_field' WHEN coalesce(req.missing, false) THEN 'null_required'
                    WHEN ev.bad THEN 'bad_value' END AS load_reason
        FROM ev LEFT JOIN req ON req.p = ev.p AND req.o = ev.o),
loaded AS (SELECT p, o, et FROM chk WHERE load_reason IS NULL),
rejected AS (SELECT p, o, reason FROM r WHERE reason IS NOT NULL
             UNION ALL SELECT p, o, load_reason FROM chk WHERE load_reason IS NOT NULL)
"""


def _typed_detail_sql(event_type: str, columns: list[tuple[str, str]]) -> str:
    def typed(name: str, data_type: str) -> str:
        pick = f"first(fv.val) FILTER (WHERE fv.key = '{name}')"
        cast = {"STRING": "VARCHAR", "INT": "INTEGER", "DATE": "DATE"}.get(data_type, data_type)
        return f"CAST({pick} AS {cast}) AS {name}"
    cols = ", ".join(typed(n, t) for n, t in columns)
    return (EVENT_LOAD_CTE + f"SELECT l.p AS partition, l.o AS offset, {cols} FROM loaded l "
            f"LEFT JOIN fv ON fv.p = l.p AND fv.o = l.o WHERE l.et = '{event_type}' GROUP BY l.p, l.o")


LOAD_SHOP_DETAIL_SQL = _typed_detail_sql("shop", [
    ("tran_date", "DATE"), ("tran_channel", "STRING"), ("shop_code", "STRING"), ("hlw_tran_type", "STRING"),
    ("tran_time", "STRING"), ("shop_name", "STRING"), ("order_code", "STRING"), ("uid", "STRING"),
    ("score_num", "INT"), ("current_status", "STRING"), ("tran_amt", "DECIMAL(18,2)"), ("legal_name", "STRING"),
    ("etl_dt", "DATE")])
LOAD_SA_DETAIL_SQL = _typed_detail_sql("sa", [
    ("uid", "STRING"), ("acct_no", "STRING"), ("tran_date", "DATE"), ("tran_amt", "DECIMAL(18,2)"),
    ("tran_type", "STRING"), ("bal", "DECIMAL(18,2)"), ("channel", "STRING"), ("etl_dt", "DATE")])
LOAD_ATM_DETAIL_SQL = _typed_detail_sql("atm", [
    ("uid", "STRING"), ("card_no", "STRING"), ("atm_code", "STRING"), ("tran_amt", "DECIMAL(18,2)"),
    ("tran_date", "DATE"), ("tran_time", "STRING")])
LOAD_BILL_DETAIL_SQL = _typed_detail_sql("bill", [
    ("uid", "STRING"), ("bill_no", "STRING"), ("bill_amt", "DECIMAL(18,2)"), ("due_date", "DATE"),
    ("paid_flag", "STRING")])

EVENT_REJECTS_SQL = EVENT_LOAD_CTE + """
SELECT x.p AS partition, x.o AS offset, f.v AS value, x.reason FROM rejected x JOIN f ON f.p = x.p AND f.o = x.o"""

EVENT_REJECT_SUMMARY_SQL = EVENT_LOAD_CTE + "SELECT reason, count(*)::BIGINT AS n_events FROM rejected GROUP BY reason"

DETAIL_TABLE_COUNTS_SQL = EVENT_LOAD_CTE + """
SELECT 'dm.dm_v_tr_' || et || '_mx' AS target_table, et AS event_type, count(*)::BIGINT AS n_rows FROM loaded GROUP BY et"""

EVENTS_PER_CUSTOMER_SQL = EVENT_LOAD_CTE + """
SELECT fv.val AS uid, l.et AS event_type, count(*)::BIGINT AS n_events
FROM loaded l JOIN fv ON fv.p = l.p AND fv.o = l.o AND fv.key = 'uid' WHERE fv.val IS NOT NULL GROUP BY 1, 2"""

ORPHAN_EVENT_CUSTOMERS_SQL = EVENT_LOAD_CTE + """
SELECT fv.val AS uid, count(*)::BIGINT AS n_events
FROM loaded l JOIN fv ON fv.p = l.p AND fv.o = l.o AND fv.key = 'uid'
WHERE fv.val IS NOT NULL AND fv.val NOT IN (SELECT uid FROM pri_cust_base_info WHERE uid IS NOT NULL) GROUP BY 1"""

SHOP_DAILY_TOTALS_SQL = "WITH shop AS (" + LOAD_SHOP_DETAIL_SQL.replace("\n", " ") + """)
SELECT tran_date, shop_code, count(*)::BIGINT AS n_txn, sum(tran_amt)::DECIMAL(38,2) AS total_amt,
       count(DISTINCT uid)::BIGINT AS n_customers FROM shop GROUP BY tran_date, shop_code"""

EVENT_FIELD_PROFILE_SQL = EVENT_LOAD_CTE + """
SELECT et AS event_type, key AS field, count(*)::BIGINT AS n_events, count(*) FILTER (WHERE val IS NULL)::BIGINT AS n_null,
       max(length(val))::INTEGER AS max_len
FROM l GROUP BY et, key"""

_FIELDS_CTE = EVENT_LOAD_CTE.rstrip() + r""",
acc AS (SELECT p, o, et FROM r WHERE reason IS NULL),
raw AS (SELECT acc.p, acc.o, map_from_entries(list(struct_pack(key := l.key, value := l.val) ORDER BY l.key)) AS fields
        FROM acc JOIN l ON l.p = acc.p AND l.o = acc.o GROUP BY acc.p, acc.o),
cl AS (SELECT c.p, c.o, c.et, map_from_entries(list(struct_pack(key := c.key, value := c.val) ORDER BY c.key)) AS fields
       FROM c GROUP BY c.p, c.o, c.et)
"""

EVENT_BODY_FIELDS_SQL = EVENT_LOAD_CTE + """
SELECT p AS partition, o AS offset, et AS event_type, key AS field, val AS value FROM l"""

PARSE_EVENT_ENVELOPES_SQL = _FIELDS_CTE + """
SELECT r.p AS partition, r.o AS offset,
       CASE WHEN r.ok AND json_type(r.v, '$.eventDate') = 'VARCHAR' THEN r.v->>'$.eventDate' END AS event_date,
       CASE WHEN r.tt = 'VARCHAR' THEN r.et END AS event_type, raw.fields, r.reason
FROM r LEFT JOIN raw ON raw.p = r.p AND raw.o = r.o"""

CLEAN_EVENT_VALUES_SQL = _FIELDS_CTE + "SELECT p AS partition, o AS offset, et AS event_type, fields FROM cl"

RENAME_SA_FIELDS_SQL = _FIELDS_CTE.rstrip() + """,
rn AS (SELECT s.p, s.o, CASE WHEN s.key = 'tran_date_date' THEN 'tran_date' ELSE s.key END AS key, s.val
       FROM s WHERE s.et = 'sa' AND NOT (s.has_old AND s.key = 'tran_date'))
SELECT p AS partition, o AS offset, map_from_entries(list(struct_pack(key := key, value := val) ORDER BY key)) AS fields
FROM rn GROUP BY p, o"""

LOAD_EVENTS_SQL = _FIELDS_CTE + """
SELECT ld.p AS partition, ld.o AS offset, ld.et AS event_type, 'dm.dm_v_tr_' || ld.et || '_mx' AS target_table, cl.fields
FROM loaded ld JOIN cl ON cl.p = ld.p AND cl.o = ld.o"""

EXPORT_LOAD_SCRIPT_SQL = EVENT_LOAD_CTE.rstrip() + r""",
st AS (SELECT p, o, et, string_agg(key, ',' ORDER BY key) AS keys,
              string_agg(CASE WHEN val IS NULL THEN 'NULL' ELSE '''' || replace(val, '\', '\\') || '''' END, ','
                         ORDER BY key) AS vals
       FROM c GROUP BY p, o, et)
SELECT p AS partition, o AS offset, 'dm.dm_v_tr_' || et || '_mx' AS target_table,
       'INSERT INTO dm.dm_v_tr_' || et || '_mx (' || keys || ') VALUES(' || vals || ')' AS statement
FROM st"""


CUSTOMER_RFM_SCORES_SQL = f"""
WITH shop AS ({LOAD_SHOP_DETAIL_SQL}),
u AS (SELECT uid, max(tran_date) AS last, count(*)::BIGINT AS n_payments,
             coalesce(sum(tran_amt), 0)::DECIMAL(38,2) AS total_amt FROM shop GROUP BY uid)
SELECT uid, ((SELECT max(last) FROM u) - last)::INT AS recency_days, n_payments, total_amt,
       (1 + 5 * (rank() OVER (ORDER BY last NULLS FIRST) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY n_payments) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY total_amt) - 1) // count(*) OVER ())::INT AS m_score
FROM u"""

UNUSUAL_PAYMENT_ALERTS_SQL = f"""
SELECT * FROM (
  SELECT "partition", "offset", "timestamp", uid, tran_amt, count(*) OVER w AS n_earlier,
         coalesce(sum(tran_amt) OVER w, 0)::DECIMAL(38,2) AS earlier_amt
  FROM ({LOAD_SHOP_DETAIL_SQL}) JOIN (SELECT "partition", "offset", "timestamp" FROM txn_messages) USING ("partition", "offset")
  WHERE uid IS NOT NULL AND tran_amt IS NOT NULL
  WINDOW w AS (PARTITION BY uid ORDER BY "timestamp", "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
WHERE n_earlier >= 10 AND tran_amt * n_earlier > 5 * earlier_amt"""
