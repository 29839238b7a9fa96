"""Queries over the warehouse snapshot tables: replication, snapshot merging and quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import snapshots as S
from ledgerline.plans import jobs
from ledgerline.plans.contacts import CONTACT_CARDS_SQL
from ledgerline.session import run_dir
from ledgerline.sources.warehouse import Store, read_parquet_table, read_table, strip_table_prefix

#: Tables copied by the batch sync, in the order it copies them.
REPLICATED_TABLES = ("pri_cust_base_info", "pri_cust_asset_acct_info", "pri_cust_liab_acct_info",
                     "dm_v_as_djk_info", "dm_v_as_djkfq_info", "pri_star_info")


def _table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return strip_table_prefix(read_parquet_table(spark, data_dir, table), table)


def _replicate(table: str, name: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return S.distinct_rows(_table(spark, data_dir, table))
    query.__name__ = query.__qualname__ = name
    query.__doc__ = f"Distinct rows of {table}, as the batch sync writes them."
    return query


replicate_base_info = _replicate("pri_cust_base_info", "replicate_base_info")
replicate_asset_accounts = _replicate("pri_cust_asset_acct_info", "replicate_asset_accounts")
replicate_liab_accounts = _replicate("pri_cust_liab_acct_info", "replicate_liab_accounts")
replicate_card_accounts = _replicate("dm_v_as_djk_info", "replicate_card_accounts")
replicate_card_installments = _replicate("dm_v_as_djkfq_info", "replicate_card_installments")
replicate_star_info = _replicate("pri_star_info", "replicate_star_info")


def replicate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per replicated table: rows read and distinct rows written."""
    parts = [S.replication_counts(_table(spark, data_dir, t), t) for t in REPLICATED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def upsert_asset_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current deposit accounts: the newest snapshot row per acct_no."""
    return S.latest_per_key(_table(spark, data_dir, "pri_cust_asset_acct_info"), "acct_no", "bal")


def upsert_liab_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current loans: the newest snapshot row per acct_no."""
    return S.latest_per_key(_table(spark, data_dir, "pri_cust_liab_acct_info"), "acct_no", "loan_bal")


def upsert_card_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current credit cards: the newest snapshot row per card_no."""
    return S.latest_per_key(_table(spark, data_dir, "dm_v_as_djk_info"), "card_no", "bal")


def base_info_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids with more than one distinct base record, and the columns that differ."""
    return S.key_conflicts(_table(spark, data_dir, "pri_cust_base_info"), "uid")


def installment_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalment plans with an unknown card or a card owned by someone else."""
    return S.installment_orphans(_table(spark, data_dir, "dm_v_as_djkfq_info"),
                                 _table(spark, data_dir, "dm_v_as_djk_info"))


def asset_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, gone and changed deposit balances between the two latest snapshots."""
    accounts = _table(spark, data_dir, "pri_cust_asset_acct_info")
    dates = S.latest_dates(accounts)
    new_dt = dates[0] if dates else None
    old_dt = dates[1] if len(dates) > 1 else None
    if new_dt is None:
        return S.snapshot_changes(accounts.limit(0), None, None)
    return S.snapshot_changes(accounts, new_dt, old_dt)


def sync_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, written and rejected per table by the whole warehouse load."""
    tables = ("dm_v_as_djk_info", "dm_v_as_djkfq_info", "pri_cust_asset_acct_info", "pri_cust_base_info",
              "pri_cust_liab_acct_info", "pri_star_info")
    report = jobs.sync_warehouse_job(spark, Store("parquet", data_dir), Store("parquet", run_dir(spark, "sync")), tables)
    return spark.createDataFrame(report, "table_name string, rows_read long, rows_written long, rows_rejected long")


def parallel_table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranges through which each table was copied: their keys and their rows read and written."""
    report = jobs.copy_in_ranges_job(spark, Store("parquet", data_dir), Store("parquet", run_dir(spark, "copy")),
                                     REPLICATED_TABLES)
    return spark.createDataFrame(report, "table_name string, range_no int, first_key string, last_key string, "
                                         "rows_read long, rows_written long")


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner and balance of every account, loan and card over time, as written to the history table."""
    target = Store("parquet", run_dir(spark, "history"))
    jobs.account_history_job(spark, Store("parquet", data_dir), target)
    return read_table(spark, target, jobs.HISTORY_TABLE)


# DuckDB statements of what the warehouse queries return, over views named like the tables.
def distinct_rows_sql(table: str) -> str:
    return f"SELECT DISTINCT * FROM {table}"


REPLICATE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS rows_written" for t in REPLICATED_TABLES)


def latest_row_sql(table: str, key: str, amount: str, columns: list[str]) -> str:
    others = ", ".join(f"{c} ASC NULLS FIRST" for c in columns if c not in (key, "etl_dt", amount, "uid"))
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY etl_dt DESC, "
            f"{amount} DESC NULLS LAST, uid ASC, {others}) AS rn FROM (SELECT DISTINCT * FROM {table})) WHERE rn = 1")


ASSET_COLUMNS = ["acct_no", "uid", "acct_type", "prod_name", "ccy", "open_date", "close_date", "acct_sts", "bal",
                 "etl_dt"]
LIAB_COLUMNS = ["acct_no", "uid", "loan_type", "loan_amt", "loan_bal", "rate", "term_mths", "start_date",
                "five_class", "overdue_amt", "etl_dt"]
CARD_COLUMNS = ["card_no", "uid", "card_level", "card_sts", "cred_limit", "bal", "dlay_amt", "open_date", "etl_dt"]
BASE_COLUMNS = ["uid", "cust_name", "sex", "birthday", "cert_type", "cert_no", "education", "career", "prov_code",
                "city_name", "is_employee", "open_date", "etl_dt"]

UPSERT_ASSET_ACCOUNTS_SQL = latest_row_sql("pri_cust_asset_acct_info", "acct_no", "bal", ASSET_COLUMNS)
UPSERT_LIAB_ACCOUNTS_SQL = latest_row_sql("pri_cust_liab_acct_info", "acct_no", "loan_bal", LIAB_COLUMNS)
UPSERT_CARD_ACCOUNTS_SQL = latest_row_sql("dm_v_as_djk_info", "card_no", "bal", CARD_COLUMNS)

BASE_INFO_KEY_CONFLICTS_SQL = (
    "WITH d AS (SELECT *, count(*) AS c FROM pri_cust_base_info GROUP BY ALL) "
    "SELECT uid, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct, concat_ws(',', "
    + ", ".join(f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 "
                f"THEN '{c}' END" for c in BASE_COLUMNS[1:])
    + ") AS differing_columns FROM d GROUP BY uid HAVING count(*) >= 2")

INSTALLMENT_ORPHANS_SQL = """
WITH p AS (SELECT DISTINCT * FROM dm_v_as_djkfq_info)
SELECT card_no, uid, mp_type, total_amt, start_date,
       CASE WHEN NOT EXISTS (SELECT 1 FROM dm_v_as_djk_info c WHERE c.card_no = p.card_no) THEN 'no_card'
            ELSE 'uid_mismatch' END AS reason
FROM p WHERE NOT EXISTS (SELECT 1 FROM dm_v_as_djk_info c WHERE c.card_no = p.card_no AND c.uid = p.uid)
"""

ASSET_SNAPSHOT_CHANGES_SQL = """
WITH n AS (SELECT max(etl_dt) AS new_dt FROM pri_cust_asset_acct_info),
o AS (SELECT max(etl_dt) AS old_dt FROM pri_cust_asset_acct_info, n WHERE etl_dt < new_dt),
r AS (SELECT a.*, etl_dt = new_dt AS is_new, coalesce(etl_dt = old_dt, false) AS is_old
      FROM pri_cust_asset_acct_info a, n, o WHERE etl_dt = new_dt OR etl_dt = old_dt),
k AS (SELECT acct_no, bool_or(is_old) AS in_old, bool_or(is_new) AS in_new,
             max(bal) FILTER (WHERE is_old) AS old_bal, max(bal) FILTER (WHERE is_new) AS new_bal,
             first(uid ORDER BY etl_dt DESC, uid ASC) AS uid
      FROM r GROUP BY acct_no)
SELECT acct_no, uid,
       CASE WHEN NOT in_old THEN 'new' WHEN NOT in_new THEN 'gone' ELSE 'changed' END AS change,
       old_bal, new_bal
FROM k WHERE NOT in_old OR NOT in_new OR old_bal IS DISTINCT FROM new_bal
"""


SYNC_WAREHOUSE_SQL = f"""
SELECT table_name, rows_read, rows_written, 0::BIGINT AS rows_rejected FROM ({REPLICATE_TABLES_SQL})
UNION ALL SELECT 'pri_cust_contact_info', (SELECT count(*) FROM pri_cust_contact_info)::BIGINT,
                 (SELECT count(*) FROM ({CONTACT_CARDS_SQL}))::BIGINT,
                 (SELECT count(*) FROM pri_cust_contact_info WHERE uid IS NULL)::BIGINT"""


def versions_sql(table: str, key: str, amount: str) -> str:
    """Versions by comparing each state with the one on the snapshot before."""
    return f"""
SELECT '{table}' AS source_table, acct_no, uid, bal, min(etl_dt) AS valid_from, max(next_dt) FILTER (WHERE last) AS valid_to
FROM (SELECT *, sum(starts) OVER (PARTITION BY acct_no ORDER BY number) AS version,
             number = max(number) OVER (PARTITION BY acct_no, uid, bal, number - own) AS last
      FROM (SELECT *, row_number() OVER (PARTITION BY acct_no, uid, bal ORDER BY number) AS own,
                   CASE WHEN lag(number) OVER w = number - 1 AND lag(uid) OVER w IS NOT DISTINCT FROM uid
                             AND lag(bal) OVER w IS NOT DISTINCT FROM bal THEN 0 ELSE 1 END AS starts
            FROM (SELECT DISTINCT ON (acct_no, etl_dt) {key} AS acct_no, etl_dt, uid, {amount} AS bal
                  FROM {table} ORDER BY {key}, etl_dt, {amount} DESC NULLS LAST, uid)
            JOIN (SELECT etl_dt, row_number() OVER (ORDER BY etl_dt) AS number, lead(etl_dt) OVER (ORDER BY etl_dt) AS next_dt
                  FROM (SELECT DISTINCT etl_dt FROM {table})) USING (etl_dt)
            WINDOW w AS (PARTITION BY acct_no ORDER BY number)))
GROUP BY acct_no, uid, bal, version"""


ACCOUNT_HISTORY_SQL = " UNION ALL ".join(versions_sql(t, *columns) for t, columns in jobs.ACCOUNT_TABLES.items())
