"""Queries over the contact table: the contact-card job, its quarantine, its intermediates and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import contacts as C
from ledgerline.operators.graph import connected_components
from ledgerline.sources.warehouse import read_parquet_table, strip_table_prefix

CONTACT_TABLE = "pri_cust_contact_info"
#: Cards built before this instant (UTC) are refreshed by :func:`contact_card_changes`.
CHANGE_CUTOFF = "2026-02-01T00:00:00Z"


def _contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return strip_table_prefix(read_parquet_table(spark, data_dir, CONTACT_TABLE), CONTACT_TABLE)


def consolidate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact cards: one row per customer with its joined phones and addresses."""
    return C.conform_cards(C.contact_cards(_contacts(spark, data_dir)))


def contact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact rows quarantined by the card job because their uid is NULL, with reason 'null_uid'."""
    return C.split_null_uid(_contacts(spark, data_dir))[1]


def preview_contact_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cards with the smallest uid, as printed before the load."""
    return C.preview_cards(consolidate_contacts(spark, data_dir))


def distinct_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (uid, con_type, contact) triples over the whole table."""
    return C.distinct_contacts(_contacts(spark, data_dir))


def drop_contact_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact rows with a real contact value, all columns, repeats kept."""
    return C.drop_placeholders(_contacts(spark, data_dir))


def classify_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contact row labelled phone or address."""
    return C.classify_contacts(_contacts(spark, data_dir))


def contact_lists_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and channel, the joined valid contact values and their number."""
    return C.contact_lists(_contacts(spark, data_dir))


def contact_card_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that bring cards built before the cutoff up to date."""
    return C.card_changes(_contacts(spark, data_dir), CHANGE_CUTOFF)


def contact_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of stored contact type codes and their channel."""
    return C.contact_type_counts(_contacts(spark, data_dir))


def customers_without_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-table customers with no usable contact row, hence no card."""
    base = read_parquet_table(spark, data_dir, "pri_cust_base_info").select("uid").where(F.col("uid").isNotNull())
    covered = C.drop_placeholders(_contacts(spark, data_dir)).select("uid").where(F.col("uid").isNotNull())
    # Both sides are reduced to distinct uids first, so a customer with many rows costs one row in the join.
    return base.distinct().join(covered.distinct(), "uid", "left_anti")


def link_customers_by_shared_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped by phone numbers they share, directly or through others.

    Every customer holding a number is linked to the smallest uid holding that number (a star per number,
    never all pairs), and the groups are the connected components of those links.
    """
    rows = _contacts(spark, data_dir)
    phones = (rows.where(F.col("uid").isNotNull() & F.col("con_type").isin(*C.PHONE_TYPES)
                         & F.col("contact").isNotNull() & (F.col("contact") != F.lit("-"))
                         & (F.trim(F.col("contact")) != F.lit("")))
              .select("uid", "contact").distinct())
    hub = phones.groupBy("contact").agg(F.min("uid").alias("hub"))
    edges = phones.join(hub, "contact").where(F.col("uid") != F.col("hub")) \
        .select(F.col("uid").alias("src"), F.col("hub").alias("dst"))
    nodes = phones.select(F.col("uid").alias("node")).distinct()
    groups = connected_components(nodes, edges)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (groups.join(sizes, "component")
            .select(F.col("node").alias("uid"), F.col("component").alias("group_id"), "group_size"))


def customer_contact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: placeholder, blank-padded, oddly typed and letter-holding phone contact rows."""
    return C.contact_quality(_contacts(spark, data_dir))


# DuckDB statements of what the contact queries return, over views named like the tables.
CONTACT_CARDS_SQL = """
WITH t AS (SELECT DISTINCT uid, con_type, contact FROM pri_cust_contact_info
           WHERE uid IS NOT NULL AND contact IS NOT NULL AND contact NOT IN ('', '-'))
SELECT uid,
  coalesce(string_agg(contact, ',' ORDER BY contact) FILTER (WHERE con_type IN ('TEL','OTH','MOB')), '')
    AS contact_phone,
  coalesce(string_agg(contact, ',' ORDER BY contact)
           FILTER (WHERE con_type IS NULL OR con_type NOT IN ('TEL','OTH','MOB')), '') AS contact_address
FROM t GROUP BY uid
"""

CONTACT_REJECTS_SQL = """
SELECT uid, con_type, contact, sys_source, create_date, update_date, etl_dt, 'null_uid' AS reason
FROM pri_cust_contact_info WHERE uid IS NULL
"""

PREVIEW_CONTACT_CARDS_SQL = f"SELECT * FROM ({CONTACT_CARDS_SQL}) ORDER BY uid LIMIT 10"

DISTINCT_CONTACTS_SQL = "SELECT DISTINCT uid, con_type, contact FROM pri_cust_contact_info"

DROP_CONTACT_PLACEHOLDERS_SQL = """
SELECT * FROM pri_cust_contact_info WHERE contact IS NOT NULL AND contact NOT IN ('', '-')
"""

CLASSIFY_CONTACTS_SQL = """
SELECT uid, con_type, contact,
       CASE WHEN con_type IN ('TEL','OTH','MOB') THEN 'phone' ELSE 'address' END AS channel
FROM pri_cust_contact_info
"""

CONTACT_LISTS_BY_CHANNEL_SQL = """
WITH t AS (SELECT DISTINCT uid, con_type, contact,
                  CASE WHEN con_type IN ('TEL','OTH','MOB') THEN 'phone' ELSE 'address' END AS channel
           FROM pri_cust_contact_info
           WHERE uid IS NOT NULL AND contact IS NOT NULL AND contact NOT IN ('', '-'))
SELECT uid, channel, string_agg(contact, ',' ORDER BY contact) AS contacts, count(*)::BIGINT AS n_values
FROM t GROUP BY uid, channel
"""

CONTACT_CARD_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT uid, con_type, contact,
                  coalesce(coalesce(update_date, create_date) < TIMESTAMPTZ '2026-02-01 00:00:00+00', true) AS old
           FROM pri_cust_contact_info
           WHERE uid IS NOT NULL AND contact IS NOT NULL AND contact NOT IN ('', '-')),
d AS (SELECT DISTINCT uid, con_type, contact FROM v),
o AS (SELECT DISTINCT uid, con_type, contact FROM v WHERE old),
card_new AS (
  SELECT uid,
    coalesce(string_agg(contact, ',' ORDER BY contact) FILTER (WHERE con_type IN ('TEL','OTH','MOB')), '') AS p,
    coalesce(string_agg(contact, ',' ORDER BY contact)
             FILTER (WHERE con_type IS NULL OR con_type NOT IN ('TEL','OTH','MOB')), '') AS a
  FROM d GROUP BY uid),
card_old AS (
  SELECT uid,
    coalesce(string_agg(contact, ',' ORDER BY contact) FILTER (WHERE con_type IN ('TEL','OTH','MOB')), '') AS p,
    coalesce(string_agg(contact, ',' ORDER BY contact)
             FILTER (WHERE con_type IS NULL OR con_type NOT IN ('TEL','OTH','MOB')), '') AS a
  FROM o GROUP BY uid)
SELECT coalesce(n.uid, o.uid) AS uid,
       CASE WHEN o.uid IS NULL THEN 'insert' WHEN n.uid IS NULL THEN 'delete' ELSE 'update' END AS action,
       n.p AS contact_phone, n.a AS contact_address
FROM card_new n FULL OUTER JOIN card_old o ON n.uid = o.uid
WHERE o.uid IS NULL OR n.uid IS NULL OR n.p <> o.p OR n.a <> o.a
"""

CONTACT_TYPE_COUNTS_SQL = """
SELECT con_type,
       CASE WHEN con_type IN ('TEL','OTH','MOB') THEN 'phone' ELSE 'address' END AS channel,
       count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE contact IS NULL OR contact IN ('', '-'))::BIGINT AS n_placeholder
FROM pri_cust_contact_info GROUP BY con_type
"""

CUSTOMERS_WITHOUT_CONTACTS_SQL = """
SELECT DISTINCT b.uid FROM pri_cust_base_info b
WHERE NOT EXISTS (SELECT 1 FROM pri_cust_contact_info c
                  WHERE c.uid = b.uid AND c.contact IS NOT NULL AND c.contact NOT IN ('', '-'))
"""

LINKED_CUSTOMERS_SQL = """
WITH RECURSIVE p AS (
  SELECT DISTINCT uid, contact FROM pri_cust_contact_info
  WHERE uid IS NOT NULL AND con_type IN ('TEL','OTH','MOB') AND contact IS NOT NULL
    AND contact <> '-' AND trim(contact) <> ''),
e AS (SELECT DISTINCT a.uid AS s, b.uid AS d FROM p a JOIN p b ON a.contact = b.contact),
r(node, reach) AS (
  SELECT s, d FROM e
  UNION
  SELECT r.node, e.d FROM r JOIN e ON r.reach = e.s),
g AS (SELECT node, min(reach) AS group_id FROM r GROUP BY node)
SELECT node AS uid, group_id, count(*) OVER (PARTITION BY group_id)::BIGINT AS group_size FROM g
"""

CUSTOMER_CONTACT_QUALITY_SQL = """
SELECT uid, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE contact IS NULL OR contact IN ('', '-'))::BIGINT AS n_placeholder,
  count(*) FILTER (WHERE contact IS NOT NULL AND contact NOT IN ('', '-') AND contact <> trim(contact))::BIGINT
    AS n_padded,
  count(*) FILTER (WHERE con_type IS NULL OR con_type <> upper(trim(con_type)))::BIGINT AS n_nonstandard_type,
  count(*) FILTER (WHERE con_type IN ('TEL','OTH','MOB') AND contact IS NOT NULL AND contact NOT IN ('', '-')
                   AND regexp_matches(contact, '[A-Za-z@]'))::BIGINT AS n_phone_with_letters
FROM pri_cust_contact_info WHERE uid IS NOT NULL GROUP BY uid
"""
