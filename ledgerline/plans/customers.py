"""Customer-level queries over the loaded tables: balances, ratings and the analytics profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import holdings as H
from ledgerline.operators import rating as R
from ledgerline.plans.contacts import (CONTACT_CARDS_SQL, LINKED_CUSTOMERS_SQL, consolidate_contacts,
                                       link_customers_by_shared_contact)
from ledgerline.session import shared_dir
from ledgerline.sources.warehouse import read_parquet_table


def customer_balance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: deposit accounts and balances, loans, cards, limits and card balances."""
    return H.balance_summary(read_parquet_table(spark, data_dir, "pri_cust_asset_acct_info"),
                             read_parquet_table(spark, data_dir, "pri_cust_liab_acct_info"),
                             read_parquet_table(spark, data_dir, "dm_v_as_djk_info"))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One analytics row per customer: rating, contact card and balances."""
    return H.customer_profile(read_parquet_table(spark, data_dir, "pri_cust_base_info"),
                              read_parquet_table(spark, data_dir, "pri_star_info"),
                              consolidate_contacts(spark, data_dir),
                              customer_balance_summary(spark, data_dir))


def group_credit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each group of connected customers owes the bank."""
    return H.group_exposure(link_customers_by_shared_contact(spark, data_dir), customer_balance_summary(spark, data_dir))


def star_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers hold each star level, and their share."""
    return H.level_distribution(read_parquet_table(spark, data_dir, "pri_star_info"))


#: Rated customers whose uid ends in one of these digits are kept out of training to measure the model.
HELD_OUT_SUFFIXES = ("0", "1")


def predict_star_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted star level (1 to 9) for every customer of the rating table, rated or not.

    A random forest is trained on rated customers outside the held-out group, from holdings features.
    """
    stars = read_parquet_table(spark, data_dir, "pri_star_info")
    features = R.customer_features(read_parquet_table(spark, data_dir, "pri_cust_base_info"),
                                   read_parquet_table(spark, data_dir, "pri_cust_asset_acct_info"),
                                   read_parquet_table(spark, data_dir, "pri_cust_liab_acct_info"),
                                   read_parquet_table(spark, data_dir, "dm_v_as_djk_info"),
                                   read_parquet_table(spark, data_dir, "dm_v_as_djkfq_info"))
    levels = stars.groupBy("uid").agg(F.max("star_level").alias("star_level"))
    customers = levels.join(features, "uid", "left").select(
        "uid", "star_level", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in R.FEATURES])
    shared_dir(spark)
    customers = customers.checkpoint()  # read by every tree level and by the scoring
    training = customers.where(F.col("star_level").isin(*R.RATED_LEVELS)
                               & ~R.is_held_out(F.col("uid"), HELD_OUT_SUFFIXES)) \
        .withColumn("label", F.col("star_level").cast("double"))
    model = R.train_rating_model(training)
    return R.predict_levels(model, customers)


# DuckDB statements of what the customer queries return, over views named like the tables.
CUSTOMER_BALANCE_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT * FROM pri_cust_asset_acct_info
           WHERE etl_dt = (SELECT max(etl_dt) FROM pri_cust_asset_acct_info)),
l AS (SELECT DISTINCT * FROM pri_cust_liab_acct_info WHERE etl_dt = (SELECT max(etl_dt) FROM pri_cust_liab_acct_info)),
c AS (SELECT DISTINCT * FROM dm_v_as_djk_info WHERE etl_dt = (SELECT max(etl_dt) FROM dm_v_as_djk_info)),
u AS (SELECT uid FROM a UNION SELECT uid FROM l UNION SELECT uid FROM c),
aa AS (SELECT uid, count(DISTINCT acct_no) AS n, sum(bal) AS s FROM a GROUP BY uid),
ll AS (SELECT uid, count(DISTINCT acct_no) AS n, sum(loan_bal) AS s FROM l GROUP BY uid),
cc AS (SELECT uid, count(DISTINCT card_no) AS n, sum(cred_limit) AS lim, sum(bal) AS s FROM c GROUP BY uid)
SELECT u.uid, coalesce(aa.n, 0)::BIGINT AS n_deposit_accts, coalesce(aa.s, 0)::DECIMAL(38,2) AS deposit_bal,
       coalesce(ll.n, 0)::BIGINT AS n_loans, coalesce(ll.s, 0)::DECIMAL(38,2) AS loan_bal,
       coalesce(cc.n, 0)::BIGINT AS n_cards, coalesce(cc.lim, 0)::BIGINT AS card_limit,
       coalesce(cc.s, 0)::DECIMAL(38,2) AS card_bal
FROM u LEFT JOIN aa USING (uid) LEFT JOIN ll USING (uid) LEFT JOIN cc USING (uid)
"""

CUSTOMER_PROFILE_SQL = f"""
WITH b AS (SELECT DISTINCT uid FROM pri_cust_base_info),
s AS (SELECT uid, max(star_level) AS star_level FROM pri_star_info GROUP BY uid),
k AS ({CONTACT_CARDS_SQL}),
m AS ({CUSTOMER_BALANCE_SUMMARY_SQL})
SELECT b.uid, s.star_level, k.contact_phone, k.contact_address,
       coalesce(m.deposit_bal, 0)::DECIMAL(38,2) AS deposit_bal, coalesce(m.loan_bal, 0)::DECIMAL(38,2) AS loan_bal,
       coalesce(m.n_cards, 0)::BIGINT AS n_cards
FROM b LEFT JOIN s USING (uid) LEFT JOIN k USING (uid) LEFT JOIN m USING (uid)
"""

STAR_LEVEL_DISTRIBUTION_SQL = """
SELECT star_level, count(DISTINCT uid)::BIGINT AS n_customers,
       count(DISTINCT uid)::DOUBLE / (SELECT count(DISTINCT uid) FROM pri_star_info) AS share
FROM pri_star_info GROUP BY star_level
"""


GROUP_CREDIT_EXPOSURE_SQL = f"""
SELECT coalesce(g.group_id, b.uid) AS group_id, max(coalesce(group_size, 1))::BIGINT AS n_customers, count(*)::BIGINT AS n_borrowers,
       sum(loan_bal)::DECIMAL(38,2) AS loan_bal, sum(card_bal)::DECIMAL(38,2) AS card_bal,
       sum(loan_bal + card_bal)::DECIMAL(38,2) AS exposure
FROM ({CUSTOMER_BALANCE_SUMMARY_SQL}) b LEFT JOIN ({LINKED_CUSTOMERS_SQL}) g ON g.uid = b.uid
WHERE n_loans > 0 OR n_cards > 0 GROUP BY 1"""
