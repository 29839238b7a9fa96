"""Per-customer rollups of the warehouse holdings: balances, ratings and the customer profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.ranks import band, band_starts
from ledgerline.session import shared_dir

SUM_TYPE = "decimal(38,2)"


def latest_snapshot(df: DataFrame, date: str = "etl_dt") -> DataFrame:
    """Distinct rows of the table's latest snapshot.

    The latest date is one small aggregate; filtering on it as a literal lets the scan skip row groups
    (or whole partitions when the table is partitioned by date).
    """
    latest = df.agg(F.max(date)).first()[0]
    if latest is None:
        return df.limit(0)
    return df.where(F.col(date) == F.lit(latest)).dropDuplicates()


def balance_summary(assets: DataFrame, loans: DataFrame, cards: DataFrame) -> DataFrame:
    """Per uid from the latest snapshots: account counts and summed balances and limits.

    The three tables are brought to one shape and aggregated twice: per account (to count accounts once
    while summing every row) and per customer.  Sums are 0 and counts 0 where a customer has nothing.
    """
    def shape(df: DataFrame, kind: str, key: str, amount: str | None, limit: str | None) -> DataFrame:
        return df.select("uid", F.lit(kind).alias("kind"), F.col(key).alias("acct"),
                         (F.col(amount) if amount else F.lit(None)).cast("decimal(18,2)").alias("amount"),
                         (F.col(limit) if limit else F.lit(None)).cast("bigint").alias("lim"))

    rows = (shape(latest_snapshot(assets), "deposit", "acct_no", "bal", None)
            .unionByName(shape(latest_snapshot(loans), "loan", "acct_no", "loan_bal", None))
            .unionByName(shape(latest_snapshot(cards), "card", "card_no", "bal", "cred_limit")))
    per_acct = rows.groupBy("uid", "kind", "acct").agg(F.sum("amount").alias("amount"), F.sum("lim").alias("lim"))

    def count_of(kind: str):
        return F.count(F.when(F.col("kind") == kind, F.lit(1))).cast("bigint")

    def sum_of(kind: str, col: str, type_: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(col))), F.lit(0)).cast(type_)

    return per_acct.groupBy("uid").agg(
        count_of("deposit").alias("n_deposit_accts"), sum_of("deposit", "amount", SUM_TYPE).alias("deposit_bal"),
        count_of("loan").alias("n_loans"), sum_of("loan", "amount", SUM_TYPE).alias("loan_bal"),
        count_of("card").alias("n_cards"), sum_of("card", "lim", "bigint").alias("card_limit"),
        sum_of("card", "amount", SUM_TYPE).alias("card_bal"))


def customer_profile(base: DataFrame, stars: DataFrame, cards: DataFrame, balances: DataFrame) -> DataFrame:
    """One row per distinct base uid with rating, contact card and balances.

    Every side is keyed by uid, so the joins share one hash partitioning.
    """
    uids = base.select("uid").where(F.col("uid").isNotNull()).distinct()
    levels = stars.groupBy("uid").agg(F.max("star_level").alias("star_level"))
    return (uids.join(levels, "uid", "left")
            .join(cards.select("uid", "contact_phone", "contact_address"), "uid", "left")
            .join(balances.select("uid", "deposit_bal", "loan_bal", "n_cards"), "uid", "left")
            .select("uid", F.col("star_level").cast("int").alias("star_level"), "contact_phone", "contact_address",
                    F.coalesce(F.col("deposit_bal"), F.lit(0)).cast(SUM_TYPE).alias("deposit_bal"),
                    F.coalesce(F.col("loan_bal"), F.lit(0)).cast(SUM_TYPE).alias("loan_bal"),
                    F.coalesce(F.col("n_cards"), F.lit(0)).cast("bigint").alias("n_cards")))


def payer_facts(base: DataFrame, stars: DataFrame, balances: DataFrame) -> DataFrame:
    """What is known of each customer of any of these tables: uid, known_customer, star_level, deposit_bal."""
    facts = (base.select("uid", F.lit(True).alias("known"), F.lit(None).cast("int").alias("level"),
                         F.lit(None).cast(SUM_TYPE).alias("bal"))
             .unionByName(stars.select("uid", F.lit(False).alias("known"), F.col("star_level").alias("level")), True)
             .unionByName(balances.select("uid", F.lit(False).alias("known"), F.col("deposit_bal").alias("bal")), True))
    return facts.where(F.col("uid").isNotNull()).groupBy("uid").agg(
        F.max("known").alias("known_customer"), F.max("level").alias("star_level"), F.max("bal").alias("deposit_bal"))


def rfm_scores(payments: DataFrame) -> DataFrame:
    """Recency, frequency and amount of each customer's payments, each with a score from 1 to 5.

    A score is 1 plus the number of whole fifths of all customers that are strictly worse in the figure.
    """
    shared_dir(payments.sparkSession)
    customers = payments.groupBy("uid").agg(
        F.max("tran_date").alias("last"), F.count(F.lit(1)).alias("n_payments"),
        F.coalesce(F.sum("tran_amt"), F.lit(0)).cast(SUM_TYPE).alias("total_amt"))
    never = -(1 << 31)
    customers = customers.withColumn("day", F.coalesce(F.unix_date("last"), F.lit(never))).checkpoint()
    newest = customers.agg(F.max("last")).first()[0]
    return customers.select(
        "uid", F.date_diff(F.lit(newest).cast("date"), F.col("last")).alias("recency_days"), "n_payments", "total_amt",
        *[(1 + band(figure, band_starts(customers, figure, 5))).alias(score)
          for score, figure in (("r_score", "day"), ("f_score", "n_payments"), ("m_score", "total_amt"))])


def unusual_payments(payments: DataFrame, least_earlier: int = 10, factor: int = 5) -> DataFrame:
    """Payments above ``factor`` times the average of the customer's earlier ones, when there are ``least_earlier`` of them.

    ``payments`` has ``partition, offset, timestamp, uid, tran_amt``; earlier ones have a smaller (timestamp, partition, offset).
    Payments are summed hour by hour, and the sums of earlier hours are added, so a very busy customer is never sorted in one
    task.
    """
    rows = payments.where(F.col("uid").isNotNull() & F.col("tran_amt").isNotNull()).withColumn(
        "hour", F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)))
    within = (Window.partitionBy("uid", "hour").orderBy("timestamp", "partition", "offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = Window.partitionBy("uid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("uid", "hour").agg(F.count(F.lit(1)).alias("n"), F.sum("tran_amt").alias("amt")).select(
        "uid", "hour", F.sum("n").over(before).alias("n_hours"), F.sum("amt").over(before).alias("amt_hours"))
    either = lambda a, b: F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))
    summed = (rows.withColumns({"n_own": F.count(F.lit(1)).over(within), "amt_own": F.sum("tran_amt").over(within)})
              .join(hours, ["uid", "hour"])
              .select("partition", "offset", "timestamp", "uid", "tran_amt", either("n_own", "n_hours").alias("n_earlier"),
                      either("amt_own", "amt_hours").cast(SUM_TYPE).alias("earlier_amt")))
    return summed.where((F.col("n_earlier") >= least_earlier)
                        & (F.col("tran_amt") * F.col("n_earlier").cast("decimal(16,0)") > F.col("earlier_amt") * factor))


def group_exposure(groups: DataFrame, balances: DataFrame) -> DataFrame:
    """What each group of connected customers owes: loans and card balances of its borrowers.

    ``groups`` has ``uid, group_id, group_size``; a customer without a row there is a group of its own.
    """
    borrowers = balances.where((F.col("n_loans") > 0) | (F.col("n_cards") > 0)).join(groups, "uid", "left")
    total = lambda c: F.sum(c).cast(SUM_TYPE)
    return (borrowers.groupBy(F.coalesce("group_id", "uid").alias("group_id"))
            .agg(F.max(F.coalesce("group_size", F.lit(1))).alias("n_customers"), F.count(F.lit(1)).alias("n_borrowers"),
                 total("loan_bal").alias("loan_bal"), total("card_bal").alias("card_bal"),
                 total(F.col("loan_bal") + F.col("card_bal")).alias("exposure")))


def level_distribution(stars: DataFrame) -> DataFrame:
    """Per star level: distinct customers and their share of all distinct customers.

    The total is one extra row of the same small aggregate, spread to the level rows by a window over at most
    a dozen rows, so no join and no driver round trip is needed.
    """
    pairs = stars.select("uid", "star_level").distinct()
    per_level = pairs.groupBy("star_level").agg(F.count(F.lit(1)).alias("n")).withColumn("is_total", F.lit(False))
    total = (pairs.select("uid").distinct().agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit(None).cast("int").alias("star_level"), "n", F.lit(True).alias("is_total")))
    everyone = Window.partitionBy()
    both = per_level.unionByName(total)
    return (both.withColumn("_total", F.max(F.when(F.col("is_total"), F.col("n"))).over(everyone))
            .where(~F.col("is_total"))
            .select("star_level", F.col("n").cast("bigint").alias("n_customers"),
                    (F.col("n") / F.col("_total")).cast("double").alias("share")))
