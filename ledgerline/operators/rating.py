"""Learning the customer star rating from warehouse holdings.

Features are per-customer aggregates of the latest snapshots (deposits, loans, cards), of card instalment
plans and of the base record.  The model is Spark ML's random forest, which trains by aggregating split
statistics over the partitions, so neither the training set nor the scoring set passes through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.holdings import balance_summary

#: Star levels that are labels; -1 marks a customer not yet rated.
RATED_LEVELS = range(1, 10)

FEATURES = ["n_deposit_accts", "deposit_bal", "max_deposit", "n_loans", "loan_bal", "n_cards", "card_limit",
            "card_bal", "n_plans", "plan_amt", "tenure_days", "age_years", "is_employee"]


def customer_features(base: DataFrame, assets: DataFrame, loans: DataFrame, cards: DataFrame,
                      plans: DataFrame) -> DataFrame:
    """One row per uid found in any input, numeric features, 0 where a customer has nothing."""
    balances = balance_summary(assets, loans, cards)
    latest = assets.agg(F.max("etl_dt")).first()[0]
    top = (assets.where(F.col("etl_dt") == F.lit(latest)).groupBy("uid")
           .agg(F.max("bal").cast("double").alias("max_deposit")))
    plan = plans.dropDuplicates().groupBy("uid").agg(F.count(F.lit(1)).alias("n_plans"),
                                                     F.sum("total_amt").cast("double").alias("plan_amt"))
    person = base.groupBy("uid").agg(
        F.max(F.datediff(F.lit("2026-03-01").cast("date"), F.col("open_date"))).alias("tenure_days"),
        F.max(F.datediff(F.lit("2026-03-01").cast("date"), F.col("birthday")) / F.lit(365.25)).alias("age_years"),
        F.max(F.upper(F.trim(F.col("is_employee"))) == F.lit("Y")).cast("double").alias("is_employee"))
    joined = balances.join(top, "uid", "full_outer").join(plan, "uid", "full_outer").join(person, "uid", "full_outer")
    return joined.select("uid", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def train_rating_model(labelled: DataFrame, seed: int = 42) -> PipelineModel:
    """Fit on rows with ``label`` (the star level) and the feature columns."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=60, maxDepth=8,
                                    minInstancesPerNode=2, seed=seed)
    return Pipeline(stages=[assembler, forest]).fit(labelled)


def predict_levels(model: PipelineModel, features: DataFrame) -> DataFrame:
    """uid and predicted_level, an integer from 1 to 9."""
    scored = model.transform(features)
    level = F.least(F.greatest(F.col("prediction").cast("int"), F.lit(1)), F.lit(9))
    return scored.select("uid", level.alias("predicted_level"))


def is_held_out(uid, suffixes: tuple[str, ...]):
    return F.substring(uid, -1, 1).isin(*suffixes)
