"""The star-level model beats always guessing the most common training label on held-out customers."""

from pyspark.sql import functions as F

from ledgerline.plans.customers import HELD_OUT_SUFFIXES, predict_star_level


def test_held_out_accuracy_beats_majority_label(spark, small_dir):
    data_dir = small_dir.replace("sf0.001", "sf0.01")
    predicted = predict_star_level(spark, data_dir)
    stars = spark.read.parquet(f"{data_dir}/pri_star_info.parquet")
    rated = stars.where(F.col("star_level").between(1, 9))
    held = F.substring("uid", -1, 1).isin(*HELD_OUT_SUFFIXES)
    majority = rated.where(~held).groupBy("star_level").count().orderBy(F.desc("count")).first()[0]
    test = rated.where(held).join(predicted, "uid")
    n = test.count()
    accuracy = test.where(F.col("star_level") == F.col("predicted_level")).count() / n
    baseline = test.where(F.col("star_level") == majority).count() / n
    assert accuracy >= baseline + 0.05
    assert predicted.count() == stars.select("uid").distinct().count()
    assert predicted.where(~F.col("predicted_level").between(1, 9)).count() == 0
