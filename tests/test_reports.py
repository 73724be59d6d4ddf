"""Split leakage and prediction drift reports."""

from pyspark.sql import functions as F

from sentikit.plans import jobs, models


def test_text_split_never_leaks(spark, odd):
    rows = {r.split: r for r in models.split_leakage_report(spark, odd).collect()}
    kept = models.kept_job_rows(spark, odd)
    assert rows["by_text"].n_test_seen_in_train == 0
    assert 0 <= rows["random"].n_test_seen_in_train <= rows["random"].n_test <= kept.count()
    by_text_test = models.split_by_review_text(spark, odd).where("side = 'test'").count()
    assert rows["by_text"].n_test == by_text_test


def test_drift_shares_sum_to_one_hundred(spark, sf0001):
    drift = jobs.inbox_prediction_drift(spark, sf0001)
    sums = drift.groupBy("week").agg(F.sum("share_pct").alias("s")).collect()
    assert sums and all(abs(r.s - 100) < 1e-9 for r in sums)
    total = drift.agg(F.sum("n_rows")).first()[0]
    inbox = spark.read.parquet(f"{sf0001}/review_inbox.parquet").where("review IS NOT NULL").count()
    assert total == inbox
