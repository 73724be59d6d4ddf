"""Publishing models, retraining, backtests and rankings."""

import datetime

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from sentikit.operators.ranking import ranked_groups
from sentikit.plans import backtest, churn
from sentikit.sources import models as store


def always(name):
    """A model that predicts one class."""
    statement = f"SELECT *, 0D AS prediction, '{name}' AS predicted_sentiment, array(1D) AS probability FROM __THIS__"
    return PipelineModel(stages=[SQLTransformer(statement=statement)])


def published_class(spark, folder):
    return store.load_published(spark, folder).transform(spark.range(1)).first()["predicted_sentiment"]


def made_up(spark, sentiments, n):
    rows = [(i, f"made-up review {i % n}", s) for i, s in enumerate(s for s in sentiments for _ in range(n))]
    return spark.createDataFrame(rows, "review_id long, review string, sentiment string")


def test_a_crash_before_the_switch_keeps_the_old_model(spark, scratch, monkeypatch):
    store.publish_model(spark, scratch, always("old"))

    def crash(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="lost"):
        patched.setattr(store, "switch_model", crash)
        store.publish_model(spark, scratch, always("new"))
    assert published_class(spark, scratch) == "old"
    assert store.publish_model(spark, scratch, always("new")) == 2
    assert published_class(spark, scratch) == "new"
    with pytest.raises(FileNotFoundError, match="elsewhere"):
        store.load_published(spark, f"{scratch}/elsewhere")


def test_later_reviews_never_shape_earlier_results(spark, sf0001):
    reviews = spark.read.parquet(f"{sf0001}/review_corpus.parquet").select("review", "sentiment", "uploaded_at")
    cut = F.to_timestamp_ntz(F.lit("2025-01-01 00:00:00"))
    changed = reviews.withColumn("sentiment", F.when(F.col("sentiment").isNotNull() & (F.col("uploaded_at") >= cut), F.lit("new class")).otherwise(F.col("sentiment")))
    before, after = ({r["quarter_start"]: r for r in backtest.backtest_by_quarter(t).collect()} for t in (reviews, changed))
    assert set(before) == set(after) and len(before) > 3
    for start, row in before.items():
        assert row["n_train"] == after[start]["n_train"] > 0
        if start < datetime.date(2025, 1, 1):
            assert row == after[start]
    assert after[datetime.date(2025, 1, 1)]["accuracy_pct"] == 0


def test_backtest_with_a_single_class(spark):
    day = datetime.datetime
    rows = [("good film", "positive", day(2024, 1, 2)), ("fine", "positive", day(2024, 3, 31, 23)), ("bad", "negative", day(2024, 4, 1)), ("good", "positive", day(2024, 5, 1)), (None, "x", day(2025, 1, 1))]
    reviews = spark.createDataFrame(rows, "review string, sentiment string, uploaded_at timestamp_ntz")
    assert [tuple(r) for r in backtest.backtest_by_quarter(reviews).collect()] == [(datetime.date(2024, 4, 1), 2, 2, 50.0, 50.0)]


def test_groups_are_even_and_in_order(spark, scratch):
    spark.range(1003).select((F.col("id") * 7919 % 10).alias("score")).repartition(5).write.parquet(f"{scratch}/scores")
    groups = ranked_groups(spark.read.parquet(f"{scratch}/scores"), F.desc("score"), 10, "g")
    rows = groups.groupBy("g").agg(F.count("*").alias("n"), F.min("score").alias("lo"), F.max("score").alias("hi")).orderBy("g").collect()
    assert [r["g"] for r in rows] == list(range(1, 11)) and {r["n"] for r in rows} == {100, 101}
    assert all(a["lo"] >= b["hi"] for a, b in zip(rows, rows[1:]))


def test_lift_of_churn_deciles(spark, sf001):
    rows = churn.churn_lift_by_decile(spark, sf001).orderBy("decile").collect()
    n = sum(r["n_rows"] for r in rows)
    assert n == churn.churn_training_job(spark, sf001).first()["n_test"]
    assert sum(r["lift"] * r["n_rows"] for r in rows) / n == pytest.approx(1)
    assert all(a["min_probability"] >= b["max_probability"] for a, b in zip(rows, rows[1:]))
    assert rows[0]["lift"] > 1 > rows[-1]["lift"]
