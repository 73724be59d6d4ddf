"""How well a model trained on the past predicts the reviews that come next."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentikit.operators.parted_tfidf import PartedReviews
from sentikit.plans.corpus import corpus
from sentikit.session import in_threads

RESULTS = "quarter_start date, n_train long, n_test long, accuracy_pct double, majority_pct double"


def backtest_by_quarter(reviews: DataFrame, parallelism: int = 3) -> DataFrame:
    """Test every quarter of uploads but the first with a TF-IDF model of all earlier ones.

    ``reviews`` has review, sentiment and uploaded_at.  Later rows cannot
    shape a quarter's model.  Predictions of a class are right when its name
    equals the sentiment.
    """
    quarter = F.make_date(F.year("uploaded_at"), F.quarter("uploaded_at") * 3 - 2, F.lit(1))
    parted = PartedReviews(reviews, quarter)

    def test(start: datetime.date) -> tuple:
        before = [q for q in parted.documents if q < start]
        model, labels = parted.fit(before)
        scored = model.transform(parted.rows.where(F.col("part") == F.lit(start)))
        right = scored.agg(F.count_if(F.get(F.lit(labels), F.col("prediction").cast("int")) == F.col("sentiment"))).first()[0]
        n_train, n_test = sum(parted.classes[q].total() for q in before), parted.classes[start].total()
        return start, n_train, n_test, right / n_test * 100, max(parted.classes[start].values()) / n_test * 100

    results = in_threads(reviews.sparkSession, test, sorted(parted.documents)[1:], parallelism)
    return reviews.sparkSession.createDataFrame(results, RESULTS)


def quarterly_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on each quarter's reviews of a model trained on the quarters before, beside that of the commonest class."""
    return backtest_by_quarter(corpus(spark, data_dir).select("review", "sentiment", "uploaded_at"))
