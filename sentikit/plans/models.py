"""Splitting, fitting, tuning and evaluating review classifiers."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentikit.operators.features import FEATURE_SETS, hashing_tf, idf, kept_reviews, label_indexer, with_tokens
from sentikit.operators.splitting import random_sides, sides, text_sides
from sentikit.operators.text_model import holdout_accuracy, token_model, tokenized, train_text_model, train_text_models
from sentikit.operators.training import (
    CLASSIFIER_NAME,
    coefficient_table,
    cross_validate,
    grid_scores,
    logistic_regression,
    prediction_columns,
)
from sentikit.plans.corpus import JOB_COLUMNS, corpus
from sentikit.session import materialize, spread


def kept_job_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_id, review and sentiment of the kept rows."""
    return kept_reviews(corpus(spark, data_dir).select(*JOB_COLUMNS))


def _random_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept rows with their random side, drawn straight after the scan, on all cores."""
    return spread(random_sides(kept_job_rows(spark, data_dir)), corpus(spark, data_dir).count())


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_id and side: a seeded 70/30 random split of the kept rows."""
    return random_sides(kept_job_rows(spark, data_dir)).select("review_id", "side")


def split_by_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_id and side: a 70/30 split keyed on the text, so copies share a side."""
    return text_sides(kept_job_rows(spark, data_dir)).select("review_id", "side")


def tfidf_with_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows with side, label and TF-IDF features fitted on all kept rows."""
    rows = with_tokens(_random_sides(spark, data_dir))
    counts = hashing_tf("filtered", "rawfeatures").transform(rows)
    counts = materialize(counts.select("review_id", "sentiment", "side", "rawfeatures"))
    labelled = label_indexer().fit(counts).transform(counts)
    weighted = idf("rawfeatures", "features").fit(counts).transform(labelled)
    return weighted.select("review_id", "side", "label", "features")


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and intercepts of a 10-iteration fit on the TF-IDF training rows."""
    train, _ = sides(tfidf_with_sides(spark, data_dir))
    model = logistic_regression(max_iter=10).fit(train.select("label", "features"))
    return coefficient_table(spark, model)


def _tuned(spark: SparkSession, data_dir: str):
    data = tfidf_with_sides(spark, data_dir)
    train, test = sides(data)
    train_table = train.select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cross_validate(train_table), test
    finally:
        train_table.unpersist()


def cross_validated_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """max_iter, its mean 2-fold weighted F1 and whether it won."""
    cv_model, _ = _tuned(spark, data_dir)
    return grid_scores(spark, cv_model)


def best_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient rows of the cross-validated winner."""
    cv_model, _ = _tuned(spark, data_dir)
    return coefficient_table(spark, cv_model.bestModel)


def predict_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_id, true label, class probabilities and prediction of the test rows."""
    cv_model, test = _tuned(spark, data_dir)
    return prediction_columns(cv_model.bestModel.transform(test), ["review_id", "label"])


def tfidf_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of a TF-IDF logistic regression fitted on training rows only."""
    train, test = sides(_random_sides(spark, data_dir))
    trained = train_text_model(train, "tfidf", grid=(10,))
    result = holdout_accuracy(trained.model, test)
    return result.select(
        F.lit("tfidf").alias("feature_set"),
        F.lit(CLASSIFIER_NAME).alias("classifier"),
        F.col("n_rows").alias("n_test"),
        "accuracy_pct",
    )


def leakage_free_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature set, accuracy with every transformer fitted on training texts only."""
    train, test = sides(text_sides(kept_reviews(spread(corpus(spark, data_dir).select(*JOB_COLUMNS)))))
    trained_sets = train_text_models(train, FEATURE_SETS)
    test = materialize(tokenized(test.select("review", "sentiment")))  # three models read the same tokens
    results = None
    for name in FEATURE_SETS:
        trained = trained_sets[name]
        row = holdout_accuracy(token_model(trained.model), test).select(
            F.lit(name).alias("feature_set"),
            F.lit(trained.n_train).cast("long").alias("n_train"),
            F.col("n_rows").alias("n_test"),
            "accuracy_pct",
        )
        results = row if results is None else results.unionByName(row)
    return results


def split_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split method, test rows whose exact text also occurs among training rows.

    The random split can put copies of one text on both sides; the
    text-keyed split cannot.  Each side count is a grouped aggregate on the
    text's digest, pre-reduced in every task, so no text is shuffled.
    """
    kept = kept_job_rows(spark, data_dir)
    reports = None
    for method, split in (("random", random_sides(kept)), ("by_text", text_sides(kept))):
        per_text = split.groupBy(F.sha2("review", 256)).agg(
            F.count_if(F.col("side") == "train").alias("n_train"),
            F.count_if(F.col("side") == "test").alias("n_test"),
        )
        row = per_text.agg(
            F.sum("n_test").alias("n_test"),
            F.sum(F.when(F.col("n_train") > 0, F.col("n_test")).otherwise(0)).alias("n_test_seen_in_train"),
        ).select(
            F.lit(method).alias("split"),
            "n_test",
            "n_test_seen_in_train",
            (F.try_divide(F.col("n_test_seen_in_train"), F.col("n_test")) * 100).alias("seen_pct"),
        )
        reports = row if reports is None else reports.unionByName(row)
    return reports


# -- expected results as DuckDB SQL, which the tests compare with the queries above ----

SPLIT_BY_REVIEW_TEXT_SQL = """
SELECT review_id,
       CASE WHEN ('0x' || substr(md5('split:' || review), 1, 8))::BIGINT % 10000 < 7000 THEN 'train' ELSE 'test' END
         AS side
FROM review_corpus
WHERE review_id IS NOT NULL AND review IS NOT NULL AND sentiment IS NOT NULL
"""
