"""Splits, fitting, tuning, prediction, saving and scoring laws."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from sentikit.functions.metrics import accuracy, weighted_f1
from sentikit.operators.splitting import random_sides, sides, text_sides
from sentikit.operators.training import coefficient_table, cross_validate, grid_scores, logistic_regression
from sentikit.plans import churn, jobs, models
from sentikit.sources.models import load_model


def test_metric_examples(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (1, 1)], "label int, prediction int")
    assert math.isclose(weighted_f1(df).first()[0], 0.766667, abs_tol=1e-6)
    assert accuracy(df).first()["accuracy_pct"] == 75.0


def test_random_split_is_complete_and_repeatable(spark, sf001):
    kept = models.kept_job_rows(spark, sf001)
    split = models.train_test_split(spark, sf001)
    assert split.count() == kept.count()
    again = models.train_test_split(spark, sf001)
    assert split.exceptAll(again).count() == 0
    share = split.where("side = 'train'").count() / split.count()
    assert abs(share - 0.7) <= 0.1


def test_text_split_keeps_copies_together_under_any_layout(spark, sf001):
    kept = models.kept_job_rows(spark, sf001)
    a = text_sides(kept).select("review", "side").distinct()
    b = text_sides(kept.repartition(7)).select("review", "side").distinct()
    assert a.groupBy("review").count().where("count > 1").count() == 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.where("side = 'train'").count() / a.count()
    assert abs(share - 0.7) <= 0.1


def _softmax_rows(coefs, x):
    classes = sorted({r.class_index for r in coefs})
    w = {(r.class_index, r.feature): r.coefficient for r in coefs}
    margins = np.array([w[(k, -1)] + sum(w[(k, j)] * x[j] for j in range(len(x))) for k in classes])
    if len(classes) == 1:
        p1 = 1 / (1 + math.exp(-margins[0]))
        return [1 - p1, p1]
    e = np.exp(margins - margins.max())
    return list(e / e.sum())


def test_coefficients_reproduce_probabilities(spark, sf001):
    data = models.tfidf_with_sides(spark, sf001)
    train, test = sides(data)
    model = logistic_regression(max_iter=10).fit(train.select("label", "features"))
    coefs = coefficient_table(spark, model).collect()
    for row in model.transform(test).collect():
        want = _softmax_rows(coefs, row.features.toArray())
        assert np.allclose(row.probability.toArray(), want, rtol=1e-9, atol=1e-12)


def test_grid_search_marks_the_best_setting(spark, sf0001):
    train, _ = sides(models.tfidf_with_sides(spark, sf0001))
    cv_model = cross_validate(train.select("label", "features"))
    rows = grid_scores(spark, cv_model).collect()
    assert [r.max_iter for r in rows] == [10, 15, 20]
    assert sum(r.is_best for r in rows) == 1
    best = max(rows, key=lambda r: (r.avg_weighted_f1, -r.max_iter))
    assert best.is_best and cv_model.bestModel.getOrDefault("maxIter") == best.max_iter


def test_predictions_are_distributions(spark, sf0001):
    pred = models.predict_reviews(spark, sf0001).collect()
    for r in pred:
        assert math.isclose(sum(r.probability), 1.0, abs_tol=1e-9)
        assert r.prediction == float(np.argmax(r.probability))


def test_end_to_end_job_saves_nothing_when_a_set_cannot_be_fitted(spark, scratch):
    # Made-up reviews without any word that occurs five times.
    rows = [(i, f"unique{chr(97 + i)} text{chr(97 + i)}", "positive" if i % 2 else "negative") for i in range(12)]
    reviews = spark.createDataFrame(rows, "review_id long, review string, sentiment string")
    with pytest.raises(jobs.StageFailed, match="featurize"):
        jobs.end_to_end_training_job(spark, reviews, scratch)
    assert sorted(p.name for p in Path(scratch).iterdir()) == ["audit"]


def test_several_classifiers_per_feature_set(spark, sf0001, scratch):
    reviews = spark.read.parquet(f"{sf0001}/review_corpus.parquet")
    jobs.end_to_end_training_job(spark, reviews, scratch, sets=("tfidf",))
    forest = RandomForestClassifier(numTrees=3, seed=1)
    pairs = [(logistic_regression(), {"maxIter": (5,)}), (forest, {"maxDepth": (2, 3)})]
    found = jobs.train_compare_feature_sets(spark, {"tfidf": f"{scratch}/features/tfidf"}, f"{scratch}/compared", pairs)
    rows = {r.classifier: r for r in found.collect()}
    assert rows["LogisticRegression"].best_setting == "maxIter=5"
    assert rows["RandomForestClassifier"].best_setting in ("maxDepth=2", "maxDepth=3")
    assert len({(r.n_train, r.n_test) for r in rows.values()}) == 1
    assert {p.name for p in Path(f"{scratch}/compared/tfidf").iterdir()} == set(rows)


def test_job_fails_without_required_columns(spark, sf0001, scratch):
    reviews = spark.read.parquet(f"{sf0001}/review_corpus.parquet").drop("sentiment")
    with pytest.raises(ValueError, match="sentiment"):
        jobs.featurize_reviews_job(spark, reviews, scratch)


def test_featurize_job_writes_partitioned_sets(spark, sf0001, scratch, capsys):
    reviews = spark.read.parquet(f"{sf0001}/review_corpus.parquet").withColumnRenamed("review", "Review")
    counts, nulls = jobs.featurize_reviews_job(spark, reviews, scratch)
    assert spark.read.parquet(f"{scratch}/null_profile").count() == nulls.count()
    rows = counts.collect()
    assert {r.feature_set for r in rows} == {"hashed_tf", "tfidf", "word2vec"}
    assert all(r.vector_size == 250 for r in rows)
    one = spark.read.parquet(f"{scratch}/tfidf").where("label = 0.0")
    capsys.readouterr()
    one.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(label" in plan and "(label#" in plan
    total = {r.feature_set: 0 for r in rows}
    for r in rows:
        total[r.feature_set] += r.n_rows
    assert len(set(total.values())) == 1


def test_churn_training_and_scoring(spark, sf001, scratch):
    raw = churn.churn_export(spark, sf001)
    _, figures = churn.train_churn_model(raw, f"{scratch}/churn")
    assert 0 <= figures["accuracy_pct"] <= 100 and 0 <= figures["weighted_f1"] <= 1
    by_classifier = {r.classifier: r for r in churn.churn_rule_vs_model(spark, sf001).collect()}
    assert by_classifier["LogisticRegression"].accuracy_pct == figures["accuracy_pct"]
    assert {r.n_test for r in by_classifier.values()} == {figures["n_test"]}
    known = churn.parse_churn(raw).where("valid AND churn IS NOT NULL").select("churn", "satisfaction")
    held_out = sides(random_sides(known))[1]
    assert by_classifier["satisfaction_rule"].n_correct == held_out.where("(satisfaction <= 2) = (churn = 1)").count()
    labelled = churn.parse_churn(raw).where("valid AND churn IS NOT NULL").count()
    assert figures["n_train"] + figures["n_test"] == labelled
    scored = churn.score_churn(load_model(f"{scratch}/churn"), raw).collect()
    pending = churn.parse_churn(raw).where("valid AND churn IS NULL").count()
    assert len(scored) == pending
    assert all((r.prediction == 1) == (r.probability > 0.5) for r in scored)


def test_written_feature_sets_are_reused(spark, sf0001, scratch):
    jobs.featurize_reviews_job(spark, spark.read.parquet(f"{sf0001}/review_corpus.parquet"), scratch)
    reused = jobs.train_compare_feature_sets_job(spark, "no such folder", features=scratch).collect()
    assert {r["feature_set"] for r in reused} == {"hashed_tf", "tfidf", "word2vec"} and all(r["accuracy_pct"] > 0 for r in reused)
