"""Laws of the jobs whose results are learned or written rather than fixed."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentikit.operators.features import fit_word2vec, word2vec
from sentikit.plans import features, jobs, models
from sentikit.sources.models import load_model


def _majority_pct(df, column="sentiment"):
    counts = [r["count"] for r in df.groupBy(column).count().collect()]
    return max(counts) / sum(counts) * 100


def test_holdout_accuracy_beats_majority_class(spark, sf001):
    acc = models.tfidf_holdout_accuracy(spark, sf001).first()
    test = models.kept_job_rows(spark, sf001)
    assert acc.accuracy_pct > _majority_pct(test)
    assert acc.n_test == models.train_test_split(spark, sf001).where("side = 'test'").count()


def test_leakage_free_sets_beat_majority_class(spark, sf001):
    rows = models.leakage_free_evaluation(spark, sf001).collect()
    kept = models.kept_job_rows(spark, sf001).count()
    majority = _majority_pct(models.kept_job_rows(spark, sf001))
    assert {r.feature_set for r in rows} == {"hashed_tf", "tfidf", "word2vec"}
    for r in rows:
        assert r.n_train + r.n_test == kept
        assert r.accuracy_pct > majority


def test_scaled_embeddings_lie_in_unit_interval(spark, sf0001):
    df = features.scaled_document_embeddings(spark, sf0001)
    values = df.select(F.explode("features").alias("x"))
    bounds = values.agg(F.min("x"), F.max("x")).first()
    assert 0.0 <= bounds[0] and bounds[1] <= 1.0
    assert df.columns == ["sentiment", "review", "label", "features"]


def test_word_vectors_group_words_of_like_contexts(spark):
    # Made-up sentences: "cat" and "dog" share contexts, "stock" does not.
    animals = [["cat", "sat", "mat", "purred", "soft"], ["dog", "sat", "mat", "purred", "soft"]] * 150
    finance = [["stock", "price", "rose", "market", "trade"]] * 150
    df = spark.createDataFrame([(s,) for s in animals + finance], "filtered array<string>")
    model = fit_word2vec(df, word2vec("filtered", "e", vector_size=16).setMaxIter(5))
    vec = {r.word: r.vector.toArray() for r in model.getVectors().collect()}
    def cos(a, b):
        return float(np.dot(vec[a], vec[b]) / np.linalg.norm(vec[a]) / np.linalg.norm(vec[b]))
    assert cos("cat", "dog") > cos("cat", "stock")


def test_missing_model_path_is_named(spark, sf0001, scratch):
    with pytest.raises(FileNotFoundError, match="no-model-here"):
        load_model(f"{scratch}/no-model-here")
    with pytest.raises(FileNotFoundError, match="no-model-here"):
        jobs.batch_scoring_job(spark, sf0001, model_path=f"{scratch}/no-model-here")


def test_predictions_table_takes_repeated_merges(spark, sf0001, scratch):
    first = jobs.upsert_inbox_predictions(spark, sf0001, f"{scratch}/table")
    again = jobs.upsert_inbox_predictions(spark, sf0001, f"{scratch}/table")
    assert first.count() and first.exceptAll(again).count() == again.exceptAll(first).count() == 0
    assert jobs.newest_version(spark, f"{scratch}/table")[0] == 2


def test_save_reload_predictions_agree(spark, sf0001):
    rows = jobs.model_save_reload_check(spark, sf0001).collect()
    assert rows and all(r.same for r in rows)


def test_labelled_inbox_accuracy_counts_every_labelled_row(spark, sf0001):
    rows = jobs.score_labelled_inbox_accuracy(spark, sf0001).collect()
    inbox = spark.read.parquet(f"{sf0001}/review_inbox.parquet")
    labelled = inbox.where("review IS NOT NULL AND sentiment IS NOT NULL").count()
    assert sum(r.n_rows for r in rows) == labelled
    for r in rows:
        if r.sentiment not in ("positive", "negative"):
            assert r.n_correct == 0
