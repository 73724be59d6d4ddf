"""Explaining, rescoring and doubting labels and predictions."""

import datetime

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F
from sentikit.plans import jobs, relabelling

WORDS = {"positive": ["great", "lovely", "fine"], "negative": ["awful", "dull", "poor"], "mixed": ["average", "middling"]}


def made_up_reviews(spark, classes, n=60):
    rows = []
    for i in range(n):
        for c in classes:
            own, other = WORDS[c], WORDS[classes[i % len(classes)]]
            rows.append((len(rows), f"film {own[i % len(own)]} {own[(i + 1) % len(own)]} story {other[0]} actor", c))
    return spark.createDataFrame(rows, "review_id long, review string, sentiment string")


def named(table):
    """A model that names the class by the first letter of the text."""
    statement = f"SELECT *, 0D AS prediction, CASE {table} END AS predicted_sentiment FROM __THIS__"
    return PipelineModel(stages=[SQLTransformer(statement=statement)])


def test_rescoring_replaces_the_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "top_probability", lambda *_: F.lit(1.0))
    day = datetime.datetime(2025, 1, 1)
    rows = [(i, t, day) for i, t in enumerate(["a1", "a2", "a3", "b1", None])]
    inbox = spark.createDataFrame(rows, "review_id long, review string, received_at timestamp_ntz")
    empty = [F.lit(None).cast(t).alias(c) for c, t in (("prediction", "double"), ("probability", "double"))]
    old = inbox.select("*", *empty, F.when(F.col("review").isNotNull(), F.upper(F.substring("review", 1, 1))).alias("predicted_sentiment"))
    path = f"{scratch}/table"
    with pytest.raises(FileNotFoundError, match="table"):
        jobs.rescore_predictions(named("WHEN true THEN 'A'"), spark, path)
    jobs.replace_table(old, path)
    broken = named("WHEN review = 'a2' THEN raise_error('broken') ELSE 'A'")
    with pytest.raises(Exception, match="broken"):
        jobs.rescore_predictions(broken, spark, path).collect()
    assert jobs.newest_version(spark, path)[0] == 1

    model = named("WHEN review IN ('a3', 'b1') THEN 'B' ELSE 'A'")
    moves = {(*r[:3], round(r["pct"])) for r in jobs.rescore_predictions(model, spark, path).collect()}
    assert moves == {("A", "A", 2, 67), ("A", "B", 1, 33), ("B", "B", 1, 100)}
    version, table = jobs.newest_version(spark, path)
    assert version == 2 and table.count() == 5 and jobs.current_predictions(table).count() == 4
    assert {tuple(r) for r in jobs.rescore_predictions(model, spark, path).collect()} == {("A", "A", 2, 100.0), ("B", "B", 2, 100.0)}


def test_wrong_labels_are_suspect(spark, scratch):
    good = made_up_reviews(spark, ("positive", "negative"))
    wrong = [(900, "film awful dull story actor", "positive"), (901, "film great lovely story actor", "negative")]
    odd = [(902, None, "positive"), (903, "film", "Positive"), (904, "film", None)]
    reviews = good.unionByName(spark.createDataFrame(wrong * 2 + odd, good.schema))
    found = relabelling.find_mislabelled(reviews, scratch)
    rows = found.collect()
    assert found.columns == ["review_id", "sentiment", "label_probability", "suspect"] and len(rows) == good.count() + 4
    assert {r["review_id"] for r in rows if r["suspect"]} >= {900, 901}
    suspects = spark.read.parquet(f"{scratch}/suspects")
    assert suspects.count() == sum(r["suspect"] for r in rows) and "review" in suspects.columns
    by_text = reviews.join(found.select("review_id", "label_probability"), "review_id").groupBy("review", "sentiment")
    assert by_text.agg(F.count_distinct("label_probability").alias("n")).where("n > 1").count() == 0


def test_labels_without_another_class_or_group(spark, scratch):
    one_class = spark.createDataFrame([(i, f"text {i}", "positive") for i in range(20)], "review_id long, review string, sentiment string")
    assert {(r["label_probability"], r["suspect"]) for r in relabelling.find_mislabelled(one_class, f"{scratch}/a").collect()} == {(1.0, False)}
    assert [tuple(r) for r in relabelling.find_mislabelled(one_class.limit(1), f"{scratch}/b").collect()] == [(0, "positive", 0.5, False)]
    assert not relabelling.find_mislabelled(one_class.limit(0), f"{scratch}/c").collect()
