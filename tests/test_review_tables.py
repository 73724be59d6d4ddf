"""Title histories, merged labels, swapped features and running totals."""

import itertools
import random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from sentikit.operators.running import running_totals
from sentikit.plans import importance, merging, titles
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_title_history_matches_sql(spark, data_root, folder):
    data_dir = str(data_root / folder)
    assert_same_rows(titles.title_history_features(spark, data_dir), data_dir, titles.TITLE_HISTORY_SQL)


def test_running_totals_across_partitions(spark):
    draw = random.Random(3)
    rows = [(draw.choice([None, "a", "hot", "hot", "hot"]), i, draw.choice([None, 1, 2, 3]), draw.choice([None, 5, 9])) for i in range(3000)]
    want, sums, tops = set(), {}, {}
    for group, at, n, top in rows:
        sums[group] = sums.get(group) if n is None else (sums.get(group) or 0) + n
        tops[group] = tops.get(group) if top is None else max(tops.get(group) or 0, top)
        want.add((group, at, sums[group], tops[group]))
    df = spark.createDataFrame(rows, "g string, at int, n long, top long").repartition(7)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small partitions would be joined into one
    try:
        found = running_totals(df, "g", ["at"], ["n"], ["top"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert {tuple(r) for r in found} == want and len(found) == len(rows)
    assert not running_totals(df.limit(0), "g", ["at"], ["n"], ["top"]).collect()


def test_merged_labels_and_conflicts(spark, scratch):
    schema = "sentiment string, review string, more int"
    corpus = [("positive", "Good", 1), ("positive", "Good", 1), ("negative", "good", 1), ("Positive", "x", 1), (None, "y", 1), ("negative", None, 1)]
    inbox = [("positive", "Good", 1), ("negative", "", 1), ("positive", "torn", 1), ("negative", "good ", 1)]
    uploads = [("negative", "torn", 1), ("negative", "torn", 1)]
    tables = {n: spark.createDataFrame(r, schema) for n, r in (("corpus", corpus), ("uploads", uploads), ("inbox", inbox))}
    merged, conflicts = merging.merge_labelled_reviews(tables, f"{scratch}/merged")
    assert merged.columns == ["review", "sentiment", "n_corpus", "n_uploads", "n_inbox"]
    assert {tuple(r) for r in merged.collect()} == {
        ("Good", "positive", 2, 0, 1), ("good", "negative", 1, 0, 0), ("", "negative", 0, 0, 1), ("good ", "negative", 0, 0, 1)
    }
    assert [tuple(r) for r in conflicts.collect()] == [("torn", 1, 2)]


def test_merged_labels_of_the_tables(spark, sf0001):
    merged = merging.merge_labelled_reviews_job(spark, sf0001)
    rows = merged.collect()
    assert len({r["review"] for r in rows}) == len(rows) > 50
    assert all(sum(r["n_" + s] > 0 for r in rows) for s in ("corpus", "uploads", "inbox"))


def test_swapped_accuracy_equals_all_pairs(spark):
    draw = random.Random(5)
    rows = [(draw.choice([0, 1]), draw.randint(0, 5), draw.random(), 3.0) for _ in range(60)]
    rows = [(int(label or a > 3), float(a), b, c) for label, a, b, c in rows]
    data = spark.createDataFrame([(y, Vectors.dense(x)) for y, *x in rows], ["label", "features"])
    model = LogisticRegression(maxIter=10).fit(data)
    found = {r["feature"]: r["swapped_accuracy_pct"] for r in importance.swapped_accuracy(data, model, ["a", "b", "same"]).collect()}
    for i, name in enumerate(["a", "b", "same"]):
        right = 0
        for one, other in itertools.product(rows, rows):
            x = list(one[1:])
            x[i] = other[1 + i]
            right += model.predict(Vectors.dense(x)) == one[0]
        assert found[name] == pytest.approx(right / len(rows) ** 2 * 100)
    own = sum(model.predict(Vectors.dense(r[1:])) == r[0] for r in rows) / len(rows) * 100
    assert found["same"] == pytest.approx(own) and found["a"] < own


def test_churn_importance_of_the_table(spark, sf001):
    rows = importance.churn_feature_importance(spark, sf001).collect()
    assert {r["feature"] for r in rows} == {"age", "monthly_usage", "satisfaction", "monthly_charge", "plan", "contract_term"}
    assert len({(r["n_test"], r["accuracy_pct"]) for r in rows}) == 1
    assert max(rows, key=lambda r: r["importance"])["feature"] == "satisfaction"
