"""Which features the churn model relies on."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentikit.functions.churn import FEATURE_COLUMNS
from sentikit.operators.features import as_array
from sentikit.operators.running import running_totals
from sentikit.plans.churn import CATEGORY_INDEXES, churn_export, churn_model_path, train_churn_model
from sentikit.session import run_dir


def swapped_accuracy(rows: DataFrame, model: LogisticRegressionModel, names: list[str]) -> DataFrame:
    """Per feature, the share of right predictions when every row takes every row's value of that feature.

    ``rows`` has label (0 or 1) and features.  The model says 1 where the sum
    of its weighted features is above 0.  So with a row's own term of the sum
    taken out, the terms that would tip it over lie above a threshold, and a
    running count over all terms and thresholds in order tells how many do.
    That stands for all pairs of rows without forming them.
    """
    weights, intercept = [float(w) for w in model.coefficients], float(model.intercept)
    terms = [F.get(as_array("features"), i) * w for i, w in enumerate(weights)]
    total = sum(terms, F.lit(intercept))
    entries = F.array(*[F.struct(F.lit(n).alias("feature"), t.alias("term"), (t - total).alias("threshold")) for n, t in zip(names, terms)])
    entries = rows.select("label", F.explode(entries).alias("e")).select("label", "e.*")
    values = entries.groupBy("feature", F.col("term").alias("at")).agg(F.count("*").alias("n_terms"))
    bounds = entries.groupBy("feature", F.col("threshold").alias("at"), "label").agg(F.count("*").alias("n_rows"))
    # A term equal to the threshold gives a sum of 0, which does not tip the row: terms come first.
    line = values.withColumn("is_bound", F.lit(0)).unionByName(bounds.withColumns({"is_bound": F.lit(1), "n_terms": F.lit(0).cast("long")}), allowMissingColumns=True)
    found = running_totals(line, "feature", ["at", "is_bound"], ["n_terms"]).where("is_bound = 1")
    n = F.sum("n_rows").cast("double")
    churned, stayed = F.when(F.col("label") == 1, F.col("n_rows")), F.when(F.col("label") == 0, F.col("n_rows"))
    # Terms up to the threshold predict 0, all others 1.
    below = F.coalesce(F.sum(stayed * F.col("n_terms")), F.lit(0)) - F.coalesce(F.sum(churned * F.col("n_terms")), F.lit(0))
    right = below + F.coalesce(F.sum(churned), F.lit(0)) * n
    return found.groupBy("feature").agg((right / (n * n) * 100).alias("swapped_accuracy_pct"))


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, the accuracy the churn model loses when held-out subscribers swap their values of it."""
    scores_path = f"{run_dir(spark, 'churn_importance')}/scores"
    model, figures = train_churn_model(churn_export(spark, data_dir), churn_model_path(spark, data_dir), scores_path)
    names = [*FEATURE_COLUMNS, *CATEGORY_INDEXES]
    accuracy = F.lit(figures["accuracy_pct"]).cast("double")
    swapped = swapped_accuracy(spark.read.parquet(scores_path), model.stages[-1], names)
    features = spark.createDataFrame([(n, figures["n_test"]) for n in names], "feature string, n_test long")
    importance = (accuracy - F.col("swapped_accuracy_pct")).alias("importance")
    return features.join(swapped, "feature", "left").select("feature", "n_test", accuracy.alias("accuracy_pct"), "swapped_accuracy_pct", importance)
