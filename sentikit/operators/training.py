"""Logistic regression, cross-validated tuning, coefficients and predictions.

Training data is cached once as (label, features) before fitting, since every
optimizer step is a distributed pass over it.  Fitted state (coefficients,
cross-validation averages) is model-sized and read on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentikit.operators.features import as_array
from sentikit.session import in_threads

MAX_ITER_GRID = (10, 15, 20)
NUM_FOLDS = 2
FOLD_SEED = 11
FOLD = "__fold"
CLASSIFIER_NAME = "LogisticRegression"


def logistic_regression(
    features: str = "features", label: str = "label", max_iter: int = 10
) -> LogisticRegression:
    """Unregularized logistic regression with intercept and standardization.

    The family is chosen from the number of classes: binomial for two,
    multinomial for more.
    """
    return LogisticRegression(
        featuresCol=features,
        labelCol=label,
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
        tol=1e-6,
        fitIntercept=True,
        standardization=True,
        family="auto",
    )


def cross_validate(
    train: DataFrame,
    estimator: LogisticRegression | None = None,
    grid: tuple[int, ...] = MAX_ITER_GRID,
    folds: int = NUM_FOLDS,
    seed: int = FOLD_SEED,
    parallelism: int = 3,
) -> CrossValidatorModel:
    """Pick ``maxIter`` by k-fold weighted F1 and refit the winner on all rows."""
    return tune(train, estimator or logistic_regression(), {"maxIter": grid}, folds, seed, parallelism)


def tune(
    train: DataFrame,
    estimator: Estimator,
    settings: Mapping[str, Sequence],
    folds: int = NUM_FOLDS,
    seed: int = FOLD_SEED,
    parallelism: int = 3,
) -> CrossValidatorModel:
    """Pick the best of ``settings`` by k-fold weighted F1 and refit the winner on all rows.

    ``settings`` maps parameter names of any classifier to the values to try.
    The first best setting in their order wins ties.  ``train`` is read once
    for every fit, so it should be persisted.  Spark's own ``CrossValidator``
    shares job properties between its threads (see ``in_threads``).
    """
    grid = ParamGridBuilder()
    for name, values in settings.items():
        grid = grid.addGrid(estimator.getParam(name), list(values))
    params = grid.build()
    evaluator = MulticlassClassificationEvaluator(
        labelCol=estimator.getLabelCol(), predictionCol=estimator.getPredictionCol(), metricName="f1"
    )
    dealt = train.withColumn(FOLD, F.floor(F.rand(seed) * folds))

    def score(trial: tuple[int, int]) -> float:
        fold, setting = trial
        model = estimator.fit(dealt.where(F.col(FOLD) != fold), params[setting])
        return evaluator.evaluate(model.transform(dealt.where(F.col(FOLD) == fold)))

    trials = [(fold, setting) for fold in range(folds) for setting in range(len(params))]
    scores = in_threads(train.sparkSession, score, trials, parallelism)
    means = [sum(scores[setting :: len(params)]) / folds for setting in range(len(params))]
    found = CrossValidatorModel(estimator.fit(train, params[int(np.argmax(means))]), means)
    found.set(found.estimatorParamMaps, params)
    return found


def grid_scores(spark: SparkSession, cv_model: CrossValidatorModel) -> DataFrame:
    """(max_iter, avg_weighted_f1, is_best) per grid setting."""
    settings = [m[next(p for p in m if p.name == "maxIter")] for m in cv_model.getEstimatorParamMaps()]
    scores = list(cv_model.avgMetrics)
    best = max(range(len(scores)), key=lambda i: (scores[i], -i))
    rows = [(int(settings[i]), float(scores[i]), i == best) for i in range(len(scores))]
    return spark.createDataFrame(rows, "max_iter int, avg_weighted_f1 double, is_best boolean")


def best_setting(cv_model: CrossValidatorModel) -> dict[str, object]:
    """The winning parameter values by name."""
    scores = list(cv_model.avgMetrics)
    return {p.name: v for p, v in cv_model.getEstimatorParamMaps()[scores.index(max(scores))].items()}


def best_max_iter(cv_model: CrossValidatorModel) -> int:
    return int(cv_model.bestModel.getOrDefault("maxIter"))


def coefficient_table(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """(class_index, feature, coefficient) rows, feature -1 holding the intercept."""
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    rows = []
    for k in range(matrix.shape[0]):
        rows.append((k, -1, float(intercepts[k])))
        rows.extend((k, j, float(matrix[k, j])) for j in range(matrix.shape[1]))
    return spark.createDataFrame(rows, "class_index int, feature int, coefficient double")


def prediction_columns(scored: DataFrame, keep: list[str]) -> DataFrame:
    """Kept columns plus probability as array<double> and the prediction."""
    return scored.select(*keep, as_array("probability").alias("probability"), F.col("prediction"))


def top_probability(probability: str = "probability"):
    """The largest class probability of a scored row."""
    return F.array_max(as_array(probability))
