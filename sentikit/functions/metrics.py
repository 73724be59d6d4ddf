"""Classification metrics as aggregates over (label, prediction) rows.

Everything reduces to one grouped count per (label, prediction) pair, which
partially aggregates in every task; the rest works on a table the size of the
confusion matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(label, prediction, n_rows) for every pair that occurs."""
    return df.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n_rows"))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n_rows, n_correct and accuracy_pct = n_correct / n_rows * 100."""
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(label) == F.col(prediction)).alias("n_correct"),
    )
    return counts.withColumn("accuracy_pct", F.try_divide(F.col("n_correct"), F.col("n_rows")) * 100)


def weighted_f1(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: per-class F1 weighted by the true class sizes.

    Precision is 0 for a class never predicted and F1 is 0 when precision
    and recall are both 0, as in ``MulticlassClassificationEvaluator``.
    """
    conf = confusion_counts(df, label, prediction)
    by_label = conf.groupBy(F.col(label).alias("cls")).agg(
        F.sum("n_rows").alias("n_label"),
        F.sum(F.when(F.col(label) == F.col(prediction), F.col("n_rows")).otherwise(0)).alias("tp"),
    )
    by_pred = conf.groupBy(F.col(prediction).alias("cls")).agg(F.sum("n_rows").alias("n_pred"))
    per_class = by_label.join(by_pred, "cls", "left")
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("n_pred")), F.lit(0.0))
    recall = F.try_divide(F.col("tp"), F.col("n_label"))
    f1 = F.when(precision + recall == 0, 0.0).otherwise(2 * precision * recall / (precision + recall))
    return per_class.agg(
        F.try_divide(F.sum(f1 * F.col("n_label")), F.sum("n_label")).alias("weighted_f1")
    )
