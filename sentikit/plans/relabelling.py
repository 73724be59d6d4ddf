"""Labelled reviews whose label is probably wrong."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentikit.operators.parted_tfidf import PartedReviews
from sentikit.operators.splitting import text_bucket
from sentikit.plans.corpus import JOB_COLUMNS, corpus
from sentikit.session import in_threads, run_dir

CLASSES = ("positive", "negative")


def unseen_label_probabilities(reviews: DataFrame, n_groups: int = 5, parallelism: int = 3) -> DataFrame:
    """review_id, review, sentiment and the probability of that sentiment by a model that never saw the text.

    Texts are dealt into groups by their digest, so copies share one, and each
    group is predicted by a model of all others.  Where no other group has a
    row, both sentiments get 0.5.
    """
    labelled = reviews.where(F.col("sentiment").isin(*CLASSES))
    parted = PartedReviews(labelled, F.pmod(text_bucket("review", "relabel"), F.lit(n_groups)), ["review_id", "review"])

    def score(group: int) -> DataFrame:
        rows, others = parted.rows.where(F.col("part") == group), [g for g in parted.documents if g != group]
        if not others:
            return rows.select(*JOB_COLUMNS, F.lit(0.5).alias("label_probability"))
        model, labels = parted.fit(others)
        own = F.get(vector_to_array("probability"), (F.array_position(F.lit(labels), F.col("sentiment")) - 1).cast("int"))
        # A class that the other groups lack has no probability.
        return model.transform(rows).select(*JOB_COLUMNS, F.when(F.col("sentiment").isin(labels), own).otherwise(0.0).alias("label_probability"))

    scored = in_threads(reviews.sparkSession, score, sorted(parted.documents), parallelism)
    if not scored:
        return parted.rows.select(*JOB_COLUMNS, F.lit(0.5).alias("label_probability"))
    return reduce(DataFrame.unionByName, scored)


def find_mislabelled(reviews: DataFrame, out_dir: str, n_groups: int = 5) -> DataFrame:
    """Mark every labelled review that fits the other sentiment at least as well as reviews of that one do on average.

    Writes the suspects with their text to ``out_dir/suspects`` and all rows
    without text to ``out_dir/judged``, which it returns.
    """
    scored = unseen_label_probabilities(reviews, n_groups)
    means = {r["sentiment"]: r["mean"] for r in scored.groupBy("sentiment").agg(F.avg("label_probability").alias("mean")).collect()}
    usual = F.when(F.col("sentiment") == CLASSES[0], F.lit(means.get(CLASSES[1])).cast("double")).otherwise(F.lit(means.get(CLASSES[0])).cast("double"))
    judged = scored.withColumn("suspect", F.coalesce(1 - F.col("label_probability") >= usual, F.lit(False)))
    judged.where("suspect").write.mode("overwrite").parquet(f"{out_dir}/suspects")
    judged.drop("review").write.mode("overwrite").parquet(f"{out_dir}/judged")
    return reviews.sparkSession.read.parquet(f"{out_dir}/judged").select("review_id", "sentiment", "label_probability", "suspect")


def mislabelled_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled review with the probability of its label and whether that label is suspect."""
    return find_mislabelled(corpus(spark, data_dir).select(*JOB_COLUMNS), run_dir(spark, "mislabelled"))
