"""One training table from all places that labelled reviews come from."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentikit.plans.corpus import corpus
from sentikit.plans.jobs import latest_inbox_versions
from sentikit.plans.uploads import csv_upload_ingest_job
from sentikit.session import run_dir

CLASSES = ("positive", "negative")


def merge_labelled_reviews(sources: dict[str, DataFrame], out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write every labelled text of ``sources`` once, apart from texts whose labels contradict each other.

    Every source has review and sentiment; rows without a text or with a
    sentiment other than 'positive' and 'negative' are left out.  Writes and
    returns ``out_dir/reviews`` (review, sentiment and n_<source> rows) and
    ``out_dir/conflicts`` (review and the rows of either class).  Tasks count
    their own rows of a text before it moves, so a text that fills much of a
    source costs no more than others.
    """
    rows = None
    for name, reviews in sources.items():
        part = reviews.select("review", "sentiment", F.lit(name).alias("source"))
        rows = part if rows is None else rows.unionByName(part)
    counts = [F.count_if(F.col("source") == name).alias(f"n_{name}") for name in sources]
    labels = [F.count_if(F.col("sentiment") == c).alias(f"n_{c}") for c in CLASSES]
    known = rows.where(F.col("review").isNotNull() & F.col("sentiment").isin(*CLASSES))
    texts = known.groupBy("review").agg(*counts, *labels).persist(StorageLevel.MEMORY_AND_DISK)
    n_positive, n_negative = (F.col(f"n_{c}") for c in CLASSES)
    try:
        conflict = (n_positive > 0) & (n_negative > 0)
        sentiment = F.when(n_positive > 0, CLASSES[0]).otherwise(CLASSES[1]).alias("sentiment")
        merged = texts.where(~conflict).select("review", sentiment, *[f"n_{name}" for name in sources])
        merged.write.mode("overwrite").parquet(f"{out_dir}/reviews")
        texts.where(conflict).select("review", n_positive, n_negative).write.mode("overwrite").parquet(f"{out_dir}/conflicts")
    finally:
        texts.unpersist()
    read = rows.sparkSession.read
    return read.parquet(f"{out_dir}/reviews"), read.parquet(f"{out_dir}/conflicts")


def merge_labelled_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled texts of the corpus, the accepted uploads and the latest inbox versions, each once."""
    sources = {
        "corpus": corpus(spark, data_dir),
        "uploads": csv_upload_ingest_job(spark, data_dir),
        "inbox": latest_inbox_versions(spark, data_dir),
    }
    return merge_labelled_reviews(sources, run_dir(spark, "merge_labelled"))[0]
