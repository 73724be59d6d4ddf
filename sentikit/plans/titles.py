"""What was known about a title when each of its reviews came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentikit.operators.running import running_totals
from sentikit.plans.corpus import corpus
from sentikit.sources.tables import REVIEW_INBOX, read_table


def title_history(labelled: DataFrame, arriving: DataFrame) -> DataFrame:
    """Per review of either table, the labelled reviews of its title uploaded before it was seen.

    ``labelled`` has review_id, title_id, sentiment and uploaded_at; only its
    labels 'positive' and 'negative' count.  ``arriving`` has review_id,
    title_id and received_at.  Labels and reviews are merged into one sequence
    in which a review precedes the labels of its own instant, so that it sees
    neither its own label nor one that came at the same time.
    """
    positive = F.col("sentiment") == "positive"
    known = labelled.where(positive | (F.col("sentiment") == "negative"))
    labels = known.groupBy("title_id", F.col("uploaded_at").alias("seen_at")).agg(
        F.count("*").alias("n_earlier"), F.count_if(positive).alias("n_earlier_positive")
    )
    labels = labels.withColumn("is_label", F.lit(1)).withColumn("last_earlier_at", F.col("seen_at"))

    def seen(reviews: DataFrame, source: str, at: str) -> DataFrame:
        return reviews.select(F.lit(source).alias("source"), "review_id", "title_id", F.col(at).alias("seen_at"), F.lit(0).alias("is_label"))

    reviews = seen(labelled, "corpus", "uploaded_at").unionByName(seen(arriving, "inbox", "received_at"))
    counts = ["n_earlier", "n_earlier_positive"]
    sequence = reviews.unionByName(labels, allowMissingColumns=True).fillna(0, counts)
    found = running_totals(sequence, "title_id", ["seen_at", "is_label"], counts, ["last_earlier_at"]).where("is_label = 0")
    share = F.try_divide("n_earlier_positive", "n_earlier").alias("positive_share")
    return found.select("source", "review_id", "title_id", "seen_at", *counts, share, "last_earlier_at")


def title_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled and new review with its title's record of labels up to that moment."""
    return title_history(corpus(spark, data_dir), read_table(spark, data_dir, REVIEW_INBOX))


# -- expected result as DuckDB SQL, which the tests compare with the query above ----

TITLE_HISTORY_SQL = """
WITH seen AS (
  SELECT 'corpus' AS source, review_id, title_id, uploaded_at AS seen_at FROM review_corpus
  UNION ALL SELECT 'inbox', review_id, title_id, received_at FROM review_inbox),
instants AS (SELECT DISTINCT title_id, seen_at FROM seen),
history AS (
  SELECT i.title_id, i.seen_at, count(c.title_id) AS n_earlier,
         count(c.title_id) FILTER (WHERE c.sentiment = 'positive') AS n_earlier_positive,
         max(c.uploaded_at) AS last_earlier_at
  FROM instants i LEFT JOIN review_corpus c
    ON c.title_id = i.title_id AND c.uploaded_at < i.seen_at AND c.sentiment IN ('positive', 'negative')
  GROUP BY ALL)
SELECT source, review_id, title_id, seen_at, n_earlier, n_earlier_positive,
       n_earlier_positive / nullif(n_earlier, 0) AS positive_share, last_earlier_at
FROM seen JOIN history USING (title_id, seen_at)
"""
