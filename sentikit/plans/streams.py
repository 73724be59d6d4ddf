"""Streaming queries over the inbox table, run until all present rows are done.

Each query follows ``<data_dir>/review_inbox*.parquet`` as a file stream,
processes what is there (``availableNow``), and returns the resulting table.
Output and checkpoints go to ``folder``, where a later call resumes and takes
only new files; by default that is a fresh folder under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentikit.plans.jobs import scoring_model
from sentikit.session import run_dir
from sentikit.sources.tables import REVIEW_INBOX, REVIEW_INBOX_SCHEMA, stream_table
from sentikit.streaming import inbox as streams


def _inbox_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, REVIEW_INBOX, REVIEW_INBOX_SCHEMA)


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_upsert_inbox_versions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The latest version of every review, maintained from the inbox stream."""
    folder = folder or run_dir(spark, "stream_versions")
    _await(streams.start_version_upserts(_inbox_stream(spark, data_dir), f"{folder}/table", f"{folder}/checkpoint"))
    return streams.read_versions(spark, f"{folder}/table", REVIEW_INBOX_SCHEMA)


def stream_inbox_batch_audit(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per arrival batch figures, maintained from the inbox stream."""
    folder = folder or run_dir(spark, "stream_audit")
    _await(streams.start_batch_audit(_inbox_stream(spark, data_dir), f"{folder}/table", f"{folder}/checkpoint"))
    return streams.read_batch_audit(spark, f"{folder}/table")


def stream_inbox_class_balance(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Running counts of arriving label values."""
    folder = folder or run_dir(spark, "stream_balance")
    _await(streams.start_class_balance(_inbox_stream(spark, data_dir), f"{folder}/table", f"{folder}/checkpoint"))
    return streams.read_class_balance(spark, f"{folder}/table")


def stream_score_inbox(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Predictions for every arriving review, written once each to a file sink."""
    model = scoring_model(spark, data_dir)
    folder = folder or run_dir(spark, "stream_scores")
    _await(streams.start_scoring(_inbox_stream(spark, data_dir), model, f"{folder}/sink", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/sink")


def stream_upsert_inbox_predictions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Current predictions per review, kept up to date from the inbox stream.

    Only reviews whose latest version changed in a micro-batch are scored,
    so each batch costs work in proportion to its changes.
    """
    model = scoring_model(spark, data_dir)
    folder = folder or run_dir(spark, "stream_predictions")
    _await(
        streams.start_prediction_upserts(
            _inbox_stream(spark, data_dir), model, f"{folder}/table", f"{folder}/checkpoint"
        )
    )
    return streams.read_predictions(spark, f"{folder}/table")


# -- expected results as DuckDB SQL, which the tests compare with the queries above ----

INBOX_BATCH_AUDIT_SQL = """
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (WHERE review IS NULL) AS n_null_review,
       count(sentiment) AS n_labelled, count(DISTINCT review_id) AS n_distinct_reviews,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM review_inbox GROUP BY batch_id
"""

INBOX_CLASS_BALANCE_SQL = """
SELECT sentiment, count(*) AS n_rows FROM review_inbox WHERE sentiment IS NOT NULL GROUP BY sentiment
"""
