"""Loading the input tables from a folder of Parquet files.

Every table is one Parquet dataset named ``<folder>/<table>.parquet``.  Reads
are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEW_CORPUS = "review_corpus"
REVIEW_INBOX = "review_inbox"
UPLOAD_LINES = "upload_lines"
SUBSCRIBER_CHURN = "subscriber_churn"
EMBEDDINGS = "embeddings"

# Declared schemas, used where a reader must not infer (streams, CSV files).
REVIEW_CORPUS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("title_id", T.LongType()),
        T.StructField("review", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

REVIEW_INBOX_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("title_id", T.LongType()),
        T.StructField("review", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("lang_hint", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table folder as a file stream with a declared schema.

    ``<table>.parquet`` may be a folder of arriving files or a single file;
    Spark follows a single file only where the path is a pattern, so the last
    letter is one.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")
