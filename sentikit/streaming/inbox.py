"""Streaming jobs over the review inbox: versions, audit, label counts, scoring.

Results that change are kept in an *update log*: ``foreachBatch`` writes each
micro-batch's rows to ``<table>/epoch=<batch id>``, replacing that folder.  A
replayed micro-batch rewrites the same folder, so it changes nothing; a stop
and restart resumes from the checkpoint.  Reading the table picks one row per
key.

* Running counts come from a streaming aggregation, whose state holds a few
  numbers per key; the row of the latest epoch wins.
* Review versions and their predictions need no state.  A micro-batch logs the
  latest version it holds of each review, and the latest of all wins on
  reading, whatever the order of arrival.  No text is kept in a state store,
  and a micro-batch costs work in proportion to its own rows.

Scoring every row is stateless too and writes through the file sink, whose
commit log makes every row appear exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sentikit.operators.text_model import score_reviews
from sentikit.operators.versions import INBOX_VERSION_ORDER, latest_versions

EPOCH = "epoch"
AUDIT_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_null_review", T.LongType()),
        T.StructField("n_labelled", T.LongType()),
        T.StructField("first_received", T.TimestampNTZType()),
        T.StructField("last_received", T.TimestampNTZType()),
    ]
)
AUDIT_DISTINCT_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("n_distinct_reviews", T.LongType())]
)
BALANCE_SCHEMA = T.StructType([T.StructField("sentiment", T.StringType()), T.StructField("n_rows", T.LongType())])


def _log_writer(path: str, rows_of: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    def write(batch: DataFrame, epoch_id: int) -> None:
        rows_of(batch).write.mode("overwrite").parquet(f"{path}/{EPOCH}={epoch_id}")

    return write


def start_log(
    rows: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run a stream whose micro-batches ``write`` puts into an update log."""
    writer = rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_update_log(updates: DataFrame, path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Run a streaming aggregation in update mode into an update log at ``path``."""
    return start_log(updates, _log_writer(path), checkpoint, mode="update", **trigger)


SNAPSHOTS = "_snapshots"
UPTO = "upto"


def _latest(log: DataFrame, keys: list[str], schema: T.StructType, order: tuple[str, ...]) -> DataFrame:
    """Per key the row that is largest by ``order``, ties by its other columns."""
    fields = [*order, *[c for c in schema.fieldNames() if c not in keys and c not in order]]
    latest = log.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in fields]).select(*schema.fieldNames())


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def read_update_log(
    spark: SparkSession, path: str, keys: list[str], schema: T.StructType, order: tuple[str, ...] = (EPOCH,)
) -> DataFrame:
    """The latest row per key of an update log; an empty log gives no rows.

    The latest row is that of the newest epoch, or the largest by ``order``.

    When the log has been compacted, the newest snapshot stands for every
    epoch up to it, and only later epochs are read (partition pruning).
    """
    with_epoch = T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType())])
    log = _read_or_none(spark, path, with_epoch)
    snaps = _read_or_none(spark, f"{path}/{SNAPSHOTS}", T.StructType([*schema.fields, T.StructField(UPTO, T.LongType())]))
    if log is None and snaps is None:
        return spark.createDataFrame([], schema)
    upto = snaps.agg(F.max(UPTO)).first()[0] if snaps is not None else None
    parts = []
    if upto is not None:
        parts.append(snaps.where(F.col(UPTO) == upto).select(*schema.fieldNames(), F.col(UPTO).alias(EPOCH)))
        if log is not None:
            parts.append(log.where(F.col(EPOCH) > upto))
    elif log is not None:
        parts.append(log)
    combined = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _latest(combined, keys, schema, order)


def compact_update_log(
    spark: SparkSession, path: str, keys: list[str], schema: T.StructType, order: tuple[str, ...] = (EPOCH,)
) -> int | None:
    """Write the resolved table as a snapshot up to the newest epoch present.

    Readers then skip the epochs the snapshot covers.  Returns that epoch, or
    None for an empty log.  Nothing is deleted; old epochs stay for whatever
    retention the table's owner applies.  Run it between micro-batches or
    from a separate job; a snapshot is only used once it is fully written.
    """
    with_epoch = T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType())])
    log = _read_or_none(spark, path, with_epoch)
    if log is None:
        return None
    newest = log.agg(F.max(EPOCH)).first()[0]
    if newest is None:
        return None
    # Epochs written after ``newest`` may slip into the snapshot; readers still
    # read those epochs and they win, with the same values.
    read_update_log(spark, path, keys, schema, order).write.mode("overwrite").parquet(f"{path}/{SNAPSHOTS}/{UPTO}={newest}")
    return newest


# -- latest versions ------------------------------------------------------------


def batch_versions(batch: DataFrame) -> DataFrame:
    """The latest version of each review among the rows of one micro-batch."""
    return latest_versions(batch, "review_id", INBOX_VERSION_ORDER)


def start_version_upserts(inbox: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep ``table`` holding the latest version of every inbox review."""
    return start_log(inbox, _log_writer(table, batch_versions), checkpoint, **trigger)


def read_versions(spark: SparkSession, table: str, inbox_schema: T.StructType) -> DataFrame:
    return read_update_log(spark, table, ["review_id"], inbox_schema, INBOX_VERSION_ORDER)


# The text stays in the log, as it decides between versions received at the same moment.
PREDICTION_ORDER = INBOX_VERSION_ORDER[:2]
PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("review", T.StringType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("predicted_sentiment", T.StringType()),
        T.StructField("probability", T.DoubleType()),
    ]
)


def start_prediction_upserts(inbox: DataFrame, model: PipelineModel, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep one current prediction per review as new versions arrive.

    Each micro-batch scores the latest version it holds of each review.  A
    version that arrives late is scored as well, but loses against the later one
    on reading.  A version without text is logged without a prediction, so the
    review drops out of the table while that version is the latest.
    """

    def predictions(batch: DataFrame) -> DataFrame:
        rows = batch_versions(batch)
        scored = score_reviews(model, rows, ["review_id", "received_at", "review"])
        without_text = batch.sparkSession.createDataFrame([], PREDICTION_SCHEMA).unionByName(
            rows.where(F.col("review").isNull()).select("review_id", "received_at", "review"), allowMissingColumns=True
        )
        return scored.unionByName(without_text)

    return start_log(inbox, _log_writer(table, predictions), checkpoint, **trigger)


def read_predictions(spark: SparkSession, table: str) -> DataFrame:
    """Current predictions: one row per review whose latest version has text."""
    latest = read_update_log(spark, table, ["review_id"], PREDICTION_SCHEMA, PREDICTION_ORDER)
    return latest.where(F.col("review").isNotNull()).drop("review")


# -- per-batch audit --------------------------------------------------------------


def start_batch_audit(inbox: DataFrame, table: str, checkpoint: str, **trigger) -> list[StreamingQuery]:
    """Per arrival batch: counts and received range, and distinct reviews.

    Two queries share the source: one aggregates every row, the other first
    drops repeated (batch_id, review_id) pairs, so distinct counts are exact.
    """
    counts = inbox.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("review").isNull()).alias("n_null_review"),
        F.count_if(F.col("sentiment").isNotNull()).alias("n_labelled"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    distinct = (
        inbox.select("batch_id", "review_id")
        .dropDuplicates(["batch_id", "review_id"])
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("n_distinct_reviews"))
    )
    return [
        start_update_log(counts, f"{table}/counts", f"{checkpoint}/counts", **trigger),
        start_update_log(distinct, f"{table}/distinct", f"{checkpoint}/distinct", **trigger),
    ]


def read_batch_audit(spark: SparkSession, table: str) -> DataFrame:
    counts = read_update_log(spark, f"{table}/counts", ["batch_id"], AUDIT_COUNTS_SCHEMA)
    distinct = read_update_log(spark, f"{table}/distinct", ["batch_id"], AUDIT_DISTINCT_SCHEMA)
    return counts.join(distinct, "batch_id", "left").select(
        "batch_id", "n_rows", "n_null_review", "n_labelled", "n_distinct_reviews", "first_received", "last_received"
    )


# -- label counts -------------------------------------------------------------------


def start_class_balance(inbox: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Running row counts per non-null sentiment value."""
    counts = inbox.where(F.col("sentiment").isNotNull()).groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return start_update_log(counts, table, checkpoint, **trigger)


def read_class_balance(spark: SparkSession, table: str) -> DataFrame:
    return read_update_log(spark, table, ["sentiment"], BALANCE_SCHEMA)


# -- scoring ----------------------------------------------------------------------------


def start_scoring(
    inbox: DataFrame, model: PipelineModel, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Score arriving rows with a review into a Parquet file sink, exactly once."""
    scored = score_reviews(model, inbox, ["review_id", "received_at"])
    writer = scored.writeStream.format("parquet").outputMode("append").option("path", sink)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
