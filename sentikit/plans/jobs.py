"""Whole review jobs: featurize, train and compare, end to end, audit, score.

Each job takes its input as a DataFrame and its output folders as arguments.
The ``(spark, data_dir)`` query wrappers at the bottom run a job on the
tables of ``data_dir`` and write under a fresh folder of the session's shared
checkpoint folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentikit.functions.metrics import accuracy
from sentikit.functions.text import truncated_text
from sentikit.operators import audit, profile
from sentikit.operators.explain import explain_predictions
from sentikit.operators.featurize import feature_set, fit_featurizers, tokens_frame
from sentikit.operators.features import FEATURE_SETS, FEATURE_WIDTH, text_stages, with_tokens
from sentikit.operators.splitting import random_sides, sides, text_sides
from sentikit.operators.text_model import holdout_accuracy, raw_text_model, score_reviews, train_text_model
from sentikit.operators.training import FOLD_SEED, MAX_ITER_GRID, best_setting, logistic_regression, top_probability, tune
from sentikit.operators.versions import INBOX_VERSION_ORDER, latest_versions
from sentikit.session import in_threads, materialize, run_dir, spread, store_dir
from sentikit.sources.csv_io import read_exact_csv, write_exact_csv
from sentikit.sources.models import load_model, load_published, publish_model, save_model, switch_model
from sentikit.sources.published import published, switch
from sentikit.sources.tables import REVIEW_CORPUS, REVIEW_CORPUS_SCHEMA, REVIEW_INBOX, read_table

RESULT_COLUMNS = ["feature_set", "classifier", "best_max_iter", "n_train", "n_test", "accuracy_pct", "result"]
RESULT_SCHEMA = (
    "feature_set string, classifier string, best_max_iter int, best_setting string, n_train long, n_test long, accuracy_pct double"
)
# Classifiers with the parameter values to try for each.
Classifiers = Sequence[tuple[Estimator, Mapping[str, Sequence]]]


class StageFailed(RuntimeError):
    """A job stage failed; later stages were not run."""


def resolve_review_columns(df: DataFrame, needed: tuple[str, ...] = ("review", "sentiment")) -> DataFrame:
    """Rename columns matching ``needed`` ignoring case; fail naming any missing."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [n for n in needed if n not in by_lower]
    if missing:
        raise ValueError(f"input lacks required column(s) {missing}; found {df.columns}")
    for name in needed:
        if by_lower[name] != name:
            df = df.withColumnRenamed(by_lower[name], name)
    return df


def _job_rows(df: DataFrame) -> DataFrame:
    return resolve_review_columns(df).select("review_id", "review", "sentiment")


def _results_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RESULT_SCHEMA).withColumn("result", truncated_text("accuracy_pct"))


def default_classifiers() -> Classifiers:
    return [(logistic_regression(), {"maxIter": MAX_ITER_GRID})]


def _tune_and_test(name: str, data: DataFrame, classifiers: Classifiers) -> list[tuple[tuple, Model]]:
    """Results row and best model of every classifier on one feature set (label, features, side)."""
    data = data.select("label", "features", "side").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = sides(data)
        n_train, found = train.count(), []
        for estimator, settings in classifiers:
            tuned = tune(train, estimator, settings)
            acc, best = accuracy(tuned.bestModel.transform(test)).first(), best_setting(tuned)
            text = ", ".join(f"{k}={v}" for k, v in best.items())
            row = (name, type(estimator).__name__, best.get("maxIter"), text, n_train, acc["n_rows"], acc["accuracy_pct"])
            found.append((row, tuned.bestModel))
        return found
    finally:
        data.unpersist()


# -- featurize ---------------------------------------------------------------


def featurize_reviews_job(
    spark: SparkSession, reviews: DataFrame, out_dir: str, w2v_partitions: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write the three feature sets of the kept rows, partitioned by label.

    Returns (row counts per feature set and label, null profile of the
    input).  The null profile is also written to ``out_dir/null_profile`` and
    the fitted transformers are saved under ``out_dir/transformers``.
    """
    rows = _job_rows(reviews)
    profile_rows = profile.null_profile(rows)
    nulls = spark.createDataFrame(profile_rows.collect(), profile_rows.schema)
    nulls.write.mode("overwrite").parquet(f"{out_dir}/null_profile")
    kept = profile.drop_incomplete(spread(rows))
    tokens = tokens_frame(with_tokens(kept)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = fit_featurizers(tokens, FEATURE_SETS, w2v_partitions)

        def write(name: str) -> None:
            feature_set(tokens, name, fitted).write.mode("overwrite").partitionBy("label").parquet(
                f"{out_dir}/{name}"
            )
            stages = [*text_stages(), fitted.indexer, *fitted.stages[name]]
            save_model(PipelineModel(stages=stages), f"{out_dir}/transformers/{name}")

        in_threads(spark, write, FEATURE_SETS)
    finally:
        tokens.unpersist()
    counts = None
    for name in FEATURE_SETS:
        # Row counts per label folder; the width is the fitted stages' own, so no vector is read.
        written = spark.read.parquet(f"{out_dir}/{name}").select("label")
        part = written.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
        part = part.select(
            F.lit(name).alias("feature_set"), "label", "n_rows", F.lit(FEATURE_WIDTH).alias("vector_size")
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts, nulls


def train_compare_feature_sets(
    spark: SparkSession,
    feature_dirs: dict[str, str],
    model_dir: str,
    classifiers: Classifiers | None = None,
    parallelism: int = 3,
) -> DataFrame:
    """Tune and test every classifier (default: a logistic regression) on each written feature set.

    Each set is split 70/30 (seed 11) straight after its scan, the same way
    for all classifiers; the best model of each pair is saved in
    ``model_dir/<set>/<classifier>``.  Sets are worked on concurrently from
    ``parallelism`` driver threads.
    """

    def one(name: str) -> list[tuple]:
        data = random_sides(spark.read.parquet(feature_dirs[name]).select("label", "features"))
        found = _tune_and_test(name, data, classifiers or default_classifiers())
        for row, model in found:
            model.write().overwrite().save(f"{model_dir}/{name}/{row[1]}")
        return [row for row, _ in found]

    results = in_threads(spark, one, feature_dirs, parallelism)
    return _results_frame(spark, [row for rows in results for row in rows])


# -- end to end --------------------------------------------------------------


def end_to_end_training_job(
    spark: SparkSession,
    reviews: DataFrame,
    out_dir: str,
    audit_path: str | None = None,
    run_id: str | None = None,
    sets: tuple[str, ...] = FEATURE_SETS,
    w2v_partitions: int | None = None,
    parallelism: int = 3,
    model_dir: str | None = None,
) -> DataFrame:
    """Audit, split, featurize, tune, test and save; each stage starts when the one before is complete.

    Transformers are fitted on training rows only.  Every feature set of all
    kept rows is written under ``out_dir/features/<set>`` with its side of the
    split, and read from there for tuning.  One raw-text-to-prediction model
    per set is saved under ``model_dir/<set>`` (default ``out_dir/models``),
    after all sets have been tuned.  A failure names its stage and stops the job.
    """
    run_id = run_id or uuid.uuid4().hex
    audit_path, model_dir = audit_path or f"{out_dir}/audit", model_dir or f"{out_dir}/models"
    stage, tokens = "audit", None

    try:
        rows = _job_rows(reviews)
        audit.append_audit(audit.input_figures(rows, run_id), audit_path)
        stage = "featurize"
        stages = text_stages()
        tokens = PipelineModel(stages=stages).transform(spread(random_sides(profile.drop_incomplete(rows)), rows.count()))
        tokens = tokens.select("review_id", "sentiment", "side", "filtered").persist(StorageLevel.MEMORY_AND_DISK)
        fitted = fit_featurizers(sides(tokens)[0], sets, w2v_partitions)
        # A class that occurs among test rows only gets the index after the known ones.
        labelled = fitted.indexer.copy({fitted.indexer.handleInvalid: "keep"}).transform(tokens)

        def write(name: str) -> None:
            featured = PipelineModel(stages=fitted.stages[name]).transform(labelled)
            featured = featured.select("review_id", "sentiment", "side", "label", "features")
            featured.write.mode("overwrite").partitionBy("label").parquet(f"{out_dir}/features/{name}")

        in_threads(spark, write, sets, parallelism)
        stage = "train"

        def test(name: str) -> tuple[tuple, Model]:
            return _tune_and_test(name, spark.read.parquet(f"{out_dir}/features/{name}"), default_classifiers())[0]

        tuned = in_threads(spark, test, sets, parallelism)
        stage = "save"
        for name, (_, classifier) in zip(sets, tuned):
            save_model(raw_text_model(stages, fitted, name, classifier), f"{model_dir}/{name}")
        stage = "audit"
        results = [row for row, _ in tuned]
        figures = {f"accuracy_pct:{row[0]}": row[-1] for row in results}
        audit.append_audit(audit.metric_rows(spark, run_id, "train", figures), audit_path)
    except Exception as err:
        raise StageFailed(f"stage {stage} failed: {err}") from err
    finally:
        if tokens is not None:
            tokens.unpersist()
    return _results_frame(spark, results).select(RESULT_COLUMNS)


# -- scoring -----------------------------------------------------------------


def published_models(spark: SparkSession, data_dir: str) -> str:
    """Folder under the shared folder where training on ``data_dir``'s corpus leaves its models for scoring."""
    return store_dir(spark, f"text_models/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:16]}")


def scoring_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> PipelineModel:
    """The model saved at ``model_path``; a missing one is an error that names the path.

    Without a path it is the Word2Vec model that ``end_to_end_training``
    published for these tables, and that job runs first if it never has.
    """
    if model_path is not None:
        return load_model(model_path)
    published = f"{published_models(spark, data_dir)}/word2vec"
    try:
        return load_published(spark, published)
    except FileNotFoundError:
        end_to_end_training(spark, data_dir, ("word2vec",))
        return load_published(spark, published)


def score_inbox(model: PipelineModel, inbox: DataFrame) -> DataFrame:
    """review_id, received_at, prediction, predicted_sentiment and probability."""
    return score_reviews(model, inbox, ["review_id", "received_at"])


def batch_scoring(model: PipelineModel, inbox: DataFrame, output_path: str) -> DataFrame:
    """Score rows with a review once and write them as CSV, replacing ``output_path``."""
    path = f"{run_dir(inbox.sparkSession, 'batch_scoring')}/scored"
    score_inbox(model, spread(inbox)).write.parquet(path)
    scored = inbox.sparkSession.read.parquet(path)
    write_exact_csv(scored.select("review_id", "prediction", "predicted_sentiment", "probability"), output_path)
    return scored


# -- (spark, data_dir) queries -------------------------------------------------


def featurize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per written feature set and label."""
    counts, _ = featurize_reviews_job(spark, read_table(spark, data_dir, REVIEW_CORPUS), run_dir(spark, "featurize"))
    return counts


def _compared(spark: SparkSession, data_dir: str, classifiers: Classifiers, features: str | None) -> DataFrame:
    folder = run_dir(spark, "train_compare")
    if features is None:
        features = f"{folder}/features"
        featurize_reviews_job(spark, read_table(spark, data_dir, REVIEW_CORPUS), features)
    dirs = {name: f"{features}/{name}" for name in FEATURE_SETS}
    return train_compare_feature_sets(spark, dirs, f"{folder}/models", classifiers)


def train_compare_feature_sets_job(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Tune and test one classifier per feature set; the sets are written first unless ``features`` holds them."""
    return _compared(spark, data_dir, default_classifiers(), features).select(RESULT_COLUMNS)


def compare_classifiers_job(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Tune and test a logistic regression and a random forest per feature set, written first unless ``features`` holds them."""
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", seed=FOLD_SEED)
    results = _compared(spark, data_dir, [*default_classifiers(), (forest, {"maxDepth": (5, 10)})], features)
    return results.drop("best_max_iter")


def end_to_end_training(spark: SparkSession, data_dir: str, sets: tuple[str, ...] = FEATURE_SETS) -> DataFrame:
    """The whole training job from the raw corpus; its models are published for the scoring jobs."""
    reviews = read_table(spark, data_dir, REVIEW_CORPUS)
    out_dir = run_dir(spark, "end_to_end")
    results = end_to_end_training_job(spark, reviews, out_dir, sets=sets)
    for name in sets:
        switch_model(spark, f"{published_models(spark, data_dir)}/{name}", f"{out_dir}/models/{name}")
    return results


AD_HOC_RUN = "ad-hoc"


def run_audit_job(
    spark: SparkSession, data_dir: str, run_id: str = AD_HOC_RUN, audit_path: str | None = None
) -> DataFrame:
    """Append a run's input figures to an audit table and return that run's rows."""
    audit_path = audit_path or f"{run_dir(spark, 'audit')}/audit"
    rows = _job_rows(read_table(spark, data_dir, REVIEW_CORPUS))
    audit.append_audit(audit.input_figures(rows, run_id), audit_path)
    return audit.read_audit(spark, audit_path, run_id)


def batch_scoring_job(
    spark: SparkSession, data_dir: str, model_path: str | None = None, output_path: str | None = None
) -> DataFrame:
    """Score the inbox with a saved model (see ``scoring_model``) and write CSV predictions."""
    model = scoring_model(spark, data_dir, model_path)
    output_path = output_path or f"{run_dir(spark, 'batch_scoring')}/predictions"
    return batch_scoring(model, read_table(spark, data_dir, REVIEW_INBOX), output_path)


def model_save_reload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit as the end-to-end job does, save, reload and compare predictions on the inbox row by row."""
    rows = _job_rows(read_table(spark, data_dir, REVIEW_CORPUS))
    train, _ = sides(spread(random_sides(profile.drop_incomplete(rows)), rows.count()))
    fitted = train_text_model(train, "tfidf").model
    path = save_model(fitted, f"{run_dir(spark, 'save_reload')}/model")
    loaded = load_model(path)
    inbox = spread(read_table(spark, data_dir, REVIEW_INBOX)).where(F.col("review").isNotNull()).drop("sentiment")
    before = fitted.transform(inbox).select(
        *inbox.columns, F.col("prediction").alias("prediction_before")
    )
    after = loaded.transform(before)
    return after.select(
        "review_id",
        "received_at",
        "prediction_before",
        F.col("prediction").alias("prediction_after"),
        (F.col("prediction_before") == F.col("prediction")).alias("same"),
    )


def score_labelled_inbox_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arriving label value: rows, correct predictions and accuracy."""
    model = scoring_model(spark, data_dir)
    inbox = spread(read_table(spark, data_dir, REVIEW_INBOX)).where(F.col("sentiment").isNotNull())
    scored = score_reviews(model, inbox.withColumnRenamed("sentiment", "true_sentiment"), ["true_sentiment"])
    return scored.groupBy(F.col("true_sentiment").alias("sentiment")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("predicted_sentiment") == F.col("true_sentiment")).alias("n_correct"),
    ).withColumn("accuracy_pct", F.col("n_correct") / F.col("n_rows") * 100)


def latest_inbox_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every inbox review."""
    return latest_versions(read_table(spark, data_dir, REVIEW_INBOX), "review_id", INBOX_VERSION_ORDER)


def merge_inbox_predictions(model: PipelineModel, current: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """Merge arriving inbox rows into a table of latest versions with predictions.

    ``current`` holds inbox columns plus prediction columns.  The latest
    version per review wins; only winners that are new and have a text are
    scored.  A review whose latest version has no text stays in the table
    without a prediction, so that an older version arriving later cannot
    bring its text back; ``current_predictions`` leaves such rows out.
    """
    inbox_cols = arriving.columns
    pred_cols = ["prediction", "predicted_sentiment", "probability"]
    empty = [F.lit(None).cast(t).alias(c) for c, t in zip(pred_cols, ("double", "string", "double"))]
    candidates = arriving.select(*inbox_cols, *empty)
    if current is not None:
        candidates = candidates.unionByName(current.select(*inbox_cols, *pred_cols))
    winners = latest_versions(candidates, "review_id", (*INBOX_VERSION_ORDER, "prediction"))
    needs_score = F.col("prediction").isNull() & F.col("review").isNotNull()
    kept = winners.where(~needs_score)
    to_score = spread(winners.where(needs_score).drop(*pred_cols), arriving.count())
    fresh = model.transform(to_score).withColumn("probability", top_probability())
    return kept.unionByName(fresh.select(*inbox_cols, *pred_cols))


def current_predictions(table: DataFrame) -> DataFrame:
    """One current prediction per review whose latest version has a text."""
    return table.where(F.col("review").isNotNull()).select(
        "review_id", "received_at", "prediction", "predicted_sentiment", "probability"
    )


def newest_version(spark: SparkSession, table_path: str) -> tuple[int, DataFrame | None]:
    """Number and rows of a table's published version; 0 and None if nothing was published yet."""
    version, path = published(spark, table_path)
    return version, spark.read.parquet(path) if path else None


def replace_table(table: DataFrame, table_path: str) -> DataFrame:
    """Write ``table`` as a whole beside earlier versions, then switch readers of ``table_path`` to it."""
    spark, path = table.sparkSession, f"{table_path}/versions/{uuid.uuid4().hex}"
    table.write.parquet(path)
    switch(spark, table_path, path)
    return spark.read.parquet(path)


def upsert_inbox_predictions(
    spark: SparkSession, data_dir: str, table_path: str | None = None, model_path: str | None = None
) -> DataFrame:
    """One current prediction per review after merging the inbox into the predictions table.

    Every merge publishes a new version of ``table_path`` (default: a new
    table), so a failed merge leaves the table as it was.  Only one merge may
    run at a time.
    """
    model = scoring_model(spark, data_dir, model_path)
    table_path = table_path or f"{run_dir(spark, 'inbox_predictions')}/table"
    _, current = newest_version(spark, table_path)
    merged = merge_inbox_predictions(model, current, read_table(spark, data_dir, REVIEW_INBOX))
    return current_predictions(replace_table(merged, table_path))


def retrain_and_publish(
    current: PipelineModel, reviews: DataFrame, new_labels: DataFrame, model_folder: str, audit_path: str, run_id: str
) -> DataFrame:
    """Train a candidate with new labels and publish it if it beats ``current`` on those held out.

    ``new_labels`` (review_id, review, sentiment) are split by text; the test
    side is held out, along with every row of ``reviews`` that has one of its
    texts.  Returns a row for each model; its accuracy is also appended to the
    audit table.  ``model_folder`` changes only when the candidate gets more
    held-out rows right.
    """
    spark, text_key = reviews.sparkSession, F.sha2("review", 256)
    learned, held_out = sides(text_sides(profile.drop_incomplete(_job_rows(new_labels))))
    held_out = materialize(held_out)
    known = profile.drop_incomplete(spread(_job_rows(reviews))).unionByName(learned).withColumn("text_key", text_key)
    train = known.join(held_out.select(text_key.alias("text_key")).distinct(), "text_key", "left_anti").drop("text_key")
    candidate = train_text_model(train, "word2vec").model
    found = {name: holdout_accuracy(model, held_out).first() for name, model in (("current", current), ("candidate", candidate))}
    winner = "candidate" if found["candidate"]["n_correct"] > found["current"]["n_correct"] else "current"
    figures = {f"accuracy_pct:{name}": row["accuracy_pct"] for name, row in found.items() if row["n_rows"]}
    audit.append_audit(audit.metric_rows(spark, run_id, "retrain", figures), audit_path)
    if winner == "candidate":
        publish_model(spark, model_folder, candidate)
    rows = [(name, r["n_rows"], r["n_correct"], r["accuracy_pct"], name == winner) for name, r in found.items()]
    return spark.createDataFrame(rows, "model string, n_test long, n_correct long, accuracy_pct double, published boolean")


def retrain_and_publish_job(spark: SparkSession, data_dir: str, audit_path: str | None = None, run_id: str | None = None) -> DataFrame:
    """Retrain with the labels that arrived in the inbox; later scoring uses the better of both models."""
    return retrain_and_publish(
        scoring_model(spark, data_dir),
        read_table(spark, data_dir, REVIEW_CORPUS),
        latest_inbox_versions(spark, data_dir),
        f"{published_models(spark, data_dir)}/word2vec",
        audit_path or f"{run_dir(spark, 'retrain')}/audit",
        run_id or uuid.uuid4().hex,
    )


def rescore_predictions(model: PipelineModel, spark: SparkSession, table_path: str) -> DataFrame:
    """Predict every review of the predictions table again and count the moves from class to class.

    The new version of the table replaces the old one as a whole; a failure
    before that leaves the old predictions in place.  It keeps each review's
    former class as ``old_sentiment``.  Classes are compared by name, since
    models may number them differently.
    """
    _, current = newest_version(spark, table_path)
    if current is None:
        raise FileNotFoundError(f"no predictions table at {table_path}")
    current = current.drop("old_sentiment")
    rows = current.withColumn("old_sentiment", F.col("predicted_sentiment")).drop("prediction", "predicted_sentiment", "probability")
    has_text = F.col("review").isNotNull()
    scored = model.transform(spread(rows, current.count()).where(has_text)).withColumn("probability", top_probability())
    renewed = scored.select(*current.columns, "old_sentiment").unionByName(rows.where(~has_text), allowMissingColumns=True)
    renewed = replace_table(renewed, table_path)
    moves = renewed.where(has_text).groupBy("old_sentiment", F.col("predicted_sentiment").alias("new_sentiment"))
    moves = moves.agg(F.count("*").alias("n_reviews"))  # a row for each pair of classes
    share = F.col("n_reviews") / F.sum("n_reviews").over(Window.partitionBy("old_sentiment")) * 100
    return moves.withColumn("pct", share)


def rescore_reviews_job(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Predict the inbox, retrain, and bring the predictions in line with the model then published."""
    table_path = table_path or f"{run_dir(spark, 'inbox_predictions')}/table"
    upsert_inbox_predictions(spark, data_dir, table_path)
    retrain_and_publish_job(spark, data_dir)
    return rescore_predictions(scoring_model(spark, data_dir), spark, table_path)


def explain_predictions_job(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The words of every new review that did most to give it its predicted class."""
    return explain_predictions(scoring_model(spark, data_dir), latest_inbox_versions(spark, data_dir), top)


def csv_round_trip_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write review_id, review and sentiment as CSV and read them back exactly."""
    rows = read_table(spark, data_dir, REVIEW_CORPUS).select("review_id", "review", "sentiment")
    path = f"{run_dir(spark, 'csv_round_trip')}/reviews"
    write_exact_csv(rows, path)
    schema = T.StructType([REVIEW_CORPUS_SCHEMA[c] for c in ("review_id", "review", "sentiment")])
    return read_exact_csv(spark, path, schema)


def inbox_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of arrival and predicted class: scored inbox rows and their share of the week.

    A shift in these shares over weeks hints that new reviews differ from the
    training reviews.  The weekly totals come from a window over the small
    (week, class) table, not over the scored rows.
    """
    model = scoring_model(spark, data_dir)
    scored = score_inbox(model, spread(read_table(spark, data_dir, REVIEW_INBOX)))
    weekly = scored.groupBy(
        F.date_trunc("week", F.col("received_at")).alias("week"), "predicted_sentiment"
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    week_total = F.sum("n_rows").over(Window.partitionBy("week"))
    return weekly.withColumn("share_pct", F.col("n_rows") / week_total * 100)


# -- expected results as DuckDB SQL, which the tests compare with the queries above ----

LATEST_INBOX_VERSIONS_SQL = """
SELECT * FROM review_inbox
QUALIFY row_number() OVER (
  PARTITION BY review_id
  ORDER BY received_at DESC NULLS LAST, review DESC NULLS LAST, sentiment DESC NULLS LAST,
           lang_hint DESC NULLS LAST, written_at DESC NULLS LAST, title_id DESC NULLS LAST,
           batch_id DESC NULLS LAST) = 1
"""

REVIEW_CSV_ROWS_SQL = "SELECT review_id, review, sentiment FROM review_corpus"

RUN_INPUT_FIGURES_SQL = """
WITH c AS (
  SELECT count(*) AS rows_read,
         count(*) FILTER (WHERE review_id IS NULL) AS n_id,
         count(*) FILTER (WHERE review IS NULL) AS n_review,
         count(*) FILTER (WHERE sentiment IS NULL) AS n_sentiment,
         count(*) FILTER (WHERE review_id IS NOT NULL AND review IS NOT NULL AND sentiment IS NOT NULL) AS kept,
         count(*) FILTER (WHERE review_id IS NOT NULL AND review IS NOT NULL AND sentiment = 'positive') AS pos,
         count(*) FILTER (WHERE review_id IS NOT NULL AND review IS NOT NULL AND sentiment = 'negative') AS neg
  FROM review_corpus)
SELECT 'ad-hoc' AS run_id, stage, metric, value FROM (
  SELECT 'load' AS stage, 'rows_read' AS metric, rows_read::DOUBLE AS value FROM c
  UNION ALL SELECT 'profile', 'nulls:review_id', n_id FROM c WHERE n_id > 0
  UNION ALL SELECT 'profile', 'nulls:review', n_review FROM c WHERE n_review > 0
  UNION ALL SELECT 'profile', 'nulls:sentiment', n_sentiment FROM c WHERE n_sentiment > 0
  UNION ALL SELECT 'clean', 'rows_kept', kept FROM c
  UNION ALL SELECT 'balance', 'positive', pos FROM c
  UNION ALL SELECT 'balance', 'negative', neg FROM c)
"""
