"""Subscriber churn: parsing the export, health figures, a rule baseline, a model.

The export holds every column as text.  Parsing is SQL text so the same
expressions run in queries and inside the saved model.  The rule baseline
(predict churn when satisfaction is 2 or less) gives the metric queries a
fixed prediction to score.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentikit.functions import metrics
from sentikit.functions.churn import FEATURE_COLUMNS, parse_churn, parse_statement
from sentikit.functions.text import truncated_text
from sentikit.operators import profile
from sentikit.operators.ranking import ranked_groups
from sentikit.operators.splitting import random_sides, sides
from sentikit.operators.training import CLASSIFIER_NAME, best_max_iter, cross_validate, logistic_regression
from sentikit.session import run_dir, store_dir
from sentikit.sources.models import load_model, save_model
from sentikit.sources.tables import SUBSCRIBER_CHURN, read_table

CATEGORY_INDEXES = {"plan": "plan_index", "contract_term": "contract_term_index"}
RULE_NAME = "satisfaction_rule"


def churn_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SUBSCRIBER_CHURN)


def parse_churn_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed churn rows, with ``valid`` marking rows whose features all read."""
    return parse_churn(churn_export(spark, data_dir))


def churn_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share per column of the raw export that has nulls."""
    return profile.null_profile(churn_export(spark, data_dir))


def churn_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw churn text, null included."""
    return profile.value_counts(churn_export(spark, data_dir), "churn")


def category_indexers() -> list[StringIndexer]:
    """Plan and contract indexes; unseen values get the extra last index."""
    return [
        StringIndexer(inputCol=c, outputCol=out, stringOrderType="frequencyDesc", handleInvalid="keep")
        for c, out in CATEGORY_INDEXES.items()
    ]


def _feature_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "subscriber_id",
        *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS],
        *CATEGORY_INDEXES.values(),
        "churn",
    )


def churn_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows as six numeric features and the churn flag."""
    valid = parse_churn_rows(spark, data_dir).where("valid")
    indexed = PipelineModel(stages=[i.fit(valid) for i in category_indexers()]).transform(valid)
    return _feature_rows(indexed)


def rule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """label = churn and prediction = (satisfaction <= 2) where both are known."""
    parsed = parse_churn_rows(spark, data_dir)
    known = parsed.where(F.col("churn").isNotNull() & F.col("satisfaction").isNotNull())
    return known.select(
        F.col("churn").alias("label"), (F.col("satisfaction") <= 2).cast("int").alias("prediction")
    )


def weighted_f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 of the satisfaction rule."""
    return metrics.weighted_f1(rule_rows(spark, data_dir))


def accuracy_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """n_rows, n_correct and accuracy_pct of the satisfaction rule."""
    return metrics.accuracy(rule_rows(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (label, prediction) pair of the satisfaction rule."""
    return metrics.confusion_counts(rule_rows(spark, data_dir))


def rule_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One result row: classifier name and its accuracy cut to five characters."""
    acc = metrics.accuracy(rule_rows(spark, data_dir))
    return acc.select(F.lit(RULE_NAME).alias("classifier"), truncated_text("accuracy_pct").alias("result"))


def _held_out_figures(scored: DataFrame, prediction: str) -> dict:
    acc = metrics.accuracy(scored, "label", prediction).first().asDict()
    f1 = metrics.weighted_f1(scored, "label", prediction).first()["weighted_f1"]
    return {"n_test": acc["n_rows"], "n_correct": acc["n_correct"], "accuracy_pct": acc["accuracy_pct"], "weighted_f1": f1}


def train_churn_model(raw: DataFrame, model_path: str | None = None, scores_path: str | None = None):
    """Fit parse, indexes, assembler and a tuned logistic regression on the export.

    Returns (model, figures as dict), with the satisfaction rule's figures on
    the same test rows under ``rule``.  Indexes are fitted on all valid rows;
    the classifier on a seeded 70/30 split of the rows with a known churn value.
    The test rows' label, probability of churn and features are written to ``scores_path``.
    """
    parse = SQLTransformer(statement=parse_statement())
    parsed = parse.transform(raw).where("valid").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        indexers = [i.fit(parsed) for i in category_indexers()]
        assembler = VectorAssembler(
            inputCols=[*FEATURE_COLUMNS, *CATEGORY_INDEXES.values()], outputCol="features"
        )
        prepared = PipelineModel(stages=[*indexers, assembler])
        labelled = prepared.transform(parsed.where(F.col("churn").isNotNull()))
        rule = (F.col("satisfaction") <= 2).cast("double").alias("rule")
        labelled = labelled.select(F.col("churn").cast("double").alias("label"), "features", rule)
        train, test = sides(random_sides(labelled))
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
        cv_model = cross_validate(train, logistic_regression())
        n_train = train.count()
        scored = cv_model.bestModel.transform(test).persist(StorageLevel.MEMORY_AND_DISK)
        tested, by_rule = _held_out_figures(scored, "prediction"), _held_out_figures(scored, "rule")
        if scores_path:
            probability = F.get(vector_to_array("probability"), 1).alias("probability")
            scored.select(F.col("label").cast("int").alias("label"), probability, "features").write.parquet(scores_path)
        top = scored.groupBy("label").count().agg(F.max("count").alias("top")).first()["top"]
        scored.unpersist()
        train.unpersist()
    finally:
        parsed.unpersist()
    model = PipelineModel(stages=[parse, *indexers, assembler, cv_model.bestModel])
    if model_path:
        save_model(model, model_path)
    n_test = tested["n_test"]
    figures = {
        "n_train": n_train,
        "best_max_iter": best_max_iter(cv_model),
        **tested,
        "majority_pct": (top / n_test * 100) if n_test else None,
        "rule": by_rule,
    }
    return model, figures


# Bumped whenever the churn training recipe changes, so older saved models are not reused.
CHURN_RECIPE = "c1"


def churn_model_path(spark: SparkSession, data_dir: str) -> str:
    """Stable folder of the churn model trained on ``data_dir``'s export, under the shared folder."""
    key = hashlib.sha1(f"{CHURN_RECIPE}:{data_dir.rstrip('/')}".encode()).hexdigest()[:16]
    return store_dir(spark, f"churn_models/{key}")


def churn_training_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train, test and save a churn model; one row of split sizes and scores.

    The model is saved (replacing an earlier one) where ``churn_scoring_job``
    loads it.
    """
    model_path = model_path or churn_model_path(spark, data_dir)
    _, figures = train_churn_model(churn_export(spark, data_dir), model_path)
    names = ("n_train", "n_test", "best_max_iter", "accuracy_pct", "weighted_f1", "majority_pct")
    schema = "n_train long, n_test long, best_max_iter int, accuracy_pct double, weighted_f1 double, majority_pct double"
    return spark.createDataFrame([tuple(figures[n] for n in names)], schema)


def churn_rule_vs_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of the satisfaction rule and of the trained model on the same held-out subscribers."""
    _, figures = train_churn_model(churn_export(spark, data_dir))
    rows = [{"classifier": RULE_NAME, **figures["rule"]}, {"classifier": CLASSIFIER_NAME, **figures}]
    schema = "classifier string, n_test long, n_correct long, accuracy_pct double, weighted_f1 double"
    names = ("classifier", "n_test", "n_correct", "accuracy_pct", "weighted_f1")
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


def churn_lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out subscribers in ten equal groups from likeliest to least likely to leave, with each group's actual churn.

    ``lift`` is a group's churn rate over that of all held-out subscribers.
    """
    scores_path = f"{run_dir(spark, 'churn_lift')}/scores"
    train_churn_model(churn_export(spark, data_dir), scores_path=scores_path)
    scores = ranked_groups(spark.read.parquet(scores_path).drop("features"), F.desc("probability"), 10, "decile")
    churned = F.sum("label").alias("n_churned")
    groups = scores.groupBy("decile").agg(
        F.count("*").alias("n_rows"), churned, F.min("probability").alias("min_probability"), F.max("probability").alias("max_probability")
    )
    overall = scores.agg(F.avg("label") * 100).first()[0]
    rate = F.col("n_churned") / F.col("n_rows") * 100
    lift = F.try_divide(rate, F.lit(overall).cast("double")).alias("lift")
    return groups.select("decile", "n_rows", "n_churned", rate.alias("churn_pct"), "min_probability", "max_probability", lift)


SEGMENT_LEVELS = {0: "plan_and_term", 1: "plan", 2: "contract_term", 3: "all"}


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate over all subscribers, per plan, per contract term and per pair of both, in one pass.

    Values are compared in lower case; a missing plan or term is a value too.
    ``level`` tells it from a column that the row's level does not use.
    """
    known = parse_churn_rows(spark, data_dir).where(F.col("churn").isNotNull())
    known = known.select(F.lower("plan").alias("plan"), F.lower("contract_term").alias("contract_term"), "churn")
    plan, term = F.col("plan"), F.col("contract_term")
    counts = known.groupingSets([[plan, term], [plan], [term], []], plan, term).agg(
        F.grouping_id().alias("unused"), F.count("*").alias("n_rows"), F.sum("churn").alias("n_churned")
    )
    level = F.element_at(F.create_map(*[F.lit(x) for pair in SEGMENT_LEVELS.items() for x in pair]), F.col("unused").cast("int"))
    rate = (F.col("n_churned") / F.col("n_rows") * 100).alias("churn_pct")
    return counts.select(level.alias("level"), "plan", "contract_term", "n_rows", "n_churned", rate)


def score_churn(model: PipelineModel, raw: DataFrame) -> DataFrame:
    """Score valid export rows whose churn is unknown: subscriber_id, prediction, probability."""
    parse, rest = model.stages[0], PipelineModel(stages=model.stages[1:])
    pending = parse.transform(raw).where(F.col("valid") & F.col("churn").isNull())
    scored = rest.transform(pending)
    return scored.select(
        "subscriber_id",
        F.col("prediction").cast("int").alias("prediction"),
        F.get(vector_to_array("probability"), 1).alias("probability"),
    )


def churn_scoring_job(
    spark: SparkSession, data_dir: str, model_path: str | None = None, output_path: str | None = None
) -> DataFrame:
    """Score subscribers with unknown churn using the saved churn model.

    Without a ``model_path`` the model saved by ``churn_training_job`` for
    this export is loaded, and trained first if there is none.  Scored rows
    are written to ``output_path`` (replacing earlier output) and read back.
    """
    raw = churn_export(spark, data_dir)
    if model_path is None:
        model_path = churn_model_path(spark, data_dir)
        try:
            load_model(model_path)
        except FileNotFoundError:
            train_churn_model(raw, model_path)
    model = load_model(model_path)
    output_path = output_path or f"{run_dir(spark, 'churn_scoring')}/scores"
    score_churn(model, raw).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


# -- expected results as DuckDB SQL, which the tests compare with the queries above ----

_TRIM = "nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


def _int_sql(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def _double_sql(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END"


_PARSED = f"""
SELECT subscriber_id, {_int_sql('age')} AS age, {_int_sql('monthly_usage')} AS monthly_usage,
       {_TRIM.format(c='plan')} AS plan, {_int_sql('satisfaction')} AS satisfaction,
       {_TRIM.format(c='contract_term')} AS contract_term, {_double_sql('monthly_charge')} AS monthly_charge,
       CASE WHEN {_TRIM.format(c='churn')} IN ('0', '1') THEN {_TRIM.format(c='churn')}::INTEGER END AS churn
FROM subscriber_churn
"""

PARSE_CHURN_ROWS_SQL = f"""
SELECT *, (age IS NOT NULL AND monthly_usage IS NOT NULL AND satisfaction IS NOT NULL
           AND monthly_charge IS NOT NULL AND plan IS NOT NULL AND contract_term IS NOT NULL) AS valid
FROM ({_PARSED})
"""

CHURN_RATE_BY_SEGMENT_SQL = f"""
WITH known AS (SELECT lower(plan) AS plan, lower(contract_term) AS contract_term, churn FROM ({_PARSED}) WHERE churn IS NOT NULL),
counts AS (SELECT plan, contract_term, grouping(plan, contract_term) AS unused, count(*) AS n_rows, sum(churn)::BIGINT AS n_churned
           FROM known GROUP BY GROUPING SETS ((plan, contract_term), (plan), (contract_term), ()))
SELECT CASE unused WHEN 0 THEN 'plan_and_term' WHEN 1 THEN 'plan' WHEN 2 THEN 'contract_term' ELSE 'all' END AS level,
       plan, contract_term, n_rows, n_churned, n_churned / n_rows * 100 AS churn_pct
FROM counts
"""

CHURN_FEATURE_VECTORS_SQL = f"""
WITH v AS (SELECT * FROM ({PARSE_CHURN_ROWS_SQL}) WHERE valid),
pi AS (SELECT plan, row_number() OVER (ORDER BY count(*) DESC, plan) - 1 AS plan_index FROM v GROUP BY plan),
ci AS (SELECT contract_term, row_number() OVER (ORDER BY count(*) DESC, contract_term) - 1 AS contract_term_index
       FROM v GROUP BY contract_term)
SELECT subscriber_id, age::DOUBLE AS age, monthly_usage::DOUBLE AS monthly_usage,
       satisfaction::DOUBLE AS satisfaction, monthly_charge, plan_index::DOUBLE AS plan_index,
       contract_term_index::DOUBLE AS contract_term_index, churn
FROM v JOIN pi USING (plan) JOIN ci USING (contract_term)
"""

CHURN_NULL_PROFILE_SQL = """
WITH counts AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE subscriber_id IS NULL) AS subscriber_id,
         count(*) FILTER (WHERE age IS NULL) AS age,
         count(*) FILTER (WHERE monthly_usage IS NULL) AS monthly_usage,
         count(*) FILTER (WHERE plan IS NULL) AS plan,
         count(*) FILTER (WHERE satisfaction IS NULL) AS satisfaction,
         count(*) FILTER (WHERE contract_term IS NULL) AS contract_term,
         count(*) FILTER (WHERE monthly_charge IS NULL) AS monthly_charge,
         count(*) FILTER (WHERE churn IS NULL) AS churn,
         count(*) FILTER (WHERE extracted_at IS NULL) AS extracted_at
  FROM subscriber_churn)
SELECT column_name, null_count, null_count / n * 100 AS null_pct
FROM (UNPIVOT counts ON subscriber_id, age, monthly_usage, plan, satisfaction, contract_term, monthly_charge,
      churn, extracted_at INTO NAME column_name VALUE null_count)
WHERE null_count > 0
"""

CHURN_CLASS_BALANCE_SQL = "SELECT churn, count(*) AS n_rows FROM subscriber_churn GROUP BY churn"

_RULE_ROWS = f"""
SELECT churn AS label, (satisfaction <= 2)::INTEGER AS prediction
FROM ({_PARSED}) WHERE churn IS NOT NULL AND satisfaction IS NOT NULL
"""

RULE_CONFUSION_COUNTS_SQL = f"SELECT label, prediction, count(*) AS n_rows FROM ({_RULE_ROWS}) GROUP BY ALL"

RULE_ACCURACY_SQL = f"""
SELECT count(*) AS n_rows, count(*) FILTER (WHERE label = prediction) AS n_correct,
       count(*) FILTER (WHERE label = prediction) / count(*) * 100 AS accuracy_pct
FROM ({_RULE_ROWS})
"""

RULE_WEIGHTED_F1_SQL = f"""
WITH r AS ({_RULE_ROWS}),
c AS (SELECT label AS cls, count(*) AS n_label, count(*) FILTER (WHERE label = prediction) AS tp
      FROM r GROUP BY label),
p AS (SELECT prediction AS cls, count(*) AS n_pred FROM r GROUP BY prediction),
f AS (SELECT n_label, coalesce(tp / n_pred, 0) AS pr, tp / n_label AS rc FROM c LEFT JOIN p USING (cls))
SELECT sum(CASE WHEN pr + rc = 0 THEN 0 ELSE 2 * pr * rc / (pr + rc) END * n_label) / sum(n_label) AS weighted_f1
FROM f
"""

RULE_ACCURACY_REPORT_SQL = f"""
SELECT 'satisfaction_rule' AS classifier, left(CAST(accuracy_pct AS VARCHAR), 5) AS result
FROM ({RULE_ACCURACY_SQL})
"""
