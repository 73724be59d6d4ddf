"""The three review feature sets: hashed term counts, TF-IDF, scaled Word2Vec.

``fit_featurizers`` learns, from the rows it is given, every transformer a
feature set needs; ``feature_set`` applies them.  Tokens are computed once by
the caller and persisted while the fits and writes read them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentikit.operators.features import (
    FEATURE_SETS,
    FEATURE_WIDTH,
    fit_word2vec,
    hashing_tf,
    idf,
    label_indexer,
    min_max_scaler,
    word2vec,
    word2vec_partitions,
)

TOKEN_COLUMNS = ["review_id", "sentiment", "review", "words", "filtered"]


@dataclass
class Featurizers:
    """Fitted transformers of the review feature sets."""

    indexer: Transformer
    stages: dict[str, list[Transformer]] = field(default_factory=dict)

    @property
    def labels(self) -> list[str]:
        return list(self.indexer.labelsArray[0])


def tokens_frame(df: DataFrame) -> DataFrame:
    """Kept rows reduced to id, label text, cleaned text and tokens.

    The cleaned text replaces the original ``review``.
    """
    return df.select(
        "review_id", "sentiment", F.col("clean").alias("review"), "words", "filtered"
    )


def fit_featurizers(
    tokens: DataFrame,
    sets: tuple[str, ...] = FEATURE_SETS,
    w2v_partitions: int | None = None,
    width: int = FEATURE_WIDTH,
    indexer: Transformer | None = None,
) -> Featurizers:
    """Fit the label index (unless given) and the transformers of ``sets`` on ``tokens``.

    Word2Vec trains in ``w2v_partitions`` tasks; by default their number follows the words of ``tokens``.
    """
    fitted = Featurizers(indexer=indexer if indexer is not None else label_indexer().fit(tokens))
    tf_counts = hashing_tf("filtered", "rawfeatures", width)
    if "hashed_tf" in sets:
        fitted.stages["hashed_tf"] = [hashing_tf("filtered", "features", width)]
    if "tfidf" in sets:
        idf_model = idf("rawfeatures", "features").fit(tf_counts.transform(tokens))
        fitted.stages["tfidf"] = [tf_counts, idf_model]
    if "word2vec" in sets:
        w2v_partitions = w2v_partitions or word2vec_partitions(tokens)
        estimator = word2vec("filtered", "embedding", width, num_partitions=w2v_partitions)
        w2v_model = fit_word2vec(tokens, estimator)
        scaler = min_max_scaler("embedding", "features").fit(w2v_model.transform(tokens))
        fitted.stages["word2vec"] = [w2v_model, scaler]
    return fitted


def feature_set(tokens: DataFrame, name: str, fitted: Featurizers, with_label: bool = True) -> DataFrame:
    """Apply one fitted feature set; columns as the written set holds them."""
    df = fitted.indexer.transform(tokens) if with_label else tokens
    for stage in fitted.stages[name]:
        df = stage.transform(df)
    label = ["label"] if with_label else []
    if name == "hashed_tf":
        return df.select("review_id", "sentiment", "review", *label, "words", "filtered", "features")
    if name == "tfidf":
        return df.select(
            "review_id", "sentiment", "review", *label, "words", "filtered", "rawfeatures", "features"
        )
    return df.select("sentiment", "review", *label, "features")
