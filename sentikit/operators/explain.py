"""The words that did most to give a review its predicted class.

The word-vector model averages a review's word vectors, scales each dimension
and weighs them per class, all of which is linear.  So every word of the
vocabulary has one score per class, and what a review's prediction would be
without a word follows from sums of scores.  Nothing is predicted again, and
probabilities that round to 0 or 1 do no harm, as none are used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import MinMaxScalerModel, Word2VecModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentikit.operators.features import as_array


def _stage(model: PipelineModel, kind: type):
    for stage in model.stages:
        if isinstance(stage, kind):
            return stage
    raise ValueError(f"only word-vector models can be explained; this one has no {kind.__name__}")


def word_scores(model: PipelineModel) -> DataFrame:
    """term and scores: what each word of the vocabulary adds to every class, before averaging."""
    words, scaler, classifier = (_stage(model, kind) for kind in (Word2VecModel, MinMaxScalerModel, LogisticRegressionModel))
    width = scaler.originalMax.toArray() - scaler.originalMin.toArray()
    scale = np.divide(scaler.getMax() - scaler.getMin(), width, out=np.zeros_like(width), where=width > 0)
    weights = classifier.coefficientMatrix.toArray() * scale
    if len(weights) == 1:  # two classes: the weights are those of the second against the first
        weights = np.vstack([np.zeros_like(weights), weights])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1) @ weights.T
            lists = pa.ListArray.from_arrays(np.arange(len(products) + 1, dtype=np.int32) * len(weights), products.ravel())
            yield pa.RecordBatch.from_arrays([batch["term"], lists], ["term", "scores"])

    # Column expressions over a model's own rows would be worked out on the driver, one word after the other.
    vectors = words.getVectors().select(F.col("word").alias("term"), as_array("vector").alias("vector"))
    return vectors.mapInArrow(score, "term string, scores array<double>")


def _explainer(terms: Broadcast, scores: Broadcast, top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The step that picks the words of each predicted review, which needs nothing but that review's row."""

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words = pc.list_parent_indices(batch["filtered"]).to_numpy(), pc.list_flatten(batch["filtered"]).dictionary_encode()
            order = pc.array_sort_indices(words.dictionary)
            distinct, place = words.dictionary.take(order), np.empty(len(order), np.int64)
            place[order.to_numpy()] = np.arange(len(order))
            # Each word of a review once, in the order of terms.
            pairs, n = np.unique(rows * len(order) + place[words.indices.to_numpy()], return_counts=True)
            row, term = np.divmod(pairs, max(len(order), 1))
            known = pc.fill_null(pc.index_in(distinct, terms.value), -1).to_numpy()[term]
            first, second = batch["first"].to_numpy()[row], batch["second"].to_numpy()[row]
            lead = np.where(known < 0, 0.0, scores.value[known, first] - scores.value[known, second]) * n
            n_words, total = np.bincount(row, n)[row], np.bincount(row, lead)[row]
            rest = np.where(n < n_words, (total - lead) / np.maximum(n_words - n, 1), 0.0)
            effect = total / n_words - rest
            best = np.lexsort((term, -effect, row))
            best = best[effect[best] > 0]
            rank = np.arange(len(best)) - np.searchsorted(row[best], row[best]) + 1
            best, rank = best[rank <= top], rank[rank <= top]
            reviews = batch.select(["review_id", "predicted_sentiment"]).take(pa.array(row[best]))
            found = [*reviews.columns, pa.array(rank, pa.int32()), distinct.take(pa.array(term[best])), pa.array(effect[best])]
            yield pa.RecordBatch.from_arrays(found, ["review_id", "predicted_sentiment", "rank", "term", "effect"])

    return explain


def explain_predictions(model: PipelineModel, reviews: DataFrame, top: int = 5) -> DataFrame:
    """Up to ``top`` words of each review whose removal would most weaken its predicted class.

    ``reviews`` has distinct review_ids and review; rows without text are left
    out.  A word's effect is how far the logarithm of the odds of the predicted
    class against the second likeliest falls when every occurrence of the word
    is taken out.  Only words with an effect above 0 are returned.
    """
    scored = model.transform(reviews.where(F.col("review").isNotNull()).select("review_id", "review"))
    first = F.col("prediction").cast("int")
    ranked = F.transform(as_array("rawPrediction"), lambda m, i: F.named_struct(F.lit("other"), i != first, F.lit("margin"), m, F.lit("class"), -i))
    second = -F.array_max(ranked)["class"]
    words = scored.select("review_id", "predicted_sentiment", first.alias("first"), second.alias("second"), "filtered")
    # Small against the word vectors that every task already holds to predict.
    known, context = word_scores(model).toArrow().combine_chunks(), reviews.sparkSession.sparkContext
    terms = known["term"].combine_chunks()
    scores = known["scores"].combine_chunks().flatten().to_numpy().reshape(len(terms), -1)
    explain = _explainer(context.broadcast(terms), context.broadcast(scores), top)
    id_type = reviews.schema["review_id"].dataType.simpleString()
    return words.mapInArrow(explain, f"review_id {id_type}, predicted_sentiment string, rank int, term string, effect double")
