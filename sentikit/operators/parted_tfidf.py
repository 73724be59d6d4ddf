"""TF-IDF classifiers fitted on any choice of parts of a table of reviews.

Words are hashed once and the rows written by part.  Document frequencies and
class counts are taken per part and add up, so fitting on some of the parts
only reads those, and no other row can shape the fit.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentikit.operators.features import hashing_tf, kept_reviews, with_tokens
from sentikit.operators.training import logistic_regression
from sentikit.session import run_dir


class PartedReviews:
    """Kept reviews hashed into word counts and written by ``part``, a column with few values.

    ``rows`` has part, sentiment, counts and the columns of ``keep``;
    ``documents`` and ``classes`` hold each part's document frequencies and
    rows per sentiment.
    """

    def __init__(self, reviews: DataFrame, part: Column, keep: Collection[str] = ()):
        spark, path = reviews.sparkSession, f"{run_dir(reviews.sparkSession, 'parted-reviews')}/hashed"
        tokens = with_tokens(kept_reviews(reviews)).select(part.alias("part"), "sentiment", "filtered", *keep)
        hashed = hashing_tf("filtered", "counts").transform(tokens).drop("filtered")
        hashed.write.partitionBy("part").parquet(path)
        self.rows = spark.read.schema(hashed.schema).parquet(path)
        self.documents, self.classes = {}, defaultdict(Counter)
        for row in self.rows.groupBy("part").agg(Summarizer.numNonZeros(F.col("counts")).alias("documents")).collect():
            self.documents[row["part"]] = row["documents"].toArray()
        for row in self.rows.groupBy("part", "sentiment").count().collect():
            self.classes[row["part"]][row["sentiment"]] = row["count"]

    def fit(self, parts: Collection) -> tuple[PipelineModel, list[str]]:
        """A model from counts to probabilities, fitted on ``parts``, and its classes from the commonest on."""
        known = sum((self.classes[p] for p in parts), Counter())
        labels = sorted(known, key=lambda c: (-known[c], c))
        weights = np.log((known.total() + 1) / (np.sum([self.documents[p] for p in parts], axis=0) + 1))
        weigh = ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol="counts", outputCol="features")
        label = (F.array_position(F.lit(labels), F.col("sentiment")) - 1).cast("double").alias("label")
        train = weigh.transform(self.rows.where(F.col("part").isin(list(parts)))).select(label, "features")
        return PipelineModel(stages=[weigh, logistic_regression(max_iter=10).fit(train)]), labels
