"""sentikit: review classification and churn scoring on Spark DataFrames.

The package prepares labelled text and tabular data, builds hashed term-count,
TF-IDF and Word2Vec feature sets, tunes logistic regressions by
cross-validation and scores new data with saved pipelines.  All heavy work is
expressed with the DataFrame, Structured Streaming and ``pyspark.ml`` APIs so
that Spark plans, partitions and shuffles it.

Modules:

* ``sources``   -- table loading, CSV readers and writers, upload parsing,
  model storage.
* ``functions`` -- column expressions: text cleaning, churn parsing, metrics.
* ``operators`` -- DataFrame operators: profiling, features, splits, training,
  latest-version selection.
* ``plans``     -- named queries and whole jobs over a folder of tables.
* ``streaming`` -- Structured Streaming jobs over the review inbox.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
