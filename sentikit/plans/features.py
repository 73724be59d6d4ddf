"""Feature queries: hashed counts, IDF, TF-IDF, word vectors, scaling.

Transformers are fitted on all kept rows of the corpus here; the training
jobs fit them on training rows only.  Vectors are returned as arrays of
doubles, sparse results as one row per non-zero entry.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentikit.operators.cooccurrence import cooccurrence_vectors
from sentikit.operators.featurize import feature_set, fit_featurizers, tokens_frame
from sentikit.operators.features import (
    FEATURE_WIDTH,
    as_array,
    fit_word2vec,
    hashing_tf,
    idf,
    idf_table,
    sparse_entries,
    word2vec,
    word2vec_partitions,
    word_vector_table,
)
from sentikit.operators.scaling import fit_bounds, scale_array
from sentikit.plans.corpus import KEPT_FILTERED_SQL, embedding_vocabulary, kept_tokens
from sentikit.plans.murmur_sql import term_bucket_sql
from sentikit.session import materialize, run_dir
from sentikit.sources.tables import EMBEDDINGS, read_table


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashing_tf("filtered", "rawfeatures").transform(kept_tokens(spark, data_dir))


def hashed_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, bucket, tf) per kept row and non-zero bucket."""
    counts = _counts(spark, data_dir).select("review_id", as_array("rawfeatures").alias("tf"))
    return sparse_entries(counts, ["review_id"], {"tf": "tf"})


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """(bucket, doc_freq, idf) for the 250 buckets over the kept rows."""
    counts = _counts(spark, data_dir)
    return idf_table(spark, idf("rawfeatures", "features").fit(counts))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, bucket, tfidf) per non-zero count, stored zeros kept."""
    counts = materialize(_counts(spark, data_dir).select("review_id", "rawfeatures"))  # read by the fit and by the weighting
    weighted = idf("rawfeatures", "features").fit(counts).transform(counts)
    arrays = weighted.select(
        "review_id", as_array("rawfeatures").alias("tf"), as_array("features").alias("tfidf")
    )
    return sparse_entries(arrays, ["review_id"], {"tf": "tf", "tfidf": "tfidf"}).select(
        "review_id", "bucket", "tfidf"
    )


def _word2vec_model(tokens: DataFrame):
    return fit_word2vec(tokens, word2vec("filtered", "embedding", num_partitions=word2vec_partitions(tokens)))


def word_embedding_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, vector) for every word with at least five occurrences."""
    tokens = kept_tokens(spark, data_dir).select("filtered").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return word_vector_table(_word2vec_model(tokens))
    finally:
        tokens.unpersist()


def cooccurrence_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A vector for every frequent word, from the words near it; no machine ever holds all of them."""
    path = f"{run_dir(spark, 'cooccurrence_vectors')}/vectors"
    texts = kept_tokens(spark, data_dir).select(F.col("filtered").alias("words"))
    cooccurrence_vectors(texts, embedding_vocabulary(spark, data_dir), FEATURE_WIDTH).write.parquet(path)
    return spark.read.parquet(path)


def document_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, embedding): known word vectors summed over all filtered words."""
    tokens = materialize(kept_tokens(spark, data_dir).select("review_id", "filtered"))
    model = _word2vec_model(tokens)
    return model.transform(tokens).select("review_id", as_array("embedding").alias("embedding"))


def _feature_set_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # Tokens are written once: the fits and the returned rows all read them.
    tokens = materialize(tokens_frame(kept_tokens(spark, data_dir)))
    fitted = fit_featurizers(tokens, (name,))
    df = feature_set(tokens, name, fitted)
    for vec in ("rawfeatures", "features"):
        if vec in df.columns:
            df = df.withColumn(vec, as_array(vec))
    return df


def scaled_document_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Word2Vec feature set: sentiment, cleaned review, label, scaled features."""
    return _feature_set_rows(spark, data_dir, "word2vec")


def _written_feature_set(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Write a feature set partitioned by label, replacing earlier output, and read it back."""
    rows = _feature_set_rows(spark, data_dir, name)
    path = f"{run_dir(spark, name + '_feature_set')}/{name}"
    rows.write.mode("overwrite").partitionBy("label").parquet(path)
    return spark.read.parquet(path).select(*rows.columns)


def hashed_tf_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hashed term-count feature set with tokens and labels, as written and read back."""
    return _written_feature_set(spark, data_dir, "hashed_tf")


def tfidf_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The TF-IDF feature set with tokens, raw counts and weighted features, as written and read back."""
    return _written_feature_set(spark, data_dir, "tfidf")


def minmax_scale_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored embedding scaled per position to 0..1 over all rows."""
    emb = read_table(spark, data_dir, EMBEDDINGS)
    bounds = fit_bounds(emb, "embedding")
    return emb.select("vec_id", scale_array("embedding", bounds).alias("scaled"))


def minmax_scale_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaling fitted on label-0 embeddings, applied unclipped to all other rows."""
    emb = read_table(spark, data_dir, EMBEDDINGS)
    bounds = fit_bounds(emb.where(F.col("label") == 0), "embedding")
    rest = emb.where(~F.coalesce(F.col("label") == 0, F.lit(False)))
    return rest.select("vec_id", scale_array("embedding", bounds).alias("scaled"))


# -- expected results as DuckDB SQL, which the tests compare with the queries above ----

_ELEMENTS = """
SELECT vec_id, unnest(range(1, len(embedding) + 1)) AS pos, unnest(embedding)::DOUBLE AS x
FROM embeddings WHERE embedding IS NOT NULL
"""


def _scaled_sql(fit_rows: str, apply_rows: str) -> str:
    return f"""
WITH fit_x AS (SELECT e.pos, e.x FROM ({_ELEMENTS}) e JOIN ({fit_rows}) f USING (vec_id)),
b AS (SELECT pos, min(x) AS lo, max(x) AS hi FROM fit_x WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY pos),
s AS (
  SELECT e.vec_id, e.pos,
         CASE WHEN e.x IS NULL OR isnan(e.x) OR b.lo IS NULL THEN NULL
              WHEN b.hi = b.lo THEN 0.5 ELSE (e.x - b.lo) / (b.hi - b.lo) END AS v
  FROM ({_ELEMENTS}) e LEFT JOIN b USING (pos)),
agg AS (SELECT vec_id, list(v ORDER BY pos) AS scaled FROM s GROUP BY vec_id)
SELECT a.vec_id,
       CASE WHEN a.embedding IS NULL THEN NULL WHEN len(a.embedding) = 0 THEN []::DOUBLE[] ELSE agg.scaled END
         AS scaled
FROM ({apply_rows}) a LEFT JOIN agg USING (vec_id)
"""


MINMAX_SCALE_EMBEDDINGS_SQL = _scaled_sql(
    "SELECT vec_id FROM embeddings", "SELECT vec_id, embedding FROM embeddings"
)

MINMAX_SCALE_UNSEEN_SQL = _scaled_sql(
    "SELECT vec_id FROM embeddings WHERE label = 0",
    "SELECT vec_id, embedding FROM embeddings WHERE label IS NULL OR label <> 0",
)

_TF_ROWS = f"""
WITH kept AS ({KEPT_FILTERED_SQL}),
occ AS (SELECT rid, review_id, unnest(filtered) AS term FROM kept),
buckets AS ({term_bucket_sql("SELECT DISTINCT term FROM occ WHERE term IS NOT NULL")})
SELECT rid, review_id, bucket, count(*)::DOUBLE AS tf FROM occ JOIN buckets USING (term)
GROUP BY rid, review_id, bucket
"""

_IDF_ROWS = f"""
WITH tf AS ({_TF_ROWS}),
df AS (SELECT bucket, count(DISTINCT rid) AS doc_freq FROM tf GROUP BY bucket),
b AS (SELECT range::INTEGER AS bucket FROM range(0, 250))
SELECT b.bucket, coalesce(df.doc_freq, 0) AS doc_freq,
       ln(((SELECT count(*) FROM ({KEPT_FILTERED_SQL})) + 1) / (coalesce(df.doc_freq, 0) + 1)) AS idf
FROM b LEFT JOIN df USING (bucket)
"""

HASHED_TERM_FREQUENCY_SQL = f"SELECT review_id, bucket, tf FROM ({_TF_ROWS})"

IDF_WEIGHTS_SQL = _IDF_ROWS

TFIDF_VECTORS_SQL = f"""
SELECT t.review_id, t.bucket, t.tf * i.idf AS tfidf
FROM ({_TF_ROWS}) t JOIN ({_IDF_ROWS}) i USING (bucket)
"""
