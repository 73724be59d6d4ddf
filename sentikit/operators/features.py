"""Feature stages: label index, hashed term counts, TF-IDF, Word2Vec, min-max.

Everything learned from data is a ``pyspark.ml`` stage, so a fitted chain can
be saved as one ``PipelineModel`` and applied to new rows without refitting.
Only model-sized state (class labels, 250 IDF weights, the word vectors of the
vocabulary, per-dimension bounds) ever reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Transformer
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IDFModel,
    MinMaxScaler,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
    StringIndexer,
    Word2Vec,
    Word2VecModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentikit.functions.text import (
    ENGLISH_STOP_WORDS,
    TOKEN_GAP_PATTERN,
    clean_text,
    clean_text_sql,
    remove_stop_words,
    tokenize,
)
from sentikit.operators.skipgram import fit_skipgram

# Settings of the review pipeline: feature width, and the Word2Vec training
# settings (minimum word count, window, iterations, step, sentence cut).
FEATURE_WIDTH = 250
MIN_WORD_COUNT = 5
W2V_WINDOW = 5
W2V_MAX_ITER = 1
W2V_STEP_SIZE = 0.025
W2V_MAX_SENTENCE = 1000
W2V_SEED = 42

FEATURE_SETS = ("hashed_tf", "tfidf", "word2vec")


def kept_reviews(df: DataFrame, text: str = "review", label: str = "sentiment") -> DataFrame:
    """Rows with both a text and a label; repeats stay."""
    return df.where(F.col(text).isNotNull() & F.col(label).isNotNull())


def with_tokens(
    df: DataFrame,
    text: str = "review",
    clean: str = "clean",
    words: str = "words",
    filtered: str = "filtered",
) -> DataFrame:
    """Add the cleaned text, its tokens and its tokens without stop words."""
    return (
        df.withColumn(clean, clean_text(text))
        .withColumn(words, tokenize(clean))
        .withColumn(filtered, remove_stop_words(words))
    )


def text_stages(
    text: str = "review", clean: str = "clean_review", words: str = "words", filtered: str = "filtered"
) -> list[Transformer]:
    """Cleaning, tokenizing and stop-word stages for a saved pipeline."""
    return [
        SQLTransformer(statement=f"SELECT *, {clean_text_sql(text)} AS `{clean}` FROM __THIS__"),
        RegexTokenizer(
            inputCol=clean, outputCol=words, pattern=TOKEN_GAP_PATTERN, toLowercase=True, minTokenLength=1
        ),
        StopWordsRemover(
            inputCol=words, outputCol=filtered, stopWords=list(ENGLISH_STOP_WORDS), caseSensitive=False
        ),
    ]


def label_indexer(label: str = "sentiment", output: str = "label") -> StringIndexer:
    """Classes numbered from 0 by falling count, ties by ascending string."""
    return StringIndexer(
        inputCol=label, outputCol=output, stringOrderType="frequencyDesc", handleInvalid="error"
    )


def hashing_tf(tokens: str = "filtered", output: str = "rawfeatures", width: int = FEATURE_WIDTH) -> HashingTF:
    """Token counts per MurmurHash3 bucket; colliding tokens add up."""
    return HashingTF(inputCol=tokens, outputCol=output, numFeatures=width)


def idf(counts: str = "rawfeatures", output: str = "features") -> IDF:
    """Inverse document frequency ln((N + 1) / (df + 1)), no normalization."""
    return IDF(inputCol=counts, outputCol=output, minDocFreq=0)


def word2vec(
    tokens: str = "filtered",
    output: str = "features",
    vector_size: int = FEATURE_WIDTH,
    min_count: int = MIN_WORD_COUNT,
    num_partitions: int = 1,
    seed: int = W2V_SEED,
) -> Word2Vec:
    """Skip-gram word vectors; the model averages them over each document."""
    return Word2Vec(
        inputCol=tokens,
        outputCol=output,
        vectorSize=vector_size,
        minCount=min_count,
        windowSize=W2V_WINDOW,
        maxIter=W2V_MAX_ITER,
        stepSize=W2V_STEP_SIZE,
        maxSentenceLength=W2V_MAX_SENTENCE,
        numPartitions=num_partitions,
        seed=seed,
    )


def word2vec_partitions(df: DataFrame, tokens: str = "filtered") -> int:
    """Training partitions for the words of ``df``: their square root over 128.

    Every partition sends the vectors of all words it saw, so neither the
    number of partitions nor their size may grow as fast as the input.
    """
    n_words = df.agg(F.sum(F.greatest(F.size(tokens), F.lit(0)))).first()[0] or 0
    return math.ceil(n_words**0.5 / 128) or 1


def word2vec_model_bytes(df: DataFrame, estimator: Word2Vec) -> int:
    """Bytes of the vectors Word2Vec would build: vocabulary x size x 4 bytes x 2.

    The vocabulary is counted with one grouped aggregate, pre-reduced in every
    task, so a frequent word costs nothing extra.
    """
    words = df.select(F.explode_outer(F.col(estimator.getInputCol())).alias("w")).where(F.col("w").isNotNull())
    vocabulary = (
        words.groupBy("w").count().where(F.col("count") >= estimator.getMinCount()).agg(F.count(F.lit(1))).first()[0]
    )
    return int(vocabulary) * estimator.getVectorSize() * 4 * 2


def fit_word2vec(df: DataFrame, estimator: Word2Vec, max_model_bytes: int | None = None) -> Word2VecModel:
    """Fit word vectors, with a clear error when no word is frequent enough.

    With ``max_model_bytes`` the vocabulary is measured first, and a model
    that would not fit that budget is refused before any training starts.
    """
    if max_model_bytes is not None:
        needed = word2vec_model_bytes(df, estimator)
        if needed > max_model_bytes:
            raise ValueError(
                f"a Word2Vec model of {needed} bytes exceeds the budget of {max_model_bytes}; "
                "raise minCount or the budget"
            )
    return fit_skipgram(df, estimator)


def min_max_scaler(vectors: str = "features", output: str = "scaled") -> MinMaxScaler:
    """Per dimension (x - lo) / (hi - lo); a constant dimension gives 0.5."""
    return MinMaxScaler(inputCol=vectors, outputCol=output, min=0.0, max=1.0)


def as_array(vector: str | Column) -> Column:
    """An ML vector column as array<double>."""
    return vector_to_array(F.col(vector) if isinstance(vector, str) else vector, "float64")


def idf_table(spark: SparkSession, model: IDFModel) -> DataFrame:
    """(bucket, doc_freq, idf) for every bucket of a fitted IDF model."""
    weights = model.idf.toArray().tolist()
    doc_freq = list(model.docFreq)
    rows = [(i, int(doc_freq[i]), float(weights[i])) for i in range(len(weights))]
    return spark.createDataFrame(rows, "bucket int, doc_freq long, idf double")


def word_vector_table(model: Word2VecModel) -> DataFrame:
    """(term, vector array<double>) for every word of a fitted Word2Vec model."""
    return model.getVectors().select(F.col("word").alias("term"), as_array("vector").alias("vector"))


def term_buckets(terms: DataFrame, term: str = "term", width: int = FEATURE_WIDTH) -> DataFrame:
    """Add ``bucket``: the HashingTF bucket of each term."""
    one = hashing_tf("__one_term", "__one_vec", width).transform(
        terms.withColumn("__one_term", F.array(F.col(term)))
    )
    bucket = (F.array_position(as_array("__one_vec"), 1.0) - 1).cast(T.IntegerType())
    return one.withColumn("bucket", bucket).drop("__one_term", "__one_vec")


def sparse_entries(df: DataFrame, keys: list[str], arrays: dict[str, str], index: str = "bucket") -> DataFrame:
    """One row per position where the first array is non-zero.

    ``arrays`` maps output names to array columns of equal length; zeros of
    the later arrays are kept where the first is non-zero.
    """
    names = list(arrays)
    zipped = F.arrays_zip(*[F.col(arrays[n]).alias(n) for n in names])
    entries = F.transform(zipped, lambda entry, i: F.struct(i.cast(T.IntegerType()).alias(index), *[entry[n].alias(n) for n in names]))
    filled = F.filter(entries, lambda entry: entry[names[0]] != 0)  # before they become rows
    return df.select(*keys, F.inline(filled))
