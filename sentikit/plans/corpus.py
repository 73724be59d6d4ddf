"""Queries over the labelled review corpus: health, cleaning, tokens, labels.

"Kept" rows are those with both a review text and a sentiment; repeated rows
stay and count every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentikit.functions.text import ENGLISH_STOP_WORDS, clean_text, strip_markup
from sentikit.operators import profile
from sentikit.operators.features import kept_reviews, label_indexer, term_buckets, with_tokens
from sentikit.plans.murmur_sql import term_bucket_sql
from sentikit.session import spread
from sentikit.sources.tables import REVIEW_CORPUS, read_table

# Columns a review job needs from the corpus.
JOB_COLUMNS = ["review_id", "review", "sentiment"]


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REVIEW_CORPUS)


def kept_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows with clean text, words and filtered words."""
    return with_tokens(kept_reviews(spread(corpus(spark, data_dir))))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows as read and rows with no null in any column."""
    return profile.row_counts(corpus(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share per column that has nulls."""
    return profile.null_profile(corpus(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without a null in any of the seven columns."""
    return profile.drop_incomplete(corpus(spark, data_dir))


def rows_with_null_column(spark: SparkSession, data_dir: str, column: str = "review") -> DataFrame:
    """Rows whose ``column`` is null, by default the reviews without text."""
    return profile.rows_with_null(corpus(spark, data_dir), column)


def class_filter(spark: SparkSession, data_dir: str, value: str = "positive") -> DataFrame:
    """Rows of one class, matched exactly."""
    return profile.class_filter(corpus(spark, data_dir), value)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 'positive' and exactly 'negative' rows among complete job rows."""
    complete = profile.drop_incomplete(corpus(spark, data_dir).select(*JOB_COLUMNS))
    return profile.class_balance(complete)


def label_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct sentiment values among kept rows."""
    return profile.distinct_count(kept_reviews(corpus(spark, data_dir)), "sentiment", "n_classes")


def strip_markup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_id and the text without self-closing markup spans."""
    return corpus(spark, data_dir).select("review_id", strip_markup("review").alias("stripped"))


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_id and the fully cleaned text."""
    return corpus(spark, data_dir).select("review_id", clean_text("review").alias("clean"))


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_tokens(corpus(spark, data_dir).where(F.col("review").isNotNull()))


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_id and the word tokens of the cleaned text."""
    return _tokens(spark, data_dir).select("review_id", "words")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_id and the tokens without English stop words."""
    return _tokens(spark, data_dir).select("review_id", "filtered")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts before and after stop-word removal per review."""
    return _tokens(spark, data_dir).select(
        "review_id", F.size("words").alias("n_words"), F.size("filtered").alias("n_filtered")
    )


def word_terms(tokens: DataFrame, words: str = "filtered") -> DataFrame:
    """One row per word occurrence: term, and whether it is the term's first in its row.

    Each row's words are sorted and compared with their predecessor, so
    first occurrences are marked in O(n log n) per row without a row key or
    a second pass.  ``explode_outer`` keeps Catalyst from inferring a filter
    that would evaluate the whole token chain twice.
    """
    ordered = tokens.select(F.array_sort(F.col(words)).alias("_sorted"))
    previous = F.concat(
        F.array(F.lit(None).cast("string")), F.slice("_sorted", 1, F.greatest(F.size("_sorted") - 1, F.lit(0)))
    )
    pairs = ordered.select(F.explode_outer(F.arrays_zip(F.col("_sorted").alias("term"), previous.alias("prev"))).alias("p"))
    pairs = pairs.where(F.col("p.term").isNotNull())
    first = F.col("p.prev").isNull() | (F.col("p.prev") != F.col("p.term"))
    return pairs.select(F.col("p.term").alias("term"), first.alias("first"))


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and containing reviews per filtered word of the kept rows.

    One pass and one shuffle: every task pre-aggregates per term, so only
    vocabulary-sized partial counts move.
    """
    terms = word_terms(kept_tokens(spark, data_dir))
    return terms.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_occurrences"), F.count_if("first").alias("n_reviews")
    )


def sentiment_words(spark: SparkSession, data_dir: str, classes: tuple[str, str] = ("positive", "negative")) -> DataFrame:
    """Per filtered word, the reviews of either class that hold it and its smoothed log-odds for the first class.

    A word's log-odds compare the odds of meeting it in a review of each class,
    with half a review added to every count; above 0 it is typical of the first.
    """
    first, second = (F.col("sentiment") == c for c in classes)
    rows = corpus(spark, data_dir).where(F.col("review").isNotNull() & (first | second))
    totals = rows.agg(F.count_if(first), F.count_if(second)).first()
    words = with_tokens(rows).select("sentiment", F.explode_outer(F.array_distinct("filtered")).alias("term")).where("term is not null")
    names = [f"n_{c}" for c in classes]
    counts = words.groupBy("term").agg(F.count_if(first).alias(names[0]), F.count_if(second).alias(names[1]))
    odds = [(F.col(name) + 0.5) / (F.lit(total) - F.col(name) + 0.5) for name, total in zip(names, totals)]
    return counts.withColumn("log_odds", F.log(odds[0] / odds[1]))


def _occurrences(tokens: DataFrame) -> DataFrame:
    exploded = tokens.select(F.explode_outer("filtered").alias("term")).where(F.col("term").isNotNull())
    return exploded.groupBy("term").agg(F.count(F.lit(1)).alias("n_occurrences"))


def embedding_vocabulary(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Filtered words occurring at least ``min_count`` times in the kept rows."""
    counts = _occurrences(kept_tokens(spark, data_dir))
    return counts.where(F.col("n_occurrences") >= min_count)


def term_bucket_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct filtered word and its hashed bucket out of 250."""
    terms = _occurrences(kept_tokens(spark, data_dir)).select("term")
    return term_buckets(terms).select("term", "bucket")


def label_index_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """sentiment, n_rows and its class index (0 for the commonest class)."""
    kept = kept_reviews(corpus(spark, data_dir))
    labels = label_indexer().fit(kept).labelsArray[0]
    index = spark.createDataFrame(
        [(value, float(i)) for i, value in enumerate(labels)], "sentiment string, label double"
    )
    counts = profile.value_counts(kept, "sentiment")
    return counts.join(index, "sentiment").select("sentiment", "n_rows", "label")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept row with its numeric class index."""
    kept = kept_reviews(corpus(spark, data_dir)).select("review_id", "sentiment")
    return label_indexer().fit(kept).transform(kept)


def title_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: kept reviews, exactly positive and negative ones, and the positive share.

    One title can hold a large share of all rows; the grouped counts are
    pre-aggregated in every task, so that title costs no single task more
    than its share of the scan.
    """
    kept = kept_reviews(corpus(spark, data_dir))
    counts = kept.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("sentiment") == "positive").alias("n_positive"),
        F.count_if(F.col("sentiment") == "negative").alias("n_negative"),
    )
    return counts.withColumn("positive_pct", F.col("n_positive") / F.col("n_reviews") * 100)


def duplicate_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review texts found under more than one review_id, with row and id counts.

    Copies posted under other ids can land on both sides of a random split;
    this lists them.  Distinct ids are counted in two grouped steps by the
    text's digest, each pre-aggregated per task; only repeated texts are moved.
    """
    rows = corpus(spark, data_dir).where(F.col("review").isNotNull()).select("review_id", "review", F.sha2("review", 256).alias("digest"))
    pairs = rows.groupBy("digest", "review_id").agg(F.count(F.lit(1)).alias("n"))
    counts = pairs.groupBy("digest").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_review_ids"))
    repeated = rows.select("digest", "review").join(counts.where(F.col("n_review_ids") > 1), "digest")
    return repeated.groupBy("digest", "n_rows", "n_review_ids").agg(F.min("review").alias("review")).select("review", "n_rows", "n_review_ids")


# -- expected results as DuckDB SQL, which the tests compare with the queries above ----

_KEPT = "review IS NOT NULL AND sentiment IS NOT NULL"
# Java's '.' stops at these line ends; RE2's only at LF, so they are listed.
_STRIP_SQL = "regexp_replace(review, '<[^\\n\\r\\x{0085}\\x{2028}\\x{2029}]*/>', '', 'g')"
_CLEAN_SQL = (
    f"lower(regexp_replace(regexp_replace({_STRIP_SQL}, '[^A-Za-z ]+', '', 'g'), ' +', ' ', 'g'))"
)
_WORDS_SQL = f"list_filter(string_split_regex({_CLEAN_SQL}, '[^a-zA-Z0-9_]'), lambda t: t <> '')"
_STOP_LIST_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
_FILTERED_SQL = f"list_filter({_WORDS_SQL}, lambda t: NOT list_contains({_STOP_LIST_SQL}, lower(t)))"
# Kept rows with a row number (rows may repeat) and their filtered words.
KEPT_FILTERED_SQL = (
    f"SELECT row_number() OVER () AS rid, review_id, {_FILTERED_SQL} AS filtered FROM review_corpus WHERE {_KEPT}"
)

ROW_COUNTS_SQL = """
SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE review_id IS NOT NULL AND title_id IS NOT NULL AND review IS NOT NULL
                        AND sentiment IS NOT NULL AND written_at IS NOT NULL
                        AND uploaded_at IS NOT NULL AND source_file IS NOT NULL) AS rows_complete
FROM review_corpus
"""

NULL_PROFILE_SQL = """
WITH counts AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE review_id IS NULL) AS review_id,
         count(*) FILTER (WHERE title_id IS NULL) AS title_id,
         count(*) FILTER (WHERE review IS NULL) AS review,
         count(*) FILTER (WHERE sentiment IS NULL) AS sentiment,
         count(*) FILTER (WHERE written_at IS NULL) AS written_at,
         count(*) FILTER (WHERE uploaded_at IS NULL) AS uploaded_at,
         count(*) FILTER (WHERE source_file IS NULL) AS source_file
  FROM review_corpus)
SELECT column_name, null_count, null_count / n * 100 AS null_pct
FROM (UNPIVOT counts ON review_id, title_id, review, sentiment, written_at, uploaded_at, source_file
      INTO NAME column_name VALUE null_count)
WHERE null_count > 0
"""

DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM review_corpus
WHERE review_id IS NOT NULL AND title_id IS NOT NULL AND review IS NOT NULL AND sentiment IS NOT NULL
  AND written_at IS NOT NULL AND uploaded_at IS NOT NULL AND source_file IS NOT NULL
"""

ROWS_WITH_NULL_REVIEW_SQL = "SELECT * FROM review_corpus WHERE review IS NULL"

POSITIVE_CLASS_FILTER_SQL = "SELECT * FROM review_corpus WHERE sentiment = 'positive'"

CLASS_BALANCE_SQL = """
SELECT count(*) FILTER (WHERE sentiment = 'positive') AS n_positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS n_negative
FROM review_corpus
WHERE review_id IS NOT NULL AND review IS NOT NULL AND sentiment IS NOT NULL
"""

LABEL_DISTINCT_COUNT_SQL = f"SELECT count(DISTINCT sentiment) AS n_classes FROM review_corpus WHERE {_KEPT}"

STRIP_MARKUP_SQL = f"SELECT review_id, {_STRIP_SQL} AS stripped FROM review_corpus"

CLEAN_REVIEW_TEXT_SQL = f"SELECT review_id, {_CLEAN_SQL} AS clean FROM review_corpus"

TOKENIZE_REVIEWS_SQL = f"SELECT review_id, {_WORDS_SQL} AS words FROM review_corpus WHERE review IS NOT NULL"

REMOVE_STOP_WORDS_SQL = (
    f"SELECT review_id, {_FILTERED_SQL} AS filtered FROM review_corpus WHERE review IS NOT NULL"
)

TOKEN_COUNTS_SQL = f"""
SELECT review_id, len({_WORDS_SQL})::INTEGER AS n_words, len({_FILTERED_SQL})::INTEGER AS n_filtered
FROM review_corpus WHERE review IS NOT NULL
"""

WORD_FREQUENCIES_SQL = f"""
WITH kept AS (SELECT {_FILTERED_SQL} AS filtered FROM review_corpus WHERE {_KEPT}),
occ AS (SELECT term, count(*) AS n_occurrences FROM (SELECT unnest(filtered) AS term FROM kept) GROUP BY term),
rev AS (SELECT term, count(*) AS n_reviews
        FROM (SELECT unnest(list_distinct(filtered)) AS term FROM kept) GROUP BY term)
SELECT term, n_occurrences, n_reviews FROM occ JOIN rev USING (term)
"""

SENTIMENT_WORDS_SQL = f"""
WITH r AS (SELECT sentiment, {_FILTERED_SQL} AS filtered FROM review_corpus
           WHERE review IS NOT NULL AND sentiment IN ('positive', 'negative')),
t AS (SELECT count(*) FILTER (sentiment = 'positive') AS p, count(*) FILTER (sentiment = 'negative') AS n FROM r),
w AS (SELECT term, count(*) FILTER (sentiment = 'positive') AS n_positive, count(*) FILTER (sentiment = 'negative') AS n_negative
      FROM (SELECT sentiment, unnest(list_distinct(filtered)) AS term FROM r) GROUP BY term)
SELECT w.*, ln(((n_positive + 0.5) / (p - n_positive + 0.5)) / ((n_negative + 0.5) / (n - n_negative + 0.5))) AS log_odds
FROM w, t
"""

EMBEDDING_VOCABULARY_SQL = f"""
SELECT term, count(*) AS n_occurrences
FROM (SELECT unnest({_FILTERED_SQL}) AS term FROM review_corpus WHERE {_KEPT})
GROUP BY term HAVING count(*) >= 5
"""

LABEL_INDEX_MAPPING_SQL = f"""
SELECT sentiment, n_rows, (row_number() OVER (ORDER BY n_rows DESC, sentiment) - 1)::DOUBLE AS label
FROM (SELECT sentiment, count(*) AS n_rows FROM review_corpus WHERE {_KEPT} GROUP BY sentiment)
"""

INDEX_LABELS_SQL = f"""
WITH m AS ({LABEL_INDEX_MAPPING_SQL})
SELECT r.review_id, r.sentiment, m.label FROM review_corpus r JOIN m USING (sentiment)
WHERE r.review IS NOT NULL
"""

TITLE_SENTIMENT_SUMMARY_SQL = f"""
SELECT title_id, count(*) AS n_reviews,
       count(*) FILTER (WHERE sentiment = 'positive') AS n_positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS n_negative,
       count(*) FILTER (WHERE sentiment = 'positive') / count(*) * 100 AS positive_pct
FROM review_corpus WHERE {_KEPT} GROUP BY title_id
"""

DUPLICATE_REVIEW_TEXTS_SQL = """
SELECT review, count(*) AS n_rows, count(DISTINCT review_id) AS n_review_ids
FROM review_corpus WHERE review IS NOT NULL GROUP BY review HAVING count(DISTINCT review_id) > 1
"""

TERM_BUCKET_MAP_SQL = term_bucket_sql(
    f"SELECT DISTINCT unnest(filtered) AS term FROM ({KEPT_FILTERED_SQL})"
)
