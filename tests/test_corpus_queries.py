"""Corpus queries against expected-result SQL, on the regular and the odd tables."""

import pytest

from sentikit.plans import corpus
from tests.compare import assert_same_rows

CASES = [
    (corpus.row_counts, corpus.ROW_COUNTS_SQL),
    (corpus.null_profile, corpus.NULL_PROFILE_SQL),
    (corpus.drop_incomplete_rows, corpus.DROP_INCOMPLETE_ROWS_SQL),
    (corpus.rows_with_null_column, corpus.ROWS_WITH_NULL_REVIEW_SQL),
    (corpus.class_filter, corpus.POSITIVE_CLASS_FILTER_SQL),
    (corpus.class_balance, corpus.CLASS_BALANCE_SQL),
    (corpus.label_distinct_count, corpus.LABEL_DISTINCT_COUNT_SQL),
    (corpus.strip_markup_query, corpus.STRIP_MARKUP_SQL),
    (corpus.clean_review_text, corpus.CLEAN_REVIEW_TEXT_SQL),
    (corpus.tokenize_reviews, corpus.TOKENIZE_REVIEWS_SQL),
    (corpus.remove_stop_words, corpus.REMOVE_STOP_WORDS_SQL),
    (corpus.token_counts, corpus.TOKEN_COUNTS_SQL),
    (corpus.word_frequencies, corpus.WORD_FREQUENCIES_SQL),
    (corpus.embedding_vocabulary, corpus.EMBEDDING_VOCABULARY_SQL),
    (corpus.label_index_mapping, corpus.LABEL_INDEX_MAPPING_SQL),
    (corpus.index_labels, corpus.INDEX_LABELS_SQL),
    (corpus.title_sentiment_summary, corpus.TITLE_SENTIMENT_SUMMARY_SQL),
    (corpus.duplicate_review_texts, corpus.DUPLICATE_REVIEW_TEXTS_SQL),
    (corpus.term_bucket_map, corpus.TERM_BUCKET_MAP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, query, sql, folder):
    data_dir = str(data_root / folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)
