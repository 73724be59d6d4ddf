"""Cleaning, tokens, hashing, TF-IDF, embeddings and scaling on small built rows."""

import math
import time

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from sentikit.functions.text import ENGLISH_STOP_WORDS, clean_text, strip_markup, truncated_text
from sentikit.operators.featurize import feature_set, fit_featurizers, tokens_frame
from sentikit.operators.features import (
    as_array,
    fit_word2vec,
    hashing_tf,
    idf,
    idf_table,
    kept_reviews,
    term_buckets,
    text_stages,
    with_tokens,
    word2vec,
    word2vec_model_bytes,
)
from sentikit.operators.scaling import fit_bounds, scale_array

CLEANING = [
    ("One.<br />Two.<br />Three", "onethree"),
    ("<b>Bold</b> move", "bboldb move"),
    ("Don't stop, 10/10!", "dont stop "),
    ("line\nbreak", "linebreak"),
    ("Café ótimo", "caf timo"),
    ("123 !!!", " "),
]


def five_reviews(spark):
    rows = [
        (1, "Good film, GOOD!", "positive"),
        (2, "A bad film.", "negative"),
        (3, "The film", "positive"),
        (4, None, "negative"),
        (5, "No label", None),
    ]
    return spark.createDataFrame(rows, "review_id long, review string, sentiment string")


def test_cleaning_examples(spark):
    df = spark.createDataFrame(CLEANING + [(None, None)], "text string, want string")
    got = df.select(clean_text("text").alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)


def test_cleaning_keeps_letters_and_spaces_of_all_characters(spark):
    codes = spark.range(0x110000).where("id < 55296 or id > 57343")  # all but halves of surrogate pairs
    chars = codes.select(F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32").alias("c"))
    kept = chars.where(clean_text(F.concat(F.lit("A"), "c", "c", F.lit("z"))) != "az").select("c").collect()
    assert sorted(r.c for r in kept) == sorted(" ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


def test_cleaning_takes_no_more_than_a_few_plain_passes_over_the_text(spark):
    text = F.repeat(F.concat(F.lit("Well, it's a film (of 1999) that I'd see again. "), "id"), 25)
    texts = spark.range(0, 20_000, 1, 4).select(text.alias("text"))

    def seconds(column) -> float:
        start = time.perf_counter()
        texts.select(F.sum(F.length(column))).collect()
        return time.perf_counter() - start

    plain = F.regexp_replace("text", r"[\x00-\x1F!-@\[-`{-\x{10FFFF}]+", "")
    times = [(seconds(clean_text("text")), seconds(plain)) for _ in range(4)]
    assert min(t for t, _ in times) < 4 * min(t for _, t in times), times


def test_cleaning_is_idempotent(spark, sf001):
    df = spark.read.parquet(f"{sf001}/review_corpus.parquet")
    once = df.select(clean_text("review").alias("c"))
    assert once.where(F.col("c") != clean_text("c")).count() == 0


def test_strip_markup_stays_on_its_line(spark):
    rows = [
        ("a<b/>c\nd<e/>f", "ac\ndf"),
        ("<i>x</i>", "<i>x</i>"),
        ("a<b\n/>c", "a<b\n/>c"),
        ("x<y\u2028z/>", "x<y\u2028z/>"),
        ("x<y z/>", "x"),
        ("a<b\r/>c<d/>", "a<b\r/>c"),
    ]
    df = spark.createDataFrame(rows, "t string, want string")
    pairs = [(r.got, r.want) for r in df.select(strip_markup("t").alias("got"), "want").collect()]
    assert [g for g, _ in pairs] == [w for _, w in pairs]


def test_stop_words_are_sparks_default_list():
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


def test_expression_tokens_equal_ml_stages(spark, odd):
    df = spark.read.parquet(f"{odd}/review_corpus.parquet").where(F.col("review").isNotNull())
    expr = with_tokens(df).select("review_id", "review", "words", "filtered")
    staged = df
    for stage in text_stages():
        staged = stage.transform(staged)
    joined = expr.select("review", "words", "filtered").exceptAll(staged.select("review", "words", "filtered"))
    assert joined.count() == 0


def test_five_review_golden(spark):
    kept = kept_reviews(five_reviews(spark))
    tokens = tokens_frame(with_tokens(kept))
    assert {r.review_id: r.filtered for r in tokens.collect()} == {1: ["good", "film", "good"], 2: ["bad", "film"], 3: ["film"]}
    fitted = fit_featurizers(tokens, ("hashed_tf", "tfidf"))
    tf = {r.review_id: r.features.toArray() for r in feature_set(tokens, "hashed_tf", fitted).collect()}
    assert tf[1][3] == 1 and tf[1][168] == 2 and tf[2][206] == 1 and tf[3][3] == 1
    tfidf = {r.review_id: r.features for r in feature_set(tokens, "tfidf", fitted).collect()}
    assert tfidf[1][3] == 0 and math.isclose(tfidf[1][168], 1.386294, rel_tol=1e-6)
    assert math.isclose(tfidf[2][206], 0.693147, rel_tol=1e-6)
    labels = {r.review_id: r.label for r in feature_set(tokens, "tfidf", fitted).collect()}
    assert labels == {1: 0.0, 2: 1.0, 3: 0.0}


def test_idf_table_formula(spark, sf001):
    tokens = with_tokens(kept_reviews(spark.read.parquet(f"{sf001}/review_corpus.parquet")))
    counts = hashing_tf().transform(tokens)
    n = counts.count()
    table = idf_table(spark, idf().fit(counts)).collect()
    assert len(table) == 250
    for r in table:
        assert math.isclose(r.idf, math.log((n + 1) / (r.doc_freq + 1)), rel_tol=1e-12)


def test_term_buckets_examples(spark):
    terms = spark.createDataFrame([("film",), ("good",), ("bad",)], "term string")
    assert {r.term: r.bucket for r in term_buckets(terms).collect()} == {"film": 3, "good": 168, "bad": 206}


def test_hashed_counts_sum_to_filtered_length(spark, odd):
    tokens = with_tokens(kept_reviews(spark.read.parquet(f"{odd}/review_corpus.parquet")))
    counts = hashing_tf().transform(tokens).select(
        F.size("filtered").alias("n"), F.aggregate(as_array("rawfeatures"), F.lit(0.0), lambda a, x: a + x).alias("s")
    )
    assert counts.where(F.col("n") != F.col("s")).count() == 0


def test_document_embedding_averages_over_all_words(spark):
    # Made-up sentences: "alpha" occurs often enough to get a vector, "zzz" does not.
    rows = [(i, ["alpha", "beta", "alpha", "beta", "gamma"]) for i in range(6)] + [(99, ["alpha", "zzz"]), (100, [])]
    df = spark.createDataFrame(rows, "review_id long, filtered array<string>")
    model = fit_word2vec(df, word2vec("filtered", "embedding", vector_size=8))
    vectors = {r.word: r.vector.toArray() for r in model.getVectors().collect()}
    out = {r.review_id: r.embedding.toArray() for r in model.transform(df).collect()}
    assert all(math.isclose(a, b / 2, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(out[99], vectors["alpha"]))
    assert all(v == 0 for v in out[100])


def test_word2vec_fails_clearly_without_vocabulary(spark):
    df = spark.createDataFrame([(["once"],)], "filtered array<string>")
    with pytest.raises(ValueError, match="at least 5 times"):
        fit_word2vec(df, word2vec("filtered", "embedding", vector_size=4))


def test_array_minmax_examples(spark):
    fit = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],)], "e array<double>")
    bounds = fit_bounds(fit, "e")
    rows = [([1.0, 5.0],), ([3.0, 5.0],), ([5.0, 9.0],), (None,), ([float("nan"), None, 2.0],), ([],)]
    new = spark.createDataFrame(rows, "e array<double>")
    got = [r.s for r in new.select(scale_array("e", bounds).alias("s")).collect()]
    assert got[:3] == [[0.0, 0.5], [1.0, 0.5], [2.0, 0.5]]
    assert got[3] is None
    assert got[4] == [None, None, None]
    assert got[5] == []


def test_truncated_text_examples(spark):
    df = spark.createDataFrame([(66.66666666666667,), (100.0,), (5.555555555555555,), (75.0,)], "x double")
    assert [r.t for r in df.select(truncated_text("x").alias("t")).collect()] == ["66.66", "100.0", "5.555", "75.0"]


def test_word2vec_refuses_a_model_over_budget(spark):
    # Made-up sentences: ten words, each repeated enough to enter the vocabulary.
    df = spark.createDataFrame([([f"w{i}" for i in range(10)] * 5,)], "filtered array<string>")
    estimator = word2vec("filtered", "embedding", vector_size=8)
    assert word2vec_model_bytes(df, estimator) == 10 * 8 * 4 * 2
    with pytest.raises(ValueError, match="exceeds the budget"):
        fit_word2vec(df, estimator, max_model_bytes=100)
    assert fit_word2vec(df, estimator, max_model_bytes=10_000).getVectors().count() == 10
