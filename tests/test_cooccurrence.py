"""Word vectors from neighbouring words, against the whole matrix in memory."""

import math
import random

import numpy as np
import pytest

from sentikit.operators import cooccurrence
from sentikit.operators.cooccurrence import context_strengths, cooccurrence_vectors


def made_up_texts(n_words, n_texts):
    """Texts in which words of nearby numbers stand together."""
    draw = random.Random(7)
    return [[f"w{(start + round(draw.gauss(0, 4))) % n_words}" for _ in range(draw.randint(0, 30))] + ["rare"] for start in draw.choices(range(n_words), k=n_texts)]


def strengths_by_hand(texts, terms, window=5):
    at, counts = {t: i for i, t in enumerate(terms)}, np.zeros((len(terms), len(terms)))
    for words in texts:
        known = [at[w] for w in words if w in at]
        for i, a in enumerate(known):
            for b in known[max(0, i - window) : i] + known[i + 1 : i + 1 + window]:
                counts[a, b] += 1
    alone = counts.sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        found = np.log(counts * counts.sum() / np.outer(alone, alone))
    return np.where(counts > 0, np.maximum(found, 0), 0)


@pytest.mark.parametrize("n_words,size,block_words", [(120, 20, 50), (12, 20, 2048)])
def test_vectors_come_near_the_best_possible(spark, monkeypatch, n_words, size, block_words):
    monkeypatch.setattr(cooccurrence, "BLOCK_WORDS", block_words)
    texts = [*made_up_texts(n_words, 600), ["w1"], []]
    terms = [f"w{i}" for i in range(n_words)] + ["lonely"]
    matrix = strengths_by_hand(texts, terms)
    df = spark.createDataFrame([(t,) for t in texts], "words array<string>").repartition(3)
    vocabulary = spark.createDataFrame([(t,) for t in terms], "term string")
    got = np.zeros_like(matrix)
    for r in context_strengths(df, vocabulary).collect():
        got[terms.index(r["a"]), terms.index(r["b"])] = r["strength"]
    assert np.allclose(got, matrix)

    found = {r["term"]: r["vector"] for r in cooccurrence_vectors(df, vocabulary, size).collect()}
    vectors = np.array([found[t] for t in terms])
    assert vectors.shape == (len(terms), size) and np.isfinite(vectors).all() and not vectors[-1].any()
    products = matrix @ matrix.T
    least = (np.sort(np.linalg.eigvalsh(products))[::-1][size:] ** 2).sum()
    assert ((vectors @ vectors.T - products) ** 2).sum() - least < 0.05 * (products**2).sum()


def test_nothing_to_learn(spark):
    texts = spark.createDataFrame([(["a"],), (None,)], "words array<string>")
    with pytest.raises(ValueError, match="frequent"):
        cooccurrence_vectors(texts, spark.createDataFrame([], "term string"), 4)
    assert [tuple(r) for r in cooccurrence_vectors(texts, spark.createDataFrame([("a",)], "term string"), 4).collect()] == [("a", [0.0] * 4)]


def test_pair_counts_are_not_grouped_again_for_each_direction(spark, capsys):
    texts = spark.createDataFrame([(["good", "good", "film"],), (["plot", "film"],)], "words array<string>")
    strengths = context_strengths(texts, spark.createDataFrame([("good",), ("film",), ("plot",)], "term string"))
    # Of the 8 counted places 2 are good beside itself; good has 4 in all, film 3 and plot 1.
    found = {(r.a, r.b): r.strength for r in strengths.collect()}
    assert math.isclose(found["film", "plot"], math.log(1 * 8 / (3 * 1))) and found["film", "plot"] == found["plot", "film"]
    strengths.explain()
    assert "hashpartitioning(a" not in capsys.readouterr().out
