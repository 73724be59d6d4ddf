from __future__ import annotations

import numpy as np

from sentikit.operators import skipgram
from sentikit.operators.features import fit_word2vec, word2vec


def made_up_texts(spark, n_words: int, n: int = 400):
    """Texts made up for the tests: 12 words each, dealt from ``n_words`` invented ones."""
    rows = [([f"w{(7 * i + i * j + j * j) % n_words}" for j in range(12)],) for i in range(n)]
    return spark.createDataFrame(rows, "filtered array<string>")


def vectors(model) -> dict[str, np.ndarray]:
    return {r["word"]: r["vector"].toArray() for r in model.getVectors().collect()}


def test_tasks_that_learn_at_the_same_time_do_not_disturb_each_other(spark):
    texts = made_up_texts(spark, 40).repartition(4).persist()
    fits = [vectors(fit_word2vec(texts, word2vec(vector_size=50, num_partitions=4).setMaxIter(3))) for _ in range(2)]
    assert len(fits[0]) == 40 and fits[0].keys() == fits[1].keys()
    assert all(np.allclose(fits[0][word], fits[1][word], atol=1e-6) for word in fits[0])


def test_vectors_stay_finite_where_a_few_words_fill_all_texts(spark):
    for n_words in (1, 2):
        found = vectors(fit_word2vec(made_up_texts(spark, n_words, 4_000), word2vec(vector_size=8, num_partitions=2).setMaxIter(5)))
        assert len(found) == n_words and all(np.isfinite(v).all() and np.linalg.norm(v) < 100 for v in found.values())


def test_null_texts_and_words_are_passed_over_and_settings_are_kept(spark):
    rows = [(["good", None, "film"],), (None,), ([],)] * 5 + [(["rare"],)]
    model = fit_word2vec(spark.createDataFrame(rows, "filtered array<string>"), word2vec(output="e", vector_size=4))
    assert vectors(model).keys() == {"good", "film"}
    assert (model.getVectorSize(), model.getMinCount(), model.getOutputCol()) == (4, 5, "e")


def test_neighbours_count_where_one_batch_ends_and_the_next_begins(spark, monkeypatch):
    monkeypatch.setattr(skipgram, "BATCH_WORDS", 1)
    # Texts made up for the test: "tea" and "coffee" stand beside the same word, "nail" beside another.
    texts = spark.createDataFrame([(t.split(),) for t in ("tea cup", "coffee cup", "nail wood", "screw wood")] * 200, "filtered array<string>")
    found = vectors(fit_word2vec(texts, word2vec(vector_size=10).setMaxIter(10)))
    tea, coffee, nail = (found[w] / np.linalg.norm(found[w]) for w in ("tea", "coffee", "nail"))
    assert tea @ coffee > 0.8 > tea @ nail
