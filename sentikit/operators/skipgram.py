"""Skip-gram word vectors, learned by tasks that share no memory.

The tasks of an executor that fit Spark's own ``Word2Vec`` write to the same
arrays at the same time and slow each other down.  Here every task learns
from its part of the texts with vectors of its own, a batch of words at a
time, and the vectors of a word are then averaged over the tasks.  The result
is an ordinary ``Word2VecModel``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentikit.session import run_dir

# Words whose neighbours are learned in one step.
BATCH_WORDS = 100
# Each pair of neighbours weighs as much as one of these pairs with words drawn at random, which a batch shares.
RANDOM_PAIRS = 5
RANDOM_WORDS = 21
# A word that fills a batch moves by no more than this many times its mean gradient.
MAX_STEP = 1.0
PART_SCHEMA = "id int, n long, vector array<float>"
VECTOR_SCHEMA = "word string, vector array<float>"


def vocabulary(df: DataFrame, estimator: Word2Vec) -> pa.Array:
    """The words of ``df`` that are frequent enough for a vector, in a fixed order."""
    words = df.select(F.explode(estimator.getInputCol()).alias("word")).where("word is not null").groupBy("word").count()
    found = words.where(F.col("count") >= estimator.getMinCount()).select("word").toArrow()["word"].combine_chunks()
    return found.take(pc.array_sort_indices(found))


def _learner(words: Broadcast, estimator: Word2Vec) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The step that turns a task's texts into vectors of their words."""
    size, window, rounds = estimator.getVectorSize(), estimator.getWindowSize(), estimator.getMaxIter()
    first_step, longest, seed = estimator.getStepSize(), estimator.getMaxSentenceLength(), abs(estimator.getSeed())
    batch_words, random_pairs, random_words, max_step = BATCH_WORDS, RANDOM_PAIRS, RANDOM_WORDS, MAX_STEP

    def read(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        """Known words as numbers, and the number of the sentence that each stands in."""
        ids, texts, n_texts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            found = pc.index_in(pc.list_flatten(batch.column(0)), words.value)
            known = found.is_valid().to_numpy(zero_copy_only=False)
            ids.append(found.drop_null().to_numpy())
            texts.append(pc.list_parent_indices(batch.column(0)).to_numpy()[known] + n_texts)
            n_texts += batch.num_rows
        text = np.concatenate(texts)
        piece = (np.arange(len(text)) - np.searchsorted(text, text)) // longest
        return np.concatenate(ids), np.cumsum(np.diff(text, prepend=0).astype(bool) | np.diff(piece, prepend=0).astype(bool))

    def distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row sorted, where a new number begins in it, and the place of every entry among the row's distinct numbers."""
        order = np.argsort(rows, axis=1)
        ordered = np.take_along_axis(rows, order, 1)
        begins = np.diff(ordered, axis=1, prepend=-1) != 0
        place = np.empty_like(order)
        np.put_along_axis(place, order, np.cumsum(begins, axis=1) - 1, 1)
        return ordered, begins, place

    def batches_of(word: np.ndarray, sentence: np.ndarray, odds: np.ndarray, rng: np.random.Generator) -> Iterator[tuple]:
        """Of every batch: its distinct words, how often each has each other within its reach, and words drawn at random.

        Neighbours in the next batch count too, so the words that follow a batch belong to it as well.
        """
        n, width = len(word), batch_words + window
        word, sentence = np.pad(word, (0, width)), np.pad(sentence, (0, width), constant_values=-1)
        reach = rng.integers(1, window + 1, len(word), np.int8)
        starts = np.arange(0, n, batch_words)
        for at in range(0, len(starts), 100):  # a hundred batches are prepared together, which is quicker
            spots = starts[at : at + 100, None] + np.arange(width)
            words, begins, place = distinct(word[spots])
            drawn, drawn_begins, _ = distinct(np.searchsorted(odds, rng.random((len(spots), random_words)) * odds[-1], side="right"))
            text, far, left, pairs = sentence[spots], reach[spots], place[:, :batch_words], []
            for d in range(1, window + 1):
                right, together = place[:, d : d + batch_words], text[:, :batch_words] == text[:, d : d + batch_words]
                pairs.append(np.where(together & (far[:, :batch_words] >= d), left * width + right, width**2))
                pairs.append(np.where(together & (far[:, d : d + batch_words] >= d), right * width + left, width**2))
            pairs = np.concatenate(pairs, axis=1)  # the last number stands for no pair
            for i in range(len(spots)):
                here = words[i][begins[i]]
                near = np.bincount(pairs[i], minlength=width**2 + 1)[:-1].reshape(width, width)
                yield here, near[: len(here), : len(here)].astype(np.float32), drawn[i][drawn_begins[i]]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sentence = read(batches)
        own, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
        if not len(own):
            return
        # A word starts from the same vector in every task, so that their results can be averaged.
        # These are overlapping stretches of one random line: as good as unrelated, and quick to make.
        line = (np.random.default_rng(seed).random(len(words.value) + size, np.float32) - np.float32(0.5)) / size
        vectors, contexts = np.lib.stride_tricks.sliding_window_view(line, size)[own], np.zeros((len(own), size), np.float32)
        rng, odds = np.random.default_rng(seed), np.cumsum(counts**0.75)
        passes = chain.from_iterable(batches_of(place, sentence, odds, rng) for _ in range(rounds))
        n_batches = rounds * -(-len(ids) // batch_words)
        for done, (here, near, drawn) in enumerate(passes):
            step = first_step * max(1 - done / n_batches, 1e-4)
            n_out, n_in, each = near.sum(1, keepdims=True), near.sum(0)[:, None], np.float32(random_pairs / len(drawn))
            x, y, z = vectors[here], contexts[here], contexts[drawn]
            # Each pair's share of its gradient, by the logistic function.
            pull = near / (1 + np.exp(np.minimum(x @ y.T, 30)))
            push = -each * n_out / (1 + np.exp(np.minimum(-(x @ z.T), 30)))
            vectors[here] = x + np.minimum(step, max_step / np.maximum(n_out, 1)) * (pull @ y + push @ z)
            contexts[here] = y + np.minimum(step, max_step / np.maximum(n_in, 1)) * (pull.T @ x)
            contexts[drawn] += min(step, max_step / max(each * n_out.sum(), 1)) * (push.T @ x)
        for at in range(0, len(own), 5_000):
            rows = vectors[at : at + 5_000].astype(np.float32)
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * size, rows.ravel())
            yield pa.RecordBatch.from_arrays([pa.array(own[at : at + 5_000], pa.int32()), pa.array(counts[at : at + 5_000]), lists], ["id", "n", "vector"])

    return learn


def _averager(words: Broadcast, size: int) -> Callable[[pa.Table], pa.Table]:
    """The step that averages the vectors of each word, weighted by its occurrences."""

    def average(parts: pa.Table) -> pa.Table:
        ids, place = np.unique(parts["id"].to_numpy(), return_inverse=True)
        n, total, done = parts["n"].to_numpy(), np.zeros((len(ids), size)), 0
        for chunk in parts["vector"].chunks:
            rows = slice(done, done + len(chunk))
            np.add.at(total, place[rows], chunk.flatten().to_numpy().reshape(-1, size) * n[rows, None])
            done += len(chunk)
        means = (total / np.bincount(place, n)[:, None]).astype(np.float32)
        lists = pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * size, means.ravel())
        return pa.table({"word": words.value.take(pa.array(ids)), "vector": lists})

    return average


def _as_model(vectors: DataFrame, estimator: Word2Vec) -> Word2VecModel:
    """A ``Word2VecModel`` with the settings of ``estimator`` and the given word and vector rows."""
    spark, path = vectors.sparkSession, f"{run_dir(vectors.sparkSession, 'skipgram')}/model"
    # Spark makes models only by fitting: one of a single word is saved, and its table of vectors replaced.
    one_word = spark.createDataFrame([(["word"] * max(estimator.getMinCount(), 1),)], f"`{estimator.getInputCol()}` array<string>")
    estimator.copy({estimator.numPartitions: 1, estimator.maxIter: 1}).fit(one_word).save(path)
    vectors.write.mode("overwrite").parquet(f"{path}/data")
    return Word2VecModel.load(path)


def fit_skipgram(df: DataFrame, estimator: Word2Vec) -> Word2VecModel:
    """Word vectors with the settings of ``estimator``, whose number of partitions is that of the learning tasks.

    ``df`` is read twice.  An input without a frequent word is an error.
    """
    words = vocabulary(df, estimator)
    if not len(words):
        raise ValueError(f"no word occurs at least {estimator.getMinCount()} times; the word embedding cannot be fitted on this input")
    shared, n_tasks = df.sparkSession.sparkContext.broadcast(words), estimator.getNumPartitions()
    texts = df.select(estimator.getInputCol()).repartition(n_tasks, F.monotonically_increasing_id())
    parts = texts.mapInArrow(_learner(shared, estimator), PART_SCHEMA)
    vectors = parts.groupBy(F.pmod("id", F.lit(n_tasks))).applyInArrow(_averager(shared, estimator.getVectorSize()), VECTOR_SCHEMA)
    return _as_model(vectors, estimator)
