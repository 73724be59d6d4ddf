"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over the words and word beginnings of a text is trained with a second loss: every
labelled text that names a group is paired with a copy in which the name is
swapped for another group's, its beginning included, and the squared change of its score is penalised.
Weights of group names then cannot soak up the labels of the texts they stand
in, so neutral mentions are not flagged.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentikit.llm.decontamination import words_of
from sentikit.llm.frames import add_columns, saved

# Names of groups by kind; a name is swapped for the others of its kind.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"), ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"), ("african", "european", "american", "mexican", "chinese", "indian", "arab"),
    ("immigrants", "refugees", "natives"), ("disabled", "deaf", "blind", "autistic"), ("old", "young"),
)
SWAPS = {t.encode(): [o.encode() for o in kind if o != t] for kind in IDENTITY_TERMS for t in kind}


STEM = 5


def beginnings(terms: Iterable[bytes]) -> set[bytes]:
    """The first letters of longer words among some terms, marked by a hyphen, which no word holds."""
    return {t[:STEM] + b"-" for t in terms if len(t) > STEM and not t.endswith(b"-")}


def distinct_terms(text: str | None) -> set[bytes]:
    """The text's distinct words, lower-cased, and the first letters of longer ones, which their inflections share."""
    words = set(words_of(text))
    return words | beginnings(words)


NAME_BEGINNINGS = beginnings(SWAPS)


def shared_beginnings(terms: set[bytes]) -> set[bytes]:
    """Beginnings of group names that other words of the text have too, such as that of europe and european."""
    return beginnings(terms - SWAPS.keys()) & NAME_BEGINNINGS


def counterfactuals(terms: set[bytes], shared: Iterable[bytes] = ()) -> list[set[bytes]]:
    """The text's terms with each group name in turn replaced by every other name of its kind.

    A name's beginning goes with it unless another word of the text has it.
    ``shared`` are such beginnings whose words ``terms`` may lack.
    """
    found = []
    for name in sorted(terms & SWAPS.keys()):
        others = terms - {name}
        rest = others - (beginnings([name]) - beginnings(others)).difference(shared)
        found += [rest | {other} | beginnings([other]) for other in SWAPS[name]]
    return found


class SparseRows:
    """Rows of feature numbers with values, for products with a weight vector and back."""

    def __init__(self, rows: list[dict[int, float]], width: int):
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.column = np.array([c for r in rows for c in r], dtype=np.int64)
        self.value = np.array([v for r in rows for v in r.values()], dtype=float)
        self.height, self.width = len(rows), width

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column] * self.value, self.height)

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, errors[self.row] * self.value, self.width)


def fit_word_weights(
    texts: list[set[bytes]],
    labels: np.ndarray,
    swap_penalty: float = 5.0,
    ridge: float = 0.1,
    steps: int = 300,
    shared: list[Iterable[bytes]] | None = None,
) -> tuple[float, dict[bytes, float]]:
    """Intercept and weight of each word, by gradient descent with momentum and per-word step sizes.

    Where ``texts`` hold only some of their terms, ``shared`` has the
    ``shared_beginnings`` of all terms of each text.
    Without texts of both labels there are no weights and the intercept is the
    log-odds of the smoothed share of label 1.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    intercept = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return intercept, {}
    number = {w: i for i, w in enumerate(sorted(set(SWAPS).union(*texts)))}

    def row(words: set[bytes]) -> dict[int, float]:
        return {number[w]: 1.0 for w in words}

    changes = []
    for words, kept in zip(texts, shared or [()] * len(texts)):
        for other in counterfactuals(words, kept):
            changes.append({**{number[w]: 1.0 for w in words - other}, **{number[w]: -1.0 for w in other - words if w in number}})
    x, swapped = SparseRows([row(t) for t in texts], len(number)), SparseRows(changes, len(number))
    weights, speed, bias_speed = np.zeros(len(number)), np.zeros(len(number)), 0.0
    scale = x.back(np.full(len(texts), 0.25)) + 2 * swap_penalty * np.bincount(swapped.column, minlength=len(number)) + ridge
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(intercept + x.times(weights)))) - labels
        slope = x.back(error) + swap_penalty * swapped.back(swapped.times(weights)) + ridge * weights
        speed = 0.9 * speed - 0.05 * slope / scale
        bias_speed = 0.9 * bias_speed - 0.05 * error.sum() / (0.25 * len(texts))
        weights, intercept = weights + speed, intercept + bias_speed
    return float(intercept), {w: float(weights[i]) for w, i in number.items() if weights[i]}


def telling_words(terms: DataFrame, min_texts: int, min_deviation: float) -> DataFrame:
    """Terms whose texts' labels differ from the average by ``min_deviation`` standard deviations or more.

    ``terms`` has row, toxic and the row's distinct terms.
    """
    total = terms.agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).first()
    share = ((total["toxic"] or 0) + 0.5) / (total["texts"] + 1)
    counts = terms.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("hits"))
    deviation = F.abs(F.col("hits") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share)))
    return counts.where((F.col("n") >= min_texts) & (deviation >= min_deviation)).select("term")


def score_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, min_texts: int = 3, min_deviation: float = 5.0
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic.

    ``labels`` has doc_id and toxic (0 or 1; other rows are passed over).  The
    model is fitted on at most ``max_rows`` labelled documents, those whose
    doc_id has the lowest hash.  Besides group names only words get a weight
    that ``min_texts`` of these documents hold and whose labels stand out by
    ``min_deviation`` standard deviations; only they go to the Spark driver.  A null or
    empty text gets the score of a text without known words.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)

    def terms_of_texts():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [distinct_terms(t) for t in batch.column("text").to_pylist()]
            return [pa.array([sorted(t) for t in sets], pa.list_(pa.binary())) for sets in (found, map(shared_beginnings, found))]

        return compute

    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    terms = add_columns(labelled, [T.StructField(c, T.ArrayType(T.BinaryType())) for c in ("terms", "shared")], terms_of_texts)
    terms = saved(terms.select(F.monotonically_increasing_id().alias("row"), "toxic", "terms", "shared"), "toxicity-terms")
    words = {bytes(r["term"]) for r in telling_words(terms, min_texts, min_deviation).toLocalIterator()} | SWAPS.keys()

    def known_terms():
        return lambda batch: [pa.array([[t for t in found if t in words] for found in batch.column("terms").to_pylist()], pa.list_(pa.binary()))]

    rows = add_columns(terms, [T.StructField("terms", T.ArrayType(T.BinaryType()))], known_terms).collect()
    rows.sort(key=lambda r: r["row"])
    texts, shared = ([{bytes(t) for t in r[c]} for r in rows] for c in ("terms", "shared"))
    model = fit_word_weights(texts, np.array([r["toxic"] for r in rows], dtype=float), shared=shared)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        intercept, weights = sent.value

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = batch.column("text").to_pylist()
            totals = np.array([intercept + sum(weights[w] for w in sorted(weights.keys() & distinct_terms(t))) for t in texts])
            return [pa.array(1 / (1 + np.exp(-np.clip(totals, -30, 30))), pa.float64())]

        return compute

    return add_columns(docs, [T.StructField("score", T.DoubleType())], make)
