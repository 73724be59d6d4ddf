"""Text quality by a generalised additive model with pairwise interactions.

Simple shape features of a text are cut into bins.  Boosting goes round the
features, each time adding a small tree's output to that feature's lookup
table, and then does the same for the pairs of features whose interaction
explains most of what is left.  A score is a sum of table entries, so it can be
read feature by feature and computed for whole batches at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentikit.llm.frames import add_columns

GROUPS = {
    "lower": "abcdefghijklmnopqrstuvwxyz", "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789",
    "sentence": ".,;:", "mark": "!?", "bar": "|", "quote": "'\"`", "bracket": "()[]{}<>", "symbol": "#$%&*+=@^~_/\\-",
}
FEATURES = ["log_bytes", "word_bytes", "line_bytes", "repeated_lines", "repeated_words", "compressed", "other_bytes", *GROUPS]


def text_features(text: str | None, compressor: zstandard.ZstdCompressor) -> list[float]:
    """Shares of character groups, lengths and repetition of the whole text; zeros for an empty one."""
    data = (text or "").encode()
    if not data:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    shares = [counts[list(chars.encode())].sum() / len(data) for chars in GROUPS.values()]
    return [
        np.log1p(len(data)), len(data) / (len(words) + 1), np.log1p(len(data) / len(lines)), 1 - len(set(lines)) / len(lines),
        1 - len(set(words)) / max(len(words), 1), len(compressor.compress(data)) / len(data), counts[128:].sum() / len(data), *shares,
    ]


def add_features(docs: DataFrame) -> DataFrame:
    """Add ``features``, one array of floats per document."""

    def make():
        compressor = zstandard.ZstdCompressor(level=1)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            return [pa.array([text_features(t, compressor) for t in batch.column("text").to_pylist()], pa.list_(pa.float64()))]

        return compute

    return add_columns(docs, [T.StructField("features", T.ArrayType(T.DoubleType()))], make)


def best_cut(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> tuple[float, np.ndarray]:
    """The best single cut along the first axis: gain and step for every bin."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    rest_g, rest_w = gradient.sum() - g, weight.sum() - w
    gains = g**2 / (w + smooth) + rest_g**2 / (rest_w + smooth)
    cut = int(np.argmax(gains))
    step = np.where(np.arange(len(gradient)) <= cut, g[cut] / (w[cut] + smooth), rest_g[cut] / (rest_w[cut] + smooth))
    return float(gains[cut]), step


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> tuple[float, np.ndarray]:
    """Step for every table entry: one cut for a feature; for a pair, a cut of one feature and then of the other."""
    if gradient.ndim == 1:
        return best_cut(gradient, weight, smooth)
    found = []
    for g, w, turned in ((gradient, weight, False), (gradient.T, weight.T, True)):
        for cut in range(1, len(g)):
            low = best_cut(g[:cut].sum(axis=0), w[:cut].sum(axis=0), smooth)
            high = best_cut(g[cut:].sum(axis=0), w[cut:].sum(axis=0), smooth)
            step = np.concatenate([np.tile(low[1], (cut, 1)), np.tile(high[1], (len(g) - cut, 1))])
            found.append((low[0] + high[0], step.T if turned else step))
    return max(found, key=lambda f: f[0])


@dataclass
class AdditiveModel:
    """Lookup tables of single features and of pairs, summed to a log-odds score."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    base: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of features."""
        fine, coarse = self.bins(x, self.edges), self.bins(x, self.coarse)
        total = self.base + sum(t[fine[:, i]] for i, t in enumerate(self.single))
        total = total + sum(t[coarse[:, i], coarse[:, j]] for (i, j), t in self.pairs.items())
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_additive_model(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, n_pairs: int = 8, smooth: float = 5.0) -> AdditiveModel:
    """Fit by cyclic boosting; without rows of both classes every score is the share of label 1."""
    quantiles = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    model = AdditiveModel(quantiles, [q[:: max(1, -(-len(q) // 7))] for q in quantiles])
    share = (y.sum() + 0.5) / (len(y) + 1)
    model.base = float(np.log(share / (1 - share)))
    model.single = [np.zeros(len(q) + 1) for q in quantiles]
    if len(np.unique(y)) < 2:
        return model
    fine, coarse = model.bins(x, model.edges), model.bins(x, model.coarse)
    total = np.full(len(y), model.base)

    def sums(index: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        size = int(np.prod(shape))
        return np.bincount(index, y - p, size).reshape(shape), np.bincount(index, p * (1 - p), size).reshape(shape)

    open_ = [i for i, t in enumerate(model.single) if len(t) > 1]
    for _ in range(rounds):
        for i in open_:
            _, step = shallow_tree(*sums(fine[:, i], model.single[i].shape), smooth)
            model.single[i] += rate * step
            total += rate * step[fine[:, i]]
    flat = {(i, j): coarse[:, i] * (len(model.coarse[j]) + 1) + coarse[:, j] for i, j in combinations(open_, 2)}
    shapes = {(i, j): (len(model.coarse[i]) + 1, len(model.coarse[j]) + 1) for i, j in flat}
    usable = [p for p in flat if min(shapes[p]) > 1]
    gains = {p: shallow_tree(*sums(flat[p], shapes[p]), smooth)[0] for p in usable}
    model.pairs = {p: np.zeros(shapes[p]) for p in sorted(usable, key=gains.get, reverse=True)[:n_pairs]}
    for _ in range(rounds // 3):
        for p, table in model.pairs.items():
            _, step = shallow_tree(*sums(flat[p], shapes[p]), smooth)
            table += rate * step
            total += rate * step.ravel()[flat[p]]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Add ``score``, the probability that a text has quality label 1, and its ``features``; columns of these names are replaced.

    ``labels`` has doc_id and quality (0 or 1; other rows are passed over).  The
    model is fitted on at most ``max_rows`` labelled documents, those whose
    doc_id has the lowest hash, repeated ones counted.  Null texts count as empty.  ``docs`` is read
    once for the sample and once for the scores.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    rows = add_features(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")).select("doc_id", "quality", "features")
    rows = sorted(rows.orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "features").limit(max_rows).collect())
    x = np.array([r["features"] for r in rows], dtype=float).reshape(-1, len(FEATURES))
    model = fit_additive_model(x, np.array([r["quality"] for r in rows], dtype=float))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            x = np.stack(batch.column("features").to_numpy(zero_copy_only=False))
            return [pa.array(shared.value.score(x), pa.float64())]

        return compute

    return add_columns(add_features(docs), [T.StructField("score", T.DoubleType())], make)
