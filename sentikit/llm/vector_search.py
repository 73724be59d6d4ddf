"""Nearest vectors by largest inner product, abandoning candidates early.

Vectors get one more dimension that makes all lengths equal, so the largest
inner product is the smallest distance.  They are rotated at random and dealt
to lists around centroids.  A query scans its nearest lists, a block of columns
at a time: after a rotation the distance over the first columns estimates the
whole one, and a hypothesis test drops candidates that are surely farther than
the best ones known.  Survivors are ranked by their exact inner product.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentikit.llm.frames import add_columns, saved

COLUMNS = 16
FOUND = "query long, vec_id long, score double"


@dataclass(frozen=True)
class Index:
    """Rotation, common length and centroids, fitted on a sample."""

    rotation: np.ndarray
    length: float
    centroids: np.ndarray

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the extra dimension that gives all of them the common length, rotated."""
        extra = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, extra]) @ self.rotation

    def place_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Queries of the common length, without the extra dimension, rotated."""
        lengths = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
        return np.column_stack([vectors * (self.length / lengths), np.zeros(len(vectors))]) @ self.rotation

    def nearest_lists(self, placed: np.ndarray, n: int) -> np.ndarray:
        distance = (self.centroids**2).sum(axis=1) - 2 * placed @ self.centroids.T
        return np.argsort(distance, axis=1, kind="stable")[:, :n]


def fit_index(sample: np.ndarray, length: float, n_lists: int, rounds: int = 10, seed: int = 11) -> Index:
    """A random rotation, and centroids by k-means over ``sample``."""
    random = np.random.default_rng(seed)
    size = sample.shape[1] + 1
    rotation = np.linalg.qr(random.standard_normal((size, size)))[0]
    index = Index(rotation, length, np.zeros((1, size)))
    placed = index.place(sample)
    centroids = placed[random.permutation(len(placed))[:n_lists]]
    for _ in range(rounds):
        nearest = Index(rotation, length, centroids).nearest_lists(placed, 1)[:, 0]
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.stack([np.bincount(nearest, column, len(centroids)) for column in placed.T], axis=1)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return Index(rotation, length, centroids)


def scan(queries: np.ndarray, vectors: np.ndarray, k: int, certainty: float = 2.1) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) that may be among the k nearest, by partial distances of placed vectors.

    The bound of each query is its k-th best whole distance to the first 4 k
    vectors.  ``certainty`` is the test's number of standard deviations.  Blocks
    are added for all pairs at once while many are left, then pair by pair.
    """
    size = vectors.shape[1]
    rounding = 1e-12 * (1 + (queries**2).sum(axis=1).max(initial=0))

    def distances(q: np.ndarray, v: np.ndarray) -> np.ndarray:
        return (q**2).sum(axis=1)[:, None] + (v**2).sum(axis=1) - 2 * q @ v.T

    def kth_best(whole: np.ndarray) -> np.ndarray:
        return np.partition(whole, k - 1, axis=1)[:, k - 1] if whole.shape[1] >= k else np.full(len(queries), np.inf)

    def near(partial: np.ndarray, seen: int, limit: np.ndarray) -> np.ndarray:
        slack = (1 + certainty / np.sqrt(seen)) ** 2 if seen < size else 1 + 1e-9
        return partial <= limit * slack * seen / size + rounding

    bound = kth_best(distances(queries, vectors[: 4 * k]))
    partial, at = np.zeros((len(queries), len(vectors))), 0
    left = np.ones(partial.shape, dtype=bool)
    while at < size and 16 * np.count_nonzero(left) > left.size:
        partial += distances(queries[:, at : at + COLUMNS], vectors[:, at : at + COLUMNS])
        at += COLUMNS
        left &= near(partial, min(at, size), bound[:, None])
    if at >= size:  # the distances are whole, so they give the final bound
        partial[~left] = np.inf
        left &= near(partial, size, kth_best(partial)[:, None])
    query, vector = np.nonzero(left)
    partial = partial[query, vector]
    for at in range(at, size, COLUMNS):
        partial = partial + ((queries[query, at : at + COLUMNS] - vectors[vector, at : at + COLUMNS]) ** 2).sum(axis=1)
        kept = near(partial, min(at + COLUMNS, size), bound[query])
        query, vector, partial = query[kept], vector[kept], partial[kept]
    return query, vector


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, embedding) rows whose vector is finite, not zero and of the most common length."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    finite = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = finite.where(F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    sizes = finite.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return finite.where(F.size("embedding") == (sizes["size"] if sizes else 0)).distinct()


def nearest_neighbours(
    vectors: DataFrame, is_query: str, k: int = 20, probe_share: float = 0.75, sample_rows: int = 20_000, group_rows: int = 2048
) -> DataFrame:
    """The ``k`` vectors of largest inner product for every row where ``is_query`` holds.

    ``vectors`` has vec_id and embedding.  Returns query_id, rank from 1, vec_id
    and score, nearest first and ties to the smaller vec_id; a query's own
    vec_id is no candidate.  Vectors that are null, zero, not finite or of
    another length than most take no part; repeated rows count once.

    ``probe_share`` of all lists is scanned for each query.  Vectors without
    clear clusters need most of them for a recall above 0.9; clustered ones few.
    Equal vectors are searched once, so a very common vector costs no more than
    a rare one.  Lists longer than ``group_rows`` are scanned in pieces.  Only
    the sample for centroids, at most ``sample_rows`` vectors, goes to the Spark driver.
    """
    usable = saved(usable_vectors(vectors), "vectors")
    same = Window.partitionBy("embedding").orderBy("vec_id")
    lowest = usable.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    distinct = lowest.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct = saved(distinct.withColumn("one", F.col("ids")[0]), "distinct-vectors")
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    n, longest = distinct.agg(F.count("*"), F.max(norm)).first()
    if not n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = distinct.orderBy(F.xxhash64("one"), "one").limit(sample_rows).select("embedding").collect()
    n_lists = max(1, min(round(n**0.5 / 2), len(sample) // 16))
    n_probe = math.ceil(probe_share * n_lists)
    shared = vectors.sparkSession.sparkContext.broadcast(fit_index(np.array([r[0] for r in sample]), float(longest) ** 0.5, n_lists))

    def lists(queries: bool):
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            x = np.array(batch.column("embedding").to_pylist())
            placed = shared.value.place_queries(x) if queries else shared.value.place(x)
            return [pa.array(shared.value.nearest_lists(placed, n_probe if queries else 1).tolist(), pa.list_(pa.int32()))]

        return lambda: compute

    fields = [T.StructField("lists", T.ArrayType(T.IntegerType()))]
    members = saved(add_columns(distinct, fields, lists(False)).withColumn("list", F.col("lists")[0]).drop("lists"), "vector-lists")
    asked = saved(usable.where(is_query).join(distinct.select("embedding", "one"), "embedding").select("vec_id", "one"), "vector-queries")
    probes = add_columns(distinct.join(asked.select("one").distinct(), "one", "left_semi"), fields, lists(True))
    probes = saved(probes.select("one", "embedding", F.explode("lists").alias("list")), "vector-probes")

    def pieces(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count("*") / group_rows).cast("int").alias(name))

    counts = F.broadcast(pieces(members, "member_parts").join(pieces(probes, "probe_parts"), "list"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one piece of its own kind, once for every piece of the other kind."""
        placed = rows.join(counts, "list").withColumn(own, F.pmod(F.xxhash64("one"), F.col(own)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    def search(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or members.empty:
            return pd.DataFrame({"query": [], "vec_id": [], "score": []})
        q, v = np.stack(queries["embedding"]), np.stack(members["embedding"])
        query, vector = scan(shared.value.place_queries(q), shared.value.place(v), k + 1)
        score = np.einsum("ij,ij->i", q[query], v[vector])
        best = pd.DataFrame({"query": queries["one"].to_numpy()[query], "vec_id": members["ids"].to_numpy()[vector], "score": score})
        best = best.sort_values(["query", "score"], ascending=[True, False], kind="stable")
        ties = best.groupby("query")["score"].rank(method="min", ascending=False) <= k + 1
        best = best[ties].explode("vec_id").sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
        return best.groupby("query").head(k + 1)

    keys = ["list", "member_parts", "probe_parts"]
    found = dealt(probes, "probe_parts", "member_parts").groupBy(keys).cogroup(dealt(members, "member_parts", "probe_parts").groupBy(keys)).applyInPandas(search, FOUND)
    order = [F.desc("score"), F.col("vec_id")]
    top = found.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("n") <= k + 1).drop("n")
    answers = asked.withColumnRenamed("vec_id", "query_id").join(top, asked["one"] == top["query"]).where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(*order))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
