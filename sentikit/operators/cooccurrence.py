"""Word vectors from co-occurrence counts, with every word's vector kept in a table.

Words are described by how much more often than by chance they stand near
each other word.  That symmetric matrix is factorised by randomised subspace
iteration: it is multiplied a few times with a narrow table of vectors, block
by block, and only matrices as wide as the vectors reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentikit.operators.features import as_array
from sentikit.session import run_dir

# Columns beyond the wanted ones, and multiplications before the last; both sharpen the result.
EXTRA_COLUMNS = 20
ITERATIONS = 2
# Words in a block of the matrix: a full block takes 32 MB.
BLOCK_WORDS = 2048


def _saved(df: DataFrame) -> DataFrame:
    path = f"{run_dir(df.sparkSession, 'word-vectors')}/part"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def context_strengths(texts: DataFrame, vocabulary: DataFrame, window: int = 5) -> DataFrame:
    """a, b and strength above 0 of all word pairs that stand near each other more often than by chance.

    ``texts`` has words, ``vocabulary`` has term; other words are taken out
    before distances are counted.  The strength is the logarithm of a pair's
    count over the one expected from the words' own counts.
    """
    places = texts.select("words", F.monotonically_increasing_id().alias("text")).select("text", F.posexplode_outer("words").alias("place", "term"))
    known = places.join(vocabulary.select("term"), "term")
    words = known.groupBy("text").agg(F.array_sort(F.collect_list(F.struct("place", "term")))["term"].alias("w"))

    def apart(distance: Column) -> Column:
        n = F.greatest(F.size("w") - distance, F.lit(0))
        return F.zip_with(F.slice("w", 1, n), F.slice("w", distance + 1, n), lambda x, y: F.named_struct(F.lit("a"), F.least(x, y), F.lit("b"), F.greatest(x, y)))

    pairs = words.select(F.explode(F.flatten(F.array(*[apart(F.lit(d)) for d in range(1, window + 1)]))).alias("p"))
    counts = _saved(pairs.groupBy("p.a", "p.b").count())
    # Both directions count, also for a word near itself; every pair has one row, so nothing needs to be grouped again.
    forth = counts.select("a", "b", (F.col("count") * F.when(F.col("a") == F.col("b"), 2).otherwise(1)).alias("n"))
    both = forth.unionByName(forth.where("a != b").select(F.col("b").alias("a"), F.col("a").alias("b"), "n"))
    totals = _saved(both.groupBy("a").agg(F.sum("n").alias("n_a")))
    total = totals.agg(F.sum("n_a")).first()[0] or 0
    found = both.join(totals, "a").join(totals.select(F.col("a").alias("b"), F.col("n_a").alias("n_b")), "b")
    strength = F.log(F.col("n") / F.col("n_a") * total / F.col("n_b"))
    return found.select("a", "b", strength.alias("strength")).where("strength > 0")


def _row_reader() -> Callable[[pa.ChunkedArray | pa.Array], np.ndarray]:
    """Makes the step that turns a column of equally long lists into a matrix; tasks get its code with their own."""

    def rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
        whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), -1)

    return rows


def _block(term: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(n_blocks)).cast("int")


def _multiplied(strengths: DataFrame, vectors: DataFrame, n_blocks: int) -> DataFrame:
    """The matrix times a table of vectors: per word a, the sum of all b's vectors by strength.

    Words fall into blocks, and a task multiplies the entries between two of them.
    """
    as_rows = _row_reader()

    def multiply(entries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not entries.num_rows:
            return pa.Table.from_pydict({"term": [], "vector": []}, pa.schema([("term", pa.string()), ("vector", pa.list_(pa.float64()))]))
        words = entries["a"].combine_chunks().dictionary_encode()
        columns = pc.index_in(entries["b"], vectors["term"].combine_chunks()).to_numpy()
        matrix = np.zeros((len(words.dictionary), vectors.num_rows))
        matrix[words.indices.to_numpy(), columns] = entries["strength"].to_numpy()
        return pa.table({"term": words.dictionary, "vector": pa.array(list(matrix @ as_rows(vectors["vector"])), pa.list_(pa.float64()))})

    every = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block_a")
    copies = vectors.select("term", "vector", _block("term", n_blocks).alias("block_b"), every)
    keys = ("block_a", "block_b")
    parts = strengths.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInArrow(multiply, "term string, vector array<double>")
    total = parts.groupBy("term").agg(Summarizer.sum(array_to_vector("vector")).alias("v"))
    return _saved(total.select("term", as_array("v").alias("vector")))


def _products(vectors: DataFrame, width: int) -> np.ndarray:
    """Inner products of the columns of a table of vectors."""
    as_rows = _row_reader()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                rows = as_rows(batch.column(0))
                total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(width), pa.int32()), "products": list(total)})

    parts = vectors.select("vector").mapInArrow(add, "i int, products array<double>")
    sums = parts.groupBy("i").agg(as_array(Summarizer.sum(array_to_vector("products"))).alias("sums")).collect()
    return np.array([r["sums"] for r in sorted(sums)])


def _turned(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Every vector times a small matrix."""
    as_rows = _row_reader()

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(as_rows(batch.column(1)) @ matrix), pa.list_(pa.float64()))], ["term", "vector"])

    return vectors.select("term", "vector").mapInArrow(turn, "term string, vector array<double>")


def factorise(strengths: DataFrame, size: int) -> DataFrame:
    """term and vector of ``size`` numbers, whose inner products approximate those of the matrix's rows.

    ``strengths`` holds the entries above 0 of a symmetric matrix: a, b, strength.
    """
    width = size + EXTRA_COLUMNS
    words = strengths.select(F.col("a").alias("term")).distinct()
    n_blocks = -(-words.count() // BLOCK_WORDS)
    # Every multiplication needs the entries by block, so they are moved there once.
    n_parts = int(strengths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    strengths = strengths.withColumns({"block_a": _block("a", n_blocks), "block_b": _block("b", n_blocks)})
    strengths = strengths.repartition(n_parts, "block_a", "block_b").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vectors = _factors(strengths, words, width, n_blocks)
    finally:
        strengths.unpersist()
    _, axes = np.linalg.eigh(_products(vectors, width))
    return _turned(vectors, axes[:, ::-1][:, :size])


def _factors(strengths: DataFrame, words: DataFrame, width: int, n_blocks: int) -> DataFrame:
    """term and vector: the matrix times ``width`` directions in which it is strong."""
    signs = F.transform(F.sequence(F.lit(1), F.lit(width)), lambda i: F.when(F.xxhash64("term", i) < 0, -1.0).otherwise(1.0))
    vectors = _multiplied(strengths, words.withColumn("vector", signs), n_blocks)
    for _ in range(ITERATIONS):
        values, axes = np.linalg.eigh(_products(vectors, width))
        # Columns of length 1 at right angles; directions that hold nothing become 0.
        held = values > values.max(initial=0) * 1e-12
        lengths = np.divide(1, np.sqrt(np.abs(values)), out=np.zeros(width), where=held)
        vectors = _multiplied(strengths, _turned(vectors, axes * lengths), n_blocks)
    return vectors


def cooccurrence_vectors(texts: DataFrame, vocabulary: DataFrame, size: int, window: int = 5) -> DataFrame:
    """term and vector of every word of ``vocabulary``, learned from ``texts`` (words); all 0 for a word without strong neighbours.

    An empty vocabulary is an error.
    """
    vocabulary = _saved(vocabulary.select("term"))
    if vocabulary.isEmpty():
        raise ValueError("no word is frequent enough; word vectors cannot be learned from this input")
    strengths = _saved(context_strengths(texts, vocabulary, window))
    zeros = F.array_repeat(F.lit(0.0), size)
    if strengths.isEmpty():
        return vocabulary.select("term", zeros.alias("vector"))
    found = vocabulary.join(factorise(strengths, size), "term", "left")
    return found.select("term", F.coalesce("vector", zeros).alias("vector"))
