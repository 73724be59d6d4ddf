"""Shared steps of the corpus operators: Arrow columns, saved tables, word splitting."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sentikit.session import run_dir

# str.split() also splits at these four control characters, which are not Unicode white space.
CONTROL_SEPARATORS = "\x1c\x1d\x1e\x1f"
NOT_WHITE_SPACE = regex.compile(r"\P{White_Space}+")


def share_code(spark: SparkSession) -> None:
    """Let Python workers import this package from where the session found it."""
    root = str(Path(__file__).resolve().parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop every column whose name equals one of ``names``, whatever its case."""
    taken = {n.lower() for n in names}
    return df.select([df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def put_aside(df: DataFrame, needed: list[str]) -> tuple[DataFrame, dict[str, str]]:
    """Rename all columns but the ``needed`` ones, so that steps may add columns of any name; also returns the names by new name."""
    names = {f"column {i} of the input": c for i, c in enumerate(df.columns) if c not in needed}
    renamed = {c: n for n, c in names.items()}
    return df.select([df[f"`{c}`"].alias(renamed.get(c, c)) for c in df.columns]), names


def put_back(df: DataFrame, columns: list[str], names: dict[str, str]) -> DataFrame:
    """The input's ``columns`` as they were before ``put_aside``, without what steps added."""
    renamed = {c: n for n, c in names.items()}
    return df.select([df[f"`{renamed.get(c, c)}`"].alias(c) for c in columns])


def slices(batch: pa.RecordBatch, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``max_bytes``; a longer row stands alone."""
    ends = np.zeros(batch.num_rows + 1)
    for column in batch.columns:
        kind = column.type
        if pa.types.is_string(kind) or pa.types.is_binary(kind) or pa.types.is_large_string(kind) or pa.types.is_large_binary(kind):
            ends[1:] += np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, side="right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


def release_memory() -> None:
    """Return freed memory to the system: Python workers live on after a task, and allocators keep what it used."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def add_columns(
    df: DataFrame,
    fields: list[T.StructField],
    make: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]],
    max_bytes: int = 4 << 20,
) -> DataFrame:
    """Append columns computed per slice of an Arrow batch.

    ``make`` is called once per task and returns the function applied to each
    batch, so caches live as long as the task.  An input column named like a
    new one is replaced.
    """
    share_code(df.sparkSession)
    kept = [c for c in df.columns if c.lower() not in {f.name.lower() for f in fields}]
    schema = T.StructType([df.schema[c] for c in kept] + fields)

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in (piece for whole in batches for piece in slices(whole, max_bytes)):
            columns = [batch.column(c) for c in kept] + compute(batch)
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from computed(batches)
        release_memory()

    return df.mapInArrow(run, schema)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the shared storage and read it from there."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_words(text: str) -> list[str]:
    """The runs of characters that are not Unicode white space."""
    if any(c in text for c in CONTROL_SEPARATORS):
        return NOT_WHITE_SPACE.findall(text)
    return text.split()
