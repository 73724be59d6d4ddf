"""Session helpers: the shared work folder and fresh run folders.

Jobs that write intermediate tables, models or stream checkpoints put them
under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir`` setting.  Only a local session without that setting
gets a private temporary folder, so tests run anywhere.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE_FOLDER = "sentikit"
# Rows that are worth a task of their own, and how many a task gets at most, where every row has a text to work on.
ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 25_000


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    When it is unset on a local master, a temporary folder is created and
    registered as the checkpoint folder.  On a cluster an unset value is an
    error, since a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="sentikit-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{PACKAGE_FOLDER}/runs/{job}/{uuid.uuid4().hex}"


def store_dir(spark: SparkSession, name: str) -> str:
    """A stable folder under the shared folder, for artifacts reused across runs."""
    return f"{shared_dir(spark)}/{PACKAGE_FOLDER}/store/{name}"


def in_threads(spark: SparkSession, work: Callable, items: Iterable, parallelism: int = 3) -> list:
    """``work`` of every item, in order, run as concurrent Spark jobs from up to ``parallelism`` threads.

    Every item gets a copy of the session's job properties of its own.  Spark
    notes the running query in them, so threads that share one copy clear
    each other's notes and fail now and then.
    """
    calls = [inheritable_thread_target(spark)(partial(work, item)) for item in items]
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(calls)))) as pool:
        return list(pool.map(lambda call: call(), calls))


def spread(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """``df`` dealt evenly to all cores, for steps that are costly per row; a small table stays as it is.

    A Parquet row group is read by one task, and one may hold a million
    reviews.  ``n_rows`` is about the number of rows; by default they are
    counted, which reads no column of a plain table.
    """
    n_rows = df.count() if n_rows is None else n_rows
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = max(min(n_rows // ROWS_PER_TASK, 2 * cores), n_rows // MAX_ROWS_PER_TASK)
    return df.repartition(tasks, F.monotonically_increasing_id()) if tasks > 1 else df


def saved_table(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet to a new folder and read from there.

    Later readers take only the columns and rows they need, and a lost executor
    costs a re-read.
    """
    folder = run_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where a result is reused by several jobs and also returned lazily:
    the lineage is cut, nothing stays pinned in executor memory, and a lost
    executor costs a re-read, not a recomputation.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)  # the checkpoint write reads this, not the source
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
