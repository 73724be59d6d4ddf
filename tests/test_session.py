"""Session helpers: cutting lineage and run folders."""

import contextlib
import io
import threading

from pyspark.sql import functions as F

from sentikit.session import in_threads, materialize, run_dir, shared_dir, spread


def test_materialize_cuts_lineage(spark):
    df = spark.range(0, 100).selectExpr("id", "id * 2 AS twice").where("id % 3 = 0")
    out = materialize(df)
    assert sorted(out.collect()) == sorted(df.collect())
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        out.explain()
    assert "Range" not in buf.getvalue() and "Range" in _plan(df)


def test_run_folders_are_fresh_and_shared(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark))


def test_threads_do_not_share_job_properties(spark):
    both_set = threading.Barrier(2, timeout=60)

    def work(name: str) -> str:
        spark.sparkContext.setLocalProperty("sentikit.test", name)
        both_set.wait()
        return spark.sparkContext.getLocalProperty("sentikit.test")

    assert in_threads(spark, work, ["a", "b"], parallelism=2) == ["a", "b"]


def test_rows_of_one_task_are_dealt_to_all_cores(spark):
    rows = spark.range(0, 20_000, 1, 1)
    sizes = [r["count"] for r in spread(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and len(sizes) == 2 * spark.sparkContext.defaultParallelism
    assert max(sizes) < 1.2 * min(sizes)
    assert spread(rows.limit(100)).rdd.getNumPartitions() == 1


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()
