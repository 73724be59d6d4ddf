"""Ranks over a whole table.

A window without a partition key would send every row to one task.  Here rows
are range-partitioned by the order, ranked within their partition, and lifted
by the number of rows in the partitions before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentikit.session import run_dir

PART, ROW, RANK = "__part", "__row", "__rank"


def ranked(df: DataFrame, order: Column, rank: str) -> DataFrame:
    """Add the exact rank (from 0) of every row by ``order``; equal rows are told apart at random, but fixed in the result.

    ``df`` must give the same rows in the same layout each time it is read, as
    a written table does.
    """
    spark, path = df.sparkSession, f"{run_dir(df.sparkSession, 'ranking')}/ranges"
    ranged = df.withColumn(ROW, F.monotonically_increasing_id()).repartitionByRange(order, ROW)
    ranged.withColumn(PART, F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    before, offsets = 0, []
    for part, n in sorted(tuple(r) for r in rows.groupBy(PART).count().collect()):  # a row for each partition
        offsets.append((part, before))
        before += n
    offsets = spark.createDataFrame(offsets, f"{PART} int, {RANK} long")
    within = F.row_number().over(Window.partitionBy(PART).orderBy(order, ROW)) - 1
    return rows.withColumn(rank, within).join(F.broadcast(offsets), PART).withColumn(rank, F.col(rank) + F.col(RANK)).drop(PART, ROW, RANK)


def ranked_groups(df: DataFrame, order: Column, n_groups: int, group: str) -> DataFrame:
    """Add ``group``, from 1 on: consecutive groups by ``order`` whose sizes differ by one row at most."""
    n_rows = df.count()
    number = F.floor(F.col("__position") * n_groups / F.lit(max(n_rows, 1))) + 1
    return ranked(df, order, "__position").withColumn(group, number.cast("int")).drop("__position")
