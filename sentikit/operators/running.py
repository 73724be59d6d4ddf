"""Running totals within groups of any size.

A window over a group would send all of its rows to one task.  Here rows are
range-partitioned by group and order, totalled within their partition, and
lifted by what the group holds in the partitions before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentikit.session import run_dir

PART, ROW = "__part", "__row"


def running_totals(df: DataFrame, group: str, order: Sequence[str], sums: Sequence[str], maxima: Sequence[str] = ()) -> DataFrame:
    """``df`` with every column of ``sums`` and ``maxima`` replaced by its total over the group up to and including the row.

    Rows that are equal by ``order`` come in any sequence, so leave no such
    ties where they matter.  Null is a group of its own and sorts first.
    """
    spark, path = df.sparkSession, f"{run_dir(df.sparkSession, 'running-totals')}/ranges"
    ranged = df.withColumn(ROW, F.monotonically_increasing_id()).repartitionByRange(group, *order, ROW)
    ranged.withColumn(PART, F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path)

    totals = {c: F.sum for c in sums} | {c: F.max for c in maxima}
    parts = rows.groupBy(group, PART).agg(*[total(c).alias(c) for c, total in totals.items()])
    earlier = Window.partitionBy(group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    before = [total(c).over(earlier).alias(f"__before_{c}") for c, total in totals.items()]
    # Only the first group of a partition can have begun in an earlier one, so this has no more rows than partitions.
    continued = parts.select(F.col(group).alias("__group"), F.col(PART).alias("__in"), F.row_number().over(Window.partitionBy(group).orderBy(PART)).alias("__n"), *before)
    continued = continued.where("__n > 1").drop("__n")

    so_far = Window.partitionBy(PART, group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = rows.withColumns({c: total(c).over(so_far) for c, total in totals.items()})
    joined = within.join(F.broadcast(continued), (F.col(PART) == F.col("__in")) & F.col(group).eqNullSafe(F.col("__group")), "left")
    lifted = {c: F.coalesce(F.col(c) + F.col(f"__before_{c}"), c, f"__before_{c}") for c in sums}
    lifted |= {c: F.greatest(c, f"__before_{c}") for c in maxima}
    return joined.withColumns(lifted).select(*df.columns)
