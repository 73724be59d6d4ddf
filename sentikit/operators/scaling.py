"""Min-max scaling of array columns whose rows may differ in length.

The fit is one grouped aggregate over (position, value) pairs, pre-reduced in
every task, so its result has one row per position.  The bounds are
model-sized (one pair per position) and are applied as literal arrays inside
a ``transform`` expression, with no join and no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Bounds = list[tuple[float | None, float | None]]


def fit_bounds(df: DataFrame, array_col: str) -> Bounds:
    """Per position, the smallest and largest value that is neither null nor NaN."""
    values = df.select(F.posexplode_outer(F.col(array_col)).alias("pos", "x")).select(
        "pos", F.col("x").cast("double").alias("x")
    )
    values = values.where(F.col("x").isNotNull() & ~F.isnan("x"))
    stats = values.groupBy("pos").agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect()
    if not stats:
        return []
    width = max(r["pos"] for r in stats) + 1
    bounds: Bounds = [(None, None)] * width
    for r in stats:
        bounds[r["pos"]] = (r["lo"], r["hi"])
    return bounds


def scale_array(array_col: str | Column, bounds: Bounds) -> Column:
    """(x - lo) / (hi - lo) per position, 0.5 where hi = lo, unclipped.

    Null or NaN values, and positions without fitted bounds, give null.
    """
    col = F.col(array_col) if isinstance(array_col, str) else array_col
    lo = F.array(*[F.lit(b[0]).cast("double") for b in bounds]) if bounds else F.array().cast("array<double>")
    hi = F.array(*[F.lit(b[1]).cast("double") for b in bounds]) if bounds else F.array().cast("array<double>")
    width = len(bounds)

    def scale(x: Column, i: Column) -> Column:
        xd = x.cast("double")
        low = F.when(i < width, F.get(lo, i))
        high = F.when(i < width, F.get(hi, i))
        return (
            F.when(xd.isNull() | F.isnan(xd) | low.isNull(), F.lit(None).cast("double"))
            .when(high == low, F.lit(0.5))
            .otherwise((xd - low) / (high - low))
        )

    return F.transform(col, scale)
