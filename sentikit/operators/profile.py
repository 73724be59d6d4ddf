"""Input health: row counts, null profiles, complete rows and class counts.

Each profile is a single aggregate over one scan.  Partial aggregation runs in
every task, so a hot value or a huge table costs one pass and a tiny shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = "__rows"


def _all_present(columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns], F.lit(True))


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column with at least one null: (column_name, null_count, null_pct).

    ``null_pct`` is ``null_count / rows * 100`` over all rows, unrounded.  An
    empty table, or one without nulls, gives no rows.
    """
    columns = list(columns or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias(ROWS),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in columns],
    )
    long_form = counts.unpivot(ROWS, columns, "column_name", "null_count")
    return long_form.where(F.col("null_count") > 0).select(
        "column_name",
        "null_count",
        (F.try_divide(F.col("null_count"), F.col(ROWS)) * 100).alias("null_pct"),
    )


def row_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: rows_read and rows_complete (no null in ``columns``, default all)."""
    columns = list(columns or df.columns)
    return df.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(_all_present(columns)).alias("rows_complete"),
    )


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no null in ``columns`` (default: every column); only null is missing."""
    return df.where(_all_present(list(columns or df.columns)))


def rows_with_null(df: DataFrame, column: str = "review") -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.where(F.col(column).isNull())


def class_filter(df: DataFrame, value: str = "positive", column: str = "sentiment") -> DataFrame:
    """Rows whose class equals ``value`` exactly (case, spaces and accents matter)."""
    return df.where(F.col(column) == F.lit(value))


def class_balance(
    df: DataFrame, column: str = "sentiment", classes: tuple[str, ...] = ("positive", "negative")
) -> DataFrame:
    """One row with ``n_<class>`` per named class; other values are not counted."""
    return df.agg(*[F.count_if(F.col(column) == F.lit(c)).alias(f"n_{c}") for c in classes])


def distinct_count(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Exact number of distinct non-null values of ``column``."""
    return df.agg(F.count_distinct(F.col(column)).alias(alias))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value, null included as a value of its own."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
