"""Typing the text columns of a subscriber export.

The expressions are SQL text so the same parsing runs in a DataFrame query
and inside a saved model (``SQLTransformer``).  Values that do not read as
their type become null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_COLUMNS = ("age", "monthly_usage", "satisfaction", "monthly_charge")

INT_PATTERN = "^[+-]?[0-9]+$"
DECIMAL_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def trimmed_sql(column: str) -> str:
    """Leading and trailing white space removed; an empty result is null."""
    return f"nullif(regexp_replace(`{column}`, '^\\\\s+|\\\\s+$', ''), '')"


def int_sql(column: str) -> str:
    t = trimmed_sql(column)
    return f"CASE WHEN {t} RLIKE '{INT_PATTERN}' THEN try_cast({t} AS INT) END"


def double_sql(column: str) -> str:
    t = trimmed_sql(column)
    return f"CASE WHEN {t} RLIKE '{DECIMAL_PATTERN}' THEN try_cast({t} AS DOUBLE) END"


def churn_sql(column: str = "churn") -> str:
    t = trimmed_sql(column)
    return f"CASE WHEN {t} IN ('0', '1') THEN CAST({t} AS INT) END"


def parse_select_list(key: str = "subscriber_id") -> list[str]:
    """SELECT items typing every column of the export, plus ``valid``."""
    items = [f"`{key}`"]
    items += [f"{int_sql('age')} AS age", f"{int_sql('monthly_usage')} AS monthly_usage"]
    items += [f"{trimmed_sql('plan')} AS plan", f"{int_sql('satisfaction')} AS satisfaction"]
    items += [f"{trimmed_sql('contract_term')} AS contract_term"]
    items += [f"{double_sql('monthly_charge')} AS monthly_charge", f"{churn_sql()} AS churn"]
    return items


NEEDED_COLUMNS = ("age", "monthly_usage", "satisfaction", "monthly_charge", "plan", "contract_term")
VALID_SQL = " AND ".join(f"{c} IS NOT NULL" for c in NEEDED_COLUMNS)


def parse_churn(df: DataFrame, key: str = "subscriber_id") -> DataFrame:
    """Typed churn rows with ``valid`` true when every feature reads."""
    return df.selectExpr(*parse_select_list(key)).withColumn("valid", F.expr(VALID_SQL))


def parse_statement(key: str = "subscriber_id") -> str:
    """A SQLTransformer statement that types the export, ``valid`` included."""
    inner = "SELECT " + ", ".join(parse_select_list(key)) + " FROM __THIS__"
    return f"SELECT *, {VALID_SQL} AS valid FROM ({inner})"
