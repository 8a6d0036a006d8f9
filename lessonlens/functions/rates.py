"""Percent rates as every report writes them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_rate(a: Column, b: Column) -> Column:
    """``a / b * 100`` in doubles, in that order, rounded half-up to 2 places.

    Null when ``b`` is 0 or null. Never capped at 100. Spark's ``round`` is
    half-up on the shortest decimal form of the double (``bround`` would be
    half-even, which the reports do not use).
    """
    return F.round(F.try_divide(a.cast("double"), b.cast("double")) * F.lit(100.0), 2)


def percent_rate_sql(a: str, b: str) -> str:
    """The same rate as a DuckDB expression, for the reference SQL of tests.

    DuckDB's ``round`` on a double can differ from half-up on the shortest
    decimal form, so the value goes through its text form first.
    """
    return (
        f"(CASE WHEN ({b}) IS NULL OR ({b}) = 0 THEN NULL ELSE "
        f"CAST(round(CAST(CAST(CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) * 100.0 AS VARCHAR) "
        f"AS DECIMAL(38, 20)), 2) AS DOUBLE) END)"
    )
