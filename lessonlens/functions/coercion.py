"""Defaults of the lesson data model: an absent number reads as zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def int0(name: str) -> Column:
    """Integer column with null read as 0, keeping the column name."""
    return F.coalesce(F.col(name), F.lit(0)).alias(name)


def dbl0(name: str) -> Column:
    """Double column with null read as 0.0, keeping the column name."""
    return F.coalesce(F.col(name), F.lit(0.0)).alias(name)
