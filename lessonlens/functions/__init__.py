"""Scalar Column expressions shared by the metrics."""

from lessonlens.functions.coercion import int0, dbl0
from lessonlens.functions.matching import matching_mistakes
from lessonlens.functions.rates import percent_rate

__all__ = ["int0", "dbl0", "matching_mistakes", "percent_rate"]
