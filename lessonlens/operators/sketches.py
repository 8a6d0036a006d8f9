"""Approximate per-lesson statistics for very large lessons and many lessons.

Both are mergeable sketches (DataSketches HLL and Greenwald-Khanna quantiles):
each task summarises its share of a lesson and only the small sketches are
shuffled and merged, however large one lesson is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of the distinct-count sketch (Apache DataSketches HLL): 2^14 buckets,
# about 0.8% relative error once a lesson is large. Small cardinalities are
# kept as exact coupon lists, so ordinary rosters come out exact and their
# sketches stay a few hundred bytes.
ROSTER_LG_K = 14

# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_roster_size(roster: DataFrame, lg_k: int = ROSTER_LG_K) -> DataFrame:
    """Estimated distinct students who signed in per lesson (names ignored)."""
    sketch = F.hll_sketch_agg("student_id", lg_k)
    return (roster.groupBy("course_id").agg(sketch.alias("_sketch"))
            .select("course_id", F.hll_sketch_estimate("_sketch").cast("long").alias("students")))


def focus_rate_quantiles(student_focus: DataFrame,
                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact student count and approximate median and 90th percentile of focus."""
    rated = student_focus.filter(F.col("focus_rate").isNotNull())
    q = F.percentile_approx("focus_rate", [0.5, 0.9], accuracy)
    return (rated.groupBy("course_id")
            .agg(F.count(F.lit(1)).cast("int").alias("n"), q.alias("_q"))
            .select("course_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))
