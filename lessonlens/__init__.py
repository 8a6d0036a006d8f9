"""lessonlens: classroom lesson analytics on Spark.

Lesson dumps (nested JSON, one envelope per line) are flattened into one typed
``records`` DataFrame; every metric and report is a pure DataFrame transform of
it, so the same code serves batch backfills and Structured Streaming jobs.

Layout:

* ``sources``   -- reading tables, dump lines and queue messages
* ``functions`` -- scalar Column expressions (rates, matching mistakes, days)
* ``operators`` -- engagement, grading and feedback metrics, audits, sketches
* ``plans``     -- the eight lesson reports wired together per input
* ``sinks``     -- report appends (JDBC or files), keyed merges, dead letters
* ``streaming`` -- the live, ungated and queue-fed jobs, intake control
"""

from lessonlens.plans.model import LessonMetrics, ReportOptions

__all__ = ["LessonMetrics", "ReportOptions"]
