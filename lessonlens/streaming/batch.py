"""Batch run of the eight reports over a records table, for backfills.

The same metrics as the streaming jobs, over a whole table at once: records
are staged by table name under the cluster's checkpoint folder, the shared
intermediates are persisted while the eight reports are written, and the
staged copy is removed when the run ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from lessonlens.plans.model import LessonMetrics, ReportOptions
from lessonlens.plans.staging import stage_records
from lessonlens.session import checkpoint_root
from lessonlens.streaming.jobs import write_reports


def _remove(spark, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def run_batch_reports(records: DataFrame, sink, options: ReportOptions | None = None,
                      batch_id: int = 0, stage: bool = True,
                      concurrent_writes: int = 8) -> list[str]:
    """Append the eight reports of ``records`` to ``sink``; returns the tables written."""
    spark = records.sparkSession
    staged_path = None
    if stage:
        staged_path = f"{checkpoint_root(spark)}/lessonlens-staged/{uuid.uuid4().hex}"
        records = stage_records(records, staged_path)
    metrics = LessonMetrics(records, options, persist=True)
    try:
        reports = metrics.reports()
        write_reports(reports, sink, batch_id, concurrent_writes)
        written = list(reports)
    finally:
        metrics.release()
        if staged_path is not None:
            _remove(spark, staged_path)
    return written
