"""Batch entry points over dump lines, queue messages and the report history.

Each function takes a session and the folder holding ``lesson_dumps``,
``dump_notices``, ``development_history`` and ``lesson_records``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.dates import day_partition
from lessonlens.operators import sketches
from lessonlens.plans.model import LessonMetrics
from lessonlens.plans.reports import personal_development
from lessonlens.session import shared_folder
from lessonlens.sinks.archive import LessonArchive
from lessonlens.sinks.reports import DEVELOPMENT_KEY, FileReportSink, rows_to_add
from lessonlens.sources import drift, dumps, messages
from lessonlens.sources.tables import (
    DEVELOPMENT_SCHEMA,
    development_history,
    dump_notices,
    lesson_dumps,
    lesson_records,
)
from lessonlens.streaming.backfill import run_backfill

GROWTH_REPORT = "tb_personal_development"


def valid_session_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.valid_session_filter(lesson_dumps(spark, data_dir)).select("line_id")


def envelope_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.envelope_unnest(lesson_dumps(spark, data_dir), keep=["line_id"])


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.flatten(lesson_dumps(spark, data_dir), keep=["line_id"]).records


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    gated = dumps.valid_session_filter(lesson_dumps(spark, data_dir))
    bad = dumps.flatten(gated, keep=["line_id"]).quarantined
    return bad.select("line_id", "file_path", day_partition(F.col("modified_at")).alias("day"))


def unknown_table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    blocks = dumps.envelope_unnest(lesson_dumps(spark, data_dir))
    return dumps.unknown_table_census(blocks)


def repeated_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.repeated_dump_lines(lesson_dumps(spark, data_dir))


def lesson_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.lesson_split_check(lesson_dumps(spark, data_dir))


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = messages.message_decode(dump_notices(spark, data_dir))
    return decoded.select("message_id", "text", "rejected")


def multi_queue_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.multi_queue_ingest(dump_notices(spark, data_dir)).select("message_id", "queue")


def _new_table(spark: SparkSession) -> FileReportSink:
    return FileReportSink(f"{shared_folder(spark)}/growth-records/{uuid.uuid4().hex}")


def _written(spark: SparkSession, batches: list[DataFrame]) -> DataFrame:
    """Append batches to a new growth-record report table under the checkpoint folder; read it."""
    sink = _new_table(spark)
    for number, batch in enumerate(batches):
        sink.append(GROWTH_REPORT, batch, number)
    return sink.read(spark, GROWTH_REPORT, DEVELOPMENT_SCHEMA).drop("batch_id")


def backfill_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived lines and append their growth records; the report table afterwards."""
    sink = _new_table(spark)
    run_backfill(lesson_dumps(spark, data_dir), sink, GROWTH_REPORT)
    return sink.read(spark, GROWTH_REPORT, DEVELOPMENT_SCHEMA).drop("batch_id")


def report_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The growth-record report table after a plain append of new records."""
    history = development_history(spark, data_dir)
    return _written(spark, [history, personal_development(lesson_records(spark, data_dir))])


def keyed_development_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The growth-record report table after appending the records with a new key."""
    history = development_history(spark, data_dir)
    new = rows_to_add(history, personal_development(lesson_records(spark, data_dir)), DEVELOPMENT_KEY)
    return _written(spark, [history, new]).select(
        "v_tid", "ui_student_id", "v_subject_name", "dt_create_time", "v_json", "dt_modify_time")


def approx_roster_size(spark: SparkSession, data_dir: str) -> DataFrame:
    m = LessonMetrics(lesson_records(spark, data_dir))
    return sketches.approx_roster_size(m.roster)


def focus_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    m = LessonMetrics(lesson_records(spark, data_dir))
    return sketches.focus_rate_quantiles(m.student_focus_rate)


def lesson_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all dump lines under the checkpoint folder; what the written archive holds."""
    archive = LessonArchive(f"{shared_folder(spark)}/lesson-archive/{uuid.uuid4().hex}",
                            keep=["line_id"])
    archive.add(lesson_dumps(spark, data_dir), "dumps")
    return archive.contents(spark)


def field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown fields and changed types in all dump lines, per table."""
    return drift.field_drift(lesson_dumps(spark, data_dir))
