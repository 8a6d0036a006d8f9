"""Typed readers for the lesson tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a data folder.
Schemas are declared, never inferred, so a reader fails fast on drift and
Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RECORDS_SCHEMA = (
    "table_name string, course_id string, student_id string, student_name string, "
    "answer string, right_answer string, correct_id string, perception_name string, "
    "subject_name string, payload string, exam_id string, "
    "process_no int, interact_no int, interact_type int, question_type int, "
    "question_no int, sub_question_no int, submit_type int, perception_value int, "
    "score double, teacher_score double, self_score double, "
    "create_time string, modify_time string, answer_time string"
)

DUMPS_SCHEMA = "line_id bigint, file_path string, line_no int, modified_at timestamp, line string"

NOTICES_SCHEMA = (
    "message_id bigint, queue string, exchange string, routing_key string, "
    "body binary, delivered_at timestamp"
)

DEVELOPMENT_SCHEMA = (
    "v_tid string, ui_student_id string, v_subject_name string, v_json string, "
    "dt_create_time string, dt_modify_time string"
)

SCHEMAS = {
    "lesson_records": RECORDS_SCHEMA,
    "lesson_dumps": DUMPS_SCHEMA,
    "dump_notices": NOTICES_SCHEMA,
    "development_history": DEVELOPMENT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one lesson table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def lesson_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lesson_records")


def lesson_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lesson_dumps")


def dump_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_notices")


def development_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "development_history")
