"""Plan shapes that must hold at any scale.

No report or ingestion query may run Python per row, build a Cartesian
product, pull data into a single partition, or use a window without
partition keys; and the lesson tables' filters and columns must reach the
Parquet scan.
"""

import re

import pytest

from lessonlens.plans import ingest_queries
from lessonlens.plans.model import LessonMetrics, ReportOptions
from lessonlens.sources.tables import lesson_records
from tests.support import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "SinglePartition")

INGEST = ["typed_records", "envelope_unnest", "quarantined_lines", "unknown_table_census",
          "repeated_dump_lines", "lesson_split_check", "backfill_reports", "message_decode",
          "multi_queue_ingest", "keyed_development_append", "approx_roster_size",
          "focus_rate_quantiles"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def check(plan: str, name: str) -> None:
    for word in FORBIDDEN:
        assert word not in plan, (name, word)
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert m.group(1).strip(), (name, "window without partition keys")


@pytest.mark.parametrize("options", [ReportOptions(), ReportOptions(include_exams=True),
                                     ReportOptions(pick="latest", compare_last=True)])
def test_report_plans(spark, options):
    m = LessonMetrics(lesson_records(spark, data_dir("sf0.001")), options)
    for table, df in m.reports().items():
        check(physical(df), table)


@pytest.mark.parametrize("name", INGEST)
def test_ingest_plans(spark, name):
    check(physical(getattr(ingest_queries, name)(spark, data_dir("sf0.001"))), name)


def test_table_filter_and_columns_reach_the_scan(spark):
    plan = physical(LessonMetrics(lesson_records(spark, data_dir("sf0.001"))).roster)
    scan = plan[plan.index("FileScan"):]
    assert "EqualTo(table_name,tb_tech_student_login_record)" in scan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == [
        "course_id", "student_id", "student_name", "table_name"]
