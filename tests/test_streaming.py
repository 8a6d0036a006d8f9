"""Streaming jobs end to end on small made-up dump files."""

import os


from lessonlens.plans.model import LessonMetrics
from lessonlens.plans.reports import CLASS_SUMMARY_COLUMNS
from tests.golden import  golden_records

TEACH_SCHEMA = ", ".join(f"{n} {t}" for n, t in CLASS_SUMMARY_COLUMNS)


def other_lesson():
    """A second made-up lesson: one sign-in and one growth record."""
    return [{"table_name": "tb_tech_student_login_record", "course_id": "c2",
             "student_id": "s9", "student_name": "Zed"},
            {"table_name": "tb_tech_personal_development", "course_id": "c2",
             "student_id": "s9", "subject_name": "art", "payload": "{}"}]


def test_persisted_aggregates_are_released(spark):
    records = golden_records(spark)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    m = LessonMetrics(records, persist=True)
    for df in m.reports().values():
        df.write.format("noop").mode("overwrite").save()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() > before
    m.release()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
