"""A lesson holding most of the rows: results stay exact and work stays spread."""

from pyspark.sql import functions as F

from lessonlens.operators.base import attach_per_course
from lessonlens.operators import engagement, grading
from lessonlens.plans import reports
from lessonlens.plans.model import LessonMetrics
from lessonlens.sources.tables import lesson_records
from tests.support import data_dir, duck_frame, rows_of


def hot_records(spark, copies=30):
    """sf0.001 records plus many made-up students in one lesson.

    Every row of the first lesson is copied with students renamed per copy,
    so that lesson ends up with most of the rows and a large roster.
    """
    base = lesson_records(spark, data_dir("sf0.001"))
    hot = base.filter(F.col("course_id").isNotNull()).agg(F.min("course_id")).first()[0]
    lesson = base.filter(F.col("course_id") == hot)
    fanned = (lesson.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
              .withColumn("student_id", F.concat_ws("-", "student_id", F.col("_copy").cast("string")))
              .drop("_copy"))
    return base.unionByName(fanned), hot


def test_hot_lesson_results_match_reference_sql(spark, tmp_path):
    records, _ = hot_records(spark)
    path = str(tmp_path / "lesson_records.parquet")
    records.coalesce(1).write.parquet(path)
    m = LessonMetrics(lesson_records(spark, str(tmp_path)))
    for name, sql in [("class_summary", reports.CLASS_SUMMARY_SQL),
                      ("student_summary", reports.STUDENT_SUMMARY_SQL),
                      ("unanswered_students", reports.UNANSWERED_STUDENTS_SQL),
                      ("question_rates", reports.QUESTION_RATES_SQL),
                      ("student_focus_rate", engagement.STUDENT_FOCUS_RATE_SQL),
                      ("final_answer", grading.FINAL_ANSWER_SQL)]:
        got = getattr(m, name).toPandas()
        expected = duck_frame(str(tmp_path), sql)
        assert rows_of(got, list(got.columns)) == rows_of(expected, list(got.columns)), name


def test_per_course_join_spreads_a_hot_lesson(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        detail = spark.range(4000).select(F.lit("hot").alias("course_id"),
                                          F.col("id").cast("string").alias("student_id"))
        per_course = spark.createDataFrame([("hot", 7)], "course_id string, n int")
        joined = attach_per_course(detail, per_course)
        parts = joined.select(F.spark_partition_id().alias("p")).distinct().count()
        assert joined.count() == 4000
        assert parts > 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
