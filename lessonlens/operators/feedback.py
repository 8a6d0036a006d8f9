"""Feedback: preview and review polls, end-of-lesson evaluations, tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonlens import codes
from lessonlens.functions.rates import percent_rate, percent_rate_sql
from lessonlens.operators.base import count_as, table_rows

POLL_KEY = ["course_id", "process_no", "interact_no", "interact_type", "student_id"]
EVALUATION_COLUMNS = ["course_id", "student_id", "teacher_score", "self_score", "answer_time"]
TAG_ROW = ["course_id", "process_no", "interact_no", "question_no", "student_id",
           "perception_value", "perception_name", "submit_type"]


def latest_poll_answer(records: DataFrame) -> DataFrame:
    """Each student's latest non-empty answer to a preview or review poll."""
    rows = (table_rows(records, codes.POLL_REPLY, POLL_KEY + ["answer", "answer_time"],
                       require=("course_id", "student_id"))
            .filter(F.col("interact_type").isin(codes.PREVIEW_POLL, codes.REVIEW_POLL)
                    & F.col("answer").isNotNull() & (F.col("answer") != "")))
    best = rows.groupBy(*POLL_KEY).agg(F.max(F.struct("answer_time", "answer")).alias("_best"))
    return best.select(*POLL_KEY, F.col("_best.answer").alias("answer"))


def _poll_rate(polls: DataFrame, poll_type: int, yes: str) -> DataFrame:
    return (polls.filter(F.col("interact_type") == poll_type)
            .groupBy("course_id")
            .agg(percent_rate(F.count_if(F.col("answer") == yes), F.count(F.lit(1)))
                 .alias("rate")))


def preview_rate(polls: DataFrame) -> DataFrame:
    """Share of preview-poll answers saying the student prepared."""
    return _poll_rate(polls, codes.PREVIEW_POLL, codes.PREVIEW_YES)


def review_rate(polls: DataFrame) -> DataFrame:
    """Share of review-poll answers saying the student reviewed."""
    return _poll_rate(polls, codes.REVIEW_POLL, codes.REVIEW_YES)


def evaluation_rows(records: DataFrame) -> DataFrame:
    """Distinct valid end-of-lesson evaluations; a resubmission at another time counts again."""
    return (table_rows(records, codes.OVERCLASS, EVALUATION_COLUMNS + ["submit_type"])
            .filter(F.col("submit_type") == codes.VALID_SUBMISSION)
            .select(*EVALUATION_COLUMNS)
            .distinct())


def class_evaluation(evaluations: DataFrame) -> DataFrame:
    """Number of evaluations and unrounded mean teacher and self scores."""
    return evaluations.groupBy("course_id").agg(
        count_as("n"), F.avg("teacher_score").alias("teacher_avg"),
        F.avg("self_score").alias("self_avg"))


def student_self_mark(evaluations: DataFrame) -> DataFrame:
    """The latest self score per student; ties take the greater score."""
    best = (evaluations.filter(F.col("student_id").isNotNull())
            .groupBy("course_id", "student_id")
            .agg(F.max(F.struct("answer_time", "self_score")).alias("_best")))
    return best.select("course_id", "student_id", F.col("_best.self_score").alias("self_mark"))


def perception_tag_counts(records: DataFrame) -> DataFrame:
    """How often each (value, name) tag was given; submit_type is not filtered."""
    rows = table_rows(records, codes.PERCEPTION, TAG_ROW).distinct()
    return (rows.groupBy("course_id", "perception_value", "perception_name")
            .agg(count_as("times")))


def top_perception_tags(tag_counts: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent tags per course, as the feedback report holds them.

    Ties go to the smaller value, then the smaller name, a null name last. A
    course has one row per distinct tag here, a small set per lesson.
    """
    w = Window.partitionBy("course_id").orderBy(
        F.col("times").desc(), F.col("perception_value").asc(),
        F.col("perception_name").asc_nulls_last())
    return (tag_counts.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= k)
            .select(F.col("course_id").alias("v_tid"),
                    F.col("perception_value").alias("ui_perception_id"),
                    F.col("perception_name").alias("v_perception_name"),
                    F.col("times").alias("ui_perception_times")))


# Reference SQL (DuckDB) of the same metrics, used by the tests.

def _n(c: str) -> str:
    return f"coalesce({c}, 0)"


LATEST_POLL_ANSWER_SQL = f"""
SELECT course_id, process_no, interact_no, interact_type, student_id, answer FROM (
  SELECT *, row_number() OVER (
           PARTITION BY course_id, process_no, interact_no, interact_type, student_id
           ORDER BY answer_time DESC NULLS LAST, answer DESC) AS rk
  FROM (
    SELECT course_id, {_n('process_no')} AS process_no, {_n('interact_no')} AS interact_no,
           {_n('interact_type')} AS interact_type, student_id, answer, answer_time
    FROM lesson_records
    WHERE table_name = '{codes.POLL_REPLY}' AND course_id IS NOT NULL AND student_id IS NOT NULL
      AND {_n('interact_type')} IN (202, 203) AND answer IS NOT NULL AND answer <> ''
  )
) WHERE rk = 1
"""


def _poll_rate_sql(poll_type: int, yes: str) -> str:
    rate = percent_rate_sql(f"count(*) FILTER (WHERE answer = '{yes}')", "count(*)")
    return f"""
SELECT course_id, {rate} AS rate FROM ({LATEST_POLL_ANSWER_SQL})
WHERE interact_type = {poll_type} GROUP BY course_id
"""


PREVIEW_RATE_SQL = _poll_rate_sql(codes.PREVIEW_POLL, codes.PREVIEW_YES)
REVIEW_RATE_SQL = _poll_rate_sql(codes.REVIEW_POLL, codes.REVIEW_YES)

_EVALUATIONS_SQL = f"""
SELECT DISTINCT course_id, student_id, coalesce(teacher_score, 0.0) AS teacher_score,
       coalesce(self_score, 0.0) AS self_score, answer_time
FROM lesson_records
WHERE table_name = '{codes.OVERCLASS}' AND course_id IS NOT NULL AND {_n('submit_type')} = 1
"""

CLASS_EVALUATION_SQL = f"""
SELECT course_id, CAST(count(*) AS INTEGER) AS n, avg(teacher_score) AS teacher_avg,
       avg(self_score) AS self_avg
FROM ({_EVALUATIONS_SQL}) GROUP BY course_id
"""

STUDENT_SELF_MARK_SQL = f"""
SELECT course_id, student_id, self_score AS self_mark FROM (
  SELECT *, row_number() OVER (PARTITION BY course_id, student_id
                               ORDER BY answer_time DESC NULLS LAST, self_score DESC) AS rk
  FROM ({_EVALUATIONS_SQL}) WHERE student_id IS NOT NULL
) WHERE rk = 1
"""

PERCEPTION_TAG_COUNTS_SQL = f"""
SELECT course_id, perception_value, perception_name, CAST(count(*) AS INTEGER) AS times FROM (
  SELECT DISTINCT course_id, {_n('process_no')}, {_n('interact_no')}, {_n('question_no')},
         student_id, {_n('perception_value')} AS perception_value, perception_name,
         {_n('submit_type')}
  FROM lesson_records
  WHERE table_name = '{codes.PERCEPTION}' AND course_id IS NOT NULL
) GROUP BY course_id, perception_value, perception_name
"""

TOP_PERCEPTION_TAGS_SQL = f"""
SELECT course_id AS v_tid, perception_value AS ui_perception_id,
       perception_name AS v_perception_name, times AS ui_perception_times
FROM (
  SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY times DESC,
                               perception_value ASC, perception_name ASC NULLS LAST) AS rk
  FROM ({PERCEPTION_TAG_COUNTS_SQL})
) WHERE rk <= 3
"""
