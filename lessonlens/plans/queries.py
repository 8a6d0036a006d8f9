"""Batch entry points over a data folder of lesson tables.

Each function takes a session and the folder holding ``lesson_records``
(and, where named, ``development_history``) and returns the DataFrame of one
metric or report, lazily. They are thin: the work is in the operators and in
``LessonMetrics``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessonlens.operators import grading
from lessonlens.plans.model import LessonMetrics, ReportOptions
from lessonlens.sources.tables import lesson_records

WITH_EXAMS = ReportOptions(include_exams=True)
LATEST = ReportOptions(pick=grading.LATEST)
COMPARE_LAST = ReportOptions(compare_last=True)


def metrics(spark: SparkSession, data_dir: str, options: ReportOptions | None = None) -> LessonMetrics:
    return LessonMetrics(lesson_records(spark, data_dir), options)


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).roster


def sign_in_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).sign_in_count


def interaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).interaction_count


def exam_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).exam_count


def course_denominators(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).course_denominators


def exam_adjusted_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).exam_adjusted_interactions


def unified_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).unified_replies


def unified_replies_with_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir, WITH_EXAMS).unified_replies


def student_replies_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).student_replies_by_type


def responders_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).responders_by_type


def non_responders_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).non_responders_by_type


def most_ignored_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).most_ignored_type


def class_focus_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).class_focus_rate


def student_focus_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).student_focus_rate


def latest_poll_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).latest_poll_answer


def preview_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).preview_rate


def review_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).review_rate


def class_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).class_evaluation


def perception_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).perception_tag_counts


def student_self_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).student_self_mark


def answer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).answer_key


def question_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).question_counts


def paper_answer_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).paper_answer_resolution


def unified_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).unified_answers


def final_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).final_answer


def issued_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).issued_question_answers


def correct_objective_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).correct_objective_answers


def matching_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).matching_mistakes


def class_objective_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).class_objective_accuracy


def class_subjective_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).class_subjective_completion


def latest_marking(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).latest_marking


def marking_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).marking_totals


def composite_correct_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).composite_correct_rate


def student_objective_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).student_objective_accuracy


def question_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).question_accuracy


def question_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).question_completion


def class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).class_summary


def class_summary_with_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir, WITH_EXAMS).class_summary


def class_summary_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir, LATEST).class_summary


def top_perception_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).top_perception_tags


def unanswered_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).unanswered_students


def choice_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).choice_distribution


def matching_mistake_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).matching_mistake_histogram


def matching_histogram_compare_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir, COMPARE_LAST).matching_mistake_histogram


def question_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).question_rates


def question_rates_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir, LATEST).question_rates


def student_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).student_summary


def student_summary_with_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir, WITH_EXAMS).student_summary


def personal_development(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(spark, data_dir).personal_development
