"""The hand-worked lesson: every report value was computed by hand."""

import pytest

from lessonlens.operators import grading
from lessonlens.plans.model import LessonMetrics, ReportOptions
from tests.golden import EXPECTED_TEACH, golden_records


@pytest.fixture(scope="module")
def records(spark):
    return golden_records(spark).cache()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_class_report(records):
    assert rows(LessonMetrics(records).class_summary) == [EXPECTED_TEACH]


def test_class_report_with_exams(records):
    (row,) = LessonMetrics(records, ReportOptions(include_exams=True)).class_summary.collect()
    assert row.ui_interaction_num == 8
    assert row.focusRate == 53.13  # 17 / 32 = 53.125 rounds half-up
    assert (row.ui_no_response, row.ui_no_response_count) == (111, 3)  # 111 and 600 tie


def test_feedback_report(records):
    assert rows(LessonMetrics(records).top_perception_tags) == [
        ("c1", 1, "clear", 4), ("c1", 2, "fun", 3), ("c1", 3, "fast", 2)]


def test_unanswered_students(records):
    assert rows(LessonMetrics(records).unanswered_students) == [
        ("c1", 2, 1, 1, 0, 301, "s3"), ("c1", 2, 1, 1, 0, 301, "s4"),
        ("c1", 2, 3, 1, 0, 304, "s2"), ("c1", 2, 3, 1, 0, 304, "s3"),
        ("c1", 2, 3, 1, 0, 304, "s4")]


def test_choice_distribution(records):
    assert rows(LessonMetrics(records).choice_distribution) == [
        ("c1", 2, 1, 1, 0, 301, "A", 1), ("c1", 2, 1, 1, 0, 301, "B", 1),
        ("c1", 2, 3, 1, 0, 304, "F", 1)]


def test_matching_histogram_counts_perfect_answer_as_one(records):
    assert rows(LessonMetrics(records).matching_mistake_histogram) == [
        ("c1", 2, 2, 1, 0, 303, 1, 1), ("c1", 2, 2, 1, 0, 303, 2, 1)]


def test_matching_histogram_compare_last(records):
    m = LessonMetrics(records, ReportOptions(compare_last=True))
    assert rows(m.matching_mistake_histogram) == [
        ("c1", 2, 2, 1, 0, 303, 0, 1), ("c1", 2, 2, 1, 0, 303, 2, 1)]


def test_question_rates(records):
    assert rows(LessonMetrics(records).question_rates) == [
        ("c1", 2, 1, 1, 0, 301, 25.0), ("c1", 2, 2, 1, 0, 303, 25.0),
        ("c1", 2, 3, 2, 0, 305, 50.0)]


def test_question_rates_latest_pick(records):
    m = LessonMetrics(records, ReportOptions(pick=grading.LATEST))
    got = {r[:6]: r[6] for r in rows(m.question_rates)}
    assert got[("c1", 2, 1, 1, 0, 301)] == 50.0


def test_student_report(records):
    assert rows(LessonMetrics(records).student_summary) == [
        ("c1", "s1", 100.0, 66.67, 2.0, "Ann"), ("c1", "s2", 85.71, 0.0, 5.0, "Bo"),
        ("c1", "s3", 42.86, 0.0, 0.0, "Cy"), ("c1", "s4", 14.29, 0.0, 0.0, "Di")]


def test_growth_records(records):
    assert rows(LessonMetrics(records).personal_development) == [
        ("c1", "s1", "math", "{}", "2024-01-01 09:00:01", "2024-01-01 09:00:02")]


def test_eight_reports_in_write_order(records):
    assert list(LessonMetrics(records).reports()) == [
        "tb_teach", "tb_perception", "tb_question_no_answer", "tb_choice_judge_question",
        "tb_corresponding_question", "tb_question_correct", "tb_student",
        "tb_personal_development"]
