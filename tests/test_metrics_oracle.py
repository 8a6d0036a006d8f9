"""Every lesson_records metric and report equals its DuckDB reference SQL.

Runs on sf0.01 and on the odd copy (nulls, repeated rows, repeated keys).
"""

import pytest

from lessonlens.operators import engagement, feedback, grading
from lessonlens.plans import insights, queries, reports
from tests.support import assert_same_rows, data_dir, duck_frame

CASES = {
    "roster": (queries.roster, engagement.ROSTER_SQL),
    "sign_in_count": (queries.sign_in_count, engagement.SIGN_IN_COUNT_SQL),
    "interaction_count": (queries.interaction_count, engagement.INTERACTION_COUNT_SQL),
    "exam_count": (queries.exam_count, engagement.EXAM_COUNT_SQL),
    "course_denominators": (queries.course_denominators, reports.COURSE_DENOMINATORS_SQL),
    "exam_adjusted_interactions": (queries.exam_adjusted_interactions,
                                   engagement.EXAM_ADJUSTED_INTERACTIONS_SQL),
    "unified_replies": (queries.unified_replies, engagement.UNIFIED_REPLIES_SQL),
    "unified_replies_with_exams": (queries.unified_replies_with_exams,
                                   engagement.UNIFIED_REPLIES_WITH_EXAMS_SQL),
    "student_replies_by_type": (queries.student_replies_by_type,
                                engagement.STUDENT_REPLIES_BY_TYPE_SQL),
    "responders_by_type": (queries.responders_by_type, engagement.RESPONDERS_BY_TYPE_SQL),
    "non_responders_by_type": (queries.non_responders_by_type,
                               engagement.NON_RESPONDERS_BY_TYPE_SQL),
    "most_ignored_type": (queries.most_ignored_type, engagement.MOST_IGNORED_TYPE_SQL),
    "class_focus_rate": (queries.class_focus_rate, engagement.CLASS_FOCUS_RATE_SQL),
    "student_focus_rate": (queries.student_focus_rate, engagement.STUDENT_FOCUS_RATE_SQL),
    "latest_poll_answer": (queries.latest_poll_answer, feedback.LATEST_POLL_ANSWER_SQL),
    "preview_rate": (queries.preview_rate, feedback.PREVIEW_RATE_SQL),
    "review_rate": (queries.review_rate, feedback.REVIEW_RATE_SQL),
    "class_evaluation": (queries.class_evaluation, feedback.CLASS_EVALUATION_SQL),
    "perception_tag_counts": (queries.perception_tag_counts, feedback.PERCEPTION_TAG_COUNTS_SQL),
    "student_self_mark": (queries.student_self_mark, feedback.STUDENT_SELF_MARK_SQL),
    "answer_key": (queries.answer_key, grading.ANSWER_KEY_SQL),
    "question_counts": (queries.question_counts, grading.QUESTION_COUNTS_SQL),
    "paper_answer_resolution": (queries.paper_answer_resolution,
                                grading.PAPER_ANSWER_RESOLUTION_SQL),
    "unified_answers": (queries.unified_answers, grading.UNIFIED_ANSWERS_SQL),
    "final_answer": (queries.final_answer, grading.FINAL_ANSWER_SQL),
    "issued_question_answers": (queries.issued_question_answers,
                                grading.ISSUED_QUESTION_ANSWERS_SQL),
    "correct_objective_answers": (queries.correct_objective_answers,
                                  grading.CORRECT_OBJECTIVE_ANSWERS_SQL),
    "matching_mistakes": (queries.matching_mistakes, grading.MATCHING_MISTAKES_SQL),
    "class_objective_accuracy": (queries.class_objective_accuracy,
                                 grading.CLASS_OBJECTIVE_ACCURACY_SQL),
    "class_subjective_completion": (queries.class_subjective_completion,
                                    grading.CLASS_SUBJECTIVE_COMPLETION_SQL),
    "latest_marking": (queries.latest_marking, grading.LATEST_MARKING_SQL),
    "marking_totals": (queries.marking_totals, grading.MARKING_TOTALS_SQL),
    "composite_correct_rate": (queries.composite_correct_rate,
                               grading.COMPOSITE_CORRECT_RATE_SQL),
    "student_objective_accuracy": (queries.student_objective_accuracy,
                                   grading.STUDENT_OBJECTIVE_ACCURACY_SQL),
    "question_accuracy": (queries.question_accuracy, grading.QUESTION_ACCURACY_SQL),
    "question_completion": (queries.question_completion, grading.QUESTION_COMPLETION_SQL),
    "class_summary": (queries.class_summary, reports.CLASS_SUMMARY_SQL),
    "class_summary_with_exams": (queries.class_summary_with_exams,
                                 reports.CLASS_SUMMARY_WITH_EXAMS_SQL),
    "class_summary_latest": (queries.class_summary_latest, reports.CLASS_SUMMARY_LATEST_SQL),
    "top_perception_tags": (queries.top_perception_tags, feedback.TOP_PERCEPTION_TAGS_SQL),
    "unanswered_students": (queries.unanswered_students, reports.UNANSWERED_STUDENTS_SQL),
    "choice_distribution": (queries.choice_distribution, reports.CHOICE_DISTRIBUTION_SQL),
    "matching_mistake_histogram": (queries.matching_mistake_histogram,
                                   reports.MATCHING_MISTAKE_HISTOGRAM_SQL),
    "matching_histogram_compare_last": (queries.matching_histogram_compare_last,
                                        reports.MATCHING_HISTOGRAM_COMPARE_LAST_SQL),
    "question_rates": (queries.question_rates, reports.QUESTION_RATES_SQL),
    "question_rates_latest": (queries.question_rates_latest, reports.QUESTION_RATES_LATEST_SQL),
    "student_summary": (queries.student_summary, reports.STUDENT_SUMMARY_SQL),
    "student_summary_with_exams": (queries.student_summary_with_exams,
                                   reports.STUDENT_SUMMARY_WITH_EXAMS_SQL),
    "question_quality": (insights.question_quality, insights.QUESTION_QUALITY_SQL),
    "student_term_report": (insights.student_term_report, insights.STUDENT_TERM_REPORT_SQL),
    "growth_record_audit": (insights.growth_record_audit, insights.GROWTH_RECORD_AUDIT_SQL),
    "personal_development": (queries.personal_development, reports.PERSONAL_DEVELOPMENT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    fn, sql = CASES[name]
    d = data_dir(folder)
    assert_same_rows(fn(spark, d), duck_frame(d, sql), f"{name}@{folder}")
