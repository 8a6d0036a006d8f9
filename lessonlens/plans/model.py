"""All metrics of one ``records`` input, each built once.

``LessonMetrics`` wires the operators together. Every intermediate is a
cached property built once per instance. Nothing is collected to the driver.

With ``persist=True`` the intermediates that several reports share (answer
keys, keyed final answers, the roster, replies per student, evaluations)
are persisted on first use, so writing all eight reports
of one batch computes each of them once; ``release()`` frees them. These are
aggregates, far smaller than the records they come from. Without it (one
report per query) nothing is persisted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from lessonlens.operators import engagement, feedback, grading
from lessonlens.plans import reports

REPORT_TABLES = (
    "tb_teach",
    "tb_perception",
    "tb_question_no_answer",
    "tb_choice_judge_question",
    "tb_corresponding_question",
    "tb_question_correct",
    "tb_student",
    "tb_personal_development",
)


@dataclass(frozen=True)
class ReportOptions:
    """Choices that change what the reports compute.

    * ``include_exams``: exams add to interactions and exam replies count as
      type 600, as the queue-fed job computes it.
    * ``pick``: ``"greatest"`` keeps the greatest answer-key and answer text
      among re-issues and resubmissions (the classroom system's rule);
      ``"latest"`` keeps the latest one instead.
    * ``compare_last``: compare the last character of matching answers too,
      so a perfect matching answer counts zero mistakes instead of one.
    """

    include_exams: bool = False
    pick: str = grading.GREATEST
    compare_last: bool = False


class LessonMetrics:
    """Metrics and reports over a DataFrame with the lesson_records schema."""

    def __init__(self, records: DataFrame, options: ReportOptions | None = None,
                 persist: bool = False):
        self.records = records
        self.options = options or ReportOptions()
        self.persist = persist
        self._persisted: list[DataFrame] = []

    def _shared(self, df: DataFrame) -> DataFrame:
        if not self.persist:
            return df
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(kept)
        return kept

    def release(self) -> None:
        """Unpersist what ``persist=True`` kept."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # Attendance and engagement.
    @cached_property
    def roster(self) -> DataFrame:
        return self._shared(engagement.roster(self.records))

    @cached_property
    def sign_in_count(self) -> DataFrame:
        return engagement.sign_in_count(self.roster)

    @cached_property
    def issued_interactions(self) -> DataFrame:
        return engagement.issued_interactions(self.records)

    @cached_property
    def interaction_count(self) -> DataFrame:
        return engagement.interaction_count(self.issued_interactions)

    @cached_property
    def exam_ids(self) -> DataFrame:
        return engagement.exam_ids(self.records)

    @cached_property
    def exam_count(self) -> DataFrame:
        return engagement.exam_count(self.exam_ids)

    @cached_property
    def exam_adjusted_interactions(self) -> DataFrame:
        return engagement.exam_adjusted_interactions(self.interaction_count, self.exam_count)

    @cached_property
    def interactions(self) -> DataFrame:
        """I as the options define it."""
        if self.options.include_exams:
            return self.exam_adjusted_interactions
        return self.interaction_count

    @cached_property
    def course_denominators(self) -> DataFrame:
        return reports.course_denominators(
            self.roster, self.issued_interactions,
            self.exam_ids if self.options.include_exams else None, self.answer_key)

    @cached_property
    def unified_replies(self) -> DataFrame:
        return engagement.unified_replies(self.records, self.options.include_exams)

    @cached_property
    def student_replies_by_type(self) -> DataFrame:
        return self._shared(engagement.student_replies_by_type(self.unified_replies))

    @cached_property
    def responders_by_type(self) -> DataFrame:
        return engagement.responders_by_type(self.student_replies_by_type)

    @cached_property
    def non_responders_by_type(self) -> DataFrame:
        return engagement.non_responders_by_type(self.responders_by_type, self.sign_in_count)

    @cached_property
    def most_ignored_type(self) -> DataFrame:
        return engagement.most_ignored_type(self.non_responders_by_type)

    @cached_property
    def class_focus_rate(self) -> DataFrame:
        return engagement.class_focus_rate(self.responders_by_type, self.course_denominators)

    @cached_property
    def student_focus_rate(self) -> DataFrame:
        return engagement.student_focus_rate(self.student_replies_by_type,
                                             self.course_denominators)

    # Grading.
    @cached_property
    def answer_key(self) -> DataFrame:
        return self._shared(grading.answer_key(self.records, self.options.pick))

    @cached_property
    def question_counts(self) -> DataFrame:
        return grading.question_counts(self.answer_key)

    @cached_property
    def paper_answer_resolution(self) -> DataFrame:
        return grading.paper_answer_resolution(self.records, self.answer_key)

    @cached_property
    def unified_answers(self) -> DataFrame:
        return grading.unified_answers(self.records, self.answer_key)

    @cached_property
    def final_answer(self) -> DataFrame:
        return grading.final_answer(self.unified_answers, self.options.pick)

    @cached_property
    def issued_with_key(self) -> DataFrame:
        return self._shared(grading.keyed_final_answers(self.records, self.answer_key,
                                                        self.options.pick))

    @cached_property
    def issued_question_answers(self) -> DataFrame:
        return grading.issued_question_answers(self.issued_with_key)

    @cached_property
    def correct_objective_answers(self) -> DataFrame:
        return grading.correct_objective_answers(self.issued_with_key)

    @cached_property
    def matching_mistakes(self) -> DataFrame:
        return grading.matching_mistakes(self.issued_with_key, self.options.compare_last)

    @cached_property
    def class_objective_accuracy(self) -> DataFrame:
        return grading.class_objective_accuracy(self.correct_objective_answers,
                                                self.course_denominators)

    @cached_property
    def class_subjective_completion(self) -> DataFrame:
        return grading.class_subjective_completion(self.issued_question_answers,
                                                   self.course_denominators)

    @cached_property
    def latest_marking(self) -> DataFrame:
        return grading.latest_marking(self.records)

    @cached_property
    def marking_totals(self) -> DataFrame:
        return grading.marking_totals(self.latest_marking)

    @cached_property
    def composite_correct_rate(self) -> DataFrame:
        return grading.composite_correct_rate(self.class_objective_accuracy,
                                              self.marking_totals, self.course_denominators)

    @cached_property
    def student_objective_accuracy(self) -> DataFrame:
        return grading.student_objective_accuracy(self.correct_objective_answers,
                                                  self.course_denominators)

    @cached_property
    def question_accuracy(self) -> DataFrame:
        return grading.question_accuracy(self.correct_objective_answers,
                                         self.course_denominators)

    @cached_property
    def question_completion(self) -> DataFrame:
        return grading.question_completion(self.issued_question_answers,
                                           self.course_denominators)

    # Feedback.
    @cached_property
    def latest_poll_answer(self) -> DataFrame:
        return feedback.latest_poll_answer(self.records)

    @cached_property
    def preview_rate(self) -> DataFrame:
        return feedback.preview_rate(self.latest_poll_answer)

    @cached_property
    def review_rate(self) -> DataFrame:
        return feedback.review_rate(self.latest_poll_answer)

    @cached_property
    def evaluation_rows(self) -> DataFrame:
        return self._shared(feedback.evaluation_rows(self.records))

    @cached_property
    def class_evaluation(self) -> DataFrame:
        return feedback.class_evaluation(self.evaluation_rows)

    @cached_property
    def student_self_mark(self) -> DataFrame:
        return feedback.student_self_mark(self.evaluation_rows)

    @cached_property
    def perception_tag_counts(self) -> DataFrame:
        return feedback.perception_tag_counts(self.records)

    # The eight reports.
    @cached_property
    def class_summary(self) -> DataFrame:
        return reports.class_summary(
            self.roster, self.issued_interactions,
            self.exam_ids if self.options.include_exams else None, self.answer_key,
            self.most_ignored_type, self.correct_objective_answers,
            self.issued_question_answers, self.student_replies_by_type, self.latest_marking,
            self.evaluation_rows, self.latest_poll_answer)

    @cached_property
    def top_perception_tags(self) -> DataFrame:
        return feedback.top_perception_tags(self.perception_tag_counts)

    @cached_property
    def unanswered_students(self) -> DataFrame:
        return reports.unanswered_students(self.issued_question_answers, self.roster)

    @cached_property
    def choice_distribution(self) -> DataFrame:
        return reports.choice_distribution(self.issued_question_answers)

    @cached_property
    def matching_mistake_histogram(self) -> DataFrame:
        return reports.matching_mistake_histogram(self.matching_mistakes)

    @cached_property
    def question_rates(self) -> DataFrame:
        return reports.question_rates(self.correct_objective_answers,
                                      self.issued_question_answers, self.sign_in_count)

    @cached_property
    def student_summary(self) -> DataFrame:
        return reports.student_summary(
            self.student_replies_by_type, self.correct_objective_answers, self.student_self_mark,
            self.roster, self.issued_interactions,
            self.exam_ids if self.options.include_exams else None, self.answer_key)

    @cached_property
    def personal_development(self) -> DataFrame:
        return reports.personal_development(self.records)

    def reports(self) -> dict[str, DataFrame]:
        """The eight report tables, keyed by table name, in the order they are written."""
        return {
            "tb_teach": self.class_summary,
            "tb_perception": self.top_perception_tags,
            "tb_question_no_answer": self.unanswered_students,
            "tb_choice_judge_question": self.choice_distribution,
            "tb_corresponding_question": self.matching_mistake_histogram,
            "tb_question_correct": self.question_rates,
            "tb_student": self.student_summary,
            "tb_personal_development": self.personal_development,
        }
