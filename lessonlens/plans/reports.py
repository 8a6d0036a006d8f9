"""The eight lesson reports, and the per-course denominators.

Reports that gather several numbers per key (the class and student reports,
the denominators) union their inputs into one wide frame and group once:
inputs with one row per key fill their columns, and rows that are already
distinct (sign-ins, issued interactions, correct answers, marks, ...) count
themselves in as sums. That is a single shuffle with a map-side partial step,
instead of one aggregate per number and a chain of joins between them.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlens import codes
from lessonlens.functions.rates import percent_rate
from lessonlens.operators import engagement, feedback, grading
from lessonlens.operators.base import (
    QUESTION_WITH_TYPE,
    REPORT_QUESTION,
    attach_per_course,
    count_as,
    table_rows,
)

CLASS_SUMMARY_COLUMNS = [
    ("v_tid", "string"), ("ui_interaction_num", "int"), ("ui_student_sign", "int"),
    ("ui_no_response", "int"), ("ui_no_response_count", "int"),
    ("ui_objective_question_num", "int"), ("ui_objective_question_right_ratio", "double"),
    ("ui_subjective_question_over_ratio", "double"), ("ui_subjective_question_num", "int"),
    ("focusRate", "double"), ("correctRate", "double"), ("class_mark_avg", "double"),
    ("class_mark_stu_num", "int"), ("oneself_mark_avg", "double"), ("oneself_mark_num", "int"),
    ("before_class_ratio", "double"), ("after_class_ratio", "double"),
]

STUDENT_SUMMARY_COLUMNS = [
    ("v_tid", "string"), ("ui_student_id", "string"), ("stu_focusRate", "double"),
    ("objective_correctRate", "double"), ("self_mark", "double"), ("v_student_name", "string"),
]

DEVELOPMENT_COLUMNS = ["v_tid", "ui_student_id", "v_subject_name", "v_json", "dt_create_time",
                       "dt_modify_time"]


def gather_by_key(keys: list[str], parts: list[tuple[DataFrame, dict[str, Column]]],
                  types: dict[str, str], sums: frozenset[str] = frozenset()) -> DataFrame:
    """Union inputs that fill different columns, then group once by ``keys``.

    ``parts`` pairs each input with the output columns it fills; every other
    output column is null in that input. Columns named in ``sums`` are
    summed, so detail rows (one per correct answer, say) count themselves
    into the same aggregate; the rest take ``max``, the one value an input
    with at most one row per key holds. This is one shuffle with a map-side
    partial step, however many inputs there are.
    """
    names = list(types)
    frames = []
    for df, filled in parts:
        cols = [F.col(k) for k in keys]
        for n in names:
            cols.append((filled[n] if n in filled else F.lit(None)).cast(types[n]).alias(n))
        frames.append(df.select(*cols))
    # Every frame has the same columns in the same order, so a positional
    # union is exact and spares re-resolving names at each step.
    union = functools.reduce(DataFrame.union, frames)
    return union.groupBy(*keys).agg(*[(F.sum(n) if n in sums else F.max(n)).cast(types[n]).alias(n)
                                      for n in names])


def course_denominators(roster: DataFrame, issued: DataFrame, exams: DataFrame | None,
                        keys: DataFrame) -> DataFrame:
    """N, I, O and S per course found in any of them; a missing count is 0.

    Roster rows, issued interactions (plus exams, when they count), and
    answer keys count themselves into one aggregate per course.
    """
    objective = F.col("question_type").isin(list(codes.OBJECTIVE_TYPES))
    parts = [(roster, {"n": F.lit(1)}),
             (issued, {"i": F.lit(1)}),
             (keys, {"o": F.when(objective, 1).otherwise(0),
                     "s": F.when(F.col("question_type") == codes.SUBJECTIVE_TYPE, 1)
                     .otherwise(0)})]
    if exams is not None:
        parts.append((exams, {"e": F.lit(1)}))
    types = {"n": "long", "i": "long", "e": "long", "o": "long", "s": "long"}
    g = gather_by_key(["course_id"], parts, types, sums=frozenset(types))
    return g.select("course_id",
                    F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("sign_ins"),
                    F.coalesce(_interactions(F.col("i"), F.col("e")), F.lit(0)).cast("int")
                    .alias("interactions"),
                    F.coalesce(F.col("o"), F.lit(0)).cast("int").alias("objective_questions"),
                    F.coalesce(F.col("s"), F.lit(0)).cast("int").alias("subjective_questions"))


def _product(*cols: Column) -> Column:
    out = F.coalesce(cols[0], F.lit(0)).cast("long")
    for c in cols[1:]:
        out = out * F.coalesce(c, F.lit(0)).cast("long")
    return out


def _interactions(i: Column, e: Column) -> Column:
    """I: issued interactions plus exams, for courses with an issued interaction."""
    return F.when(i.isNotNull(), i + F.coalesce(e, F.lit(0)))


def class_summary(roster: DataFrame, issued: DataFrame, exams: DataFrame | None,
                  keys: DataFrame, most_ignored: DataFrame, correct: DataFrame,
                  answers: DataFrame, by_student: DataFrame, marks: DataFrame,
                  evaluations: DataFrame, polls: DataFrame) -> DataFrame:
    """The tb_teach report: one 17-column row per course with a sign-in.

    Every count behind the class metrics is a sum over rows that are already
    distinct: roster rows (N), issued interactions (I) and exams, answer keys
    (O and S), correct answers (R), subjective answers, (type, student) reply
    pairs, latest marks, evaluations and poll answers. All of them count
    themselves into one aggregate per course, with a map-side partial step,
    and the rates and means are computed on that row. ``exams`` is given
    when exams add to the interactions.
    """
    one = F.lit(1)
    qtype, itype, answer = F.col("question_type"), F.col("interact_type"), F.col("answer")

    def flag(cond: Column) -> Column:
        return F.when(cond, 1).otherwise(0)

    types = {"n": "long", "i": "long", "e": "long", "o": "long", "s": "long",
             "ig_type": "int", "ig_missing": "int", "r": "long", "done": "long",
             "replied": "long", "marks": "long", "score": "double", "evals": "long",
             "t_sum": "double", "s_sum": "double", "pre_n": "long", "pre_yes": "long",
             "rev_n": "long", "rev_yes": "long"}
    parts = [
        (roster, {"n": one}),
        (issued, {"i": one}),
        (keys, {"o": flag(qtype.isin(list(codes.OBJECTIVE_TYPES))),
                "s": flag(qtype == codes.SUBJECTIVE_TYPE)}),
        (most_ignored, {"ig_type": itype, "ig_missing": F.col("missing")}),
        (correct, {"r": one}),
        (answers.filter(qtype == codes.SUBJECTIVE_TYPE), {"done": one}),
        (by_student, {"replied": one}),
        (marks, {"marks": one, "score": F.col("score")}),
        (evaluations, {"evals": one, "t_sum": F.col("teacher_score"),
                       "s_sum": F.col("self_score")}),
        (polls, {"pre_n": flag(itype == codes.PREVIEW_POLL),
                 "pre_yes": flag((itype == codes.PREVIEW_POLL) & (answer == codes.PREVIEW_YES)),
                 "rev_n": flag(itype == codes.REVIEW_POLL),
                 "rev_yes": flag((itype == codes.REVIEW_POLL) & (answer == codes.REVIEW_YES))}),
    ]
    if exams is not None:
        parts.append((exams, {"e": one}))
    g = gather_by_key(["course_id"], parts, types,
                      sums=frozenset(types) - {"ig_type", "ig_missing"})

    def z(c, zero) -> Column:
        return F.coalesce(c if isinstance(c, Column) else F.col(c), F.lit(zero))

    n, o, s, r = (F.col(c) for c in ("n", "o", "s", "r"))
    i = _interactions(F.col("i"), F.col("e"))
    objective = F.when(r.isNotNull(), percent_rate(r, _product(o, n)))
    subjective = F.when(F.col("done").isNotNull(), percent_rate(F.col("done"), _product(s, n)))
    focus = F.when(F.col("replied").isNotNull(), percent_rate(F.col("replied"), _product(i, n)))
    composite = F.when(r.isNotNull(), percent_rate(
        r * F.lit(10.0) + z("score", 0.0),
        F.lit(10) * _product(o, n) + F.lit(10) * z("marks", 0)))
    evals = F.col("evals")
    preview = percent_rate(F.col("pre_yes"), F.col("pre_n"))
    review = percent_rate(F.col("rev_yes"), F.col("rev_n"))
    return (g.filter(n.isNotNull())
            .select(F.col("course_id").alias("v_tid"),
                    z(i, 0).cast("int").alias("ui_interaction_num"),
                    n.cast("int").alias("ui_student_sign"),
                    z("ig_type", -1).alias("ui_no_response"),
                    z("ig_missing", -1).alias("ui_no_response_count"),
                    z(o, 0).cast("int").alias("ui_objective_question_num"),
                    z(objective, 0.0).alias("ui_objective_question_right_ratio"),
                    z(subjective, 0.0).alias("ui_subjective_question_over_ratio"),
                    z(s, 0).cast("int").alias("ui_subjective_question_num"),
                    z(focus, 0.0).alias("focusRate"),
                    z(composite, 0.0).alias("correctRate"),
                    z(F.col("t_sum") / evals, 0.0).alias("class_mark_avg"),
                    z(evals, 0).cast("int").alias("class_mark_stu_num"),
                    z(F.col("s_sum") / evals, 0.0).alias("oneself_mark_avg"),
                    z(evals, 0).cast("int").alias("oneself_mark_num"),
                    z(preview, 0.0).alias("before_class_ratio"),
                    z(review, 0.0).alias("after_class_ratio")))


def student_summary(by_student: DataFrame, correct: DataFrame, self_mark: DataFrame,
                    roster: DataFrame, issued: DataFrame, exams: DataFrame | None,
                    keys: DataFrame) -> DataFrame:
    """The tb_student report: every (course, student) seen in any input.

    Reply counts, correct answers, the self mark and the name are gathered
    into one row per student; the course's I and O, themselves one aggregate
    over issued interactions, exams and answer keys, are then attached once
    (salted, since one lesson may hold many students). The name is the
    greatest non-null roster name, or "" for a student who never signed in.
    """
    g = gather_by_key(
        ["course_id", "student_id"],
        [(by_student, {"times": F.col("times")}),
         (correct, {"correct": F.lit(1)}),
         (self_mark, {"self": F.col("self_mark")}),
         (roster, {"name": F.col("student_name")})],
        {"times": "long", "correct": "long", "self": "double", "name": "string"},
        sums=frozenset({"times", "correct"}))
    parts = [(issued, {"i": F.lit(1)}),
             (keys, {"o": F.when(F.col("question_type").isin(list(codes.OBJECTIVE_TYPES)), 1)
                     .otherwise(0)})]
    if exams is not None:
        parts.append((exams, {"e": F.lit(1)}))
    per_course = gather_by_key(["course_id"], parts, {"i": "long", "e": "long", "o": "long"},
                               sums=frozenset({"i", "e", "o"}))
    per_course = per_course.select("course_id", _interactions(F.col("i"), F.col("e")).alias("i"),
                                   "o")
    joined = attach_per_course(g, per_course)
    focus = F.when(F.col("times").isNotNull(),
                   percent_rate(F.col("times"), F.coalesce(F.col("i"), F.lit(0))))
    accuracy = F.when(F.col("correct").isNotNull(),
                      percent_rate(F.col("correct"), F.coalesce(F.col("o"), F.lit(0))))
    return joined.select(F.col("course_id").alias("v_tid"),
                         F.col("student_id").alias("ui_student_id"),
                         F.coalesce(focus, F.lit(0.0)).alias("stu_focusRate"),
                         F.coalesce(accuracy, F.lit(0.0)).alias("objective_correctRate"),
                         F.coalesce(F.col("self"), F.lit(0.0)).alias("self_mark"),
                         F.coalesce(F.col("name"), F.lit("")).alias("v_student_name"))


def _report_question(df: DataFrame) -> list[Column]:
    return [F.col(src).alias(dst) for src, dst in zip(QUESTION_WITH_TYPE, REPORT_QUESTION)]


def unanswered_students(issued: DataFrame, roster: DataFrame) -> DataFrame:
    """The tb_question_no_answer report.

    For each answered choice or true/false question, the distinct signed-in
    students of its course with no answer to it. Candidates are questions
    times roster of the same course, joined with salting so a large lesson
    is spread over several tasks; answers are then removed with an anti join
    on the question and student.
    """
    choice = issued.filter(F.col("question_type").isin(list(codes.CHOICE_TYPES)))
    questions = choice.select(*QUESTION_WITH_TYPE).distinct()
    students = roster.select("course_id", "student_id").distinct()
    candidates = attach_per_course(students, questions, how="inner")
    missing = candidates.join(choice.select(*QUESTION_WITH_TYPE, "student_id"),
                              QUESTION_WITH_TYPE + ["student_id"], "left_anti")
    return missing.select(*_report_question(missing),
                          F.col("student_id").alias("ui_student_id"))


def choice_distribution(issued: DataFrame) -> DataFrame:
    """The tb_choice_judge_question report: students per whole answer text."""
    choice = issued.filter(F.col("question_type").isin(list(codes.CHOICE_TYPES)))
    counted = choice.groupBy(*QUESTION_WITH_TYPE, "answer").agg(count_as("selected_times"))
    return counted.select(*_report_question(counted), F.col("answer").alias("selected"),
                          "selected_times")


def matching_mistake_histogram(mistakes: DataFrame) -> DataFrame:
    """The tb_corresponding_question report: students per mistake count."""
    counted = mistakes.groupBy(*QUESTION_WITH_TYPE, "mistakes").agg(count_as("ui_mistake_sut_num"))
    return counted.select(*_report_question(counted),
                          F.col("mistakes").alias("ui_mistake_num"), "ui_mistake_sut_num")


def question_rates(correct: DataFrame, issued: DataFrame, sign_ins: DataFrame) -> DataFrame:
    """The tb_question_correct report: accuracy and completion in one column.

    Correct objective answers and answers to subjective questions are
    counted per question in one aggregate (their types never overlap), then
    the course's sign-ins are attached once.
    """
    counted = (correct.select(*QUESTION_WITH_TYPE)
               .unionByName(issued.filter(F.col("question_type") == codes.SUBJECTIVE_TYPE)
                            .select(*QUESTION_WITH_TYPE))
               .groupBy(*QUESTION_WITH_TYPE).agg(count_as("_n")))
    joined = attach_per_course(counted, sign_ins)
    rate = percent_rate(F.col("_n"), F.coalesce(F.col("sign_ins"), F.lit(0)))
    return joined.select(*_report_question(joined),
                         F.coalesce(rate, F.lit(0.0)).alias("finishRate_correctRate"))


def personal_development(records: DataFrame) -> DataFrame:
    """The tb_personal_development report: growth records renamed, kept as they are."""
    rows = table_rows(records, codes.PERSONAL_DEVELOPMENT,
                      ["course_id", "student_id", "subject_name", "payload", "create_time",
                       "modify_time"], require=())
    return rows.toDF(*DEVELOPMENT_COLUMNS)


# Reference SQL (DuckDB) of the reports, used by the tests. Each metric is
# written from the table ``lesson_records`` directly, independently of the
# DataFrame wiring above.

def _denominators_sql(interactions: str, counts: str) -> str:
    return f"""
SELECT course_id, coalesce(max(n), 0) AS sign_ins, coalesce(max(i), 0) AS interactions,
       coalesce(max(o), 0) AS objective_questions, coalesce(max(s), 0) AS subjective_questions
FROM (
  SELECT course_id, sign_ins AS n, NULL::INTEGER AS i, NULL::INTEGER AS o, NULL::INTEGER AS s
  FROM ({engagement.SIGN_IN_COUNT_SQL})
  UNION ALL SELECT course_id, NULL, interactions, NULL, NULL FROM ({interactions})
  UNION ALL SELECT course_id, NULL, NULL, objective, subjective FROM ({counts})
) GROUP BY course_id
"""


COURSE_DENOMINATORS_SQL = _denominators_sql(engagement.INTERACTION_COUNT_SQL,
                                            grading.QUESTION_COUNTS_SQL)


def _class_summary_sql(include_exams: bool, pick: str) -> str:
    if include_exams:
        interactions = engagement.EXAM_ADJUSTED_INTERACTIONS_SQL
        ignored = engagement.MOST_IGNORED_TYPE_WITH_EXAMS_SQL
        focus = engagement.CLASS_FOCUS_RATE_WITH_EXAMS_SQL
    else:
        interactions = engagement.INTERACTION_COUNT_SQL
        ignored = engagement.MOST_IGNORED_TYPE_SQL
        focus = engagement.CLASS_FOCUS_RATE_SQL
    counts = grading._question_counts_sql(grading._answer_key_sql(pick))
    return f"""
SELECT s.course_id AS v_tid,
       CAST(coalesce(i.interactions, 0) AS INTEGER) AS ui_interaction_num,
       s.sign_ins AS ui_student_sign,
       CAST(coalesce(g.interact_type, -1) AS INTEGER) AS ui_no_response,
       CAST(coalesce(g.missing, -1) AS INTEGER) AS ui_no_response_count,
       CAST(coalesce(q.objective, 0) AS INTEGER) AS ui_objective_question_num,
       coalesce(oa.rate, 0.0) AS ui_objective_question_right_ratio,
       coalesce(sc.rate, 0.0) AS ui_subjective_question_over_ratio,
       CAST(coalesce(q.subjective, 0) AS INTEGER) AS ui_subjective_question_num,
       coalesce(f.focus_rate, 0.0) AS focusRate,
       coalesce(c.rate, 0.0) AS correctRate,
       coalesce(e.teacher_avg, 0.0) AS class_mark_avg,
       CAST(coalesce(e.n, 0) AS INTEGER) AS class_mark_stu_num,
       coalesce(e.self_avg, 0.0) AS oneself_mark_avg,
       CAST(coalesce(e.n, 0) AS INTEGER) AS oneself_mark_num,
       coalesce(pr.rate, 0.0) AS before_class_ratio,
       coalesce(rv.rate, 0.0) AS after_class_ratio
FROM ({engagement.SIGN_IN_COUNT_SQL}) s
LEFT JOIN ({interactions}) i USING (course_id)
LEFT JOIN ({ignored}) g USING (course_id)
LEFT JOIN ({counts}) q USING (course_id)
LEFT JOIN ({grading._class_objective_sql(pick)}) oa USING (course_id)
LEFT JOIN ({grading._class_subjective_sql(pick)}) sc USING (course_id)
LEFT JOIN ({focus}) f USING (course_id)
LEFT JOIN ({grading._composite_sql(pick)}) c USING (course_id)
LEFT JOIN ({feedback.CLASS_EVALUATION_SQL}) e USING (course_id)
LEFT JOIN ({feedback.PREVIEW_RATE_SQL}) pr USING (course_id)
LEFT JOIN ({feedback.REVIEW_RATE_SQL}) rv USING (course_id)
"""


CLASS_SUMMARY_SQL = _class_summary_sql(False, grading.GREATEST)
CLASS_SUMMARY_WITH_EXAMS_SQL = _class_summary_sql(True, grading.GREATEST)
CLASS_SUMMARY_LATEST_SQL = _class_summary_sql(False, grading.LATEST)


def _student_summary_sql(focus: str) -> str:
    return f"""
SELECT k.course_id AS v_tid, k.student_id AS ui_student_id,
       coalesce(f.focus_rate, 0.0) AS stu_focusRate,
       coalesce(a.rate, 0.0) AS objective_correctRate,
       coalesce(m.self_mark, 0.0) AS self_mark,
       coalesce(r.name, '') AS v_student_name
FROM (
  SELECT course_id, student_id FROM ({focus})
  UNION SELECT course_id, student_id FROM ({grading.STUDENT_OBJECTIVE_ACCURACY_SQL})
  UNION SELECT course_id, student_id FROM ({feedback.STUDENT_SELF_MARK_SQL})
  UNION SELECT course_id, student_id FROM ({engagement.ROSTER_SQL})
) k
LEFT JOIN ({focus}) f USING (course_id, student_id)
LEFT JOIN ({grading.STUDENT_OBJECTIVE_ACCURACY_SQL}) a USING (course_id, student_id)
LEFT JOIN ({feedback.STUDENT_SELF_MARK_SQL}) m USING (course_id, student_id)
LEFT JOIN (SELECT course_id, student_id, max(student_name) AS name FROM ({engagement.ROSTER_SQL})
           GROUP BY course_id, student_id) r USING (course_id, student_id)
"""


STUDENT_SUMMARY_SQL = _student_summary_sql(engagement.STUDENT_FOCUS_RATE_SQL)
STUDENT_SUMMARY_WITH_EXAMS_SQL = _student_summary_sql(engagement.STUDENT_FOCUS_RATE_WITH_EXAMS_SQL)

_REPORT_QT = ("course_id AS v_tid, process_no AS ui_process_no, interact_no AS ui_interaction_no, "
              "question_no AS ui_question_id, sub_question_no AS ui_subquestion_no, "
              "question_type AS ui_question_type")
_QT = "course_id, process_no, interact_no, question_no, sub_question_no, question_type"

UNANSWERED_STUDENTS_SQL = f"""
WITH answered AS (
  SELECT * FROM ({grading.ISSUED_QUESTION_ANSWERS_SQL}) WHERE question_type IN (301, 302, 304)
)
SELECT {_REPORT_QT}, student_id AS ui_student_id FROM (
  SELECT q.*, r.student_id
  FROM (SELECT DISTINCT {_QT} FROM answered) q
  JOIN (SELECT DISTINCT course_id, student_id FROM ({engagement.ROSTER_SQL})) r USING (course_id)
  WHERE NOT EXISTS (
    SELECT 1 FROM answered a
    WHERE a.course_id = q.course_id AND a.process_no = q.process_no
      AND a.interact_no = q.interact_no AND a.question_no = q.question_no
      AND a.sub_question_no = q.sub_question_no AND a.question_type = q.question_type
      AND a.student_id = r.student_id)
)
"""

CHOICE_DISTRIBUTION_SQL = f"""
SELECT {_REPORT_QT}, answer AS selected, CAST(count(*) AS INTEGER) AS selected_times
FROM ({grading.ISSUED_QUESTION_ANSWERS_SQL}) WHERE question_type IN (301, 302, 304)
GROUP BY {_QT}, answer
"""


def _histogram_sql(mistakes: str) -> str:
    return f"""
SELECT {_REPORT_QT}, mistakes AS ui_mistake_num, CAST(count(*) AS INTEGER) AS ui_mistake_sut_num
FROM ({mistakes}) GROUP BY {_QT}, mistakes
"""


MATCHING_MISTAKE_HISTOGRAM_SQL = _histogram_sql(grading.MATCHING_MISTAKES_SQL)
MATCHING_HISTOGRAM_COMPARE_LAST_SQL = _histogram_sql(grading.MATCHING_MISTAKES_COMPARE_LAST_SQL)


def _question_rates_sql(pick: str) -> str:
    return f"""
SELECT {_REPORT_QT}, coalesce(rate, 0.0) AS finishRate_correctRate FROM (
  SELECT * FROM ({grading._question_accuracy_sql(pick)})
  UNION ALL SELECT * FROM ({grading._question_completion_sql(pick)})
)
"""


QUESTION_RATES_SQL = _question_rates_sql(grading.GREATEST)
QUESTION_RATES_LATEST_SQL = _question_rates_sql(grading.LATEST)

PERSONAL_DEVELOPMENT_SQL = f"""
SELECT course_id AS v_tid, student_id AS ui_student_id, subject_name AS v_subject_name,
       payload AS v_json, create_time AS dt_create_time, modify_time AS dt_modify_time
FROM lesson_records WHERE table_name = '{codes.PERSONAL_DEVELOPMENT}'
"""
