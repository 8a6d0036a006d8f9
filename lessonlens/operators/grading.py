"""Grading: answer keys, final answers, accuracy, completion and marking.

Choosing one row among several (a re-issued question, a changed answer, a
re-mark) is a grouped ``max`` over a struct whose field order is the order of
preference. Struct comparison puts nulls first, so "null lowest" comes free,
and the choice is an aggregate with a map-side partial step rather than a
window that sorts every row of a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens import codes
from lessonlens.functions.matching import matching_mistakes as mistakes_expr
from lessonlens.functions.rates import percent_rate, percent_rate_sql
from lessonlens.operators.base import (
    QUESTION_KEY,
    QUESTION_WITH_TYPE,
    attach_per_course,
    attach_per_key,
    count_as,
    table_rows,
    valid_submission_filter,
)
from lessonlens.operators.engagement import SIGN_IN_COUNT_SQL

GREATEST = "greatest"
LATEST = "latest"

ANSWER_COLUMNS = QUESTION_WITH_TYPE + ["student_id", "answer", "answer_time"]


def answer_key(records: DataFrame, pick: str = GREATEST) -> DataFrame:
    """One key per question of type 301-305.

    ``greatest`` keeps the row with the greatest right_answer text, then
    create_time, then type: a re-issued question keeps the greater text, as
    the classroom system always did. ``latest`` keeps the latest create_time,
    then the greatest text, then type.
    """
    rows = (table_rows(records, codes.QUESTION,
                       QUESTION_KEY + ["question_type", "right_answer", "create_time"])
            .filter(F.col("question_type").between(codes.QUESTION_TYPES[0],
                                                   codes.QUESTION_TYPES[-1])))
    order = (["right_answer", "create_time", "question_type"] if pick == GREATEST
             else ["create_time", "right_answer", "question_type"])
    best = rows.groupBy(*QUESTION_KEY).agg(F.max(F.struct(*order)).alias("_best"))
    return best.select(*QUESTION_KEY, F.col("_best.question_type").alias("question_type"),
                       F.col("_best.right_answer").alias("right_answer"))


def question_counts(keys: DataFrame) -> DataFrame:
    """O and S: keys of objective (301-304) and subjective (305) type."""
    t = F.col("question_type")
    return keys.groupBy("course_id").agg(
        F.count_if(t.isin(list(codes.OBJECTIVE_TYPES))).cast("int").alias("objective"),
        F.count_if(t == codes.SUBJECTIVE_TYPE).cast("int").alias("subjective"))


def _valid_answers(records: DataFrame) -> DataFrame:
    return valid_submission_filter(
        table_rows(records, codes.PRACTISE_REPLY,
                   QUESTION_KEY + ["interact_type", "student_id", "answer", "answer_time",
                                   "submit_type"],
                   require=("course_id", "student_id")))


def paper_answer_resolution(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Paper-test answers (type 311) take their question's type; unknown ones drop."""
    paper = (_valid_answers(records)
             .filter(F.col("interact_type") == codes.PAPER_TEST_TYPE)
             .select(*QUESTION_KEY, "student_id", "answer", "answer_time")
             .distinct())
    return (attach_per_key(paper, keys.select(*QUESTION_KEY, "question_type"), QUESTION_KEY,
                           "inner")
            .select(*ANSWER_COLUMNS))


def unified_answers(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Direct answers (type 301-305 as their question type) plus resolved paper answers."""
    direct = (_valid_answers(records)
              .filter(F.col("interact_type").between(codes.QUESTION_TYPES[0],
                                                     codes.QUESTION_TYPES[-1]))
              .withColumn("question_type", F.col("interact_type"))
              .select(*ANSWER_COLUMNS)
              .distinct())
    return direct.unionByName(paper_answer_resolution(records, keys))


def final_answer(answers: DataFrame, pick: str = GREATEST) -> DataFrame:
    """One answer per student and question.

    ``greatest`` keeps the greatest answer text (B changed to A stays B), as
    the classroom system always did; ``latest`` keeps the latest answer_time,
    then the greatest text.
    """
    keys = QUESTION_WITH_TYPE + ["student_id"]
    if pick == GREATEST:
        return answers.groupBy(*keys).agg(F.max("answer").alias("answer"))
    best = answers.groupBy(*keys).agg(F.max(F.struct("answer_time", "answer")).alias("_best"))
    return best.select(*keys, F.col("_best.answer").alias("answer"))


def keyed_final_answers(records: DataFrame, keys: DataFrame, pick: str = GREATEST) -> DataFrame:
    """Issued final answers with their key text: one scan, one join, one aggregate.

    Equal to the final answers (``final_answer`` over ``unified_answers``)
    joined with the keys on question and type. Answers of types 301-305 and paper-test answers (311) are read in one
    pass and joined to the keys on the question (salted, as one question of a
    large lesson gathers many answers); a paper answer takes the
    key's type, a direct answer must carry it. The choice of one answer per
    student is then a grouped max over rows that all share the question and
    type, so filtering before choosing changes nothing, and repeated rows need
    no separate distinct step: max is the same with or without them.
    """
    lo, hi = codes.QUESTION_TYPES[0], codes.QUESTION_TYPES[-1]
    t = F.col("interact_type")
    answers = (_valid_answers(records)
               .filter(t.between(lo, hi) | (t == codes.PAPER_TEST_TYPE))
               .select(*QUESTION_KEY, "interact_type", "student_id", "answer", "answer_time"))
    joined = attach_per_key(answers, keys, QUESTION_KEY, "inner")
    issued = joined.filter((t == codes.PAPER_TEST_TYPE) | (t == F.col("question_type")))
    group = QUESTION_WITH_TYPE + ["student_id"]
    if pick == GREATEST:
        chosen = issued.groupBy(*group).agg(F.max("answer").alias("answer"),
                                            F.max("right_answer").alias("right_answer"))
    else:
        chosen = (issued.groupBy(*group)
                  .agg(F.max(F.struct("answer_time", "answer")).alias("_best"),
                       F.max("right_answer").alias("right_answer"))
                  .select(*group, F.col("_best.answer").alias("answer"), "right_answer"))
    return chosen.select(*group, "answer", "right_answer")


def issued_question_answers(issued_keyed: DataFrame) -> DataFrame:
    return issued_keyed.drop("right_answer")


def correct_objective_answers(issued_keyed: DataFrame) -> DataFrame:
    """Objective answers exactly equal to the key; null equals null."""
    return (issued_keyed
            .filter(F.col("question_type").isin(list(codes.OBJECTIVE_TYPES))
                    & F.col("answer").eqNullSafe(F.col("right_answer")))
            .drop("right_answer"))


def matching_mistakes(issued_keyed: DataFrame, compare_last: bool = False) -> DataFrame:
    """Mistakes of each non-empty answer to a keyed matching question."""
    return (issued_keyed
            .filter((F.col("question_type") == codes.MATCHING_TYPE)
                    & F.col("answer").isNotNull() & (F.col("answer") != "")
                    & F.col("right_answer").isNotNull())
            .select(*QUESTION_WITH_TYPE, "student_id",
                    mistakes_expr(F.col("answer"), F.col("right_answer"), compare_last)
                    .alias("mistakes")))


def class_objective_accuracy(correct: DataFrame, denominators: DataFrame) -> DataFrame:
    """R and pct(R, O * N) per course with a correct objective answer."""
    r = correct.groupBy("course_id").agg(count_as("correct"))
    base = (F.coalesce(F.col("objective_questions"), F.lit(0)).cast("long")
            * F.coalesce(F.col("sign_ins"), F.lit(0)).cast("long"))
    return (r.join(denominators.select("course_id", "objective_questions", "sign_ins"),
                   "course_id", "left")
            .select("course_id", "correct", percent_rate(F.col("correct"), base).alias("rate")))


def class_subjective_completion(issued: DataFrame, denominators: DataFrame) -> DataFrame:
    """pct(answers to issued subjective questions, S * N); empty answers count."""
    done = (issued.filter(F.col("question_type") == codes.SUBJECTIVE_TYPE)
            .groupBy("course_id").agg(count_as("_done")))
    base = (F.coalesce(F.col("subjective_questions"), F.lit(0)).cast("long")
            * F.coalesce(F.col("sign_ins"), F.lit(0)).cast("long"))
    return (done.join(denominators.select("course_id", "subjective_questions", "sign_ins"),
                      "course_id", "left")
            .select("course_id", percent_rate(F.col("_done"), base).alias("rate")))


def latest_marking(records: DataFrame) -> DataFrame:
    """Latest valid mark per (question, marking); filters run before choosing."""
    keys = QUESTION_KEY + ["correct_id"]
    rows = (table_rows(records, codes.PRACTISE_CORRECT,
                       keys + ["score", "submit_type", "create_time"])
            .filter((F.col("submit_type") == codes.VALID_SUBMISSION)
                    & (F.col("score") != codes.UNMARKED_SCORE)))
    best = rows.groupBy(*keys).agg(F.max(F.struct("create_time", "score")).alias("_best"))
    return best.select(*keys, F.col("_best.score").alias("score"))


def marking_totals(marks: DataFrame) -> DataFrame:
    return marks.groupBy("course_id").agg(count_as("marks"), F.sum("score").alias("score"))


def composite_correct_rate(objective: DataFrame, totals: DataFrame,
                           denominators: DataFrame) -> DataFrame:
    """pct(10 R + score, 10 O N + 10 marks) for courses with R > 0."""
    joined = (objective.select("course_id", "correct")
              .join(totals, "course_id", "left")
              .join(denominators.select("course_id", "objective_questions", "sign_ins"),
                    "course_id", "left"))
    num = F.col("correct") * F.lit(10.0) + F.coalesce(F.col("score"), F.lit(0.0))
    den = (F.lit(10) * F.coalesce(F.col("objective_questions"), F.lit(0)).cast("long")
           * F.coalesce(F.col("sign_ins"), F.lit(0)).cast("long")
           + F.lit(10) * F.coalesce(F.col("marks"), F.lit(0)).cast("long"))
    return joined.select("course_id", percent_rate(num, den).alias("rate"))


def student_objective_accuracy(correct: DataFrame, denominators: DataFrame) -> DataFrame:
    """pct(a student's correct objective answers, O)."""
    per_student = correct.groupBy("course_id", "student_id").agg(count_as("_correct"))
    joined = attach_per_course(per_student,
                               denominators.select("course_id", "objective_questions"))
    return joined.select("course_id", "student_id",
                         percent_rate(F.col("_correct"),
                                      F.coalesce(F.col("objective_questions"), F.lit(0)))
                         .alias("rate"))


def question_accuracy(correct: DataFrame, denominators: DataFrame) -> DataFrame:
    """pct(correct answers to an objective question, N)."""
    per_q = correct.groupBy(*QUESTION_WITH_TYPE).agg(count_as("_n"))
    joined = attach_per_course(per_q, denominators.select("course_id", "sign_ins"))
    return joined.select(*QUESTION_WITH_TYPE,
                         percent_rate(F.col("_n"), F.coalesce(F.col("sign_ins"), F.lit(0)))
                         .alias("rate"))


def question_completion(issued: DataFrame, denominators: DataFrame) -> DataFrame:
    """pct(answers to an issued subjective question, N); empty answers count."""
    per_q = (issued.filter(F.col("question_type") == codes.SUBJECTIVE_TYPE)
             .groupBy(*QUESTION_WITH_TYPE).agg(count_as("_n")))
    joined = attach_per_course(per_q, denominators.select("course_id", "sign_ins"))
    return joined.select(*QUESTION_WITH_TYPE,
                         percent_rate(F.col("_n"), F.coalesce(F.col("sign_ins"), F.lit(0)))
                         .alias("rate"))


# Reference SQL (DuckDB) of the same metrics, used by the tests.

def _n(c: str) -> str:
    return f"coalesce({c}, 0)"


_QK = "course_id, process_no, interact_no, question_no, sub_question_no"
_QT = _QK + ", question_type"
_QK_SELECT = (f"course_id, {_n('process_no')} AS process_no, {_n('interact_no')} AS interact_no, "
              f"{_n('question_no')} AS question_no, {_n('sub_question_no')} AS sub_question_no")


def _answer_key_sql(pick: str) -> str:
    order = ("right_answer DESC NULLS LAST, create_time DESC NULLS LAST, question_type DESC"
             if pick == GREATEST else
             "create_time DESC NULLS LAST, right_answer DESC NULLS LAST, question_type DESC")
    return f"""
SELECT {_QT}, right_answer FROM (
  SELECT *, row_number() OVER (PARTITION BY {_QK} ORDER BY {order}) AS rk FROM (
    SELECT {_QK_SELECT}, {_n('question_type')} AS question_type, right_answer, create_time
    FROM lesson_records
    WHERE table_name = '{codes.QUESTION}' AND course_id IS NOT NULL
      AND {_n('question_type')} BETWEEN 301 AND 305
  )
) WHERE rk = 1
"""


ANSWER_KEY_SQL = _answer_key_sql(GREATEST)
ANSWER_KEY_LATEST_SQL = _answer_key_sql(LATEST)


def _question_counts_sql(keys: str) -> str:
    return f"""
SELECT course_id,
       CAST(count(*) FILTER (WHERE question_type BETWEEN 301 AND 304) AS INTEGER) AS objective,
       CAST(count(*) FILTER (WHERE question_type = 305) AS INTEGER) AS subjective
FROM ({keys}) GROUP BY course_id
"""


QUESTION_COUNTS_SQL = _question_counts_sql(ANSWER_KEY_SQL)

_VALID_ANSWER_WHERE = (f"table_name = '{codes.PRACTISE_REPLY}' AND course_id IS NOT NULL "
                       f"AND student_id IS NOT NULL AND {_n('submit_type')} = 1")


def _paper_sql(keys: str) -> str:
    return f"""
SELECT p.course_id, p.process_no, p.interact_no, p.question_no, p.sub_question_no,
       k.question_type, p.student_id, p.answer, p.answer_time
FROM (
  SELECT DISTINCT {_QK_SELECT}, student_id, answer, answer_time FROM lesson_records
  WHERE {_VALID_ANSWER_WHERE} AND {_n('interact_type')} = 311
) p JOIN ({keys}) k USING ({_QK})
"""


PAPER_ANSWER_RESOLUTION_SQL = _paper_sql(ANSWER_KEY_SQL)


def _unified_answers_sql(keys: str) -> str:
    return f"""
SELECT * FROM (
  SELECT DISTINCT {_QK_SELECT}, {_n('interact_type')} AS question_type, student_id, answer,
         answer_time
  FROM lesson_records
  WHERE {_VALID_ANSWER_WHERE} AND {_n('interact_type')} BETWEEN 301 AND 305
)
UNION ALL
SELECT * FROM ({_paper_sql(keys)})
"""


UNIFIED_ANSWERS_SQL = _unified_answers_sql(ANSWER_KEY_SQL)


def _final_answer_sql(pick: str, keys: str) -> str:
    if pick == GREATEST:
        return f"""
SELECT {_QT}, student_id, max(answer) AS answer
FROM ({_unified_answers_sql(keys)}) GROUP BY {_QT}, student_id
"""
    return f"""
SELECT {_QT}, student_id, answer FROM (
  SELECT *, row_number() OVER (PARTITION BY {_QT}, student_id
                               ORDER BY answer_time DESC NULLS LAST, answer DESC NULLS LAST) AS rk
  FROM ({_unified_answers_sql(keys)})
) WHERE rk = 1
"""


FINAL_ANSWER_SQL = _final_answer_sql(GREATEST, ANSWER_KEY_SQL)


def _issued_keyed_sql(pick: str) -> str:
    keys = _answer_key_sql(pick)
    return f"""
SELECT f.*, k.right_answer FROM ({_final_answer_sql(pick, keys)}) f
JOIN ({keys}) k USING ({_QT})
"""


def _issued_sql(pick: str) -> str:
    return f"SELECT * EXCLUDE (right_answer) FROM ({_issued_keyed_sql(pick)})"


def _correct_sql(pick: str) -> str:
    return f"""
SELECT * EXCLUDE (right_answer) FROM ({_issued_keyed_sql(pick)})
WHERE question_type BETWEEN 301 AND 304 AND answer IS NOT DISTINCT FROM right_answer
"""


ISSUED_QUESTION_ANSWERS_SQL = _issued_sql(GREATEST)
CORRECT_OBJECTIVE_ANSWERS_SQL = _correct_sql(GREATEST)


def _mistakes_sql(compare_last: bool) -> str:
    limit = "length(a)" if compare_last else "length(a) - 1"
    return f"""
SELECT {_QT}, student_id,
       CAST(length(k) - length(list_filter(range(greatest(least({limit}, length(k)), 0)),
                                           lambda p: substr(a, p + 1, 1) = substr(k, p + 1, 1)))
            AS INTEGER) AS mistakes
FROM (
  SELECT *, regexp_replace(answer, '[0-9]', '', 'g') AS a,
         regexp_replace(right_answer, '[0-9]', '', 'g') AS k
  FROM ({_issued_keyed_sql(GREATEST)})
  WHERE question_type = 303 AND answer IS NOT NULL AND answer <> '' AND right_answer IS NOT NULL
)
"""


MATCHING_MISTAKES_SQL = _mistakes_sql(False)
MATCHING_MISTAKES_COMPARE_LAST_SQL = _mistakes_sql(True)


def _class_objective_sql(pick: str) -> str:
    rate = percent_rate_sql("r.correct",
                            "CAST(coalesce(q.objective, 0) AS BIGINT) * coalesce(s.sign_ins, 0)")
    return f"""
SELECT r.course_id, r.correct, {rate} AS rate FROM (
  SELECT course_id, CAST(count(*) AS INTEGER) AS correct FROM ({_correct_sql(pick)}) GROUP BY course_id
) r
LEFT JOIN ({_question_counts_sql(_answer_key_sql(pick))}) q USING (course_id)
LEFT JOIN ({SIGN_IN_COUNT_SQL}) s USING (course_id)
"""


def _class_subjective_sql(pick: str) -> str:
    rate = percent_rate_sql("d.done",
                            "CAST(coalesce(q.subjective, 0) AS BIGINT) * coalesce(s.sign_ins, 0)")
    return f"""
SELECT d.course_id, {rate} AS rate FROM (
  SELECT course_id, count(*) AS done FROM ({_issued_sql(pick)}) WHERE question_type = 305
  GROUP BY course_id
) d
LEFT JOIN ({_question_counts_sql(_answer_key_sql(pick))}) q USING (course_id)
LEFT JOIN ({SIGN_IN_COUNT_SQL}) s USING (course_id)
"""


CLASS_OBJECTIVE_ACCURACY_SQL = _class_objective_sql(GREATEST)
CLASS_SUBJECTIVE_COMPLETION_SQL = _class_subjective_sql(GREATEST)

LATEST_MARKING_SQL = f"""
SELECT {_QK}, correct_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY {_QK}, correct_id
                               ORDER BY create_time DESC NULLS LAST, score DESC) AS rk
  FROM (
    SELECT {_QK_SELECT}, correct_id, coalesce(score, 0.0) AS score, create_time
    FROM lesson_records
    WHERE table_name = '{codes.PRACTISE_CORRECT}' AND course_id IS NOT NULL
      AND {_n('submit_type')} = 1 AND coalesce(score, 0.0) <> -1
  )
) WHERE rk = 1
"""

MARKING_TOTALS_SQL = f"""
SELECT course_id, CAST(count(*) AS INTEGER) AS marks, sum(score) AS score
FROM ({LATEST_MARKING_SQL}) GROUP BY course_id
"""


def _composite_sql(pick: str) -> str:
    rate = percent_rate_sql(
        "o.correct * 10.0 + coalesce(m.score, 0.0)",
        "10 * CAST(coalesce(q.objective, 0) AS BIGINT) * coalesce(s.sign_ins, 0) "
        "+ 10 * coalesce(m.marks, 0)")
    return f"""
SELECT o.course_id, {rate} AS rate
FROM ({_class_objective_sql(pick)}) o
LEFT JOIN ({MARKING_TOTALS_SQL}) m USING (course_id)
LEFT JOIN ({_question_counts_sql(_answer_key_sql(pick))}) q USING (course_id)
LEFT JOIN ({SIGN_IN_COUNT_SQL}) s USING (course_id)
"""


COMPOSITE_CORRECT_RATE_SQL = _composite_sql(GREATEST)

STUDENT_OBJECTIVE_ACCURACY_SQL = f"""
SELECT c.course_id, c.student_id, {percent_rate_sql('c.n', 'coalesce(q.objective, 0)')} AS rate
FROM (SELECT course_id, student_id, count(*) AS n FROM ({CORRECT_OBJECTIVE_ANSWERS_SQL})
      GROUP BY course_id, student_id) c
LEFT JOIN ({QUESTION_COUNTS_SQL}) q USING (course_id)
"""


def _question_accuracy_sql(pick: str) -> str:
    return f"""
SELECT c.course_id, c.process_no, c.interact_no, c.question_no, c.sub_question_no,
       c.question_type, {percent_rate_sql('c.n', 'coalesce(s.sign_ins, 0)')} AS rate
FROM (SELECT {_QT}, count(*) AS n FROM ({_correct_sql(pick)}) GROUP BY {_QT}) c
LEFT JOIN ({SIGN_IN_COUNT_SQL}) s USING (course_id)
"""


def _question_completion_sql(pick: str) -> str:
    return f"""
SELECT c.course_id, c.process_no, c.interact_no, c.question_no, c.sub_question_no,
       c.question_type, {percent_rate_sql('c.n', 'coalesce(s.sign_ins, 0)')} AS rate
FROM (SELECT {_QT}, count(*) AS n FROM ({_issued_sql(pick)}) WHERE question_type = 305
      GROUP BY {_QT}) c
LEFT JOIN ({SIGN_IN_COUNT_SQL}) s USING (course_id)
"""


QUESTION_ACCURACY_SQL = _question_accuracy_sql(GREATEST)
QUESTION_COMPLETION_SQL = _question_completion_sql(GREATEST)
