"""Attendance and engagement: sign-ins, issued interactions, replies, focus.

Every count is exact. Distinct sets are built on their full key first and
counted per course afterwards, so the shuffle that removes duplicates spreads
over fine-grained keys and the per-course count merges partial counts; a
lesson holding a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlens import codes
from lessonlens.functions.rates import percent_rate, percent_rate_sql
from lessonlens.operators.base import attach_per_course, count_as, table_rows, type_code_filter


def roster(records: DataFrame) -> DataFrame:
    """Distinct (course, student, name) sign-ins; two names give two rows."""
    return table_rows(records, codes.LOGIN, ["course_id", "student_id", "student_name"],
                      require=("course_id", "student_id")).distinct()


def sign_in_count(roster_df: DataFrame) -> DataFrame:
    """N: roster rows per course. Its courses are the lessons reported."""
    return roster_df.groupBy("course_id").agg(count_as("sign_ins"))


def issued_interactions(records: DataFrame) -> DataFrame:
    """Distinct (course, process, interaction, type) issued, counted types only."""
    return type_code_filter(
        table_rows(records, codes.ISSUE_TABLES,
                   ["course_id", "process_no", "interact_no", "interact_type"]),
        codes.COUNTED_TYPES).distinct()


def interaction_count(issued: DataFrame) -> DataFrame:
    """I: distinct (process, interaction, type) of counted types per course."""
    return issued.groupBy("course_id").agg(count_as("interactions"))


def exam_ids(records: DataFrame) -> DataFrame:
    """Distinct (course, exam id); a null id is one value of its own."""
    return table_rows(records, codes.EXAM, ["course_id", "exam_id"]).distinct()


def exam_count(exams: DataFrame) -> DataFrame:
    """Distinct exam ids per course."""
    return exams.groupBy("course_id").agg(count_as("exams"))


def exam_adjusted_interactions(interactions: DataFrame, exams: DataFrame) -> DataFrame:
    """I plus exams, for courses with counted interactions only."""
    return (interactions.join(exams, "course_id", "left")
            .select("course_id",
                    (F.col("interactions") + F.coalesce(F.col("exams"), F.lit(0)))
                    .cast("int").alias("interactions")))


def reply_type(include_exams: bool = False) -> Column:
    """The interaction type a reply counts under, or null when it does not count.

    Evaluations count as type 111 and group contributions and evaluations as
    411, whatever type they carry; replies of the five reply tables count
    under their own type when it is a counted one. With ``include_exams``,
    exam replies of types 601-607 fold into one exam type, 600.
    """
    t = F.col("table_name")
    raw = F.col("interact_type")
    lo, hi = codes.EXAM_REPLY_TYPES
    kind = (F.when(t == codes.EVALUATE, F.lit(codes.EVALUATE_TYPE))
            .when(t.isin(codes.GROUP_CONTRIBUTION, codes.GROUP_EVALUATE), F.lit(codes.GROUP_TYPE)))
    if include_exams:
        kind = kind.when(t == codes.EXAM_REPLY, F.when(raw.between(lo, hi), F.lit(codes.EXAM_TYPE)))
    return kind.otherwise(F.when(raw.isin(list(codes.COUNTED_TYPES)), raw))


def unified_replies(records: DataFrame, include_exams: bool = False) -> DataFrame:
    """Distinct (course, process, interaction, type, student) replies.

    One scan covers the five reply tables (counted types only), evaluations
    (type 111), group contributions and evaluations (type 411) and, with
    ``include_exams``, exam replies of types 601-607 folded into 600.
    """
    tables = list(codes.REPLY_TABLES) + [codes.EVALUATE, codes.GROUP_CONTRIBUTION,
                                         codes.GROUP_EVALUATE]
    if include_exams:
        tables.append(codes.EXAM_REPLY)
    rows = table_rows(records, tables,
                      ["table_name", "course_id", "process_no", "interact_no", "interact_type",
                       "student_id"],
                      require=("course_id", "student_id"))
    return (rows.select("course_id", "process_no", "interact_no",
                        reply_type(include_exams).alias("interact_type"), "student_id")
            .filter(F.col("interact_type").isNotNull())
            .distinct())


def student_replies_by_type(replies: DataFrame) -> DataFrame:
    """Interactions of each type a student replied to (replies are distinct)."""
    return replies.groupBy("course_id", "interact_type", "student_id").agg(count_as("times"))


def responders_by_type(by_student: DataFrame) -> DataFrame:
    """Students with at least one reply of a type, signed in or not."""
    return by_student.groupBy("course_id", "interact_type").agg(count_as("responders"))


def non_responders_by_type(responders: DataFrame, sign_ins: DataFrame) -> DataFrame:
    """N minus responders per type, for courses with sign-ins, when positive."""
    return (responders.join(sign_ins, "course_id", "inner")
            .select("course_id", "interact_type",
                    (F.col("sign_ins") - F.col("responders")).cast("int").alias("missing"))
            .filter(F.col("missing") > 0))


def most_ignored_type(non_responders: DataFrame) -> DataFrame:
    """The type with the most non-responders; ties go to the smaller code.

    A course has at most one row per type code here, so the per-course
    window is small whatever the size of the lesson.
    """
    w = Window.partitionBy("course_id").orderBy(F.col("missing").desc(),
                                                F.col("interact_type").asc())
    return (non_responders.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .select("course_id", "interact_type", "missing"))


def class_focus_rate(responders: DataFrame, denominators: DataFrame) -> DataFrame:
    """pct(sum of responders over types, I * N) per course with replies."""
    total = responders.groupBy("course_id").agg(F.sum("responders").alias("_replied"))
    joined = total.join(denominators.select("course_id", "sign_ins", "interactions"),
                        "course_id", "left")
    base = (F.coalesce(F.col("interactions"), F.lit(0)).cast("long")
            * F.coalesce(F.col("sign_ins"), F.lit(0)).cast("long"))
    return joined.select("course_id", percent_rate(F.col("_replied"), base).alias("focus_rate"))


def student_focus_rate(by_student: DataFrame, denominators: DataFrame) -> DataFrame:
    """pct(interactions a student replied to, I); may exceed 100."""
    total = by_student.groupBy("course_id", "student_id").agg(F.sum("times").alias("_times"))
    joined = attach_per_course(total, denominators.select("course_id", "interactions"))
    return joined.select("course_id", "student_id",
                         percent_rate(F.col("_times"),
                                      F.coalesce(F.col("interactions"), F.lit(0)))
                         .alias("focus_rate"))


# Reference SQL (DuckDB) of the same metrics, used by the tests. Each is one
# statement over the table ``lesson_records``.

def _n(c: str) -> str:
    return f"coalesce({c}, 0)"


_COUNTED = ", ".join(str(c) for c in codes.COUNTED_TYPES)
_ISSUE = ", ".join(f"'{t}'" for t in codes.ISSUE_TABLES)
_REPLY = ", ".join(f"'{t}'" for t in codes.REPLY_TABLES)

ROSTER_SQL = f"""
SELECT DISTINCT course_id, student_id, student_name
FROM lesson_records
WHERE table_name = '{codes.LOGIN}' AND course_id IS NOT NULL AND student_id IS NOT NULL
"""

SIGN_IN_COUNT_SQL = f"""
SELECT course_id, CAST(count(*) AS INTEGER) AS sign_ins FROM ({ROSTER_SQL}) GROUP BY course_id
"""

INTERACTION_COUNT_SQL = f"""
SELECT course_id, CAST(count(*) AS INTEGER) AS interactions FROM (
  SELECT DISTINCT course_id, {_n('process_no')} AS p, {_n('interact_no')} AS i,
         {_n('interact_type')} AS t
  FROM lesson_records
  WHERE table_name IN ({_ISSUE}) AND course_id IS NOT NULL
    AND {_n('interact_type')} IN ({_COUNTED})
) GROUP BY course_id
"""

EXAM_COUNT_SQL = f"""
SELECT course_id, CAST(count(*) AS INTEGER) AS exams FROM (
  SELECT DISTINCT course_id, exam_id FROM lesson_records
  WHERE table_name = '{codes.EXAM}' AND course_id IS NOT NULL
) GROUP BY course_id
"""

EXAM_ADJUSTED_INTERACTIONS_SQL = f"""
SELECT i.course_id, CAST(i.interactions + coalesce(e.exams, 0) AS INTEGER) AS interactions
FROM ({INTERACTION_COUNT_SQL}) i LEFT JOIN ({EXAM_COUNT_SQL}) e USING (course_id)
"""


def _replies_sql(include_exams: bool) -> str:
    exam_part = ""
    if include_exams:
        exam_part = f"""
  UNION ALL
  SELECT course_id, {_n('process_no')}, {_n('interact_no')}, {codes.EXAM_TYPE}, student_id
  FROM lesson_records
  WHERE table_name = '{codes.EXAM_REPLY}' AND course_id IS NOT NULL AND student_id IS NOT NULL
    AND {_n('interact_type')} BETWEEN {codes.EXAM_REPLY_TYPES[0]} AND {codes.EXAM_REPLY_TYPES[1]}"""
    return f"""
SELECT DISTINCT course_id, process_no, interact_no, interact_type, student_id FROM (
  SELECT course_id, {_n('process_no')} AS process_no, {_n('interact_no')} AS interact_no,
         {_n('interact_type')} AS interact_type, student_id
  FROM lesson_records
  WHERE table_name IN ({_REPLY}) AND course_id IS NOT NULL AND student_id IS NOT NULL
    AND {_n('interact_type')} IN ({_COUNTED})
  UNION ALL
  SELECT course_id, {_n('process_no')}, {_n('interact_no')}, {codes.EVALUATE_TYPE}, student_id
  FROM lesson_records
  WHERE table_name = '{codes.EVALUATE}' AND course_id IS NOT NULL AND student_id IS NOT NULL
  UNION ALL
  SELECT course_id, {_n('process_no')}, {_n('interact_no')}, {codes.GROUP_TYPE}, student_id
  FROM lesson_records
  WHERE table_name IN ('{codes.GROUP_CONTRIBUTION}', '{codes.GROUP_EVALUATE}')
    AND course_id IS NOT NULL AND student_id IS NOT NULL{exam_part}
)
"""


UNIFIED_REPLIES_SQL = _replies_sql(False)
UNIFIED_REPLIES_WITH_EXAMS_SQL = _replies_sql(True)


def _by_student_sql(replies: str) -> str:
    return f"""
SELECT course_id, interact_type, student_id, CAST(count(*) AS INTEGER) AS times
FROM ({replies}) GROUP BY course_id, interact_type, student_id
"""


def _responders_sql(replies: str) -> str:
    return f"""
SELECT course_id, interact_type, CAST(count(*) AS INTEGER) AS responders
FROM ({_by_student_sql(replies)}) GROUP BY course_id, interact_type
"""


def _non_responders_sql(replies: str) -> str:
    return f"""
SELECT r.course_id, r.interact_type, CAST(s.sign_ins - r.responders AS INTEGER) AS missing
FROM ({_responders_sql(replies)}) r JOIN ({SIGN_IN_COUNT_SQL}) s USING (course_id)
WHERE s.sign_ins - r.responders > 0
"""


def _most_ignored_sql(replies: str) -> str:
    return f"""
SELECT course_id, interact_type, missing FROM (
  SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY missing DESC, interact_type ASC) AS rk
  FROM ({_non_responders_sql(replies)})
) WHERE rk = 1
"""


STUDENT_REPLIES_BY_TYPE_SQL = _by_student_sql(UNIFIED_REPLIES_SQL)
RESPONDERS_BY_TYPE_SQL = _responders_sql(UNIFIED_REPLIES_SQL)
NON_RESPONDERS_BY_TYPE_SQL = _non_responders_sql(UNIFIED_REPLIES_SQL)
MOST_IGNORED_TYPE_SQL = _most_ignored_sql(UNIFIED_REPLIES_SQL)
MOST_IGNORED_TYPE_WITH_EXAMS_SQL = _most_ignored_sql(UNIFIED_REPLIES_WITH_EXAMS_SQL)


def _class_focus_sql(replies: str, interactions: str) -> str:
    rate = percent_rate_sql("r.replied", "CAST(coalesce(i.interactions, 0) AS BIGINT) * coalesce(s.sign_ins, 0)")
    return f"""
SELECT r.course_id, {rate} AS focus_rate
FROM (SELECT course_id, sum(responders) AS replied FROM ({_responders_sql(replies)}) GROUP BY course_id) r
LEFT JOIN ({interactions}) i USING (course_id)
LEFT JOIN ({SIGN_IN_COUNT_SQL}) s USING (course_id)
"""


def _student_focus_sql(replies: str, interactions: str) -> str:
    rate = percent_rate_sql("t.total", "coalesce(i.interactions, 0)")
    return f"""
SELECT t.course_id, t.student_id, {rate} AS focus_rate
FROM (SELECT course_id, student_id, sum(times) AS total FROM ({_by_student_sql(replies)})
      GROUP BY course_id, student_id) t
LEFT JOIN ({interactions}) i USING (course_id)
"""


CLASS_FOCUS_RATE_SQL = _class_focus_sql(UNIFIED_REPLIES_SQL, INTERACTION_COUNT_SQL)
CLASS_FOCUS_RATE_WITH_EXAMS_SQL = _class_focus_sql(UNIFIED_REPLIES_WITH_EXAMS_SQL,
                                                   EXAM_ADJUSTED_INTERACTIONS_SQL)
STUDENT_FOCUS_RATE_SQL = _student_focus_sql(UNIFIED_REPLIES_SQL, INTERACTION_COUNT_SQL)
STUDENT_FOCUS_RATE_WITH_EXAMS_SQL = _student_focus_sql(UNIFIED_REPLIES_WITH_EXAMS_SQL,
                                                       EXAM_ADJUSTED_INTERACTIONS_SQL)
