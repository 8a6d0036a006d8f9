"""Reports across lessons, and a check of the growth-record table against its source.

Each function takes a session and the folder holding ``lesson_records`` and
``development_history``. Reference SQL (DuckDB) over the same tables follows
each one; the tests compare the two.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens import codes
from lessonlens.functions.rates import percent_rate, percent_rate_sql
from lessonlens.operators import ability, engagement, feedback, grading
from lessonlens.operators.base import QUESTION_WITH_TYPE, attach_per_course, count_as
from lessonlens.plans.model import LessonMetrics
from lessonlens.plans.reports import PERSONAL_DEVELOPMENT_SQL
from lessonlens.session import shared_folder
from lessonlens.sinks.reports import DEVELOPMENT_KEY
from lessonlens.sources.tables import development_history, lesson_records


def scored_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final answers to issued objective questions, with their score ``x`` (1 or 0)."""
    keyed = LessonMetrics(lesson_records(spark, data_dir)).issued_with_key
    return (keyed.filter(F.col("question_type").isin(list(codes.OBJECTIVE_TYPES)))
            .select(*QUESTION_WITH_TYPE, "student_id",
                    F.col("answer").eqNullSafe(F.col("right_answer")).cast("long").alias("x")))


def question_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How hard each objective question is, and how well it tells students apart.

    ``correct_share`` is the mean score (1 or 0) of its answers. ``separation``
    is the correlation between the score and the same student's score in the
    rest of the lesson; null where either does not vary. The correlation comes
    from whole-number sums, so it does not depend on the order of rows.
    """
    scored = scored_answers(spark, data_dir)
    own = Window.partitionBy("course_id", "student_id")
    rest = scored.withColumn("y", F.sum("x").over(own) - F.col("x"))
    sums = rest.groupBy(*QUESTION_WITH_TYPE).agg(
        count_as("answers"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"))
    n = F.col("answers").cast("long")
    vary_x = n * F.col("sx") - F.col("sx") * F.col("sx")  # a score is its own square
    vary_y = n * F.col("syy") - F.col("sy") * F.col("sy")
    both = n * F.col("sxy") - F.col("sx") * F.col("sy")
    separation = F.when((vary_x > 0) & (vary_y > 0), both / (F.sqrt(vary_x) * F.sqrt(vary_y)))
    return sums.select(*QUESTION_WITH_TYPE, "answers",
                       F.round(F.col("sx") / n, 6).alias("correct_share"),
                       F.round(separation, 6).alias("separation"))


_QUESTION = ", ".join(QUESTION_WITH_TYPE)

QUESTION_QUALITY_SQL = f"""
WITH scored AS (
  SELECT i.*, CAST(c.found IS NOT NULL AS INTEGER) AS x
  FROM ({grading.ISSUED_QUESTION_ANSWERS_SQL}) i
  LEFT JOIN (SELECT *, 1 AS found FROM ({grading.CORRECT_OBJECTIVE_ANSWERS_SQL})) c
  ON {" AND ".join(f"i.{k} IS NOT DISTINCT FROM c.{k}" for k in [*QUESTION_WITH_TYPE, "student_id"])}
  WHERE i.question_type BETWEEN 301 AND 304
), rest AS (
  SELECT *, sum(x) OVER (PARTITION BY course_id, student_id) - x AS y FROM scored
)
SELECT {_QUESTION}, CAST(count(*) AS INTEGER) AS answers, round(avg(x), 6) AS correct_share,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 6) END AS separation
FROM rest GROUP BY {_QUESTION}
"""


def student_ability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's chance, in percent, at a question of average difficulty.

    Students and questions of all lessons are estimated together, so a student
    who met hard questions is not rated below one who met easy ones. The
    difficulties are saved under the checkpoint folder and the abilities come
    from the same run.
    """
    found = ability.estimate(scored_answers(spark, data_dir), "student_id", QUESTION_WITH_TYPE)
    place = f"{shared_folder(spark)}/student-ability/{uuid.uuid4().hex}"
    found.questions.write.parquet(f"{place}/question_difficulty")
    return found.students.select(
        "student_id", F.col("answers").cast("int").alias("answers"),
        F.col("correct").cast("int").alias("correct"),
        F.round(100 / (1 + F.exp(-F.col("ability"))), 6).alias("expected_rate"))


def student_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student over all lessons attended: engagement, accuracy and mean self mark.

    Counts are summed over the lessons before they are divided, so a lesson
    with more questions weighs more. What a student did in a lesson without
    signing in does not count.
    """
    m = LessonMetrics(lesson_records(spark, data_dir))
    own = ["course_id", "student_id"]

    def part(rows: DataFrame, name: str, value) -> DataFrame:
        return rows.select(*own, value.alias(name))

    rows = part(m.roster, "attended", F.lit(1))
    for other in (part(m.student_replies_by_type, "replies", F.col("times").cast("long")),
                  part(m.correct_objective_answers, "correct", F.lit(1).cast("long")),
                  part(m.student_self_mark, "self_mark", F.col("self_mark"))):
        rows = rows.unionByName(other, allowMissingColumns=True)
    per_lesson = (rows.groupBy(*own).agg(
        F.max("attended").alias("attended"), F.sum("replies").alias("replies"),
        F.sum("correct").alias("correct"), F.max("self_mark").alias("self_mark"))
        .filter(F.col("attended") == 1))
    lessons = m.course_denominators.select("course_id", "interactions", "objective_questions")

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0))

    return attach_per_course(per_lesson, lessons).groupBy("student_id").agg(
        count_as("lessons"),
        percent_rate(total("replies"), total("interactions")).alias("focus_rate"),
        percent_rate(total("correct"), total("objective_questions")).alias("objective_rate"),
        F.avg("self_mark").alias("self_mark"))


STUDENT_TERM_REPORT_SQL = f"""
WITH attended AS (SELECT DISTINCT course_id, student_id FROM ({engagement.ROSTER_SQL})),
replies AS (SELECT course_id, student_id, sum(times) AS n
            FROM ({engagement.STUDENT_REPLIES_BY_TYPE_SQL}) GROUP BY ALL),
correct AS (SELECT course_id, student_id, count(*) AS n
            FROM ({grading.CORRECT_OBJECTIVE_ANSWERS_SQL}) GROUP BY ALL),
sums AS (
  SELECT student_id, CAST(count(*) AS INTEGER) AS lessons, coalesce(sum(r.n), 0) AS a,
         coalesce(sum(i.interactions), 0) AS b, coalesce(sum(c.n), 0) AS c,
         coalesce(sum(q.objective), 0) AS d, avg(s.self_mark) AS self_mark
  FROM attended
  LEFT JOIN replies r USING (course_id, student_id)
  LEFT JOIN correct c USING (course_id, student_id)
  LEFT JOIN ({feedback.STUDENT_SELF_MARK_SQL}) s USING (course_id, student_id)
  LEFT JOIN ({engagement.INTERACTION_COUNT_SQL}) i USING (course_id)
  LEFT JOIN ({grading.QUESTION_COUNTS_SQL}) q USING (course_id)
  GROUP BY student_id
)
SELECT student_id, lessons, {percent_rate_sql("a", "b")} AS focus_rate,
       {percent_rate_sql("c", "d")} AS objective_rate, self_mark
FROM sums
"""


def growth_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which growth records the report table lacks, holds changed or holds without a source.

    One row per key of either side with ``source_rows`` and ``status``:
    missing, unsourced, same (some source row equals the stored one in content
    and modification time) or changed. Source rows without a whole key are left
    out. Equal source rows are counted together before the join, so a record
    delivered very often stays one row.
    """
    keys, content = list(DEVELOPMENT_KEY), ["v_json", "dt_modify_time"]
    source = (LessonMetrics(lesson_records(spark, data_dir)).personal_development
              .dropna(subset=keys).groupBy(*keys, *content).agg(F.count("*").alias("n"))
              .select(*keys, *[F.col(c).alias(f"new_{c}") for c in content], "n"))
    stored = development_history(spark, data_dir).withColumn("stored", F.lit(True))
    equal = F.col("n").isNotNull()
    for c in content:
        equal = equal & F.col(c).eqNullSafe(F.col(f"new_{c}"))
    status = (F.when(F.max("stored").isNull(), "missing").when(F.sum("n").isNull(), "unsourced")
              .when(F.max(equal), "same").otherwise("changed"))
    return stored.join(source, keys, "full").groupBy(*keys).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("source_rows"), status.alias("status"))


_RECORD = ", ".join(DEVELOPMENT_KEY)
_SAME_RECORD = " AND ".join(f"s.{k} = h.{k}" for k in DEVELOPMENT_KEY)

GROWTH_RECORD_AUDIT_SQL = f"""
WITH source AS (SELECT * FROM ({PERSONAL_DEVELOPMENT_SQL})
                WHERE {" AND ".join(f"{k} IS NOT NULL" for k in DEVELOPMENT_KEY)})
SELECT {", ".join(f"h.{k}" for k in DEVELOPMENT_KEY)},
       (SELECT count(*) FROM source s WHERE {_SAME_RECORD}) AS source_rows,
       CASE WHEN NOT EXISTS (SELECT 1 FROM source s WHERE {_SAME_RECORD}) THEN 'unsourced'
            WHEN EXISTS (SELECT 1 FROM source s WHERE {_SAME_RECORD}
                         AND s.v_json IS NOT DISTINCT FROM h.v_json
                         AND s.dt_modify_time IS NOT DISTINCT FROM h.dt_modify_time) THEN 'same'
            ELSE 'changed' END AS status
FROM development_history h
UNION ALL
SELECT {_RECORD}, count(*), 'missing' FROM source s
WHERE NOT EXISTS (SELECT 1 FROM development_history h WHERE {_SAME_RECORD})
GROUP BY {_RECORD}
"""
