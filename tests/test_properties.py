"""Properties: random lessons match the reference SQL; order, partitioning and
other courses change nothing."""

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lessonlens import codes
from lessonlens.operators import engagement, feedback, grading
from lessonlens.plans import reports
from lessonlens.plans.model import LessonMetrics
from lessonlens.sources.tables import RECORDS_SCHEMA, lesson_records
from tests.support import data_dir, rows_of

NAMES = [f.split()[0] for f in RECORDS_SCHEMA.split(", ")]
TABLES = [t for t in codes.KNOWN_TABLES]

small_int = st.one_of(st.none(), st.integers(0, 2))
type_code = st.one_of(st.none(), st.sampled_from(
    [101, 102, 111, 202, 203, 301, 302, 303, 304, 305, 311, 402, 411, 601, 603, 608, 999]))
text = st.one_of(st.none(), st.sampled_from(["", "A", "B", "AB", "1A2B", "1B2A", "T", "F",
                                              codes.PREVIEW_YES, codes.REVIEW_YES, "no"]))
time_text = st.one_of(st.none(), st.sampled_from(["t1", "t2", "t3"]))

# Random rows, made up for the tests: small domains so keys collide often.
row = st.fixed_dictionaries({
    "table_name": st.sampled_from(TABLES),
    "course_id": st.one_of(st.none(), st.sampled_from(["c1", "c2"])),
    "student_id": st.one_of(st.none(), st.sampled_from(["s1", "s2", "s3"])),
    "student_name": st.one_of(st.none(), st.sampled_from(["Ann", "Bo"])),
    "answer": text, "right_answer": text,
    "correct_id": st.one_of(st.none(), st.sampled_from(["k1", "k2"])),
    "perception_name": st.one_of(st.none(), st.sampled_from(["fun", "fun "])),
    "exam_id": st.one_of(st.none(), st.sampled_from(["e1", "e2"])),
    "process_no": small_int, "interact_no": small_int, "interact_type": type_code,
    "question_type": type_code, "question_no": small_int, "sub_question_no": small_int,
    "submit_type": small_int, "perception_value": small_int,
    "score": st.one_of(st.none(), st.sampled_from([-1.0, 0.5, 2.0])),
    "teacher_score": st.one_of(st.none(), st.sampled_from([1.0, 2.5])),
    "self_score": st.one_of(st.none(), st.sampled_from([0.5, 3.0])),
    "create_time": time_text, "modify_time": time_text, "answer_time": time_text,
})

CHECKS = {
    "class_summary": reports.CLASS_SUMMARY_SQL,
    "student_summary": reports.STUDENT_SUMMARY_SQL,
    "question_rates": reports.QUESTION_RATES_SQL,
    "unanswered_students": reports.UNANSWERED_STUDENTS_SQL,
    "choice_distribution": reports.CHOICE_DISTRIBUTION_SQL,
    "matching_mistake_histogram": reports.MATCHING_MISTAKE_HISTOGRAM_SQL,
    "top_perception_tags": feedback.TOP_PERCEPTION_TAGS_SQL,
    "final_answer": grading.FINAL_ANSWER_SQL,
    "latest_marking": grading.LATEST_MARKING_SQL,
    "most_ignored_type": engagement.MOST_IGNORED_TYPE_SQL,
}


def as_frame(spark, rows):
    data = [tuple(r.get(n) for n in NAMES) for r in rows]
    return spark.createDataFrame(data, RECORDS_SCHEMA)


def duck_rows(rows, sql, columns):
    import pandas as pd
    con = duckdb.connect()
    df = pd.DataFrame([[r.get(n) for n in NAMES] for r in rows], columns=NAMES)
    for c in ("process_no", "interact_no", "interact_type", "question_type", "question_no",
              "sub_question_no", "submit_type", "perception_value"):
        df[c] = df[c].astype("Int32")
    for c in ("score", "teacher_score", "self_score"):
        df[c] = df[c].astype("float64")
    for c in [n for n in NAMES if n not in df.select_dtypes(exclude="object").columns]:
        df[c] = df[c].astype("object")
    con.register("records_df", df)
    con.execute("CREATE VIEW lesson_records AS SELECT * FROM records_df")
    out = con.execute(sql).fetchdf()
    con.close()
    return rows_of(out, columns)


@settings(max_examples=12, deadline=None, derandomize=True,
          suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=60))
def test_random_lessons_match_reference_sql(spark, rows):
    m = LessonMetrics(as_frame(spark, rows))
    for name, sql in CHECKS.items():
        got = getattr(m, name).toPandas()
        assert rows_of(got, list(got.columns)) == duck_rows(rows, sql, list(got.columns)), name


def _all_reports(records):
    return {t: sorted(map(tuple, df.collect()), key=repr)
            for t, df in LessonMetrics(records).reports().items()}


def test_row_order_and_partitioning_change_nothing(spark):
    records = lesson_records(spark, data_dir("sf0.001"))
    base = _all_reports(records)
    shuffled = records.repartition(7).orderBy(F.rand(seed=3))
    assert _all_reports(shuffled) == base


def test_courses_are_independent(spark):
    records = lesson_records(spark, data_dir("sf0.001")).filter(F.col("course_id").isNotNull())
    courses = sorted(r.course_id for r in records.select("course_id").distinct().collect())
    half = courses[: len(courses) // 2]
    a = _all_reports(records.filter(F.col("course_id").isin(half)))
    b = _all_reports(records.filter(~F.col("course_id").isin(half)))
    whole = _all_reports(records)
    for table in whole:
        assert whole[table] == sorted(a[table] + b[table], key=repr), table
