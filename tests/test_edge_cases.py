"""Edge cases of the metric definitions, each on a tiny made-up lesson."""

from pyspark.sql import functions as F

from lessonlens.functions.matching import matching_mistakes
from lessonlens.plans.model import LessonMetrics
from lessonlens.sources.tables import RECORDS_SCHEMA

NAMES = [f.split()[0] for f in RECORDS_SCHEMA.split(", ")]


def records(spark, rows):
    """Rows are dicts of record columns; course c1 unless given. Made up for the tests."""
    data = []
    for r in rows:
        r = {"course_id": "c1", **r}
        r["table_name"] = "tb_tech_" + r["table_name"]
        data.append(tuple(r.get(n) for n in NAMES))
    return spark.createDataFrame(data, RECORDS_SCHEMA)


def login(*students):
    return [{"table_name": "student_login_record", "student_id": s, "student_name": n}
            for s, n in students]


def test_matching_mistakes_positions(spark):
    df = spark.createDataFrame([("123",), ("ABCD",), ("ABCDE",), ("1A2B3C",)], "a string")
    got = df.select(matching_mistakes(F.col("a"), F.lit("1A2B3C")).alias("m")).collect()
    assert [r.m for r in got] == [3, 0, 0, 1]


def test_focus_counts_type_student_pairs(spark):
    rows = login(("s1", "A"), ("s2", "B"))
    rows += [{"table_name": "interact", "process_no": 1, "interact_no": i, "interact_type": 102}
             for i in (1, 2)]
    rows += [{"table_name": "interact_reply", "process_no": 1, "interact_no": i,
              "interact_type": 102, "student_id": s} for i in (1, 2) for s in ("s1", "s2")]
    m = LessonMetrics(records(spark, rows))
    (teach,) = m.class_summary.collect()
    assert teach.focusRate == 50.0
    assert (teach.ui_no_response, teach.ui_no_response_count) == (-1, -1)
    assert {r.stu_focusRate for r in m.student_summary.collect()} == {100.0}


def test_two_names_count_twice_in_sign_ins_once_in_students(spark):
    m = LessonMetrics(records(spark, login(("s1", "Ann"), ("s1", "Ann Lee"))))
    assert m.class_summary.collect()[0].ui_student_sign == 2
    (student,) = m.student_summary.collect()
    assert student.v_student_name == "Ann Lee"


def test_marks_without_correct_answer_give_zero_composite(spark):
    rows = login(("s1", "A"))
    rows.append({"table_name": "practise_correct", "process_no": 1, "interact_no": 1,
                 "question_no": 1, "correct_id": "k", "score": 5.0, "submit_type": 1})
    (teach,) = LessonMetrics(records(spark, rows)).class_summary.collect()
    assert teach.correctRate == 0.0


def test_replies_without_issued_interaction(spark):
    rows = login(("s1", "A"))
    rows.append({"table_name": "interact_reply", "process_no": 1, "interact_no": 1,
                 "interact_type": 102, "student_id": "s1"})
    m = LessonMetrics(records(spark, rows))
    assert m.class_summary.collect()[0].focusRate == 0.0
    assert m.student_summary.collect()[0].stu_focusRate == 0.0


def test_evaluation_resubmission(spark):
    same = [{"table_name": "overclass", "student_id": "s1", "teacher_score": 4.0,
             "self_score": 3.0, "submit_type": 1, "answer_time": "t1"}] * 2
    other = same[:1] + [{**same[0], "answer_time": "t2"}]
    assert LessonMetrics(records(spark, same)).class_evaluation.collect()[0].n == 1
    assert LessonMetrics(records(spark, other)).class_evaluation.collect()[0].n == 2


def test_tag_ties_keep_lowest_values(spark):
    rows = [{"table_name": "perception", "student_id": "s1", "perception_value": v,
             "perception_name": f"t{v}"} for v in (4, 3, 2, 1)]
    got = LessonMetrics(records(spark, rows)).top_perception_tags.collect()
    assert sorted(r.ui_perception_id for r in got) == [1, 2, 3]


def test_reply_from_unknown_student_gets_empty_name(spark):
    rows = login(("s1", "A"))
    rows.append({"table_name": "interact_reply", "process_no": 1, "interact_no": 1,
                 "interact_type": 102, "student_id": "s9"})
    names = {r.ui_student_id: r.v_student_name
             for r in LessonMetrics(records(spark, rows)).student_summary.collect()}
    assert names == {"s1": "A", "s9": ""}


def test_answer_of_other_type_is_not_graded_but_counts_for_focus(spark):
    rows = login(("s1", "A"))
    rows.append({"table_name": "practise", "process_no": 1, "interact_no": 1,
                 "interact_type": 301})
    rows.append({"table_name": "question", "process_no": 1, "interact_no": 1, "question_no": 1,
                 "question_type": 301, "right_answer": "A"})
    rows.append({"table_name": "practise_reply", "process_no": 1, "interact_no": 1,
                 "question_no": 1, "interact_type": 302, "student_id": "s1", "answer": "A",
                 "submit_type": 1})
    m = LessonMetrics(records(spark, rows))
    assert m.issued_question_answers.count() == 0
    assert m.unified_replies.count() == 1


def test_course_without_roster_has_no_class_row_or_absentees(spark):
    rows = [{"table_name": "question", "process_no": 1, "interact_no": 1, "question_no": 1,
             "question_type": 301, "right_answer": "A"},
            {"table_name": "practise_reply", "process_no": 1, "interact_no": 1,
             "question_no": 1, "interact_type": 301, "student_id": "s1", "answer": "B",
             "submit_type": 1}]
    m = LessonMetrics(records(spark, rows))
    assert m.class_summary.count() == 0
    assert m.unanswered_students.count() == 0
    assert m.choice_distribution.count() == 1


def test_null_numbers_read_as_zero(spark):
    rows = login(("s1", "A"))
    rows.append({"table_name": "interact", "interact_type": 102})
    (teach,) = LessonMetrics(records(spark, rows)).class_summary.collect()
    assert teach.ui_interaction_num == 1


def test_matching_keys_without_letters_count_no_mistakes(spark):
    from lessonlens.functions.matching import matching_mistakes
    rows = spark.createDataFrame([("", ""), ("12", "1A"), ("", "AB")], "key string, answer string")
    for last in (False, True):
        counts = rows.select(matching_mistakes(rows["answer"], rows["key"], last).alias("n"))
        assert [r.n for r in counts.collect()] == [0, 0, 0]
