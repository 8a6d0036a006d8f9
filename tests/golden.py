"""A small hand-built lesson whose eight reports were worked out by hand.

All rows are made up for the tests. Course ``c1``; a time ``n`` stands for
``2024-01-01 09:00:0n``; columns not given are absent (null).
"""

from __future__ import annotations

from lessonlens.sources.tables import RECORDS_SCHEMA


def t(n: int) -> str:
    return f"2024-01-01 09:00:0{n}"


def _rows():
    rows = []

    def add(table, **values):
        rows.append({"table_name": f"tb_tech_{table}", "course_id": "c1", **values})

    for sid, name in [("s1", "Ann"), ("s1", "Ann"), ("s2", "Bo"), ("s3", "Cy"), ("s4", "Di")]:
        add("student_login_record", student_id=sid, student_name=name)
    for p, i, ty in [(1, 1, 102), (1, 2, 102), (1, 3, 101)]:
        add("interact", process_no=p, interact_no=i, interact_type=ty)
    for p, i, ty in [(2, 1, 301), (2, 2, 303), (2, 3, 311)]:
        add("practise", process_no=p, interact_no=i, interact_type=ty)
    for p, i, ty in [(3, 1, 202), (3, 2, 203)]:
        add("before_class_investig", process_no=p, interact_no=i, interact_type=ty)
    for p, i, ty, s in [(1, 1, 102, "s1"), (1, 1, 102, "s1"), (1, 1, 102, "s2"),
                        (1, 2, 102, "s1")]:
        add("interact_reply", process_no=p, interact_no=i, interact_type=ty, student_id=s)
    add("evaluate", process_no=1, interact_no=4, student_id="s3")
    for p, i, q, qt, ra, ct in [(2, 1, 1, 301, "B", 1), (2, 1, 1, 301, "A", 2),
                                (2, 2, 1, 303, "1A2B3C", 1), (2, 3, 1, 304, "T", 1),
                                (2, 3, 2, 305, "", 1)]:
        add("question", process_no=p, interact_no=i, question_no=q, question_type=qt,
            right_answer=ra, create_time=t(ct))
    for p, i, q, ty, s, a, st, at in [
            (2, 1, 1, 301, "s1", "B", 1, 3), (2, 1, 1, 301, "s1", "A", 1, 4),
            (2, 1, 1, 301, "s2", "A", 1, 3), (2, 1, 1, 301, "s3", "B", 0, 3),
            (2, 2, 1, 303, "s1", "1A2B3C", 1, 3), (2, 2, 1, 303, "s2", "1A2C3B", 1, 3),
            (2, 3, 1, 311, "s1", "F", 1, 3), (2, 3, 2, 311, "s1", "essay", 1, 3),
            (2, 3, 2, 311, "s2", "essay", 1, 3), (2, 3, 9, 311, "s2", "X", 1, 3)]:
        add("practise_reply", process_no=p, interact_no=i, question_no=q, interact_type=ty,
            student_id=s, answer=a, submit_type=st, answer_time=t(at))
    for p, i, q, cid, score, st, ct in [(2, 3, 2, "k1", 9.0, 1, 5), (2, 3, 2, "k1", 8.0, 1, 6),
                                        (2, 3, 2, "k1", -1.0, 1, 7), (2, 3, 2, "k2", 5.0, 0, 5)]:
        add("practise_correct", process_no=p, interact_no=i, question_no=q, correct_id=cid,
            score=score, submit_type=st, create_time=t(ct))
    for p, i, ty, s, a, at in [
            (3, 1, 202, "s1", "no", 1), (3, 1, 202, "s1", "预习了", 2),
            (3, 1, 202, "s2", "预习了", 1), (3, 1, 202, "s2", "no", 2),
            (3, 1, 202, "s3", "预习了", 1), (3, 1, 202, "s4", "", 1),
            (3, 2, 203, "s1", "复习了", 1), (3, 2, 203, "s2", "no", 1)]:
        add("before_class_investig_reply", process_no=p, interact_no=i, interact_type=ty,
            student_id=s, answer=a, answer_time=t(at))
    for s, ts, ss, st, at in [("s1", 5.0, 4.0, 1, 8), ("s1", 3.0, 2.0, 1, 9),
                              ("s2", 5.0, 5.0, 1, 8), ("s3", 1.0, 1.0, 0, 8)]:
        add("overclass", student_id=s, teacher_score=ts, self_score=ss, submit_type=st,
            answer_time=t(at))
    for s, v, n in [("s1", 1, "clear"), ("s2", 1, "clear"), ("s3", 1, "clear"),
                    ("s4", 1, "clear"), ("s1", 2, "fun"), ("s2", 2, "fun"), ("s3", 2, "fun"),
                    ("s1", 3, "fast"), ("s2", 3, "fast"), ("s1", 4, "hard")]:
        add("perception", student_id=s, perception_value=v, perception_name=n)
    add("personal_development", student_id="s1", subject_name="math", payload="{}",
        create_time=t(1), modify_time=t(2))
    add("exam", exam_id="e1")
    add("exam", exam_id="e1")
    for p, i, ty, s in [(4, 1, 601, "s1"), (4, 1, 602, "s1")]:
        add("exam_reply", process_no=p, interact_no=i, interact_type=ty, student_id=s)
    return rows


def golden_records(spark):
    names = [f.split()[0] for f in RECORDS_SCHEMA.split(", ")]
    data = [tuple(r.get(n) for n in names) for r in _rows()]
    return spark.createDataFrame(data, RECORDS_SCHEMA)


# Expected tb_teach row, in report column order.
EXPECTED_TEACH = ("c1", 7, 4, 111, 3, 3, 16.67, 50.0, 1, 57.14, 21.54, 4.333333333333333, 3,
                  3.6666666666666665, 3, 66.67, 50.0)
