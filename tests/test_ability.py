"""Abilities against an exact solution of the same problem in numpy."""

import numpy as np
import pytest

from lessonlens.operators import ability
from lessonlens.plans import insights
from tests.support import data_dir

SCHEMA = "student string, lesson string, no int, x int"


def exact(rows):
    """Abilities and difficulties by full Newton steps over all of them at once."""
    students, questions = sorted({r[0] or "" for r in rows}), sorted({r[1:-1] for r in rows}, key=str)
    s = np.array([students.index(r[0] or "") for r in rows])
    q = np.array([questions.index(r[1:-1]) for r in rows]) + len(students)
    x, v = np.array([r[-1] for r in rows]), np.zeros(len(students) + len(questions))
    for _ in range(50):
        p = 1 / (1 + np.exp(v[q] - v[s]))
        slope = np.bincount(s, x - p, len(v)) - np.bincount(q, x - p, len(v)) - v
        w, h = p * (1 - p), np.eye(len(v))
        for a, b, sign in ((s, s, 1), (q, q, 1), (s, q, -1), (q, s, -1)):
            np.add.at(h, (a, b), sign * w)
        v += np.linalg.solve(h, slope)
    return dict(zip(students, v, strict=False)), dict(zip(questions, v[len(students):], strict=True))


def test_equals_an_exact_solution(spark):
    rng = np.random.default_rng(4)
    rows = [(f"s{i}" if i else None, f"c{c}", k, int(rng.random() < (i + 1) / (k + i + 2)))
            for i in range(25) for c in range(3) if (i + c) % 3 for k in range(6)]
    found = ability.estimate(spark.createDataFrame(rows, SCHEMA), "student", ["lesson", "no"])
    abilities, difficulties = exact(rows)
    got = {r.student or "": r.ability for r in found.students.collect()}
    assert got == pytest.approx(abilities, abs=1e-3)
    assert {(r.lesson, r.no): r.difficulty for r in found.questions.collect()} == pytest.approx(
        difficulties, abs=1e-3)


def test_lesson_students_are_within_the_allowed_error(spark):
    rows = [tuple(r) for r in insights.scored_answers(spark, data_dir("sf0.001")).select(
        "student_id", *insights.QUESTION_WITH_TYPE, "x").collect()]
    abilities, _ = exact(rows)
    found = insights.student_ability(spark, data_dir("sf0.001")).collect()
    assert len(found) == len(abilities)
    for r in found:
        assert r.expected_rate == pytest.approx(
            100 / (1 + np.exp(-abilities[r.student_id or ""])), rel=0.002)
        assert r.answers == sum(x[0] == r.student_id for x in rows)


def test_no_answers_give_no_students(spark):
    found = ability.estimate(spark.createDataFrame([], SCHEMA), "student", ["lesson", "no"])
    assert found.students.count() == found.questions.count() == 0


def test_rounds_shuffle_numbers_and_not_the_texts_of_keys(spark, monkeypatch):
    seen = []
    cut = ability.cut_lineage
    monkeypatch.setattr(ability, "cut_lineage", lambda df: seen.append(df.schema) or cut(df))
    rows = [("long key of a student " * 9, "lesson", 1, 1), (None, "lesson", 1, 0)]
    found = ability.estimate(spark.createDataFrame(rows, SCHEMA), "student", ["lesson", "no"])
    rounds = [s for s in seen if {"d", "past"} & set(s.names)]
    assert rounds and not any("string" in s.simpleString() for s in rounds)
    assert {r.student for r in found.students.collect()} == {rows[0][0], None}
