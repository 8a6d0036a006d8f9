"""Student abilities and question difficulties, estimated together from answers.

A student of ability t answers a question of difficulty d correctly with
probability 1 / (1 + exp(d - t)). The estimate maximises the likelihood of all
answers less half the sum of all t^2 and d^2, which has one maximum.

Each round improves all difficulties and then all abilities by a Newton step, as
grouped sums over the answers, in which students and questions are numbers, because
every round shuffles all answers and keys of many texts are long. Information passes between lessons only through
students who attended both, so plain rounds can be slow to agree; each new
start is therefore the best mix of the last rounds' results (Anderson
acceleration), found from a few sums over all students.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.session import cut_lineage

#: Rounds that are mixed.
REMEMBERED = 4


class Estimate(NamedTuple):
    """``students`` (answers, correct, ability) and ``questions`` (answers, correct, difficulty)."""

    students: DataFrame
    questions: DataFrame


def _mix(sums: dict, rounds: int) -> list[float]:
    """Weights (of sum 1) of the rounds' results whose combined change is smallest."""
    gram = np.array([[sums[f"r{min(i, j)}{max(i, j)}"] for j in range(rounds)]
                     for i in range(rounds)])
    gram += np.eye(rounds) * 1e-10 * max(np.trace(gram), 1e-300)
    weights = np.linalg.solve(gram, np.ones(rounds))
    return list(weights / weights.sum())


def estimate(answers: DataFrame, student: str, question: Sequence[str],
             tolerance: float = 1e-4, most_rounds: int = 200) -> Estimate:
    """Fit ``answers`` (the key columns and ``x``, 1 if correct, else 0).

    Stops when a round moves no ability by more than ``tolerance``. Null keys are
    keys like others; a student or question without answers has no row. Only
    sums over all students reach the driver.
    """
    # Keys are wrapped, so that nulls in them meet in joins.
    named = cut_lineage(answers.select(F.struct(student).alias("s"), F.struct(*question).alias("q"),
                                      F.col("x").cast("long").alias("x")))

    def numbered(key: str) -> DataFrame:
        counts = named.groupBy(key).agg(F.count("*").alias("answers"), F.sum("x").alias("correct"))
        return cut_lineage(counts.select(F.col(key).alias("name"), "answers", "correct",
                                         F.monotonically_increasing_id().alias(key)))

    all_students, all_questions = numbered("s"), numbered("q")
    data = cut_lineage(
        named.withColumnsRenamed({"s": "student", "q": "question"})
        .join(all_students.select("s", F.col("name").alias("student")), "student")
        .join(all_questions.select("q", F.col("name").alias("question")), "question")
        .select("s", "q", "x"))

    def improved(key: str, value: str, table: DataFrame, other: DataFrame, sign: int) -> DataFrame:
        """``table`` after one Newton step of its values, the other side's being fixed."""
        chance = 1 / (1 + F.exp(F.col("d") - F.col("t")))
        met = data.join(table.select(key, value), key).join(other, "q" if key == "s" else "s")
        sums = met.groupBy(key).agg(F.sum(F.col("x") - chance).alias("gain"),
                                    F.sum(chance * (1 - chance)).alias("curve"))
        step = (sign * F.col("gain") - F.col(value)) / (F.col("curve") + 1)
        return table.join(sums, key).withColumn("next", F.col(value) + step).drop("gain", "curve")

    students = all_students.select("s", F.lit(0.0).alias("t"), F.expr(
        "cast(array() as array<struct<t: double, next: double>>)").alias("past"))
    questions = all_questions.select("q", F.lit(0.0).alias("d"))
    for done in range(1, most_rounds + 1):
        questions = cut_lineage(
            improved("q", "d", questions, students.select("s", "t"), -1)
            .withColumn("d", F.col("next")).drop("next"))
        rounds = min(done, REMEMBERED)
        both = F.concat(F.array(F.struct("t", "next")), "past")
        moved = cut_lineage(improved("s", "t", students, questions.select("q", "d"), 1)
                            .withColumn("past", F.slice(both, 1, REMEMBERED)))
        change = [F.col("past")[i]["next"] - F.col("past")[i]["t"] for i in range(rounds)]
        sums = moved.agg(F.max(F.abs(change[0])).alias("most"), *(
            F.sum(change[i] * change[j]).alias(f"r{i}{j}")
            for i in range(rounds) for j in range(i, rounds))).first().asDict()
        if sums["most"] is None or sums["most"] <= tolerance:
            students = moved.withColumn("t", F.col("next"))
            break
        weights = _mix(sums, rounds)
        start = sum((F.lit(float(w)) * F.col("past")[i]["next"] for i, w in enumerate(weights)),
                    F.lit(0.0))
        students = moved.withColumn("t", start).drop("next")
    else:
        raise RuntimeError(f"abilities did not settle in {most_rounds} rounds")
    return Estimate(
        all_students.join(students, "s").select("name.*", "answers", "correct",
                                                F.col("t").alias("ability")),
        all_questions.join(questions, "q").select("name.*", "answers", "correct",
                                                  F.col("d").alias("difficulty")))
