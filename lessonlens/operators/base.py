"""Row selection shared by all metrics, and a skew-safe per-course join."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.functions.coercion import dbl0, int0

INT_COLUMNS = frozenset({
    "process_no", "interact_no", "interact_type", "question_type", "question_no",
    "sub_question_no", "submit_type", "perception_value",
})
DOUBLE_COLUMNS = frozenset({"score", "teacher_score", "self_score"})

QUESTION_KEY = ["course_id", "process_no", "interact_no", "question_no", "sub_question_no"]
QUESTION_WITH_TYPE = QUESTION_KEY + ["question_type"]
INTERACTION_KEY = ["course_id", "process_no", "interact_no"]

# Report column names of a question, in the order of QUESTION_WITH_TYPE.
REPORT_QUESTION = ["v_tid", "ui_process_no", "ui_interaction_no", "ui_question_id",
                   "ui_subquestion_no", "ui_question_type"]

# Default number of salts that spread one course over several join tasks.
DEFAULT_SALT_BUCKETS = 16
SALT_CONF = "lessonlens.saltBuckets"


def table_rows(
    records: DataFrame,
    tables: str | Iterable[str],
    columns: Sequence[str],
    require: Sequence[str] = ("course_id",),
) -> DataFrame:
    """Rows of one or more logical tables, projected, numbers null-read as 0.

    ``require`` lists columns that must not be null (a row without a course
    belongs to no lesson). The table filter and projection reach the Parquet
    scan, so only the named columns of matching row groups are read.
    """
    names = [tables] if isinstance(tables, str) else list(tables)
    cond = F.col("table_name") == names[0] if len(names) == 1 else F.col("table_name").isin(names)
    for c in require:
        cond = cond & F.col(c).isNotNull()
    cols = [int0(c) if c in INT_COLUMNS else dbl0(c) if c in DOUBLE_COLUMNS else F.col(c)
            for c in columns]
    return records.filter(cond).select(*cols)


def type_code_filter(df: DataFrame, type_codes, column: str = "interact_type") -> DataFrame:
    """Rows whose type code is in ``type_codes`` (a null code never matches)."""
    return df.filter(F.col(column).isin(list(type_codes)))


def valid_submission_filter(df: DataFrame) -> DataFrame:
    """Rows submitted for real (submit_type 1); drafts and withdrawals drop out."""
    return df.filter(F.col("submit_type") == 1)


def count_as(name: str):
    """``count(*)`` as an int column, the type every report uses for counts."""
    return F.count(F.lit(1)).cast("int").alias(name)


def salt_buckets(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SALT_CONF, str(DEFAULT_SALT_BUCKETS)))


def attach_per_key(detail: DataFrame, per_key: DataFrame, keys: Sequence[str],
                   how: str = "left") -> DataFrame:
    """Join one row per key (a lesson, a question) onto many detail rows per key.

    One lesson, and so each of its questions, may hold a large share of all
    rows, so joining on the key alone would send all of its detail rows to
    one task. Detail rows get a salt from a hash of their own columns and the
    per-key side is repeated once per salt, so each key is spread over
    ``lessonlens.saltBuckets`` tasks. The repeated side is one row per key
    and salt, so it stays small next to the detail side.
    """
    keys = list(keys)
    n = salt_buckets(detail)
    if n <= 1:
        return detail.join(per_key, keys, how)
    salted = detail.withColumn("_salt", F.pmod(F.xxhash64(*detail.columns), F.lit(n)).cast("int"))
    fanned = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return salted.join(fanned, keys + ["_salt"], how).drop("_salt")


def attach_per_course(detail: DataFrame, per_course: DataFrame, how: str = "left",
                      key: str = "course_id") -> DataFrame:
    """``attach_per_key`` on the lesson."""
    return attach_per_key(detail, per_course, [key], how)
