"""Dump lines: the sign-in gate, envelope parsing, typed records, quarantine.

A dump line is one JSON envelope::

    {"RecordList": [{"fStr_TableName": "...", "RecordList": [{row}, ...]}, ...]}

Blocks and rows may also arrive as JSON strings holding the object, numbers
may be quoted, and fields and tables beyond the known ones appear. Parsing is
level by level with ``array<string>`` leaves: Spark's JSON reader returns the
raw text of an object read as a string, and the content of a JSON string, so
both forms reach the next ``from_json`` as object text. Row fields are read
as strings and cast afterwards, so ``"2"`` is 2 and a non-numeric value can be
detected rather than silently nulled.

Everything here is a per-line projection: no shuffle, and a line that cannot
be flattened is set aside on its own without failing the others.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens import codes
from lessonlens.session import plan_for_small_files

CORRUPT = "_corrupt_record"
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
                "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

ENVELOPE_SCHEMA = "struct<RecordList: array<string>>"
BLOCK_SCHEMA = "struct<fStr_TableName: string, RecordList: array<string>>"

# JSON field -> record column, grouped by the type the field prefix gives.
TEXT_FIELDS = {
    "fStr_CourseID": "course_id",
    "fStr_StudentID": "student_id",
    "fStr_StudentName": "student_name",
    "fStr_AnswerText": "answer",
    "fStr_RightAnswerText": "right_answer",
    "fStr_CorrectID": "correct_id",
    "fStr_PerceptionName": "perception_name",
    "fStr_SubjectName": "subject_name",
    "fStr_Json": "payload",
    "fStr_ExamID": "exam_id",
}
INT_FIELDS = {
    "fInt_ProcessNo": "process_no",
    "fInt_InteractNo": "interact_no",
    "fInt_InteractType": "interact_type",
    "fInt_QuestionType": "question_type",
    "fInt_QuestionNo": "question_no",
    "fInt_SubQuesNo": "sub_question_no",
    "fInt_SubmitType": "submit_type",
    "fInt_PerceptionValue": "perception_value",
}
DOUBLE_FIELDS = {
    "fFlt_Score": "score",
    "fFlt_TeacherScore": "teacher_score",
    "fFlt_SelfScore": "self_score",
}
TIME_FIELDS = {
    "fDtt_CreateTime": "create_time",
    "fDtt_ModifyTime": "modify_time",
    "fDtt_AnswerTime": "answer_time",
}
NUMBER_FIELDS = {**INT_FIELDS, **DOUBLE_FIELDS}
ALL_FIELDS = {**TEXT_FIELDS, **INT_FIELDS, **DOUBLE_FIELDS, **TIME_FIELDS}

ROW_SCHEMA = "struct<" + ", ".join(f"{f}: string" for f in ALL_FIELDS) + ">"

# Record columns in the order of the lesson_records table.
RECORD_COLUMNS = [
    "table_name", "course_id", "student_id", "student_name", "answer", "right_answer",
    "correct_id", "perception_name", "subject_name", "payload", "exam_id",
    "process_no", "interact_no", "interact_type", "question_type", "question_no",
    "sub_question_no", "submit_type", "perception_value", "score", "teacher_score",
    "self_score", "create_time", "modify_time", "answer_time",
]


def valid_session_filter(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep lines that mention the sign-in table anywhere; no parsing.

    A plain substring test, as the classroom system gates its dumps: an
    empty sign-in block, or the name inside any other text, passes.
    """
    return lines.filter(F.col(line_col).contains(codes.LOGIN))


def is_one_value(text: Column) -> Column:
    """False for a text that leaves a JSON array it is put into and adds to what is around it.

    Such a text may complete one wrapper, but not a list in a list as well. It
    needs a bracket, so most rows are not read again.
    """
    nested = F.json_array_length(F.concat(F.lit("[["), text, F.lit("]]")))
    return F.when(F.contains(text, F.lit("]")), F.coalesce(nested == 1, F.lit(False))).otherwise(True)


def _parsed_object(text: Column, schema: str) -> Column:
    """The one JSON object that ``text`` holds, or null if it holds anything else.

    Spark's reader stops at the end of the first value and would ignore what
    follows. The text is therefore read as the only element of an array in a
    larger object, which is whole only if the text is one value. The parsed
    value is bound by ``transform``, so it is parsed once.
    """
    whole = F.from_json(F.concat(F.lit('{"d":['), text, F.lit('],"end":1}')),
                        f"struct<d: array<{schema}>, end: int, {CORRUPT}: string>", JSON_OPTIONS)
    return F.transform(F.array(whole), lambda w: F.when(
        w[CORRUPT].isNull() & (w["end"] == 1) & (F.size(w["d"]) == 1) & is_one_value(text),
        w["d"][0]))[0]


NUMBER = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _row_ok(r: Column) -> Column:
    """Whether a row's number fields hold numbers, and whole ones fit an integer."""
    ok = r.isNotNull()
    for f in NUMBER_FIELDS:
        ok = ok & (r[f].isNull() | r[f].rlike(NUMBER))
    for f in INT_FIELDS:
        ok = ok & (r[f].isNull() | F.coalesce(
            r[f].try_cast("double").between(-2147483648, 2147483647), F.lit(False)))
    return ok


def _block_ok(b: Column) -> Column:
    return b["whole"] & F.forall(F.coalesce(b["rows"], F.array()), _row_ok)


def parse_envelopes(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_blocks`` (parsed blocks with parsed rows) and ``_flattenable``.

    A line is flattenable when it is one JSON object with an array
    ``RecordList``, every block is an object (or a string holding one), every
    row is an object (or a string holding one) and every number field holds
    a number or numeric text. Lines are parsed where they are read; repartition
    an input of a few large files first if it should use more cores.
    """
    def shaped(found: Column) -> Column:
        block = found["block"]
        rows = F.transform(block["RecordList"], lambda r: _parsed_object(r, ROW_SCHEMA))
        # A block whose rows are no list is not parsed, but has a name all the same.
        name = F.when(block.isNull() & (F.json_array_length(
            F.concat(F.lit("["), found["text"], F.lit("]"))) == 1),
            F.get_json_object(found["text"], "$.fStr_TableName")).otherwise(block["fStr_TableName"])
        return F.struct(name.alias("table_name"), block.isNotNull().alias("whole"),
                        F.coalesce(block["RecordList"].isNotNull(), F.lit(False)).alias("has_rows"),
                        rows.alias("rows"))

    blocks = F.transform(F.transform("_env.RecordList", lambda b: F.struct(
        b.alias("text"), _parsed_object(b, BLOCK_SCHEMA).alias("block"))), shaped)
    envelope_ok = F.col("_env").isNotNull() & F.col("_env.RecordList").isNotNull()
    return (lines.withColumn("_env", _parsed_object(F.col(line_col), ENVELOPE_SCHEMA))
            .withColumn("_blocks", F.when(envelope_ok, blocks))
            .withColumn("_envelope_ok", envelope_ok)
            .withColumn("_flattenable",
                        envelope_ok & F.forall(F.coalesce(F.col("_blocks"), F.array()), _block_ok))
            .drop("_env"))


def _int_value(raw: Column) -> Column:
    whole = raw.try_cast("int")
    via_double = raw.try_cast("double").try_cast("int")
    return F.coalesce(whole, via_double, F.lit(0))


def _record_fields(r: Column) -> list[Column]:
    cols = [F.col("_block.table_name").alias("table_name")]
    for f, c in TEXT_FIELDS.items():
        cols.append(r[f].alias(c))
    for f, c in INT_FIELDS.items():
        cols.append(_int_value(r[f]).alias(c))
    for f, c in DOUBLE_FIELDS.items():
        cols.append(F.coalesce(r[f].try_cast("double"), F.lit(0.0)).alias(c))
    for f, c in TIME_FIELDS.items():
        cols.append(r[f].alias(c))
    return cols


def typed_rows(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Explode flattenable parsed lines into typed records.

    Returns ``keep`` columns, ``block_no``, ``row_no`` and the 25 record
    columns. Absent numbers read as 0, absent texts as null.
    """
    # Exploding a null array gives no rows, so unflattenable lines drop out
    # without a filter; a filter here would be pushed below the parsing
    # projection and parse every line again to evaluate it.
    usable = F.when(F.col("_flattenable"), F.col("_blocks"))
    blocks = parsed.select(*keep, F.posexplode(usable).alias("block_no", "_block"))
    rows = blocks.select(*keep, "block_no", "_block",
                         F.posexplode(F.col("_block.rows")).alias("row_no", "_row"))
    fields = _record_fields(F.col("_row"))
    out = rows.select(*keep, F.col("block_no").cast("int").alias("block_no"),
                      F.col("row_no").cast("int").alias("row_no"), *fields)
    return out.select(*keep, "block_no", "row_no", *RECORD_COLUMNS)


class Flattened(NamedTuple):
    """Typed records of the flattenable lines, and the lines set aside."""

    records: DataFrame
    quarantined: DataFrame


def flatten(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> Flattened:
    """Typed records plus the lines that cannot be flattened.

    ``keep`` names input columns carried onto every record (such as an id of
    the line); quarantined lines keep every input column. Callers that use
    both outputs should persist ``lines`` first, so each line is parsed once.
    """
    keep = list(keep or [])
    parsed = parse_envelopes(lines, line_col)
    return Flattened(typed_rows(parsed, keep), unflattenable(parsed, lines.columns))


def unflattenable(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The parsed lines that cannot be flattened, with the given input columns.

    As in ``typed_rows``, a generator rather than a filter keeps the parse in
    one projection: a filter would be pushed below it and re-parse there.
    """
    marker = F.when(~F.col("_flattenable"), F.array(F.lit(True)))
    return (parsed.select(*columns, F.explode(marker).alias("_set_aside"))
            .drop("_set_aside"))


def envelope_unnest(lines: DataFrame, line_col: str = "line",
                    keep: list[str] | None = None) -> DataFrame:
    """One row per block of every line that is an object with an array RecordList.

    ``block_no`` is the 0-based position, ``table_name`` the block's name as
    text (null if absent), and ``rows`` the length of its RecordList (null
    when absent or null).
    """
    keep = list(keep or [])
    parsed = parse_envelopes(lines, line_col)
    usable = F.when(F.col("_envelope_ok"), F.col("_blocks"))
    blocks = parsed.select(*keep, F.posexplode(usable).alias("block_no", "_block"))
    return blocks.select(
        *keep, F.col("block_no").cast("int").alias("block_no"),
        F.col("_block.table_name").alias("table_name"),
        F.when(F.col("_block.has_rows"), F.size(F.col("_block.rows")))
        .cast("int").alias("rows"))


def unknown_table_census(blocks: DataFrame) -> DataFrame:
    """Blocks and rows per table name the jobs do not know (null is a name)."""
    name = F.col("table_name")
    unknown = blocks.filter(name.isNull() | ~name.isin(list(codes.KNOWN_TABLES)))
    return unknown.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.sum(F.coalesce(F.col("rows"), F.lit(0))).cast("long").alias("rows"))


def line_digest(line: Column) -> Column:
    """Identity of a line's exact bytes: SHA-256 of the text and its length.

    Shuffling a digest instead of texts of hundreds of KB keeps duplicate
    detection cheap; equal digests mean equal texts up to SHA-256 collisions.
    """
    return F.concat_ws(":", F.sha2(line, 256), F.octet_length(line).cast("string"))


def repeated_dump_lines(dumps: DataFrame) -> DataFrame:
    """Lines whose exact text arrived earlier, with the id of the first delivery.

    Order is (modified_at, file_path, line_no). The first delivery of each
    text is found with a grouped ``min`` over a struct in that order, which
    pre-aggregates map-side, so a text repeated many times (an error page, an
    empty object) does not pile up in one task; each line then meets its
    text's first delivery in a join. Empty lines are ignored.

    Both sides need the digest of every line. When the cluster names a
    checkpoint folder, the small (digest, ids) projection is checkpointed
    there once, so the line texts are read and hashed once rather than twice.
    """
    keyed = (dumps.filter(F.length("line") > 0)
             .select("line_id", "modified_at", "file_path", "line_no",
                     line_digest(F.col("line")).alias("_digest")))
    if keyed.sparkSession.sparkContext.getCheckpointDir():
        keyed = keyed.checkpoint(eager=True)
    first = keyed.groupBy("_digest").agg(
        F.min(F.struct("modified_at", "file_path", "line_no", "line_id")).alias("_first"))
    return (keyed.join(first, "_digest")
            .filter(F.col("line_id") != F.col("_first.line_id"))
            .select("line_id", F.col("_first.line_id").alias("original_line_id")))


def lesson_split_check(dumps: DataFrame) -> DataFrame:
    """Courses whose rows sit in two or more distinct line texts.

    ``lines`` counts distinct texts holding a row of the course; ``files``
    counts distinct files of rows whose line holds one, so a line delivered
    again adds a file but not a line. Both distinct counts are one aggregate:
    Spark expands each row once per count, removes duplicates on the fine
    key (course and text, or course and file) and only then counts per
    course, so the lines are read and parsed once and a large lesson is
    never one task's work.
    """
    lines = dumps.select("file_path", "line", line_digest(F.col("line")).alias("_digest"))
    records = flatten(lines, keep=["file_path", "_digest"]).records
    counted = (records.filter(F.col("course_id").isNotNull())
               .groupBy("course_id")
               .agg(F.count_distinct("_digest").cast("int").alias("lines"),
                    F.count_distinct("file_path").cast("int").alias("files")))
    return counted.filter(F.col("lines") >= 2)


def text_batch_scan(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read dump files as text lines in one batch; lines per file.

    An empty line counts as a line. Files are split and read in parallel;
    only the per-file counts are aggregated.
    """
    plan_for_small_files(spark)
    return (spark.read.text(paths)
            .select(F.col("_metadata.file_path").alias("file_path"))
            .groupBy("file_path").agg(F.count(F.lit(1)).alias("lines")))


def read_dump_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Dump files as (file_path, file_modified_at, line) rows."""
    plan_for_small_files(spark)
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
        F.col("value").alias("line"))


# Reference SQL (DuckDB) over the table ``lesson_dumps``, used by the tests.

VALID_SESSION_FILTER_SQL = f"""
SELECT line_id FROM lesson_dumps WHERE contains(line, '{codes.LOGIN}')
"""

REPEATED_DUMP_LINES_SQL = """
SELECT line_id, original_line_id FROM (
  SELECT line_id,
         first_value(line_id) OVER w AS original_line_id,
         row_number() OVER w AS delivery
  FROM lesson_dumps WHERE length(line) > 0
  WINDOW w AS (PARTITION BY line ORDER BY modified_at, file_path, line_no)
) WHERE delivery > 1
"""

ENVELOPE_UNNEST_SQL = """
WITH env AS (
  SELECT line_id, line::JSON AS doc FROM lesson_dumps
  WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
    AND json_type(line::JSON, '$.RecordList') = 'ARRAY'
), blocks AS (
  SELECT env.line_id, CAST(b.key AS INTEGER) AS block_no, b.value AS raw
  FROM env, json_each(env.doc, '$.RecordList') AS b
), parsed AS (
  SELECT line_id, block_no,
         CASE WHEN json_type(raw) = 'VARCHAR' AND json_valid(raw->>'$') THEN (raw->>'$')::JSON
              WHEN json_type(raw) = 'OBJECT' THEN raw END AS blk
  FROM blocks
)
SELECT line_id, block_no, blk->>'fStr_TableName' AS table_name,
       CAST(CASE WHEN json_type(blk, '$.RecordList') = 'ARRAY'
                 THEN json_array_length(blk, '$.RecordList') END AS INTEGER) AS rows
FROM parsed
"""

_KNOWN = ", ".join(f"'{t}'" for t in codes.KNOWN_TABLES)

UNKNOWN_TABLE_CENSUS_SQL = f"""
SELECT table_name, count(*) AS blocks, CAST(sum(coalesce(rows, 0)) AS BIGINT) AS rows
FROM ({ENVELOPE_UNNEST_SQL})
WHERE table_name IS NULL OR table_name NOT IN ({_KNOWN})
GROUP BY table_name
"""
