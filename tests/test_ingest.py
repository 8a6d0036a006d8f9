"""Dump-line parsing checked against a plain-Python flattener on whole tables."""

import collections
import datetime
import json
import math

import duckdb
import pytest

from lessonlens import codes
from lessonlens.plans import ingest_queries
from lessonlens.sources import dumps
from tests.bruteforce import Unflattenable, envelope, flatten_line
from tests.support import data_dir

FOLDERS = ["sf0.01", "odd"]


def dump_rows(folder):
    path = f"{data_dir(folder)}/lesson_dumps.parquet"
    return duckdb.sql(f"SELECT line_id, file_path, line_no, modified_at, line "
                      f"FROM read_parquet('{path}')").fetchall()


def _norm(t):
    return tuple(None if isinstance(x, float) and math.isnan(x) else x for x in t)


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_records_match_plain_python(spark, folder):
    expected = {}
    for lid, _, _, _, line in dump_rows(folder):
        try:
            for bno, rno, rec in flatten_line(line):
                expected[(lid, bno, rno)] = _norm(tuple(rec[c] for c in dumps.RECORD_COLUMNS))
        except Unflattenable:
            pass
    got = {}
    for r in ingest_queries.typed_records(spark, data_dir(folder)).collect():
        got[(r.line_id, r.block_no, r.row_no)] = _norm(tuple(r[c] for c in dumps.RECORD_COLUMNS))
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantined_lines_are_gated_unflattenable_lines(spark, folder):
    expected = set()
    for lid, fp, _, mod, line in dump_rows(folder):
        if codes.LOGIN not in line:
            continue
        try:
            flatten_line(line)
        except Unflattenable:
            expected.add((lid, fp, mod.astimezone(datetime.timezone.utc)
                          .strftime("%Y-%m-%d")))
    got = {tuple(r) for r in ingest_queries.quarantined_lines(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_envelope_unnest_and_census(spark, folder):
    blocks, census = {}, collections.defaultdict(lambda: [0, 0])
    for lid, _, _, _, line in dump_rows(folder):
        env = envelope(line)
        if env is None:
            continue
        for bno, b in enumerate(env):
            b = json.loads(b) if isinstance(b, str) else b
            rows = b.get("RecordList")
            name = b.get("fStr_TableName")
            blocks[(lid, bno)] = (name, None if rows is None else len(rows))
            if name not in codes.KNOWN_TABLES:
                census[name][0] += 1
                census[name][1] += len(rows or [])
    got = {(r.line_id, r.block_no): (r.table_name, r.rows)
           for r in ingest_queries.envelope_unnest(spark, data_dir(folder)).collect()}
    assert got == blocks
    got_census = {r.table_name: [r.blocks, r.rows]
                  for r in ingest_queries.unknown_table_census(spark, data_dir(folder)).collect()}
    assert got_census == dict(census)


@pytest.mark.parametrize("folder", FOLDERS)
def test_lesson_split_check(spark, folder):
    texts, files = collections.defaultdict(set), collections.defaultdict(set)
    for _, fp, _, _, line in dump_rows(folder):
        try:
            recs = flatten_line(line)
        except Unflattenable:
            continue
        for _, _, rec in recs:
            if rec["course_id"] is not None:
                texts[rec["course_id"]].add(line)
                files[rec["course_id"]].add(fp)
    expected = {c: (len(t), len(files[c])) for c, t in texts.items() if len(t) >= 2}
    got = {r.course_id: (r.lines, r.files)
           for r in ingest_queries.lesson_split_check(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfill_yields_every_growth_row(spark, folder):
    expected = collections.Counter()
    for _, _, _, _, line in dump_rows(folder):
        try:
            recs = flatten_line(line)
        except Unflattenable:
            continue
        for _, _, rec in recs:
            if rec["table_name"] == codes.PERSONAL_DEVELOPMENT:
                expected[(rec["course_id"], rec["student_id"], rec["subject_name"],
                          rec["payload"], rec["create_time"], rec["modify_time"])] += 1
    got = collections.Counter(tuple(r) for r in
                              ingest_queries.backfill_reports(spark, data_dir(folder)).collect())
    assert got == expected


# Lines made up for the tests: the same rows in plain and in lenient forms.
PLAIN = ('{"RecordList":[{"fStr_TableName":"tb_tech_interact","RecordList":'
         '[{"fStr_CourseID":"c1","fInt_ProcessNo":1,"fInt_InteractNo":2,"fInt_InteractType":102,'
         '"fFlt_Score":1.5}]}]}')
LENIENT = ('{"Extra":1,"RecordList":["{\\"fStr_TableName\\":\\"tb_tech_interact\\",'
           '\\"RecordList\\":[\\"{\\\\\\"fStr_CourseID\\\\\\":\\\\\\"c1\\\\\\",'
           '\\\\\\"fInt_ProcessNo\\\\\\":\\\\\\"1\\\\\\"}\\"]}",'
           '{"fStr_TableName":"tb_tech_interact","RecordList":[{"fStr_CourseID":"c1",'
           '"fInt_InteractNo":"2.0","fInt_InteractType":"102","fFlt_Score":"1.5","fStr_Unknown":3}]}]}')
BAD = [
    '{"RecordList":[{"fStr_TableName":"tb_tech_interact","RecordList":[{"fInt_ProcessNo":"x"}]}]}',
    '{"RecordList":[{"fStr_TableName":"tb_tech_interact","RecordList":[]}',
    '{}', 'null', '<html>502</html>', '', '{"RecordList":null}', '{"RecordList":[5]}',
    '{"RecordList":"abc"}', '[1,2]',
]


def test_lenient_forms_and_bad_lines(spark):
    lines = [PLAIN, LENIENT] + BAD
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    flat = dumps.flatten(df, keep=["line_id"])
    recs = flat.records.orderBy("line_id", "block_no", "row_no").collect()
    assert [(r.line_id, r.course_id, r.process_no, r.interact_no, r.interact_type, r.score)
            for r in recs] == [(0, "c1", 1, 2, 102, 1.5), (1, "c1", 1, 0, 0, 0.0),
                               (1, "c1", 0, 2, 102, 1.5)]
    assert sorted(r.line_id for r in flat.quarantined.collect()) == list(range(2, len(lines)))
    for lid, line in enumerate(lines):
        try:
            flatten_line(line)
            assert lid < 2
        except Unflattenable:
            assert lid >= 2


def test_gate_is_a_substring_test(spark):
    lines = ['{"x":"tb_tech_student_login_record"}', 'tb_tech_student_login_record broken',
             '{"RecordList":[]}', 'TB_TECH_STUDENT_LOGIN_RECORD']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r.line for r in dumps.valid_session_filter(df).collect()] == lines[:2]


def test_only_lines_of_one_strict_json_object_are_flattened(spark):
    # All lines are made up for the test.
    good = '{"RecordList":[{"fStr_TableName":"t","RecordList":[{"fInt_ProcessNo":"2"}]}]}'
    row = '{"RecordList":[{"fStr_TableName":"t","RecordList":[{"fInt_ProcessNo":%s}]}]}'
    bad = [good + good, good + " x", good.replace('"', "'"), row % "NaN", row % '"5d"',
           row % "3000000000", row % '"x"', "[" + good + "]", good + "," + good]
    lines = spark.createDataFrame([(good,), *((b,) for b in bad)], "line string")
    found = dumps.flatten(lines)
    assert [r.process_no for r in found.records.collect()] == [2]
    assert sorted(r.line for r in found.quarantined.collect()) == sorted(bad)


def test_streaming_lines_can_be_flattened(spark, tmp_path):
    stream = spark.readStream.text(str(tmp_path)).withColumnRenamed("value", "line")
    assert dumps.flatten(stream).records.isStreaming


def test_text_after_a_line_makes_it_invalid(spark):
    good = '{"RecordList":[{"fStr_TableName":"t","RecordList":[{"fStr_CourseID":"a]b"}]}]}'
    tails = ["", '],"q":[1', "]],[[1", ",{}", "]]", '],"end":1}', " "]
    lines = spark.createDataFrame([(i, good + t) for i, t in enumerate(tails)], "line_id int, line string")
    assert sorted(r.line_id for r in dumps.flatten(lines, keep=["line_id"]).records.collect()) == [0, 6]


def test_blocks_without_a_row_list_keep_their_names(spark):
    line = ('{"RecordList":[{"fStr_TableName":"a","RecordList":"text"},{"fStr_TableName":"b",'
            '"RecordList":{"x":1}},{"fStr_TableName":"c","RecordList":[]},{"fStr_TableName":"d"},7]}')
    lines = spark.createDataFrame([(line,)], "line string")
    assert [tuple(r) for r in dumps.envelope_unnest(lines).orderBy("block_no").collect()] == [
        (0, "a", None), (1, "b", None), (2, "c", 0), (3, "d", None), (4, None, None)]
    assert dumps.flatten(lines).records.isEmpty() and dumps.flatten(lines).quarantined.count() == 1
