"""Report appends, keyed merges and the JDBC sink (embedded Derby, in process)."""

import os

import pytest
from tests.support import data_dir

COLS = "v_tid string, ui_student_id string, v_subject_name string, v_json string, " \
       "dt_create_time string, dt_modify_time string"


def test_staged_records_keep_file_count_near_partitions(spark, tmp_path):
    from lessonlens.plans.staging import stage_records
    from lessonlens.sources.tables import lesson_records

    path = str(tmp_path / "staged")
    staged = stage_records(lesson_records(spark, data_dir("sf0.01")), path, partitions=42)
    files = [f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    assert len(files) <= 42 + 21
    assert staged.filter("table_name = 'tb_tech_question'").count() == \
        lesson_records(spark, data_dir("sf0.01")).filter("table_name = 'tb_tech_question'").count()
