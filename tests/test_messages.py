"""Queue messages: decoding, subscriptions and loading the files they name."""

import json

import duckdb
import pytest
from lessonlens.plans import ingest_queries
from tests.envelopes import write_file
from tests.support import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_message_decode_matches_python(spark, folder):
    path = f"{data_dir(folder)}/dump_notices.parquet"
    expected = {}
    for mid, body in duckdb.sql(f"SELECT message_id, body FROM read_parquet('{path}')").fetchall():
        try:
            expected[mid] = (bytes(body).decode("utf-8"), False)
        except UnicodeDecodeError:
            expected[mid] = (None, True)
    got = {r.message_id: (r.text, r.rejected)
           for r in ingest_queries.message_decode(spark, data_dir(folder)).collect()}
    assert got == expected


MESSAGES = "message_id long, queue string, exchange string, routing_key string, body binary, " \
           "delivered_at timestamp"


def test_text_batch_scan_counts_every_line(spark, tmp_path):
    from lessonlens.sources.dumps import text_batch_scan

    a = write_file(str(tmp_path), "a.json", ["{}", "", "x"])
    b = str(tmp_path / "b.json")
    with open(b, "w", encoding="utf-8") as fh:
        fh.write("only line without a break")
    got = {r.file_path.replace("file:", ""): r.lines
           for r in text_batch_scan(spark, [a, b]).collect()}
    assert got == {a: 3, b: 1}
