"""Field drift against plain JSON reading of every line."""

import json
from datetime import UTC

import duckdb
import pytest

from lessonlens.plans import ingest_queries
from lessonlens.sources import dumps
from tests.support import data_dir

KINDS = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object",
         list: "array", type(None): "null"}


def as_object(value):
    """The object that a value is or holds as text, else None."""
    try:
        value = json.loads(value) if isinstance(value, str) else value
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def plain_drift(lines):
    found = {}
    for line, modified in lines:
        blocks = (as_object(line) or {}).get("RecordList")
        for block in filter(None, map(as_object, blocks if isinstance(blocks, list) else [])):
            rows = block.get("RecordList")
            for row in filter(None, map(as_object, rows if isinstance(rows, list) else [])):
                for field, value in row.items():
                    kind = KINDS[type(value)]
                    want = "number" if field in dumps.NUMBER_FIELDS else "string"
                    if field not in dumps.ALL_FIELDS or kind not in (want, "null"):
                        change = "type" if field in dumps.ALL_FIELDS else "unknown"
                        key = block.get("fStr_TableName"), field, kind, change
                        n, day = found.get(key, (0, modified))
                        found[key] = n + 1, min(day, modified)
    return {(*k, n, day.astimezone(UTC).strftime("%Y-%m-%d")) for k, (n, day) in found.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_plain_reading(spark, folder):
    path = f"{data_dir(folder)}/lesson_dumps.parquet"
    lines = duckdb.sql(f"SELECT line, modified_at FROM read_parquet('{path}')").fetchall()
    want = plain_drift(lines)
    assert want
    assert {tuple(r) for r in ingest_queries.field_drift(spark, data_dir(folder)).collect()} == want
