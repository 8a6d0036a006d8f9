"""Turn record dicts into dump envelope lines, for tests that need files."""

from __future__ import annotations

import json
import os

from lessonlens.sources.dumps import ALL_FIELDS

FIELD_OF = {c: f for f, c in ALL_FIELDS.items()}


def envelope_line(rows: list[dict]) -> str:
    """One dump line holding the rows, grouped into blocks by table name."""
    blocks: dict[str, list] = {}
    for r in rows:
        fields = {FIELD_OF[k]: v for k, v in r.items() if k != "table_name" and v is not None}
        blocks.setdefault(r["table_name"], []).append(fields)
    return json.dumps({"RecordList": [{"fStr_TableName": t, "RecordList": rs}
                                      for t, rs in blocks.items()]}, ensure_ascii=False)


def write_file(folder: str, name: str, lines: list[str], mtime: float | None = None) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        for line in lines:
            fh.write(line + "\n")
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path
