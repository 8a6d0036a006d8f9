"""Plain-Python flattening of dump lines, independent of Spark, for tests."""

from __future__ import annotations

import json

from lessonlens.sources.dumps import DOUBLE_FIELDS, INT_FIELDS, TEXT_FIELDS, TIME_FIELDS


class Unflattenable(Exception):
    pass


def _obj(value):
    """An object, or a string holding one; anything else cannot be flattened."""
    if isinstance(value, str):
        try:
            value = json.loads(value)
        except ValueError as e:
            raise Unflattenable() from e
    if not isinstance(value, dict):
        raise Unflattenable()
    return value


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _number(value):
    """Float value of a number field, None when absent; raises when not numeric."""
    if value is None:
        return None
    if isinstance(value, bool) or isinstance(value, (dict, list)):
        raise Unflattenable()
    if isinstance(value, (int, float)):
        return float(value)
    try:
        return float(value.strip())
    except ValueError as e:
        raise Unflattenable() from e


def envelope(line: str):
    """Parsed envelope list of blocks, or None when the line is not an envelope."""
    try:
        doc = json.loads(line)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("RecordList"), list):
        return None
    return doc["RecordList"]


def flatten_line(line: str):
    """List of (block_no, row_no, record dict); raises Unflattenable."""
    blocks = envelope(line)
    if blocks is None:
        raise Unflattenable()
    out = []
    for bno, b in enumerate(blocks):
        b = _obj(b)
        rows = b.get("RecordList")
        if rows is not None and not isinstance(rows, list):
            raise Unflattenable()
        for rno, r in enumerate(rows or []):
            r = _obj(r)
            rec = {"table_name": _text(b.get("fStr_TableName"))}
            for f, c in {**TEXT_FIELDS, **TIME_FIELDS}.items():
                rec[c] = _text(r.get(f))
            for f, c in INT_FIELDS.items():
                v = _number(r.get(f))
                rec[c] = 0 if v is None else int(v)
            for f, c in DOUBLE_FIELDS.items():
                v = _number(r.get(f))
                rec[c] = 0.0 if v is None else v
            out.append((bno, rno, rec))
    return out
