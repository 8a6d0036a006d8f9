"""Helpers shared by the tests: data folders, DuckDB views, frame comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

PROJECT_TABLES = ("lesson_records", "lesson_dumps", "dump_notices", "development_history")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; given by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(data, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(data: str, sql: str) -> pd.DataFrame:
    con = duck(data)
    try:
        return con.execute(sql).fetchdf()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
    return sorted(out, key=key)


def assert_same_rows(spark_df, expected: pd.DataFrame, context: str = "") -> None:
    """Same column names (in order) and the same multiset of rows."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (context, list(got.columns),
                                                         list(expected.columns))
    cols = list(got.columns)
    a, b = rows_of(got, cols), rows_of(expected, cols)
    if a != b:
        sa, sb = set(a), set(b)
        only_got = [r for r in a if r not in sb][:5]
        only_exp = [r for r in b if r not in sa][:5]
        raise AssertionError(f"{context}: {len(a)} rows vs {len(b)} expected; "
                             f"only in result {only_got}; only expected {only_exp}")
