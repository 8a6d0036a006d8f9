"""Batch backfill: archived dump lines to the growth-record report."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from lessonlens.plans.reports import personal_development
from lessonlens.sources import dumps


class Backfill(NamedTuple):
    growth_records: DataFrame
    skipped_lines: DataFrame


def backfill_growth_records(lines: DataFrame, line_col: str = "line") -> Backfill:
    """Growth-record report rows of archived lines, with no sign-in gate.

    Lines that cannot be flattened are skipped (returned apart); every row
    of a growth-record block yields one report row, repeats kept.
    """
    flat = dumps.flatten(lines, line_col)
    return Backfill(personal_development(flat.records), flat.quarantined)


def run_backfill(lines: DataFrame, sink, table: str = "tb_personal_development",
                 batch_id: int = 0) -> int:
    """Count the lines read, then append their growth records to the report table."""
    n = lines.count()
    sink.append(table, backfill_growth_records(lines).growth_records, batch_id)
    return n
