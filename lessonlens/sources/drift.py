"""What the exporting system changed in its rows: unknown fields, and known ones of another type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlens.functions.dates import day_partition
from lessonlens.sources import dumps


def _kind(value: Column) -> Column:
    """JSON kind of a variant value."""
    of = F.schema_of_variant(value)
    return (F.when(of == "VOID", "null").when(of == "STRING", "string")
            .when(of == "BOOLEAN", "boolean").when(of.startswith("OBJECT"), "object")
            .when(of.startswith("ARRAY"), "array").otherwise("number"))


def field_drift(lines: DataFrame) -> DataFrame:
    """Fields of dump rows that the jobs do not read or that have an unexpected kind.

    Takes ``line`` and ``modified_at``. Text fields should be strings and number
    fields numbers; null always fits, and a quoted number is a string. Returns
    one row per ``table_name``, ``field`` and ``kind`` with ``change`` (unknown or
    type), the number of ``rows`` and ``first_day`` (UTC). Elements that are
    neither an object nor a string holding one are left out.
    """
    blocks = F.transform("_env.RecordList", lambda b: dumps._parsed_object(b, dumps.BLOCK_SCHEMA))
    rows = (lines.withColumn("_env", dumps._parsed_object(F.col("line"), dumps.ENVELOPE_SCHEMA))
            .select("modified_at", F.explode(blocks).alias("_block"))
            .select("modified_at", F.col("_block.fStr_TableName").alias("table_name"),
                    F.explode("_block.RecordList").alias("_row")))
    fields = rows.select("modified_at", "table_name", F.explode(
        dumps._parsed_object(F.col("_row"), "map<string, variant>")).alias("field", "_value"))
    found = fields.select("modified_at", "table_name", "field", _kind(F.col("_value")).alias("kind"))
    known, number = (F.col("field").isin(list(f)) for f in (dumps.ALL_FIELDS, dumps.NUMBER_FIELDS))
    fits = (F.col("kind") == "null") | (F.col("kind") == F.when(number, "number").otherwise("string"))
    return (found.withColumn("change", F.when(~known, "unknown").when(~fits, "type"))
            .filter(F.col("change").isNotNull())
            .groupBy("table_name", "field", "kind", "change")
            .agg(F.count("*").alias("rows"), F.min("modified_at").alias("first"))
            .select("table_name", "field", "kind", "change", "rows",
                    day_partition(F.col("first")).alias("first_day")))
