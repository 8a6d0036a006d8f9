"""Stage lesson records partitioned by table name for many-metric runs.

The eight reports read some fifteen slices of the records table, each with
its own table filter and columns. On a flat table every slice scans the
whole file set. Written once partitioned by ``table_name``, each slice reads
only its own tables' files (partition pruning) and only its columns
(Parquet column pruning), so a full report run costs about one scan and one
write of the records instead of fifteen scans.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens import codes
from lessonlens.sources.tables import RECORDS_SCHEMA

# Columns that spread one table's rows over its write tasks. The course alone
# would put a large lesson in one task; student and interaction split it.
SPREAD = ("course_id", "student_id", "process_no", "interact_no")


def stage_records(records: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write the known tables' rows under ``path`` by table name; read them back.

    Rows of unknown tables are left out: no metric reads them. ``partitions``
    sets the number of write tasks (default: the session's shuffle
    partitions). Rows are partitioned by table and a salt with about
    ``partitions / 21`` values, so each task mostly holds one table and the
    folder gets about ``partitions`` files rather than one file per table
    per task.
    """
    spark = records.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    salts = max(1, math.ceil(n / len(codes.KNOWN_TABLES)))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in SPREAD]), F.lit(salts))
    (records.filter(F.col("table_name").isin(list(codes.KNOWN_TABLES)))
     .repartition(n, F.col("table_name"), salt)
     .write.mode("overwrite")
     .partitionBy("table_name")
     .parquet(path))
    return spark.read.schema(RECORDS_SCHEMA).parquet(path)
