"""Spark session defaults and the shared checkpoint folder.

Jobs run with adaptive execution on: it coalesces small shuffle partitions,
splits skewed join partitions at run time and turns a join into a broadcast
only when the measured size of a side is under
``spark.sql.autoBroadcastJoinThreshold``. The threshold is set explicitly so
no side is broadcast without that size check.

Adaptive execution merges small partitions but does not split ordinary large
ones, so at scale the initial partition count must be high enough for the
largest shuffle (the answers joined to their keys) to land near the advisory
size: set ``spark.sql.adaptive.coalescePartitions.initialPartitionNum`` (or
``spark.sql.shuffle.partitions``) to about that shuffle's bytes / 128 MB, for
instance through the job config's ``spark_conf``.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once no DataFrame refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "lessonlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the job defaults; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, dead letters and lineage cuts live under it, never
    in a machine-local temporary folder. Raises when the cluster names none.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for "
                           "checkpoints and set-aside input")
    return root.rstrip("/")


def ensure_checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` where none is set."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        sc.setCheckpointDir(fallback)
        root = sc.getCheckpointDir() or fallback
    return root.rstrip("/")


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets a temporary folder."""
    sc = spark.sparkContext
    if sc.master.startswith("local[") and not (
            sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)):
        return ensure_checkpoint_root(spark, tempfile.mkdtemp(prefix="lessonlens-checkpoints-"))
    return checkpoint_root(spark)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from those files."""
    root = shared_folder(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST = "spark.sql.files.openCostInBytes"
#: Opening a dump file takes about as long as reading this much of it.
SMALL_FILE_OPEN_COST = 64 * 1024


def plan_for_small_files(spark: SparkSession) -> None:
    """Let the session look up and read many small files in each task.

    By default, looking up takes a task for each file, and a file counts as 4 MB
    at least, so that a task reads 32 of them and every later step over a day's
    dumps has thousands of tiny tasks. A cost that the session was
    given is kept. The settings stay, because a stream reads its files in the session
    that started it.
    """
    few = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > few:
        spark.conf.set(LISTING_TASKS, str(few))
    if spark.conf.get(OPEN_COST, None) is None:
        spark.conf.set(OPEN_COST, str(SMALL_FILE_OPEN_COST))
