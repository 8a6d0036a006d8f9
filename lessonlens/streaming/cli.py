"""Command-line entry point of the live job: ``python -m lessonlens.streaming.cli ENV``.

The environment name selects ``<conf_dir>/<ENV>.json``, which names the
watched folder, the report database and the set-aside folders::

    {"source_dir": "hdfs:///landing/lessons",
     "jdbc_url": "jdbc:mysql://db/analytics", "jdbc_properties": {"user": "..."},
     "report_keys": {"tb_personal_development": ["v_tid", "ui_student_id",
                                                  "v_subject_name", "dt_create_time"]},
     "require_login": true, "trigger_seconds": 10, "app": "lesson-reports",
     "spark_conf": {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000"}}

Checkpoints and dead letters live under the cluster's ``spark.checkpoint.dir``.
The job stops on SIGTERM or SIGINT, or when a file named ``STOP`` is written to
its checkpoint folder, after it has taken in the files present.
"""

from __future__ import annotations

import argparse
import json
import os
import signal
import threading

from lessonlens.plans.model import ReportOptions
from lessonlens.session import build_session, checkpoint_root
from lessonlens.sinks.reports import DeadLetterSink, JdbcReportSink
from lessonlens.streaming.jobs import ON_ERROR_QUARANTINE, live_job, start_lesson_stream


def load_config(conf_dir: str, env: str) -> dict:
    with open(os.path.join(conf_dir, f"{env}.json"), encoding="utf-8") as fh:
        return json.load(fh)


def written_at(spark, path: str) -> int | None:
    """When a file was last written, on whatever file system its URI names; None if absent."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).getModificationTime() if fs.exists(p) else None


def run_until_stopped(spark, start, stop_file: str, pause_seconds: float = 10.0) -> None:
    """Take in what has arrived, again and again, until a signal or the stop file asks to end.

    ``start`` begins a query that ends by itself once it has taken in all files
    present. Stopping only between such runs never interrupts a batch, whose
    reports a restart would write again. A stop file left over from an earlier
    run is ignored until it is written anew.
    """
    stop = threading.Event()
    leftover = written_at(spark, stop_file)

    def on_signal(signum, frame):
        stop.set()

    if threading.current_thread() is threading.main_thread():
        for sig in (signal.SIGTERM, signal.SIGINT):
            signal.signal(sig, on_signal)
    while not stop.is_set():
        start().awaitTermination()
        if written_at(spark, stop_file) not in (None, leftover):
            break
        stop.wait(pause_seconds)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Live lesson-report job")
    parser.add_argument("env", help="environment name, selects <conf-dir>/<env>.json")
    parser.add_argument("--conf-dir", default="conf")
    args = parser.parse_args(argv)
    conf = load_config(args.conf_dir, args.env)
    app = conf.get("app", "lesson-reports")
    spark = build_session(app_name=f"{app}-{args.env}", conf=conf.get("spark_conf"))
    root = checkpoint_root(spark)
    job = live_job(
        JdbcReportSink(conf["jdbc_url"], conf.get("jdbc_properties"), conf.get("report_keys"),
                       max_connections=conf.get("jdbc_max_connections", 8),
                       pushdown_lessons=conf.get("pushdown_lessons", 1000)),
        dead_letters=DeadLetterSink(f"{root}/dead-letters", app, args.env),
        quarantine=DeadLetterSink(f"{root}/quarantine", app, args.env),
        require_login=conf.get("require_login", True))
    job.options = ReportOptions(include_exams=conf.get("include_exams", False))
    job.on_error = conf.get("on_error", ON_ERROR_QUARANTINE)
    checkpoint = f"{root}/{app}/{args.env}/stream"

    def start():
        return start_lesson_stream(spark, conf["source_dir"], checkpoint, job,
                                   trigger={"availableNow": True},
                                   max_files_per_trigger=conf.get("max_files_per_trigger"))

    run_until_stopped(spark, start, f"{checkpoint}/STOP", conf.get("trigger_seconds", 10))


if __name__ == "__main__":
    main()
