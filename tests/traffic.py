"""Measure job input, shuffle, spill and output volumes from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.support import collect_tuples

MEASURED_JOB_TAG = "gigledger.measured"


def measured(
    spark: SparkSession, base_dir: Path, build_df: Callable[[], DataFrame]
) -> tuple[list[tuple], float]:
    """Return the rows from ``build_df`` and the total shuffle write, disk spill and output in MB.

    Only jobs triggered by building and collecting the DataFrame are counted.
    """
    rows, task_metrics = collect_task_metrics(spark, base_dir, build_df)
    total_bytes = sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        + metrics["Disk Bytes Spilled"]
        + metrics["Output Metrics"]["Bytes Written"]
        for metrics in task_metrics
    )
    assert total_bytes, "The event log shows none of the jobs."
    return rows, total_bytes / 1e6


def collect_task_metrics(
    spark: SparkSession, base_dir: Path, build_df: Callable[[], DataFrame]
) -> tuple[list[tuple], list[dict]]:
    """Return the rows from ``build_df`` and the per-task metrics for its Spark jobs."""
    log_dir = base_dir / "event_log"
    log_dir.mkdir()
    scala_sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = scala_sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        scala_sc.hadoopConfiguration(),
    )
    listener.start()
    scala_sc.addSparkListener(listener)
    scala_sc.setLocalProperty(MEASURED_JOB_TAG, str(log_dir))
    try:
        rows = collect_tuples(build_df())
        scala_sc.listenerBus().waitUntilEmpty(300_000)
    finally:
        scala_sc.setLocalProperty(MEASURED_JOB_TAG, None)
        scala_sc.removeSparkListener(listener)
        listener.stop()
    return rows, _read_tagged_tasks(log_dir)


def _read_tagged_tasks(log_dir: Path) -> list[dict]:
    stage_ids, task_metrics = set(), []
    with (log_dir / "log").open() as log_file:
        for event in map(json.loads, log_file):
            if event["Event"] == "SparkListenerStageSubmitted":
                if event.get("Properties", {}).get(MEASURED_JOB_TAG) == str(log_dir):
                    stage_ids.add(event["Stage Info"]["Stage ID"])
            elif event.get("Stage ID") in stage_ids and (
                metrics := event.get("Task Metrics")
            ):
                task_metrics.append(metrics)
    assert task_metrics, "The event log shows none of the jobs."
    return task_metrics
