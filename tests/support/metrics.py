"""Helpers for collecting Spark stage metrics from an event log scoped to the code under test."""

import json
import tempfile
from collections import Counter
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def rows_read_by_stage(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Run ``action`` and return the number of rows read from files per stage."""
    row_counts = Counter()
    for task in _collect_task_events(spark, action):
        row_counts[task["Stage ID"]] += task["Task Metrics"]["Input Metrics"][
            "Records Read"
        ]
    return list(row_counts.values())


def rows_shuffled_by_stage(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run ``action`` and return the number of shuffle records written per stage."""
    row_counts = Counter()
    for task in _collect_task_events(spark, action):
        row_counts[task["Stage ID"]] += task["Task Metrics"]["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
    return list(row_counts.values())


def bytes_shuffled_by_stage(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run ``action`` and return the number of shuffle bytes written per stage."""
    byte_counts = Counter()
    for task in _collect_task_events(spark, action):
        byte_counts[task["Stage ID"]] += task["Task Metrics"]["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ]
    return list(byte_counts.values())


def _collect_task_events(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work", jvm.scala.Option.empty(), log_uri, conf
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "work").read_text().splitlines())
    return [event for event in events if "Task Metrics" in event]
