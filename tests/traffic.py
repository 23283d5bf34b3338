"""Collect shuffle metrics for a block of code from a Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Total shuffle ``rows`` and ``bytes`` written, and the most shuffle rows read by one task."""

    rows: int = 0
    bytes: int = 0
    largest_task: int = 0

    def add(self, task_metrics: dict) -> None:
        self.rows += task_metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        self.bytes += task_metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        records_read = task_metrics["Shuffle Read Metrics"]["Total Records Read"]
        self.largest_task = max(self.largest_task, records_read)


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[ShuffleMetrics]:
    """Yield shuffle metrics for the ``with`` block. They are populated only after it exits."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    metrics = ShuffleMetrics()
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    log_uri = jvm.java.net.URI(folder.as_uri())
    hadoop_conf = sc.hadoopConfiguration()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, log_conf, hadoop_conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with open(folder / "events", encoding="utf-8") as lines:
        for event in map(json.loads, lines):
            if "Task Metrics" in event:
                metrics.add(event["Task Metrics"])
