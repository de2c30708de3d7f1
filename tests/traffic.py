"""Aggregate Spark task I/O metrics for a block of code using a dedicated event log."""

import json
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory
from types import SimpleNamespace


@contextmanager
def measure_traffic(spark):
    """Yield an object that is populated with shuffle, output and result size totals on exit."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    totals = SimpleNamespace()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield totals
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
    shuffle_metrics = [task["Shuffle Write Metrics"] for task in task_metrics]
    totals.shuffled_rows = sum(
        shuffle["Shuffle Records Written"] for shuffle in shuffle_metrics
    )
    totals.shuffled_bytes = sum(
        shuffle["Shuffle Bytes Written"] for shuffle in shuffle_metrics
    )
    totals.written_bytes = sum(
        task["Output Metrics"]["Bytes Written"] for task in task_metrics
    )
    totals.result_bytes = sum(task["Result Size"] for task in task_metrics)
