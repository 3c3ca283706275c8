"""Collect stage metrics for a block of Spark code from the event log."""

import json
import tempfile
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path


@dataclass
class StageMetrics:
    """Input rows, shuffle write rows and task result bytes, keyed by stage ID."""

    read_rows: Counter = field(default_factory=Counter)
    shuffled_rows: Counter = field(default_factory=Counter)
    result_bytes: Counter = field(default_factory=Counter)


def without_broadcasts(spark):
    """Return a new session with automatic broadcast joins disabled, so joins are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@contextmanager
def recorded_costs(spark):
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    stage_metrics = StageMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.addSparkListener(listener)
        try:
            yield stage_metrics
        finally:
            sc.listenerBus().waitUntilEmpty(60_000)
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if task_metrics := event.get("Task Metrics"):
                stage_metrics.read_rows[event["Stage ID"]] += task_metrics[
                    "Input Metrics"
                ]["Records Read"]
                stage_metrics.shuffled_rows[event["Stage ID"]] += task_metrics[
                    "Shuffle Write Metrics"
                ]["Shuffle Records Written"]
                stage_metrics.result_bytes[event["Stage ID"]] += task_metrics[
                    "Result Size"
                ]
