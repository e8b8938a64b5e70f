"""What Spark did meanwhile, from an event log of its own."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def logged_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """A list that holds all events once the block is left."""
    folder.mkdir()
    sc, jvm, events = spark._jsc.sc(), spark._jvm, []
    conf = sc.getConf().set("spark.eventLog.compress", "false").set("spark.eventLog.rolling.enabled", "false")
    log = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf, sc.hadoopConfiguration())
    log.start()
    sc.addSparkListener(log)
    try:
        yield events
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(log)
        log.stop()
    events += [json.loads(line) for file in folder.glob("events*") for line in file.read_text().splitlines()]


def plans(events: list[dict]) -> list[str]:
    """The physical plan of each query as it began."""
    return [e["physicalPlanDescription"] for e in events if e["Event"].endswith("SparkListenerSQLExecutionStart")]
