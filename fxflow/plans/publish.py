"""Publishing the transaction and rate files as bus messages.

Every row becomes one message, in parallel across the file's partitions; no
row passes through the driver.  Offline, messages go to a Parquet folder
under the checkpoint directory; with ``fmt="kafka"`` they go to the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxflow import schemas
from fxflow.plans import inputs
from fxflow.sinks.topics import publish, to_messages
from fxflow.workspace import new_run_dir


def _publish(spark: SparkSession, rows: DataFrame, topic: str, job: str, target: str | None,
             fmt: str) -> DataFrame:
    messages = to_messages(rows, topic)
    out = target or f"{new_run_dir(spark, job)}/messages"
    publish(messages, out, fmt)
    if fmt == "kafka":
        return messages
    return spark.read.format(fmt).load(out)


def topic_publish(spark: SparkSession, data_dir: str, target: str | None = None,
                  fmt: str = "parquet") -> DataFrame:
    return _publish(spark, inputs.transactions(spark, data_dir), schemas.TRANSACTIONS_TOPIC,
                    "topic_publish", target, fmt)


def rate_publish(spark: SparkSession, data_dir: str, target: str | None = None,
                 fmt: str = "parquet") -> DataFrame:
    return _publish(spark, inputs.raw_rates(spark, data_dir), schemas.RATES_TOPIC, "rate_publish", target, fmt)
