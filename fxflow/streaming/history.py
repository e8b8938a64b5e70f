"""The customer history as a stored table that a stream keeps up to date.

The table holds every accepted version of a customer's details, also those that repeat the version before them: a
message that is read late may come between the two, and then both count.  Each micro-batch reads the stored versions
of its own customers, puts the new ones among them by publish time, and stores these customers' intervals anew.  Other
customers' rows stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxflow import schemas
from fxflow.operators import customers as cust_ops
from fxflow.operators import decode
from fxflow.sinks import changelog
from fxflow.sinks.tables import trigger_options
from fxflow.streaming.source import TopicSource

_KEYS = ["customer_id"]
_FIRST = -1  # the batch of the customer file, before those of the stream


def start_history_merge(spark: SparkSession, source: TopicSource, clean_customers: DataFrame, path: str, checkpoint: str,
                        trigger: str | None = None, snapshot_every: int = changelog.SNAPSHOT_EVERY) -> StreamingQuery:
    """Merge customer messages into the history table at ``path``.

    A new table begins with ``clean_customers``; a table that has rows is only continued.  A batch reads what
    earlier batches stored, never its own rows, so running it twice changes nothing.
    """
    start = cust_ops.with_intervals(cust_ops.candidates(clean_customers, None))
    changelog.declare(spark, path, start.schema)
    if changelog.last_batch(spark, path) is None:
        changelog.write_whole(start, _FIRST, path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = cust_ops.candidates(None, batch).persist()
        stored = changelog.current(spark, path, _KEYS, batch_id - 1).select(new.columns)
        touched = stored.join(new.select("customer_id").distinct(), "customer_id", "left_semi")
        changelog.write_batch(cust_ops.with_intervals(touched.unionByName(new)), batch_id, path, _KEYS, snapshot_every)
        new.unpersist()

    messages = decode.decode_customers(source.stream(spark, [schemas.CUSTOMERS_TOPIC]))
    return (messages.where(F.col("customer_id").isNotNull()).writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).queryName("customer_history").start())


def customer_versions(spark: SparkSession, path: str) -> DataFrame:
    """The stored history: one row per customer and version."""
    return cust_ops.only_versions(changelog.current(spark, path, _KEYS))
