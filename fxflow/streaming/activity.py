"""Customer activity sessions as a stored table that a stream keeps up to date.

The stream itself keeps no state.  Each micro-batch adds the pieces of sessions that its own messages make; reading the
table joins them.  So a message that is read late still extends its session, or joins two, and a batch costs the same
however many sessions are stored.  From time to time the joined sessions are stored in place of their pieces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxflow import schemas
from fxflow.functions.values import cents_to_amount
from fxflow.operators import conversion, decode, sessions
from fxflow.sinks import changelog
from fxflow.sinks.tables import trigger_options
from fxflow.streaming.source import TopicSource

GAP = dt.timedelta(days=7)


def customer_activity(messages: DataFrame, customers: DataFrame, quotes: DataFrame) -> DataFrame:
    """Decoded transaction messages of known and unknown customers, with their EUR amount where they have one."""
    topic = schemas.TRANSACTIONS_TOPIC
    decoded = decode.accepted(decode.parse_messages(messages.where(F.col("topic") == topic), topic))
    return conversion.annotate_conversion(decoded.where(F.col("customer_id").isNotNull()), customers, quotes)


def start_sessions(spark: SparkSession, source: TopicSource, customers: DataFrame, quotes: DataFrame, path: str, checkpoint: str,
                   gap: dt.timedelta = GAP, trigger: str | None = None,
                   snapshot_every: int = changelog.SNAPSHOT_EVERY) -> StreamingQuery:
    """Add the topic's transaction messages to the sessions at ``path``.  A batch that runs twice counts once."""
    activity = customer_activity(source.stream(spark, [schemas.TRANSACTIONS_TOPIC]), customers, quotes)
    changelog.declare(spark, path, sessions.pieces(activity, gap).schema)

    def add(batch: DataFrame, batch_id: int) -> None:
        changelog.write_changes(sessions.pieces(batch, gap), batch_id, path)
        if changelog.is_due(batch_id, snapshot_every):
            changelog.write_whole(sessions.joined(changelog.recent(spark, path, batch_id), gap), batch_id, path)

    return (activity.select("customer_id", "published_at", "eur_amount").writeStream.foreachBatch(add)
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).queryName("customer_sessions").start())


def stored_sessions(spark: SparkSession, path: str, gap: dt.timedelta = GAP) -> DataFrame:
    """One row per customer and session, also those that could still grow."""
    return sessions.joined(changelog.recent(spark, path), gap).select(
        "customer_id", "session_start", "session_end", F.col("n").alias("number_of_transactions"),
        cents_to_amount(F.col("cents")).alias("total_amount_eur"))
