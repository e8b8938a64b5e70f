"""A raw archive of the bus: every message as it was received, by topic and publish day.

The archive is itself a folder of topic records, so any job reads it like the bus, all of it or just some days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fxflow import schemas
from fxflow.functions.values import utc_date
from fxflow.sinks.tables import append_stream
from fxflow.streaming.source import TopicSource

DAY = "published_date"
SCHEMA = T.StructType([*schemas.MESSAGES.fields, T.StructField(DAY, T.DateType())])


def start_archive(spark: SparkSession, source: TopicSource, path: str, checkpoint: str, topics: list[str] | None = None,
                  trigger: str | None = None) -> StreamingQuery:
    """Append every message of ``topics`` (default: all three) to the archive, each exactly once."""
    messages = source.stream(spark, topics or list(schemas.TOPIC_FIELDS))
    return append_stream(messages.withColumn(DAY, utc_date(F.col("published_at"))), path, checkpoint, ["topic", DAY],
                         trigger, "topic_archive")


def archived(spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None,
             topics: list[str] | None = None, reader=None) -> DataFrame:
    """Archived messages published from day ``first`` to day ``last`` (UTC, both included); other days' files are not read.

    ``reader`` is ``spark.readStream`` for a stream of them.
    """
    rows = (reader or spark.read).schema(SCHEMA).parquet(path)
    if first is not None:
        rows = rows.where(F.col(DAY) >= F.lit(first))
    if last is not None:
        rows = rows.where(F.col(DAY) <= F.lit(last))
    return rows.where(F.col("topic").isin(topics)) if topics else rows


class ArchivedDays(TopicSource):
    """Some days of an archive as the source of any stream, to run them again."""

    def __init__(self, path: str, first: dt.date | None = None, last: dt.date | None = None, options: dict | None = None):
        super().__init__(path, options=options or {})
        self._days = first, last

    def batch(self, spark: SparkSession, topics: list[str]) -> DataFrame:
        return archived(spark, self.location, *self._days, topics)

    def stream(self, spark: SparkSession, topics: list[str]) -> DataFrame:
        return archived(spark, self.location, *self._days, topics, reader=spark.readStream.options(**self.options))
