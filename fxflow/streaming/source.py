"""Where a streaming job reads its messages from."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxflow.sources.topics import read_topic


@dataclass
class TopicSource:
    """A Kafka cluster (``fmt="kafka"``, ``location`` = bootstrap servers) or a
    folder of stored topic records (``fmt="parquet"``).

    ``names`` says what the topics of ``schemas.TOPIC_FIELDS`` are called there, where they have other names.
    """

    location: str
    fmt: str = "parquet"
    file_glob: str | None = None
    starting: str = "earliest"
    options: dict = field(default_factory=dict)
    names: dict[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession, topics: list[str]) -> DataFrame:
        return self._named(read_topic(spark, self.location, self._called(topics), streaming=True, fmt=self.fmt,
                                      starting=self.starting, options=self.options, file_glob=self.file_glob))

    def batch(self, spark: SparkSession, topics: list[str]) -> DataFrame:
        return self._named(read_topic(spark, self.location, self._called(topics), streaming=False, fmt=self.fmt,
                                      options=self.options, file_glob=self.file_glob))

    def _called(self, topics: list[str]) -> list[str]:
        return [self.names.get(t, t) for t in topics]

    def _named(self, messages: DataFrame) -> DataFrame:
        topic = F.col("topic")
        for name, called in self.names.items():
            topic = F.when(F.col("topic") == called, name).otherwise(topic)
        return messages.withColumn("topic", topic) if self.names else messages
