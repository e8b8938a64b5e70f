"""Message topics, as batch or streaming DataFrames with the message schema.

Two transports give the same columns (``schemas.MESSAGES``):

- ``kafka``: a Kafka subscription; Kafka's columns are renamed to ours.
- ``parquet``: stored topic records (a bus export), read as files.  As a
  stream, each new file is a new slice of the topic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxflow import schemas

_KAFKA_COLUMNS = {
    "key": "message_key", "value": "message_value", "topic": "topic",
    "partition": "topic_partition", "offset": "message_offset",
    "timestamp": "published_at", "timestampType": "timestamp_type", "headers": "headers",
}


def _from_kafka(df: DataFrame) -> DataFrame:
    cols = [F.col(k).alias(v) for k, v in _KAFKA_COLUMNS.items() if k in df.columns]
    if "headers" not in df.columns:
        cols.append(F.lit(None).cast(schemas.MESSAGES["headers"].dataType).alias("headers"))
    return df.select(cols)


def read_topic(spark: SparkSession, path_or_servers: str, topics: str | Iterable[str] | None = None,
               streaming: bool = False, fmt: str = "parquet",
               starting: str = "earliest", options: dict | None = None,
               file_glob: str | None = None) -> DataFrame:
    """Messages of ``topics`` (all topics when None).

    ``starting`` is the Kafka start position of a new stream query:
    ``"earliest"`` replays the backlog, ``"latest"`` skips it.  A restarted
    query always resumes from its checkpoint instead.  For file transports
    ``path_or_servers`` is a folder and ``file_glob`` selects the files in it
    that hold topic records.
    """
    if isinstance(topics, str):
        topics = [topics]
    topics = list(topics) if topics is not None else None
    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").option("kafka.bootstrap.servers", path_or_servers)
        reader = reader.option("includeHeaders", "true")
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        else:
            reader = reader.option("subscribePattern", ".*")
        reader = reader.option("startingOffsets", starting)
        for k, v in opts.items():
            reader = reader.option(k, v)
        return _from_kafka(reader.load())

    if file_glob:
        opts.setdefault("pathGlobFilter", file_glob)
    if streaming:
        reader = spark.readStream.schema(schemas.MESSAGES)
        for k, v in opts.items():
            reader = reader.option(k, v)
        df = reader.format(fmt).load(path_or_servers)
    else:
        reader = spark.read.schema(schemas.MESSAGES)
        for k, v in opts.items():
            reader = reader.option(k, v)
        df = reader.format(fmt).load(path_or_servers)
    if topics:
        df = df.where(F.col("topic").isin(topics))
    return df
