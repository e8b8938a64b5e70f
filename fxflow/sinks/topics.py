"""Publishing rows as bus messages in the wire format the streams decode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxflow import schemas
from fxflow.functions import messages as M


def _text(col: str, dtype: str) -> F.Column:
    c = F.col(col)
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    if dtype.startswith("decimal(18,2)"):
        return c.cast("string")
    if dtype.startswith("decimal"):
        return M.plain_decimal_text(c)
    return c.cast("string")


def to_messages(df: DataFrame, topic: str) -> DataFrame:
    """One message per row: ``topic`` and the JSON-string-wrapped CSV line."""
    names = schemas.TOPIC_FIELDS[topic]
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    line = M.csv_line(*[_text(n, types[n]) for n in names])
    return df.select(F.lit(topic).alias("topic"), M.wrap_message(line).alias("message_value"))


def publish(messages: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write messages to Kafka (``fmt="kafka"``, ``target`` = servers) or to a folder."""
    if fmt == "kafka":
        w = (messages.select(F.col("topic"), F.col("message_value").alias("value"))
             .write.format("kafka").option("kafka.bootstrap.servers", target))
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save()
    else:
        messages.write.mode("overwrite").format(fmt).save(target)
