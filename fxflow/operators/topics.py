"""Health reports over the message bus records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxflow.functions.messages import message_text
from fxflow.functions.values import utc_date


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Message values seen more than once on a topic, with first/last delivery."""
    first = F.min(F.struct("published_at", "topic_partition", "message_offset"))
    return (messages.groupBy("topic", "message_value")
            .agg(F.count(F.lit(1)).alias("deliveries"), first.alias("f"),
                 F.min("published_at").alias("first_published"),
                 F.max("published_at").alias("last_published"))
            .where(F.col("deliveries") > 1)
            .select("topic", message_text(F.col("message_value")).alias("raw"), "deliveries",
                    F.col("f.topic_partition").alias("first_partition"),
                    F.col("f.message_offset").alias("first_offset"),
                    "first_published", "last_published"))


def partition_stats(messages: DataFrame, rejects: DataFrame) -> DataFrame:
    keys = ["topic", "topic_partition"]
    stats = (messages.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("messages"), F.min("message_offset").alias("min_offset"),
                  F.max("message_offset").alias("max_offset"),
                  F.count_distinct("message_offset").alias("_distinct"),
                  F.min("published_at").alias("first_published"),
                  F.max("published_at").alias("last_published")))
    rej = rejects.groupBy(*keys).agg(F.count(F.lit(1)).alias("rejected"))
    return (stats.join(rej, keys, "left")
            .select(*keys, "messages", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct")).alias("missing_offsets"),
                    "first_published", "last_published",
                    F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected")))


def _month_index(c):
    return F.year(c) * 12 + F.month(c)


def late_messages(decoded_with_time: DataFrame, allowed_days: int = 2) -> DataFrame:
    """Transaction messages published more than ``allowed_days`` after their day."""
    pub_day = utc_date(F.col("published_at"))
    d = decoded_with_time.where(F.col("transaction_date").isNotNull())
    late = F.datediff(pub_day, F.col("transaction_date"))
    return (d.select("topic_partition", "message_offset", "transaction_id", "transaction_date", "published_at",
                     late.cast("int").alias("days_late"),
                     (_month_index(pub_day) > _month_index(F.col("transaction_date"))).alias("closed_month"))
            .where(F.col("days_late") > allowed_days))


def reconcile(file_rows: DataFrame, bus_rows: DataFrame, columns: list[str]) -> DataFrame:
    """Multiset difference of two row sets, one row per distinct row whose counts differ.

    Both sides are tagged and unioned, then grouped once (nulls group
    together), so no join and no null-key skew is involved.
    """
    f = file_rows.select(*columns, F.lit(1).alias("_f"), F.lit(0).alias("_b"))
    b = bus_rows.select(*columns, F.lit(0).alias("_f"), F.lit(1).alias("_b"))
    g = (f.unionByName(b).groupBy(*columns)
         .agg(F.sum("_f").cast("long").alias("file_count"), F.sum("_b").cast("long").alias("bus_count"))
         .where(F.col("file_count") != F.col("bus_count")))
    status = F.when(F.col("bus_count") < F.col("file_count"), "missing_on_bus").otherwise("extra_on_bus")
    return g.withColumn("status", status)


def reject_counts(rejects_with_time: DataFrame) -> DataFrame:
    day = utc_date(F.col("published_at"))
    return (rejects_with_time.groupBy("topic", "reason", day.alias("published_date"))
            .agg(F.count(F.lit(1)).alias("rejects")))
