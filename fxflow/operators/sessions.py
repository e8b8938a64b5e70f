"""Sessions of activity: a customer's messages, each published less than a gap after the one before it.

Sessions can be put together from pieces.  Messages that share a stretch of time as long as the gap always share a
session, so they are first reduced to one piece by a plain aggregation, however many there are; pieces of any age,
sessions among them, then join wherever less than the gap lies between them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxflow.functions.values import cents


def _micros(gap: dt.timedelta) -> int:
    return gap // dt.timedelta(microseconds=1)


def pieces(converted: DataFrame, gap: dt.timedelta) -> DataFrame:
    """One row for each customer and stretch of time with messages; ``cents`` is null if no message has an amount."""
    at = F.unix_micros("published_at")
    stretch = at - F.pmod(at, F.lit(_micros(gap)))
    return (converted.groupBy("customer_id", stretch.alias("_stretch"))
            .agg(F.min("published_at").alias("session_start"), F.max("published_at").alias("session_end"),
                 F.count(F.lit(1)).alias("n"), F.sum(cents(F.col("eur_amount"))).alias("cents"))
            .drop("_stretch"))


def joined(parts: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Pieces and sessions put together to sessions, with the same columns."""
    by_start = Window.partitionBy("customer_id").orderBy("session_start", "session_end")
    last_end = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))

    def begins(last: Column) -> Column:
        return last.isNull() | (F.unix_micros("session_start") - F.unix_micros(last) >= _micros(gap))

    first = F.when(begins(F.col("_last_end")), F.col("session_start"))
    return (parts.withColumn("_last_end", last_end).withColumn("_session", F.max(first).over(by_start))
            .groupBy("customer_id", "_session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("n").alias("n"), F.sum("cents").alias("cents"))
            .drop("_session"))
