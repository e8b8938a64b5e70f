"""Stateless ingest streams: transactions to EUR facts, and rates to the rate table.

Each job is two streaming queries over the same topic: the table query and
the quarantine query.  Both use the exactly-once Parquet file sink with their
own checkpoint, so every message lands exactly once in one of the two
outputs.  Static dimensions are cleaned once per run and persisted, instead
of being re-read on every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxflow import schemas
from fxflow.operators import conversion, decode
from fxflow.sinks.quarantine import as_rejects
from fxflow.sinks.tables import append_stream
from fxflow.streaming.source import TopicSource

DROPPED = ("unknown_customer", "no_eur_quote")
NULL_AMOUNT = ("null_amount", "no_source_quote", "zero_source_quote")


def _counted(source: TopicSource, spark: SparkSession, topic: str) -> DataFrame:
    """The topic's messages, counted in each micro-batch as the metric ``messages``."""
    return source.stream(spark, [topic]).observe("input", F.count(F.lit(1)).alias("messages"))


def transaction_outcomes(messages: DataFrame, customers: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every transaction message with its typed fields, conversion and reason.

    ``reason`` is a decode reject reason, a drop reason (``unknown_customer``,
    ``no_eur_quote``), a reason for a null amount, or null.
    """
    topic = schemas.TRANSACTIONS_TOPIC
    parsed = decode.parse_messages(messages.where(F.col("topic") == topic), topic)
    converted = conversion.annotate_conversion(
        parsed.withColumnRenamed("reason", "reject_reason"), customers, quotes)
    decoded = F.col("reject_reason").isNull()
    return converted.select(
        "topic_partition", "message_offset", "published_at", "raw", *schemas.TOPIC_FIELDS[topic],
        F.when(decoded, F.col("country")).alias("country"), F.when(decoded, F.col("eur_amount")).alias("eur_amount"),
        F.coalesce("reject_reason", "reason").alias("reason"))


def facts_of(outcomes: DataFrame) -> DataFrame:
    keep = F.col("reason").isNull() | F.col("reason").isin(*NULL_AMOUNT)
    return (outcomes.where(keep)
            .select(*conversion.FACT_COLUMNS,
                    F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")))


def rejects_of(outcomes: DataFrame) -> DataFrame:
    dropped = F.col("reason").isNotNull() & ~F.col("reason").isin(*NULL_AMOUNT)
    return as_rejects(outcomes.where(dropped), schemas.TRANSACTIONS_TOPIC)


def start_transactions_in_eur(spark: SparkSession, source: TopicSource, customers: DataFrame,
                              quotes: DataFrame, facts_path: str, quarantine_path: str,
                              checkpoint: str, trigger: str | None = None) -> list[StreamingQuery]:
    """Start the EUR fact stream and its quarantine stream.

    Facts are appended partitioned by year and month.  Customers and quotes
    must be cleaned, persisted frames (see ``plans.inputs``).
    """
    def outcomes():
        return transaction_outcomes(_counted(source, spark, schemas.TRANSACTIONS_TOPIC), customers, quotes)

    facts = facts_of(outcomes()).observe(
        "facts", F.count(F.lit(1)).alias("accepted"))
    rejects = rejects_of(outcomes()).observe(
        "rejects", F.count(F.lit(1)).alias("rejected"))
    return [
        append_stream(facts, facts_path, f"{checkpoint}/facts", ["year", "month"], trigger),
        append_stream(rejects, quarantine_path, f"{checkpoint}/quarantine", None, trigger),
    ]


def rate_outcomes(messages: DataFrame, base: str = "GBP") -> DataFrame:
    topic = schemas.RATES_TOPIC
    parsed = decode.parse_messages(messages.where(F.col("topic") == topic), topic)
    return parsed


def accepted_rates(parsed: DataFrame, base: str = "GBP") -> DataFrame:
    """Decoded quotes of ``base`` whose rate is present and not 1 (``1`` and ``1.0`` alike)."""
    return (parsed.where(F.col("reason").isNull() & (F.col("from_currency") == base)
                         & F.col("rate").isNotNull() & (F.col("rate") != 1)))


def start_rate_ingest(spark: SparkSession, source: TopicSource, rates_path: str, quarantine_path: str,
                      checkpoint: str, trigger: str | None = None, base: str = "GBP") -> list[StreamingQuery]:
    """Start the rate stream (to_currency, effective_date, rate) and its quarantine stream."""
    def parsed():
        return rate_outcomes(_counted(source, spark, schemas.RATES_TOPIC), base)

    rates = (accepted_rates(parsed(), base).select("to_currency", "effective_date", "rate")
             .observe("rates", F.count(F.lit(1)).alias("accepted")))
    rejects = (as_rejects(parsed().where(F.col("reason").isNotNull()), schemas.RATES_TOPIC)
               .observe("rejects", F.count(F.lit(1)).alias("rejected")))
    return [
        append_stream(rates, rates_path, f"{checkpoint}/rates", None, trigger),
        append_stream(rejects, quarantine_path, f"{checkpoint}/quarantine", None, trigger),
    ]


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
