"""Streaming jobs run over a data folder's stored topic records.

Each job starts its streaming queries on the ``topic_messages`` records of
``data_dir``, drains them (``availableNow``), and returns the table it
maintains, read back through Spark.  State, checkpoints and tables go to a
fresh folder under the session's checkpoint directory.  The same start
functions run continuously against Kafka from ``fxflow.cli``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxflow import schemas
from fxflow.functions.values import cents
from fxflow.operators import conversion, summary
from fxflow.plans import inputs
from fxflow.streaming import activity, archive, history, ingest, stateful
from fxflow.streaming.source import TopicSource
from fxflow.workspace import new_run_dir

# A pattern, since streams read a plain path only if it is a folder; this one matches a single file and a folder of files.
TOPIC_FILES = "{topic_messages.parquet}"


def topic_source(data_dir: str, **options) -> TopicSource:
    return TopicSource(f"{data_dir}/{TOPIC_FILES}", options=options)


def transactions_in_eur(spark: SparkSession, data_dir: str, source: TopicSource | None = None,
                        run_dir: str | None = None) -> DataFrame:
    """Stream transactions to EUR facts (partitioned by year and month) plus quarantine."""
    run = run_dir or new_run_dir(spark, "transactions_in_eur")
    qs = ingest.start_transactions_in_eur(
        spark, source or topic_source(data_dir), inputs.customers(spark, data_dir), inputs.quotes(spark, data_dir),
        f"{run}/facts", f"{run}/quarantine", f"{run}/checkpoints")
    ingest.await_all(qs)
    return spark.read.schema(schemas.FACTS).parquet(f"{run}/facts").select(*conversion.FACT_COLUMNS)


def rate_ingest(spark: SparkSession, data_dir: str, source: TopicSource | None = None,
                run_dir: str | None = None) -> DataFrame:
    """Stream GBP quotes other than the identity rate into the rate table."""
    run = run_dir or new_run_dir(spark, "rate_ingest")
    qs = ingest.start_rate_ingest(spark, source or topic_source(data_dir), f"{run}/rates",
                                  f"{run}/quarantine", f"{run}/checkpoints")
    ingest.await_all(qs)
    return spark.read.schema(schemas.STORED_RATES).parquet(f"{run}/rates")


def rate_upsert(spark: SparkSession, data_dir: str, source: TopicSource | None = None,
                run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "rate_upsert")
    stateful.start_rate_upsert(spark, source or topic_source(data_dir), f"{run}/rates",
                               f"{run}/checkpoint").awaitTermination()
    return stateful.current_rates(spark, f"{run}/rates")


def customer_change_ingest(spark: SparkSession, data_dir: str, source: TopicSource | None = None,
                           run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "customer_change_ingest")
    stateful.start_customer_changes(spark, source or topic_source(data_dir), f"{run}/changes",
                                    f"{run}/checkpoint").awaitTermination()
    return stateful.current_customers(spark, f"{run}/changes", inputs.customers(spark, data_dir))


def topic_archive(spark: SparkSession, data_dir: str, source: TopicSource | None = None,
                  run_dir: str | None = None) -> DataFrame:
    """Land every message of the three topics in an archive by topic and publish day."""
    run = run_dir or new_run_dir(spark, "topic_archive")
    archive.start_archive(spark, source or topic_source(data_dir), f"{run}/archive", f"{run}/checkpoint").awaitTermination()
    columns = ["topic", "topic_partition", "message_offset", "message_key", "message_value", "published_at", "timestamp_type",
               "headers", archive.DAY]
    return archive.archived(spark, f"{run}/archive").select(columns)


def customer_history_merge(spark: SparkSession, data_dir: str, source: TopicSource | None = None,
                           run_dir: str | None = None) -> DataFrame:
    """Start the history table with the customer file and merge the customer topic into it, batch by batch."""
    run = run_dir or new_run_dir(spark, "customer_history_merge")
    history.start_history_merge(spark, source or topic_source(data_dir), inputs.customers(spark, data_dir),
                                f"{run}/history", f"{run}/checkpoint").awaitTermination()
    return history.customer_versions(spark, f"{run}/history")


def customer_activity_sessions(spark: SparkSession, data_dir: str, source: TopicSource | None = None,
                               run_dir: str | None = None, gap: dt.timedelta = activity.GAP) -> DataFrame:
    """Group each customer's transaction messages into sessions, with their number and EUR total."""
    run = run_dir or new_run_dir(spark, "customer_activity_sessions")
    activity.start_sessions(spark, source or topic_source(data_dir), inputs.customers(spark, data_dir),
                            inputs.quotes(spark, data_dir), f"{run}/sessions", f"{run}/checkpoint", gap).awaitTermination()
    return activity.stored_sessions(spark, f"{run}/sessions", gap)


def monthly_summary_stream(spark: SparkSession, data_dir: str, source: TopicSource | None = None,
                           run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "monthly_summary_stream")
    stateful.start_monthly_summary(spark, source or topic_source(data_dir), inputs.customers(spark, data_dir),
                                   inputs.quotes(spark, data_dir), f"{run}/partials",
                                   f"{run}/checkpoint").awaitTermination()
    return stateful.monthly_summary_view(spark, f"{run}/partials")


def daily_totals_stream(spark: SparkSession, data_dir: str, source: TopicSource | None = None,
                        run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "daily_totals_stream")
    stateful.start_daily_totals(spark, source or topic_source(data_dir), f"{run}/partials",
                                f"{run}/checkpoint").awaitTermination()
    return stateful.daily_totals_view(spark, f"{run}/partials")


def message_dedup_stream(spark: SparkSession, data_dir: str, source: TopicSource | None = None,
                         run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "message_dedup_stream")
    stateful.start_message_dedup(spark, source or topic_source(data_dir), f"{run}/messages",
                                 f"{run}/checkpoint").awaitTermination()
    return stateful.dedup_view(spark, f"{run}/messages")


def summary_restatements(spark: SparkSession, data_dir: str,
                         cutoff: dt.datetime = dt.datetime(2023, 10, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """How the stream-built monthly summary changed after ``cutoff``.

    Both versions come from one aggregation over the topic's facts: the
    cutoff version counts only messages published before ``cutoff``.
    """
    msgs = inputs.messages(spark, data_dir)
    outcomes = ingest.transaction_outcomes(msgs, inputs.customers(spark, data_dir), inputs.quotes(spark, data_dir))
    keep = F.col("reason").isNull() | F.col("reason").isin(*ingest.NULL_AMOUNT)
    facts = summary.with_periods(outcomes.where(keep & F.col("transaction_date").isNotNull()))
    before = F.col("published_at") < F.lit(cutoff)
    c = cents(F.col("eur_amount"))
    agg = (facts.groupBy("year", "month", "_key")
           .agg(F.min("country").alias("country"),
                F.count(F.when(before, 1)).alias("transactions_at_cutoff"),
                F.count(F.lit(1)).alias("transactions_final"),
                F.sum(F.when(before, c)).alias("_c0"), F.sum(c).alias("_c1")))
    out = agg.select("year", "month", "country", "transactions_at_cutoff", "transactions_final",
                     (F.col("_c0").cast("double") / 100).alias("total_eur_at_cutoff"),
                     (F.col("_c1").cast("double") / 100).alias("total_eur_final"))
    return out.where((F.col("transactions_at_cutoff") != F.col("transactions_final"))
                     | ~F.col("total_eur_at_cutoff").eqNullSafe(F.col("total_eur_final")))


def transactions_in_eur_streamed_rates(spark: SparkSession, data_dir: str, source: TopicSource | None = None,
                                       run_dir: str | None = None) -> DataFrame:
    """EUR facts with quotes from the rate stream; days are revisited as rates arrive."""
    from fxflow.streaming import revisit
    run = run_dir or new_run_dir(spark, "transactions_in_eur_streamed_rates")
    revisit.start(spark, source or topic_source(data_dir), inputs.customers(spark, data_dir),
                  run).awaitTermination()
    return revisit.facts(spark, run)
