"""Stateful streams: keyed aggregations published as idempotent upserts.

``start_upsert`` runs a streaming aggregation in update mode.  Spark keeps
the per-key state (partial aggregates with map-side combining, so a hot key
costs one partial row per task) and emits, per micro-batch, the new value of
each changed key; ``sinks.changelog`` stores those values so that replays
rewrite instead of adding.  Aggregates used here (count, sum, min/max over
structs) are order-independent, so the final table is the same however the
input is split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxflow import schemas
from fxflow.functions.values import cents, country_key
from fxflow.operators import decode
from fxflow.sinks import changelog
from fxflow.sinks.tables import trigger_options
from fxflow.streaming import ingest
from fxflow.streaming.source import TopicSource

ORDER = ["published_at", "topic_partition", "message_offset"]


def start_upsert(df: DataFrame, keys: list[str], aggs: list[Column], path: str, checkpoint: str,
                 trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    agg = df.groupBy(*keys).agg(*aggs)
    changelog.declare(df.sparkSession, path, agg.schema)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, batch_id, path, keys)

    w = (agg.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)))
    if name:
        w = w.queryName(name)
    return w.start()


def _latest(values: list[str], order: list[str] = ORDER, earliest: bool = False) -> Column:
    pick = F.min_by if earliest else F.max_by
    return pick(F.struct(*values), F.struct(*order)).alias("v")


# ------------------------------------------------------------------ rates

RATE_KEYS = ["to_currency", "effective_date"]


def start_rate_upsert(spark: SparkSession, source: TopicSource, path: str, checkpoint: str,
                      trigger: str | None = None, base: str = "GBP") -> StreamingQuery:
    """One current quote per currency and day; the latest published message wins."""
    parsed = ingest.rate_outcomes(source.stream(spark, [schemas.RATES_TOPIC]), base)
    quotes = ingest.accepted_rates(parsed, base)
    return start_upsert(quotes, RATE_KEYS, [_latest(["rate", "exchange_rate_id", *ORDER])],
                        path, checkpoint, trigger, "rate_upsert")


def current_rates(spark: SparkSession, path: str) -> DataFrame:
    cur = changelog.current(spark, path, RATE_KEYS)
    return cur.select(*RATE_KEYS, "v.rate", "v.exchange_rate_id", "v.published_at")


# ------------------------------------------------------------------ customers

def start_customer_changes(spark: SparkSession, source: TopicSource, path: str, checkpoint: str,
                           trigger: str | None = None) -> StreamingQuery:
    """Latest accepted customer message per customer_id."""
    msgs = decode.decode_customers(source.stream(spark, [schemas.CUSTOMERS_TOPIC]))
    msgs = msgs.where(F.col("customer_id").isNotNull())
    return start_upsert(msgs, ["customer_id"],
                        [_latest(["country", "customer_age", "customer_gender", *ORDER])],
                        path, checkpoint, trigger, "customer_changes")


def current_customers(spark: SparkSession, path: str, clean_customers: DataFrame) -> DataFrame:
    """Customers with their latest published details; file rows where never republished."""
    changed = changelog.current(spark, path, ["customer_id"]).select(
        "customer_id", "v.country", "v.customer_age", "v.customer_gender",
        F.col("v.published_at").alias("updated_at"))
    unchanged = (clean_customers.join(changed.select("customer_id"), "customer_id", "left_anti")
                 .withColumn("updated_at", F.lit(None).cast("timestamp")))
    return changed.unionByName(unchanged)


# ------------------------------------------------------------------ summaries

SUMMARY_KEYS = ["year", "month", "_key", "customer_id"]


def start_monthly_summary(spark: SparkSession, source: TopicSource, customers: DataFrame, quotes: DataFrame,
                          path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Per (month, country group, customer) partial measures of the EUR fact stream.

    Exact distinct customers cannot be a streaming aggregate, so the state
    is kept one level finer (per customer within a group); the summary is one
    small aggregation of the current partial rows (``monthly_summary_view``).
    """
    facts = ingest.facts_of(ingest.transaction_outcomes(
        source.stream(spark, [schemas.TRANSACTIONS_TOPIC]), customers, quotes))
    facts = (facts.where(F.col("transaction_date").isNotNull())
             .withColumn("year", F.year("transaction_date").cast("int"))
             .withColumn("month", F.month("transaction_date").cast("int"))
             .withColumn("_key", country_key(F.col("country"))))
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(cents(F.col("eur_amount"))).alias("cents"),
            F.min("country").alias("label")]
    return start_upsert(facts, SUMMARY_KEYS, aggs, path, checkpoint, trigger, "monthly_summary")


def monthly_summary_view(spark: SparkSession, path: str, up_to: int | None = None) -> DataFrame:
    cur = changelog.current(spark, path, SUMMARY_KEYS, up_to)
    return (cur.groupBy("year", "month", "_key")
            .agg(F.sum("n").alias("number_of_transactions"), F.min("label").alias("country"),
                 F.count("customer_id").alias("number_of_customers"),
                 (F.sum("cents").cast("double") / 100).alias("total_amount_eur"))
            .select("month", "year", "number_of_transactions", "country", "number_of_customers",
                    "total_amount_eur"))


DAILY_KEYS = ["transaction_date", "currency", "customer_id"]


def start_daily_totals(spark: SparkSession, source: TopicSource, path: str, checkpoint: str,
                       trigger: str | None = None) -> StreamingQuery:
    """Per (day, currency, customer) counts and amounts of decoded transactions."""
    tx = decode.decode_transactions(source.stream(spark, [schemas.TRANSACTIONS_TOPIC]))
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("decimal(28,2)")).alias("amount")]
    return start_upsert(tx, DAILY_KEYS, aggs, path, checkpoint, trigger, "daily_totals")


def daily_totals_view(spark: SparkSession, path: str) -> DataFrame:
    cur = changelog.current(spark, path, DAILY_KEYS)
    return (cur.groupBy("transaction_date", "currency")
            .agg(F.sum("n").alias("transactions"), F.sum("amount").cast("decimal(28,2)").alias("amount_total"),
                 F.count("customer_id").alias("customers")))


# ------------------------------------------------------------------ dedup

TX_FIELDS = schemas.TOPIC_FIELDS[schemas.TRANSACTIONS_TOPIC]


def start_message_dedup(spark: SparkSession, source: TopicSource, path: str, checkpoint: str,
                        trigger: str | None = None) -> StreamingQuery:
    """Each distinct transaction message once: its earliest delivery."""
    topic = schemas.TRANSACTIONS_TOPIC
    msgs = source.stream(spark, [topic])
    parsed = decode.accepted(decode.parse_messages(msgs.where(F.col("topic") == topic), topic,
                                                   keep=["topic_partition", "message_offset", "published_at",
                                                         "message_value"]))
    return start_upsert(parsed, ["message_value"], [_latest([*ORDER, *TX_FIELDS], earliest=True)],
                        path, checkpoint, trigger, "message_dedup")


def dedup_view(spark: SparkSession, path: str) -> DataFrame:
    cur = changelog.current(spark, path, ["message_value"])
    return cur.select("v.topic_partition", "v.message_offset", *[f"v.{c}" for c in TX_FIELDS])
