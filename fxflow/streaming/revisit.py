"""EUR conversion with rates taken from the rate stream.

Transactions and quotes arrive on two topics in any order, and a quote can be
corrected later.  Each micro-batch therefore:

1. stores its accepted transactions, partitioned by day and batch id;
2. stores its accepted quotes under its batch id;
3. recomputes the facts of every day the batch touched (a new transaction
   or a new quote of that day) from all stored transactions of the day and
   the latest quote per currency and day, and overwrites those days only.

Every write replaces the partitions it owns and reads only batches up to its
own id, so a replayed batch rewrites identical data.  Reads of the stored
transactions are pruned to the touched days by dynamic partition pruning.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxflow import schemas
from fxflow.operators import conversion, decode
from fxflow.operators.joins import bounded_broadcast
from fxflow.sinks.tables import trigger_options
from fxflow.streaming import ingest
from fxflow.streaming.source import TopicSource

ORDER = ["published_at", "topic_partition", "message_offset"]
_FACTS = "transaction_id string, customer_id string, country string, eur_amount double, transaction_date date"


def latest_quotes(quote_log: DataFrame) -> DataFrame:
    w = Window.partitionBy("to_currency", "effective_date").orderBy(*[F.col(c).desc() for c in ORDER])
    return (quote_log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("to_currency", "effective_date", "rate"))


def start(spark: SparkSession, source: TopicSource, customers: DataFrame, run_dir: str,
          trigger: str | None = None, base: str = "GBP") -> StreamingQuery:
    tx_path, quote_path, facts_path = f"{run_dir}/transactions", f"{run_dir}/quotes", f"{run_dir}/facts"
    msgs = source.stream(spark, [schemas.TRANSACTIONS_TOPIC, schemas.RATES_TOPIC])
    # The table can be read before any fact is there; appending nothing keeps those of earlier runs.
    spark.createDataFrame([], _FACTS).write.mode("append").partitionBy("transaction_date").parquet(facts_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # Messages are decoded once, for the tables and for the days they touch.
        tx = decode.decode_transactions(batch).where(F.col("transaction_date").isNotNull()).persist(StorageLevel.DISK_ONLY)
        quotes = ingest.accepted_rates(ingest.rate_outcomes(batch, base), base).select(
            "to_currency", "effective_date", "rate", *ORDER).persist(StorageLevel.DISK_ONLY)
        tag = F.lit(batch_id).cast("long").alias("_batch")
        (tx.select("*", tag).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("transaction_date", "_batch").parquet(tx_path))
        (quotes.select("*", tag).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_batch").parquet(quote_path))
        touched = (tx.select("transaction_date")
                   .unionByName(quotes.select(F.col("effective_date").alias("transaction_date")))
                   .where(F.col("transaction_date").isNotNull()).distinct())
        stored = spark.read.schema(tx.select("*", tag).schema).parquet(tx_path).where(F.col("_batch") <= batch_id)
        day_tx = stored.join(F.broadcast(touched), "transaction_date", "left_semi")
        q = latest_quotes(spark.read.schema(quotes.select("*", tag).schema).parquet(quote_path)
                          .where(F.col("_batch") <= batch_id))
        facts = conversion.convert(day_tx, customers, bounded_broadcast(q))
        (facts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("transaction_date").parquet(facts_path))
        for kept in (q, quotes, tx, batch):
            kept.unpersist()

    return (msgs.writeStream.foreachBatch(process).option("checkpointLocation", f"{run_dir}/checkpoint")
            .trigger(**trigger_options(trigger)).queryName("eur_streamed_rates").start())


def facts(spark: SparkSession, run_dir: str) -> DataFrame:
    return spark.read.schema(_FACTS).parquet(f"{run_dir}/facts").select(*conversion.FACT_COLUMNS)
