"""The stored EUR facts after customers and quotes from the bus have come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxflow.operators import restatement
from fxflow.plans import inputs, streams
from fxflow.workspace import new_run_dir


def published_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quote per currency and day: the latest published one, else the one in the rate file."""
    published = streams.rate_upsert(spark, data_dir).select("to_currency", "effective_date", "rate")
    filed = inputs.quotes(spark, data_dir, broadcast=False)
    return published.unionByName(filed.join(published, ["to_currency", "effective_date"], "left_anti"))


def known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of the file with the details given there, and those that only the bus knows."""
    filed = inputs.customers(spark, data_dir)
    published = streams.customer_change_ingest(spark, data_dir).select(filed.columns)
    return filed.unionByName(published.join(filed, "customer_id", "left_anti"))


def fact_restatement(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store the facts that the files give, apply what the bus adds or corrects, and list every fact added or changed."""
    store = store or f"{new_run_dir(spark, 'fact_restatement')}/store"
    before = inputs.quotes(spark, data_dir)
    restatement.first_load(inputs.transactions(spark, data_dir), inputs.customers(spark, data_dir), before, store)
    return restatement.restate(spark, store, known_customers(spark, data_dir), before, published_quotes(spark, data_dir))
