"""Loading and cleaning the inputs shared by many jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from fxflow.operators import dimensions
from fxflow.operators.joins import bounded_broadcast
from fxflow.sources import read_table


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_transactions")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_profiles")


def raw_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exchange_rates")


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customers (one row per id), persisted for reuse within a job."""
    return dimensions.clean_customers(raw_customers(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def quotes(spark: SparkSession, data_dir: str, broadcast: bool = True) -> DataFrame:
    """Cleaned daily GBP quotes; size-checked and broadcast for joins."""
    q = dimensions.clean_rates(raw_rates(spark, data_dir))
    return bounded_broadcast(q) if broadcast else q
