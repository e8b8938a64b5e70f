"""Declared schemas of every record the package reads or writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("customer_age", T.IntegerType()),
    T.StructField("customer_gender", T.StringType()),
])

RATES = T.StructType([
    T.StructField("exchange_rate_id", T.StringType()),
    T.StructField("from_currency", T.StringType()),
    T.StructField("to_currency", T.StringType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("rate", T.DecimalType(18, 8)),
])

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
])

COUNTRY_CURRENCY = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("currency", T.StringType()),
])

# Raw records of the message bus, one row per message.
MESSAGES = T.StructType([
    T.StructField("message_key", T.BinaryType()),
    T.StructField("message_value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("message_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]))),
])

FACTS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("eur_amount", T.DoubleType()),
])

STORED_RATES = T.StructType([
    T.StructField("to_currency", T.StringType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("rate", T.DecimalType(18, 8)),
])

REJECTS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("message_offset", T.LongType()),
    T.StructField("raw", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Topic names and the CSV column order each topic carries.
TRANSACTIONS_TOPIC = "fx.transactions"
RATES_TOPIC = "fx.rates"
CUSTOMERS_TOPIC = "fx.customers"

TOPIC_FIELDS = {
    TRANSACTIONS_TOPIC: [f.name for f in TRANSACTIONS.fields],
    RATES_TOPIC: [f.name for f in RATES.fields],
    CUSTOMERS_TOPIC: [f.name for f in CUSTOMERS.fields],
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to its types (null on failure)."""
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
