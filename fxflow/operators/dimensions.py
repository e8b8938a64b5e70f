"""Cleaning of the two dimensions: customers and daily GBP quotes.

Both are small next to the transactions but the customer table grows with the
data, so nothing here collects to the driver; each result is one shuffle
(group by key) with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = "GBP"


def clean_customers(customers: DataFrame) -> DataFrame:
    """One row per exact customer_id; the smallest row wins.

    Rows compare by country, then age, then gender, code-point order for
    strings and nulls last, so repeats collapse and conflicts settle the same
    way on every run.  ``min`` over a struct orders nulls first, so each field
    is paired with a null flag ahead of it.
    """
    key = F.struct(
        F.col("country").isNull().alias("n1"), F.col("country").alias("country"),
        F.col("customer_age").isNull().alias("n2"), F.col("customer_age").alias("customer_age"),
        F.col("customer_gender").isNull().alias("n3"), F.col("customer_gender").alias("customer_gender"),
    )
    return (customers.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.min(key).alias("w"))
            .select("customer_id", "w.country", "w.customer_age", "w.customer_gender"))


def rate_candidates(rates: DataFrame, base: str = BASE) -> DataFrame:
    """Usable quote rows: base exactly ``base``, a date, a rate that is not null or 1."""
    return rates.where((F.col("from_currency") == base) & F.col("effective_date").isNotNull()
                       & F.col("rate").isNotNull() & (F.col("rate") != 1))


def clean_rates(rates: DataFrame, base: str = BASE) -> DataFrame:
    """One quote per to_currency and day; days with conflicting quotes are left out."""
    return (rate_candidates(rates, base)
            .groupBy("to_currency", "effective_date")
            .agg(F.min("rate").alias("rate"), F.max("rate").alias("_max"))
            .where(F.col("rate") == F.col("_max"))
            .select("to_currency", "effective_date", "rate"))


def rate_conflicts(rates: DataFrame, base: str = BASE) -> DataFrame:
    """Currency-days whose candidate quotes carry two or more distinct rates."""
    return (rate_candidates(rates, base)
            .groupBy("to_currency", "effective_date")
            .agg(F.count_distinct("rate").alias("distinct_rates"),
                 F.count(F.lit(1)).alias("row_count"),
                 F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"),
                 F.array_sort(F.collect_set("exchange_rate_id")).alias("rate_ids"))
            .where(F.col("distinct_rates") >= 2))


def customer_conflicts(customers: DataFrame) -> DataFrame:
    """Customers listed more than once, telling exact repeats from conflicts."""
    per_row = (customers.groupBy("customer_id", "country", "customer_age", "customer_gender")
               .agg(F.count(F.lit(1)).alias("n")))
    return (per_row.groupBy("customer_id")
            .agg(F.sum("n").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.array_sort(F.collect_set("country")).alias("countries"))
            .where(F.col("row_count") >= 2)
            .select("customer_id", "row_count", "distinct_rows",
                    (F.col("distinct_rows") > 1).alias("conflicting"), "countries"))
