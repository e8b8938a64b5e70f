"""Data-quality audits of the input files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxflow.functions.values import country_key, normalized_label
from fxflow.operators.joins import skew_aware_join


def country_label_audit(clean_customers: DataFrame) -> DataFrame:
    """Every exact country label with its normalized form and report group label."""
    per_label = (clean_customers.groupBy("country").agg(F.count(F.lit(1)).alias("customers"))
                 .withColumn("_key", country_key(F.col("country"))))
    w = Window.partitionBy("_key")
    return per_label.select(normalized_label(F.col("country")).alias("normalized"),
                            F.col("country").alias("label"), "customers",
                            F.min("country").over(w).alias("report_group"))


def country_currency_breaks(transactions: DataFrame, clean_customers: DataFrame,
                            country_currency: DataFrame) -> DataFrame:
    """Outgoing transactions whose currency is not the home currency of the customer's country.

    The mapping table is tiny and fixed (one row per country) and is
    broadcast; the customer join is the only exchange.
    """
    mapping = F.broadcast(country_currency.select(normalized_label(F.col("country")).alias("_norm"),
                                                  F.col("currency").alias("expected_currency")))
    cust = (clean_customers.select("customer_id", "country",
                                   normalized_label(F.col("country")).alias("_norm"))
            .join(mapping, "_norm").drop("_norm"))
    out = skew_aware_join(transactions.where(F.col("transaction_type") == "out"), cust, "customer_id")
    return (out.where(~F.col("currency").eqNullSafe(F.col("expected_currency")))
            .select("transaction_id", "customer_id", "country", "expected_currency", "currency",
                    "transaction_date"))


def repeated_transaction_ids(transactions: DataFrame) -> DataFrame:
    cols = ["transaction_id", "customer_id", "transaction_type", "amount", "currency", "transaction_date"]
    per_row = transactions.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("transaction_id")
            .agg(F.sum("n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("amount").alias("_amounts"),
                 F.max(F.col("amount").isNull().cast("int")).alias("_has_null"),
                 F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"))
            .where(F.col("row_count") >= 2)
            .select("transaction_id", "row_count", "distinct_rows",
                    ((F.col("_amounts") + F.col("_has_null")) >= 2).alias("amounts_differ"),
                    "min_amount", "max_amount"))


def customers_without_transactions(clean_customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Anti-join; the transaction side is reduced to distinct ids before the shuffle."""
    ids = transactions.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return clean_customers.join(ids, "customer_id", "left_anti").select("customer_id", "country")


def currency_net_position(transactions: DataFrame) -> DataFrame:
    t = transactions.where(F.col("transaction_date").isNotNull() & F.col("amount").isNotNull()
                           & F.col("transaction_type").isin("in", "out"))
    amt = F.col("amount").cast("decimal(28,2)")
    zero = F.lit(0).cast("decimal(28,2)")
    a_in = F.coalesce(F.sum(F.when(F.col("transaction_type") == "in", amt)), zero)
    a_out = F.coalesce(F.sum(F.when(F.col("transaction_type") == "out", amt)), zero)
    return (t.groupBy("currency", F.year("transaction_date").cast("int").alias("year"),
                      F.month("transaction_date").cast("int").alias("month"))
            .agg(a_in.cast("decimal(28,2)").alias("amount_in"), a_out.cast("decimal(28,2)").alias("amount_out"),
                 F.count(F.lit(1)).alias("transactions"))
            .select("currency", "year", "month", "amount_in", "amount_out",
                    (F.col("amount_in") - F.col("amount_out")).cast("decimal(28,2)").alias("net_amount"),
                    "transactions"))


def customer_demographics(clean_customers: DataFrame) -> DataFrame:
    c = clean_customers.withColumn("_key", country_key(F.col("country")))
    return (c.groupBy("_key", "customer_gender")
            .agg(F.min("country").alias("country"), F.count(F.lit(1)).alias("customers"),
                 F.min("customer_age").alias("min_age"), F.max("customer_age").alias("max_age"),
                 F.avg("customer_age").alias("mean_age"))
            .select("country", "customer_gender", "customers", "min_age", "max_age", "mean_age"))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: missing, blank and different values, extremes and the most frequent value, all exact.

    Each column is grouped by itself, so a scan reads that column alone and repeated values meet where they are
    read.  Text compares by code points, numbers and dates by value; of equally frequent values the smallest counts.
    """
    parts = []
    for field in df.schema.fields:
        value = F.col("value")
        blank = F.trim(value) == "" if field.dataType == T.StringType() else F.lit(False)
        shown = {"min_value": F.min("value"), "max_value": F.max("value"),
                 "top_value": F.min(F.when(value.isNotNull(), F.struct(-F.col("n"), "value")))["value"]}
        parts.append(df.groupBy(F.col(field.name).alias("value")).agg(F.count(F.lit(1)).alias("n")).agg(
            F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).alias("blank_count"),
            F.count("value").alias("distinct_count"), *[v.cast("string").alias(k) for k, v in shown.items()],
            F.coalesce(F.max(F.when(value.isNotNull(), F.col("n"))), F.lit(0)).alias("top_count")))
    return reduce(DataFrame.unionByName, parts)


def column_estimates(df: DataFrame, table_name: str, error: float = 0.02, tracked: int = 10_000) -> DataFrame:
    """``column_profile``'s figures from sketches of fixed size, in one pass over all columns.

    ``distinct_count`` has a relative standard deviation of ``error``.  ``top_value`` and ``top_count`` come from
    ``tracked`` counters: values as frequent as one row in ``tracked`` are found.  Other figures are exact.
    """
    figures = []
    for field in df.schema.fields:
        value = F.col(field.name)
        blank = F.trim(value) == "" if field.dataType == T.StringType() else F.lit(False)
        most = F.call_function("approx_top_k", value, F.lit(2), F.lit(tracked))  # one of them may be null
        top = F.get(F.filter(most, lambda v: v["item"].isNotNull()), 0)
        figures.append(F.struct(
            F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"), F.count_if(blank).alias("blank_count"),
            F.approx_count_distinct(value, error).alias("distinct_count"),
            *[v.cast("string").alias(k) for k, v in (("min_value", F.min(value)), ("max_value", F.max(value)), ("top_value", top["item"]))],
            F.coalesce(top["count"], F.lit(0)).cast("long").alias("top_count")))
    return df.agg(F.array(*figures).alias("rows")).select(F.inline("rows"))
