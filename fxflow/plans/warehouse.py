"""Loads into warehouse tables: the EUR facts and summary export, and a star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxflow.operators import decode, star_schema, summary
from fxflow.operators import customers as cust_ops
from fxflow.plans import batch, inputs
from fxflow.sinks import jdbc
from fxflow.sources import read_table
from fxflow.workspace import new_run_dir


def warehouse_export(spark: SparkSession, data_dir: str, url: str | None = None,
                     properties: dict | None = None, target_dir: str | None = None) -> DataFrame:
    """Copy the EUR facts and the monthly summary into warehouse tables.

    With a JDBC ``url`` the tables are ``fx_eur_facts`` and
    ``fx_monthly_summary`` in that database; otherwise they are Parquet
    tables under ``target_dir`` (default: a folder under the checkpoint
    directory).  Each table is replaced whole, so a re-run after a partial
    failure leaves exactly one copy of every row.  Returns the fact table
    read back.
    """
    facts = batch.backfill_facts(spark, data_dir)
    monthly = summary.monthly_summary(facts)
    if url:
        jdbc.replace_table(facts, url, "fx_eur_facts", properties)
        jdbc.replace_table(monthly, url, "fx_monthly_summary", properties)
        return jdbc.read_back(spark, url, "fx_eur_facts", properties)
    out = target_dir or new_run_dir(spark, "warehouse_export")
    facts.write.mode("overwrite").parquet(f"{out}/fx_eur_facts")
    monthly.write.mode("overwrite").parquet(f"{out}/fx_monthly_summary")
    return spark.read.parquet(f"{out}/fx_eur_facts")


def _surrogate(*cols: str) -> F.Column:
    """Deterministic 64-bit surrogate key of a natural key (no global ordering needed)."""
    return F.xxhash64(*[F.col(c) for c in cols])


def star_schema_load(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Customer, currency and date dimensions with surrogate keys, and the fact table.

    Customers carry their latest published details (file plus change topic)
    and the home currency of their country; currencies are every code seen in
    transactions, quotes or the country table, and one for transactions without any; dates span the transaction
    days.  Keys are hashes of natural keys, so loads are repeatable and no
    step needs a single-task global numbering.  Returns the fact table.
    """
    out = target_dir or new_run_dir(spark, "star_schema_load")
    tx = inputs.transactions(spark, data_dir)
    cc = read_table(spark, data_dir, "country_currency")
    current = cust_ops.latest(batch.customer_load(spark, data_dir),
                              decode.decode_customers(inputs.messages(spark, data_dir)))
    home = F.broadcast(cc.select(F.lower(F.trim("country")).alias("_norm"),
                                 F.col("currency").alias("home_currency")))
    dim_customer = (current.withColumn("_norm", F.lower(F.trim("country")))
                    .join(home, "_norm", "left").drop("_norm")
                    .select(_surrogate("customer_id").alias("customer_key"), "customer_id", "country",
                            "customer_age", "customer_gender", "home_currency", "updated_at"))
    codes = (tx.select("currency").unionByName(inputs.raw_rates(spark, data_dir).select(
        F.col("to_currency").alias("currency"))).unionByName(cc.select("currency"))
        .distinct())
    dim_currency = codes.select(_surrogate("currency").alias("currency_key"), F.col("currency").alias("code"),
                                (F.col("currency") == F.upper(F.trim("currency"))).alias("is_canonical"))
    span = tx.agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi"))
    dim_date = (span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
                .select((F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).alias("date_key"),
                        "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"),
                        F.month("date").alias("month"), F.dayofweek("date").alias("day_of_week")))
    facts = batch.backfill_facts(spark, data_dir, extra=["transaction_type", "amount", "currency"])
    fact = facts.select(
        "transaction_id",
        F.when(F.col("customer_id").isNotNull(), _surrogate("customer_id")).alias("customer_key"),
        _surrogate("currency").alias("currency_key"),
        (F.year("transaction_date") * 10000 + F.month("transaction_date") * 100
         + F.dayofmonth("transaction_date")).alias("date_key"),
        "transaction_type", "amount", "eur_amount",
        F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"))
    dim_customer.write.mode("overwrite").parquet(f"{out}/dim_customer")
    dim_currency.write.mode("overwrite").parquet(f"{out}/dim_currency")
    dim_date.write.mode("overwrite").parquet(f"{out}/dim_date")
    fact.write.mode("overwrite").partitionBy("year", "month").parquet(f"{out}/fact_transaction")
    return spark.read.parquet(f"{out}/fact_transaction")


def star_schema_facts_check(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load the star schema and compare the written facts of every dimension member with those the files give.

    ``target_dir`` names a schema that is loaded already.  Raises ``star_schema.BrokenSchema`` if a surrogate key is missing
    or repeated in its dimension; members whose counts differ are rows with ``passed`` false.
    """
    if target_dir is None:
        target_dir = new_run_dir(spark, "star_schema_load")
        star_schema_load(spark, data_dir, target_dir)
    tables = {name: spark.read.parquet(f"{target_dir}/{name}") for name in (*star_schema.DIMENSIONS, "fact_transaction")}
    star_schema.require_unique_keys(tables)
    return star_schema.member_counts(batch.backfill_facts(spark, data_dir, extra=["currency"]), tables)
