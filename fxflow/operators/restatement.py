"""Stored EUR facts brought up to date with customers and quotes that came or changed later.

Facts are stored with the amount and currency they come from, and transactions that could not be converted are stored
beside them with the reason.  So a later quote needs only the facts of its day, and a new customer only the
transactions that wait for them; the transaction file is not read again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxflow import schemas
from fxflow.operators import conversion
from fxflow.operators.joins import bounded_broadcast
from fxflow.sinks import loads

_INPUT = schemas.TRANSACTIONS.names
FACTS = T.StructType([*schemas.TRANSACTIONS.fields, schemas.FACTS["country"], schemas.FACTS["eur_amount"]])
WAITING = T.StructType([*schemas.TRANSACTIONS.fields, T.StructField("reason", T.StringType())])
CHANGES = ["transaction_id", "customer_id", "transaction_date", "country", "old_eur_amount", "new_eur_amount", "change"]
DROPPED = ("unknown_customer", "no_eur_quote")


def _by_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("transaction_date"), "month": F.month("transaction_date")})


def _split(outcomes: DataFrame) -> dict[str, DataFrame]:
    """Converted transactions, and those that wait for a customer or a quote."""
    waits = F.coalesce(F.col("reason").isin(*DROPPED), F.lit(False))
    return {"facts": _by_month(outcomes.where(~waits).select(FACTS.names)),
            "waiting": _by_month(outcomes.where(waits).select(WAITING.names))}


def first_load(transactions: DataFrame, customers: DataFrame, quotes: DataFrame, store: str) -> None:
    """Convert all transactions into a new store: ``facts``, and ``waiting`` for those that do not convert."""
    outcomes = conversion.annotate_conversion(transactions, customers, quotes).persist(StorageLevel.DISK_ONLY)
    loads.write_load(store, 0, _split(outcomes))
    outcomes.unpersist()


def stored_facts(spark: SparkSession, store: str) -> DataFrame:
    return loads.read_loaded(spark, store, "facts", FACTS).select(conversion.FACT_COLUMNS)


def waiting_transactions(spark: SparkSession, store: str) -> DataFrame:
    """Transactions in quarantine, with the reason why they do not convert."""
    return loads.read_loaded(spark, store, "waiting", WAITING).select(WAITING.names)


def quote_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days on which any quote came, went or changed."""
    keys = ["to_currency", "effective_date"]
    pairs = before.select(*keys, F.col("rate").alias("old")).join(after.select(*keys, F.col("rate").alias("new")), keys, "full")
    return pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select("effective_date").distinct()


def restate(spark: SparkSession, store: str, customers: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Bring the store up to date and return every fact that was added or changed.

    ``customers`` are all known now, ``before`` the quotes that the stored facts were made with and ``after`` those
    that hold now, on no day fewer than before.  Only months with a changed fact are written again.  ``change`` is ``added``, ``filled`` for a
    fact that had no amount, or else ``corrected``.
    """
    load = loads.last_load(spark, store) + 1
    after = bounded_broadcast(after)
    days = F.broadcast(quote_changes(before, after).withColumnRenamed("effective_date", "transaction_date"))
    months = _by_month(days).select(*loads.MONTH).distinct()
    touched = loads.read_loaded(spark, store, "facts", FACTS, months).join(days, "transaction_date", "left_semi")
    old, new = F.col("old_eur_amount"), F.col("new_eur_amount")
    changed = (conversion.reconvert(touched.withColumn("old_eur_amount", F.col("eur_amount")), after)
               .withColumnRenamed("eur_amount", "new_eur_amount").where(~old.eqNullSafe(new)))
    changed = changed.withColumn("change", F.when(old.isNull(), "filled").otherwise("corrected"))
    converted = _split(conversion.annotate_conversion(waiting_transactions(spark, store).drop("reason"), customers, after))
    added = converted["facts"].withColumnRenamed("eur_amount", "new_eur_amount").withColumns(
        {"old_eur_amount": F.lit(None).cast("double"), "change": F.lit("added")})

    # What changes is settled and stored before any month is written.
    path = f"{store}/changes/load={load}"
    columns = [*_INPUT, *[c for c in CHANGES if c not in _INPUT]]
    changed.select(columns).unionByName(added.select(columns)).write.mode("overwrite").parquet(path)
    changes = spark.read.parquet(path)
    months = _by_month(changes).select(*loads.MONTH).distinct().persist()
    if months.head(1):
        facts = conversion.reconvert(loads.read_loaded(spark, store, "facts", FACTS, months), after).select(FACTS.names)
        new_facts = changes.where("change = 'added'").withColumnRenamed("new_eur_amount", "eur_amount").select(FACTS.names)
        waiting = loads.read_loaded(spark, store, "waiting", WAITING, months).drop("reason", *loads.MONTH)
        still = _split(conversion.annotate_conversion(waiting, customers, after))["waiting"]
        loads.write_load(store, load, {"facts": _by_month(facts.unionByName(new_facts)), "waiting": still}, months)
    months.unpersist()
    return changes.select(CHANGES)
