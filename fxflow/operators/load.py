"""Loading the transaction file: typed, validated, one row for each transaction id.

Every record of the file ends up in exactly one of two tables: the transactions, or the quarantine with its text
and the first reason that applies:

``field_count``     another number of fields than the header has
``missing_id``      no transaction id
``bad_number``      an amount that is not a decimal number
``bad_date``        a date that is not a valid yyyy-MM-dd day
``conflicting_id``  another record with this id says something else
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxflow import schemas
from fxflow.functions import messages as M
from fxflow.sources.tables import RAW, read_csv_records

_COLUMNS = schemas.TRANSACTIONS.names
REJECTS = T.StructType([T.StructField("raw", T.StringType()), T.StructField("reason", T.StringType())])


def parsed_records(records: DataFrame) -> DataFrame:
    """Typed columns, ``raw`` text and ``reason``, null for a good record."""
    amount = M.parse_decimal(F.col("amount"), 18, 2)
    date = M.parse_date(F.col("transaction_date"))
    filled = {c: F.col(c).isNotNull() & (F.col(c) != "") for c in ("amount", "transaction_date")}
    reason = (F.when(F.col(RAW).isNotNull(), "field_count")
              .when(F.col("transaction_id").isNull(), "missing_id")
              .when(filled["amount"] & amount.isNull(), "bad_number")
              .when(filled["transaction_date"] & date.isNull(), "bad_date"))
    # A record that was split well is written out again; only others are kept as they stand in the file.
    line = M.csv_line(*[F.col(c) for c in _COLUMNS])
    return records.select(
        *[{"amount": amount, "transaction_date": date}.get(c, F.col(c)).alias(c) for c in _COLUMNS],
        F.coalesce(F.col(RAW), F.substring(line, F.lit(1), F.length(line) - 1)).alias("raw"), reason.alias("reason"))


def by_id(transactions: DataFrame) -> DataFrame:
    """For each transaction id a ``row``, and whether all its rows are the ``same``."""
    row = F.struct(*_COLUMNS)
    return (transactions.groupBy("transaction_id").agg(F.min(row).alias("row"), F.max(row).alias("last"))
            .select("transaction_id", "row", F.col("row").eqNullSafe(F.col("last")).alias("same")))


def load_transactions(spark: SparkSession, files: str, target: str) -> None:
    """Load CSV ``files`` into ``target/transactions`` and ``target/quarantine``, replacing what was there.

    A record that is repeated exactly counts once.  Null and empty text stay apart: an empty field is null, an
    empty pair of quotes is empty text.
    """
    staged = f"{target}/staged"  # the text is parsed once
    parsed_records(read_csv_records(spark, files, _COLUMNS)).write.mode("overwrite").parquet(staged)
    records = spark.read.parquet(staged)
    good = records.where("reason is null")
    ids = by_id(good).select("row.*", "same").persist(StorageLevel.DISK_ONLY)  # grouped once, for both tables
    ids.where("same").drop("same").write.mode("overwrite").parquet(f"{target}/transactions")
    conflicting = ids.where("not same").select("transaction_id").persist(StorageLevel.DISK_ONLY)
    conflicting.count()  # once their size is known, Spark need not shuffle all records to find those of a few ids
    conflicts = good.join(conflicting, "transaction_id", "left_semi")
    (records.where("reason is not null").select("raw", "reason")
     .unionByName(conflicts.select("raw", F.lit("conflicting_id").alias("reason")))
     .write.mode("overwrite").parquet(f"{target}/quarantine"))
    conflicting.unpersist()
    ids.unpersist()


def loaded_transactions(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(schemas.TRANSACTIONS).parquet(f"{target}/transactions")


def load_rejects(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(REJECTS).parquet(f"{target}/quarantine")
