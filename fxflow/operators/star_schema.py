"""Checks of a loaded star schema: its keys, and its facts against those that the source gives."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each dimension table's surrogate key, its natural key, the column of the source facts with it, and its short name.
DIMENSIONS = {
    "dim_customer": ("customer_key", "customer_id", "customer_id", "customer"),
    "dim_currency": ("currency_key", "code", "currency", "currency"),
    "dim_date": ("date_key", "date", "transaction_date", "date"),
}


class BrokenSchema(ValueError):
    """Surrogate keys that are missing or not unique in their dimension."""


def key_faults(dimension: DataFrame, key: str) -> DataFrame:
    """Keys that are null or occur more than once, with their number of rows."""
    return dimension.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col(key).isNull() | (F.col("rows") > 1))


def require_unique_keys(tables: dict[str, DataFrame]) -> None:
    for name, (key, *_) in DIMENSIONS.items():
        if fault := key_faults(tables[name], key).first():
            raise BrokenSchema(f"{name}: {key} {fault[0]} has {fault[1]} rows")


def member_counts(expected: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per dimension member, the facts expected of it and those written for it.

    A written fact counts only where its key finds exactly one row of the dimension.  Facts are counted by key before
    any join, so a frequent member costs one row for each task.
    """
    parts = []
    for name, (key, natural, source, label) in DIMENSIONS.items():
        wanted = expected.groupBy(F.col(source).cast("string").alias("member")).agg(F.count(F.lit(1)).alias("expected_rows"))
        known = (tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.first(natural).cast("string").alias("member"))
                 .where("rows = 1"))
        written = (tables["fact_transaction"].groupBy(key).agg(F.count(F.lit(1)).alias("n")).join(known, key)
                   .groupBy(F.col("member").alias("_member")).agg(F.sum("n").alias("fact_rows")))
        both = wanted.join(written, F.col("member").eqNullSafe(F.col("_member")), "full")
        counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("expected_rows", "fact_rows")]
        parts.append(both.select(F.lit(label).alias("dimension"), F.coalesce("member", "_member").alias("member"), *counts)
                     .withColumn("passed", F.col("expected_rows") == F.col("fact_rows")))
    return reduce(DataFrame.unionByName, parts)
