"""Scoring converted transactions against each customer's own history.

Per customer: mean and spread of log10 of the EUR size, and the share of each
original currency.  A transaction scores high when its size is far from the
customer's usual size (a z-score) or its currency is rare for the customer.
Profiles are one row per customer (and per customer and currency); they are
joined back by customer id, a join Spark splits for a hot customer under
adaptive skew handling, or broadcasts when the profile is proven small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxflow.functions.values import cents, cents_to_amount
from fxflow.operators.joins import bounded_broadcast


def score(facts_with_currency: DataFrame, z_threshold: float = 3.0, rare_share: float = 0.02,
          min_history: int = 5) -> DataFrame:
    f = facts_with_currency.where(F.col("customer_id").isNotNull())
    size = F.log10(F.abs(F.col("eur_amount")) + F.lit(0.01))
    f = f.withColumn("_size", size)
    prof = (f.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("history"), F.avg("_size").alias("_mu"),
                 F.stddev_samp("_size").alias("_sd")))
    mix = (f.groupBy(F.col("customer_id").alias("_customer"), F.col("currency").alias("_currency"))
           .agg(F.count(F.lit(1)).alias("_n")))
    same = (F.col("customer_id") == F.col("_customer")) & F.col("currency").eqNullSafe(F.col("_currency"))
    j = f.join(bounded_broadcast(prof), "customer_id").join(bounded_broadcast(mix), same, "left")
    z = F.when((F.col("history") >= min_history) & (F.col("_sd") > 0),
               (F.col("_size") - F.col("_mu")) / F.col("_sd"))
    share = F.col("_n") / F.col("history")
    rare = (F.col("history") >= min_history) & (share < rare_share)
    sc = F.coalesce(F.abs(z), F.lit(0.0)) + F.when(rare, F.lit(z_threshold)).otherwise(F.lit(0.0))
    return j.select("transaction_id", "customer_id", "transaction_date", "currency", "eur_amount",
                    "history", z.alias("size_z"), share.alias("currency_share"), sc.alias("anomaly_score"),
                    (F.coalesce(F.abs(z) > z_threshold, F.lit(False)) | rare).alias("is_anomaly"))


def pass_through(facts_with_type: DataFrame, minimum: int = 100, days: int = 7, tolerance_pct: int = 10) -> DataFrame:
    """Customers' days whose incoming money left again within ``days`` in nearly the same amount.

    Facts are first summed per customer and day, so the window holds at most one row a day.  All comparisons are of
    whole cents.
    """
    moved = facts_with_type.where((F.col("eur_amount") > 0) & F.col("transaction_type").isin("in", "out"))

    def total(kind: str):
        return F.coalesce(F.sum(F.when(F.col("transaction_type") == kind, cents(F.col("eur_amount")))), F.lit(0).cast("decimal(38,0)"))

    daily = (moved.groupBy("customer_id", "transaction_date", F.unix_date("transaction_date").alias("_day"))
             .agg(total("in").alias("_in"), total("out").alias("_out")))
    ahead = Window.partitionBy("customer_id").orderBy("_day").rangeBetween(0, days - 1)
    near = (F.col("_sent") * 100).between(F.col("_in") * (100 - tolerance_pct), F.col("_in") * (100 + tolerance_pct))
    return (daily.withColumn("_sent", F.sum("_out").over(ahead)).where((F.col("_in") >= minimum * 100) & near)
            .select("customer_id", F.col("transaction_date").alias("received_date"), cents_to_amount(F.col("_in")).alias("received_eur"),
                    cents_to_amount(F.col("_sent")).alias("sent_eur")))
