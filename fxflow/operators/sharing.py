"""Facts that can be given to analysts without giving customers away.

Customers get pseudonyms, and details that too few of them share are blanked out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxflow.functions.values import age_band, country_key
from fxflow.operators.joins import bounded_broadcast

_DETAILS = ["_key", "age_band", "customer_gender"]


def pseudonym(customer_id: Column, secret: str) -> Column:
    """A keyed hash: the same for a customer each time, and of no use for finding the id without the secret."""
    return F.sha2(F.concat(F.lit(secret), F.sha2(F.concat(F.lit(secret), customer_id), 256)), 256)


def shareable_facts(facts: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Facts with country, age band and gender of groups of at least ``k`` customers.

    ``facts`` carry ``customer_age`` and ``customer_gender``.  Customers of smaller groups appear without the three
    details; if these are fewer than ``k`` as well, their facts are left out.
    """
    detailed = facts.withColumns({"_key": country_key(F.col("country")), "age_band": age_band(F.col("customer_age"))})
    # One row per customer, then one per group: countries x bands x genders.
    people = detailed.select("customer_id", "country", *_DETAILS).distinct()
    groups = people.groupBy(*_DETAILS).agg(F.count(F.lit(1)).alias("_n"), F.min("country").alias("_label"))
    blank = (F.col("_n") < k) | (F.col("_key").isNull() & F.col("age_band").isNull() & F.col("customer_gender").isNull())
    blanked = F.coalesce(F.sum(F.when(F.col("_blank"), F.col("_n"))).over(Window.partitionBy(F.lit(0))), F.lit(0))
    groups = (groups.withColumn("_blank", blank).withColumn("_blanked", blanked)
              .withColumn("_label", F.min("_label").over(Window.partitionBy("_key")))
              .where(~F.col("_blank") | (F.col("_blanked") >= k))
              .select("_blank", "_label", *[F.col(c).alias(f"_{c}") for c in _DETAILS]))
    same = [detailed[c].eqNullSafe(F.col(f"_{c}")) for c in _DETAILS]

    def shown(column: str) -> Column:
        return F.when(~F.col("_blank"), F.col(column))

    return detailed.join(bounded_broadcast(groups), same).select(
        pseudonym(F.col("customer_id"), secret).alias("pseudonym"), shown("_label").alias("country"), shown("age_band").alias("age_band"),
        shown("customer_gender").alias("customer_gender"), "transaction_date", "eur_amount")
