"""Customer versions from the customer file and the customer change topic.

A customer's versions are ordered by (source, published_at, partition,
offset), the file row first.  Windows are partitioned by customer, and a
customer has only a handful of versions, so no window partition grows with
the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxflow.functions.values import utc_midnight

_DETAILS = ["country", "customer_age", "customer_gender"]


ORDER = ["_src", "published_at", "topic_partition", "message_offset"]


def candidates(clean_customers: DataFrame | None, customer_messages: DataFrame | None) -> DataFrame:
    """File rows (``_src`` 0, no time) and accepted messages (``_src`` 1), or only one of them."""
    parts = []
    if clean_customers is not None:
        parts.append(clean_customers.select(
            "customer_id", *_DETAILS, F.lit(0).alias("_src"),
            F.lit(None).cast("timestamp").alias("published_at"),
            F.lit(None).cast("int").alias("topic_partition"), F.lit(None).cast("long").alias("message_offset")))
    if customer_messages is not None:
        parts.append(customer_messages.where(F.col("customer_id").isNotNull()).select(
            "customer_id", *_DETAILS, F.lit(1).alias("_src"), "published_at", "topic_partition", "message_offset"))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def latest(clean_customers: DataFrame, customer_messages: DataFrame) -> DataFrame:
    """Current details per customer: the latest accepted message, else the file row."""
    c = candidates(clean_customers, customer_messages)
    order = F.struct(*ORDER)
    row = F.struct(*_DETAILS, F.col("published_at").alias("updated_at"))
    return (c.groupBy("customer_id").agg(F.max_by(row, order).alias("w"))
            .select("customer_id", *[f"w.{d}" for d in _DETAILS], "w.updated_at"))


def with_intervals(versions: DataFrame) -> DataFrame:
    """Candidate versions with ``version``, ``valid_from``, ``valid_to`` and ``is_current``.

    A candidate that repeats the details of the one before it is no version; its ``version`` is null.
    """
    by_customer = Window.partitionBy("customer_id").orderBy(*ORDER)
    same = F.row_number().over(by_customer) > 1
    for d in _DETAILS:
        same = same & F.col(d).eqNullSafe(F.lag(d).over(by_customer))
    among_alike = Window.partitionBy("customer_id", "_same").orderBy(*ORDER)
    kept = ~F.col("_same")
    return versions.withColumn("_same", same).withColumns({
        "version": F.when(kept, F.row_number().over(among_alike)).cast("int"),
        "valid_from": F.when(kept, F.col("published_at")),
        "valid_to": F.when(kept, F.lead("published_at").over(among_alike)),
        "is_current": kept & F.lead("_src").over(among_alike).isNull()}).drop("_same")


def only_versions(candidates_: DataFrame) -> DataFrame:
    """The history as readers see it: versions with their intervals."""
    return candidates_.where(F.col("version").isNotNull()).select(
        "customer_id", "version", *_DETAILS, "valid_from", "valid_to", "is_current")


def history(clean_customers: DataFrame, customer_messages: DataFrame) -> DataFrame:
    """Validity intervals of each customer's details (type-2 history)."""
    return only_versions(with_intervals(candidates(clean_customers, customer_messages)))


def in_force(transactions: DataFrame, versions: DataFrame) -> DataFrame:
    """Each transaction with the customer version in force at 00:00 UTC of its day.

    An equi-join on customer_id with the interval test as a residual
    condition; versions of one customer never overlap, so each transaction
    matches at most one version.
    """
    t = utc_midnight(F.col("transaction_date"))
    tx = transactions.where(F.col("transaction_date").isNotNull()).withColumn("_t", t)
    v = versions.select(F.col("customer_id").alias("_cid"), F.col("country").alias("_country"),
                        "valid_from", "valid_to")
    cond = ((tx.customer_id == v._cid)
            & (v.valid_from.isNull() | (v.valid_from <= tx._t))
            & (v.valid_to.isNull() | (v.valid_to > tx._t)))
    return tx.join(v, cond).drop("_cid", "_t", "valid_from", "valid_to").withColumnRenamed("_country", "country")
