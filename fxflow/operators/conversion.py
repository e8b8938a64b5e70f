"""Currency conversion of transactions through the GBP base.

A quote is units of the quoted currency per one GBP, so an amount leaves its
currency by dividing by that currency's quote and reaches the target by
multiplying by the target's quote, both of the transaction's own day.  Nothing
is carried forward from earlier days.

Plan shape: the two quote joins are broadcast hash joins against a
size-checked dimension, so the transaction side is never shuffled for them;
the only exchange is the customer join (broadcast too when the customer table
is small), in which frequent and null customers are spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxflow.operators.dimensions import BASE
from fxflow.operators.joins import MAX_BROADCAST_ROWS, skew_aware_join

FACT_COLUMNS = ["transaction_id", "customer_id", "transaction_date", "country", "eur_amount"]


def _target_amount(target: str, base: str, src_rate: Column, tgt_rate: Column) -> Column:
    amount = F.col("amount").cast("double")
    via_base = F.try_divide(amount, F.when(src_rate != 0, src_rate.cast("double")))
    return (F.when(F.col("currency") == target, amount)
            .when(F.col("currency") == base, amount * tgt_rate.cast("double"))
            .otherwise(via_base * tgt_rate.cast("double")))


def _quote_joins(tx: DataFrame, quotes: DataFrame, target: str, base: str, how: str) -> DataFrame:
    """Attach the target quote (``_tgt``) and the source quote (``_src``) of the day."""
    if target == base:
        out = tx.withColumn("_tgt", F.lit(1).cast("decimal(18,8)"))
        if how == "left":
            out = out.withColumn("_has_tgt", F.col("transaction_date").isNotNull())
        else:
            out = out.where(F.col("transaction_date").isNotNull())
    else:
        tgt = (quotes.where(F.col("to_currency") == target)
               .select(F.col("effective_date").alias("_tdate"), F.col("rate").alias("_tgt")))
        out = tx.join(tgt, tx.transaction_date == tgt._tdate, how)
        if how == "left":
            out = out.withColumn("_has_tgt", F.col("_tdate").isNotNull())
        out = out.drop("_tdate")
    src = quotes.select(F.col("to_currency").alias("_scur"), F.col("effective_date").alias("_sdate"),
                        F.col("rate").alias("_src"))
    return (out.join(src, (out.currency == src._scur) & (out.transaction_date == src._sdate), "left")
            .drop("_scur", "_sdate"))


def convert(transactions: DataFrame, customers: DataFrame | None, quotes: DataFrame,
            target: str = "EUR", base: str = BASE, amount_name: str = "eur_amount",
            extra: list[str] | None = None, max_broadcast_rows: int = MAX_BROADCAST_ROWS,
            details: tuple[str, ...] = ()) -> DataFrame:
    """Facts: transactions of known customers on days with a ``target`` quote.

    ``customers`` is the cleaned customer table (one row per id) and
    ``quotes`` the cleaned daily quotes.  ``extra`` lists input columns to
    carry through (e.g. ``transaction_type``), ``details`` customer columns.  Repeated input rows give
    repeated facts.  With ``customers=None`` the transactions already carry
    their ``country`` and no customer join is made.
    """
    extra = list(extra or [])
    if customers is None:
        extra.append("country")
    tx = transactions.select("transaction_id", "customer_id", "amount", "currency",
                             "transaction_date", *[c for c in extra if c not in
                                                   ("amount", "currency", "transaction_date")])
    out = _quote_joins(tx, quotes, target, base, "inner")
    out = out.withColumn(amount_name, _target_amount(target, base, F.col("_src"), F.col("_tgt")))
    if customers is not None:
        out = skew_aware_join(out.where(F.col("customer_id").isNotNull()),
                              customers.select("customer_id", "country", *details), "customer_id", "inner",
                              max_broadcast_rows)
    cols = ["transaction_id", "customer_id", "transaction_date", "country", amount_name, *details]
    return out.select(*cols, *[c for c in extra if c not in cols])


def reconvert(facts: DataFrame, quotes: DataFrame, target: str = "EUR", base: str = BASE) -> DataFrame:
    """Facts that carry ``amount`` and ``currency``, with ``eur_amount`` by other quotes.  No row is added or dropped."""
    return (_quote_joins(facts, quotes, target, base, "left")
            .withColumn("eur_amount", _target_amount(target, base, F.col("_src"), F.col("_tgt")))
            .drop("_has_tgt", "_src", "_tgt"))


def annotate_conversion(transactions: DataFrame, customers: DataFrame, quotes: DataFrame,
                        target: str = "EUR", base: str = BASE,
                        max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Every input row with its conversion outcome.

    Adds ``country``, ``eur_amount`` and ``reason``: null for a converted
    row, else the first of ``unknown_customer``, ``no_eur_quote``,
    ``null_amount``, ``no_source_quote``, ``zero_source_quote``.  Rows with
    the first two reasons are dropped by ``convert``; the others are kept
    with a null amount.
    """
    cust = customers.select("customer_id", F.col("country").alias("_country"),
                            F.lit(True).alias("_known"))
    out = skew_aware_join(transactions, cust, "customer_id", "left", max_broadcast_rows)
    out = _quote_joins(out, quotes, target, base, "left")
    amount = _target_amount(target, base, F.col("_src"), F.col("_tgt"))
    via_base = (F.col("currency") != target) & (F.col("currency") != base)
    reason = (F.when(F.col("_known").isNull(), "unknown_customer")
              .when(~F.col("_has_tgt"), "no_eur_quote")
              .when(F.col("amount").isNull(), "null_amount")
              .when(F.col("currency").isNull() | (via_base & F.col("_src").isNull()), "no_source_quote")
              .when(via_base & (F.col("_src") == 0), "zero_source_quote"))
    return (out.withColumn("eur_amount", F.when(F.col("_has_tgt") & F.col("_known").isNotNull(), amount))
            .withColumn("reason", reason)
            .withColumnRenamed("_country", "country")
            .drop("_known", "_has_tgt", "_src", "_tgt"))
