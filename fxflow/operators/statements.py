"""Monthly account statements: balances carried from month to month, per customer and currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxflow.operators import conversion, load, rates
from fxflow.operators.joins import bounded_broadcast

_ACCOUNT = ["customer_id", "currency"]
_MONEY = "decimal(28,2)"


def account_statements(transactions: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per customer, currency and month with money in or out; the balance before the first is 0.

    A repeated transaction counts once, and ids that stand for different transactions are left out.  The closing
    balance is also valued in EUR, at each currency's latest quote by the end of the month.
    """
    once = load.by_id(transactions).where("same").select("row.*")
    moves = once.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull() & F.col("amount").isNotNull()
                       & F.col("transaction_type").isin("in", "out"))

    def total(kind: str):
        return F.sum(F.when(F.col("transaction_type") == kind, F.col("amount")).otherwise(0)).cast(_MONEY)

    months = (moves.groupBy(*_ACCOUNT, F.trunc("transaction_date", "month").alias("_month"))
              .agg(total("in").alias("amount_in"), total("out").alias("amount_out")))
    change = F.col("amount_in") - F.col("amount_out")
    closing = F.sum(change).over(Window.partitionBy(*_ACCOUNT).orderBy("_month"))
    balances = (months.withColumn("closing_balance", closing.cast(_MONEY))
                .withColumn("opening_balance", (F.col("closing_balance") - change).cast(_MONEY)))

    last = quotes.agg(F.max("effective_date")).first()[0]  # later months use the quotes of this one
    valued = conversion.reconvert(
        balances.withColumns({"amount": F.col("closing_balance"),
                              "transaction_date": F.least("_month", F.trunc(F.lit(last).cast("date"), "month"))}),
        bounded_broadcast(rates.month_end(quotes, last)))
    return valued.select(*_ACCOUNT, F.year("_month").alias("year"), F.month("_month").alias("month"), "opening_balance",
                         "amount_in", "amount_out", "closing_balance", F.col("eur_amount").alias("closing_balance_eur"))
