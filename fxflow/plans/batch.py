"""Batch jobs over the input tables of a data folder.

Every function takes ``(spark, data_dir, ...)`` and returns a DataFrame.
Parameters beyond the folder have defaults, so each job also runs as-is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxflow import schemas
from fxflow.functions.values import age_band
from fxflow.operators import (conversion, customers as cust_ops, decode, dimensions, distribution, forecast,
                              quality, rates as rate_ops, statements, summary, topics)
from fxflow.plans import inputs
from fxflow.sinks.views import named_view


# ---------------------------------------------------------------- dimensions

def customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer; the smallest of conflicting rows wins."""
    return dimensions.clean_customers(inputs.raw_customers(spark, data_dir))


def rate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable GBP quote per currency and day; conflicting days left out."""
    return dimensions.clean_rates(inputs.raw_rates(spark, data_dir))


def preview_rates(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` cleaned quotes by currency and day."""
    return rate_load(spark, data_dir).orderBy("to_currency", "effective_date").limit(n)


def rate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency-days whose quotes disagree (the cleaning leaves them out)."""
    return dimensions.rate_conflicts(inputs.raw_rates(spark, data_dir))


def customer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.customer_conflicts(inputs.raw_customers(spark, data_dir))


def country_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.country_label_audit(customer_load(spark, data_dir))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the customer, transaction and rate files, before anything is cleaned."""
    tables = {"customer_profiles": inputs.raw_customers, "account_transactions": inputs.transactions, "exchange_rates": inputs.raw_rates}
    profiles = [quality.column_profile(read(spark, data_dir), name) for name, read in tables.items()]
    return profiles[0].unionByName(profiles[1]).unionByName(profiles[2])


def customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_demographics(customer_load(spark, data_dir))


# ---------------------------------------------------------------- conversion

def backfill_facts(spark: SparkSession, data_dir: str, target: str = "EUR",
                   extra: list[str] | None = None) -> DataFrame:
    """EUR facts of the whole transaction file (the batch form of the stream job)."""
    return conversion.convert(inputs.transactions(spark, data_dir), inputs.customers(spark, data_dir),
                              inputs.quotes(spark, data_dir), target=target, extra=extra)


def transactions_in_eur_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_facts(spark, data_dir)


def unconverted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions the conversion drops or leaves without an amount, with the reason."""
    annotated = conversion.annotate_conversion(inputs.transactions(spark, data_dir),
                                               inputs.customers(spark, data_dir),
                                               inputs.quotes(spark, data_dir))
    return annotated.where(F.col("reason").isNotNull()).select(*schemas.TOPIC_FIELDS[schemas.TRANSACTIONS_TOPIC],
                                                               "reason")


def transactions_in_target_currency(spark: SparkSession, data_dir: str, target: str = "USD") -> DataFrame:
    facts = backfill_facts(spark, data_dir, target=target)
    return facts.select("transaction_id", "customer_id", "transaction_date", "country",
                        F.lit(target).alias("target_currency"), F.col("eur_amount").alias("target_amount"))


def customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust_ops.history(customer_load(spark, data_dir),
                            decode.decode_customers(inputs.messages(spark, data_dir)))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_versions(spark, data_dir)


def customer_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest published details per customer (file row when never republished)."""
    return cust_ops.latest(customer_load(spark, data_dir),
                           decode.decode_customers(inputs.messages(spark, data_dir)))


def transactions_in_eur_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """EUR facts with the customer's country in force on the transaction day."""
    tx = cust_ops.in_force(inputs.transactions(spark, data_dir), customer_versions(spark, data_dir))
    return conversion.convert(tx, None, inputs.quotes(spark, data_dir))


# ---------------------------------------------------------------- fact reports

def monthly_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct customers and EUR total per country and month; also the view ``monthly_country_summary``."""
    return named_view(summary.report_order(summary.monthly_summary(backfill_facts(spark, data_dir))),
                      "monthly_country_summary")


def monthly_summary_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summary_by(backfill_facts(spark, data_dir, extra=["transaction_type"]),
                              ["transaction_type"])


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.rollup(backfill_facts(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.monthly_growth(summary.monthly_summary(backfill_facts(spark, data_dir), keep_key=True))


def ytd_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.ytd_totals(summary.monthly_summary(backfill_facts(spark, data_dir), keep_key=True))


def currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.currency_mix(backfill_facts(spark, data_dir, extra=["currency"]))


def customer_eur_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.customer_totals(backfill_facts(spark, data_dir))


def top_customers_monthly(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return summary.top_customers(backfill_facts(spark, data_dir), k)


def daily_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.daily_totals(backfill_facts(spark, data_dir))


def new_vs_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.new_vs_returning(backfill_facts(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers of the trailing 30 and 7 days, for every day and country."""
    return summary.rolling_active(backfill_facts(spark, data_dir))


def monthly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.cohorts(backfill_facts(spark, data_dir))


def monthly_median_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = summary.with_periods(backfill_facts(spark, data_dir)
                                 .where(F.col("transaction_date").isNotNull() & F.col("eur_amount").isNotNull()))
    labels = facts.groupBy("year", "month", "_key").agg(F.min("country").alias("country"))
    med = distribution.exact_median(facts, ["year", "month", "_key"], "eur_amount")
    cond = ((med["year"] == labels["year"]) & (med["month"] == labels["month"])
            & med["_key"].eqNullSafe(labels["_key"]))
    return med.join(labels, cond).select(med["year"], med["month"], "country", "amounts", "median_eur",
                                         "mean_eur")


def spend_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = conversion.convert(inputs.transactions(spark, data_dir), inputs.customers(spark, data_dir),
                               inputs.quotes(spark, data_dir), details=("customer_age", "customer_gender"))
    return (facts.groupBy(age_band(F.col("customer_age")).alias("age_band"), "customer_gender")
            .agg(*summary.measures()))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.amount_histogram(backfill_facts(spark, data_dir))


def approx_monthly_customers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    keys = ["year", "month", "_key"]
    facts = summary.with_periods(backfill_facts(spark, data_dir).where(F.col("transaction_date").isNotNull()))
    pre = summary.pre_aggregate(facts, keys)
    return (pre.groupBy(*keys)
            .agg(F.min("country").alias("country"), F.sum("_n").alias("number_of_transactions"),
                 F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
                 (F.sum("_c").cast("double") / 100).alias("total_amount_eur"))
            .select("month", "year", "number_of_transactions", "country", "approx_customers",
                    "total_amount_eur"))


# ---------------------------------------------------------------- transaction file

def country_currency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    from fxflow.sources import read_table
    return quality.country_currency_breaks(inputs.transactions(spark, data_dir), customer_load(spark, data_dir),
                                           read_table(spark, data_dir, "country_currency"))


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_transaction_ids(inputs.transactions(spark, data_dir))


def customers_without_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customers_without_transactions(customer_load(spark, data_dir),
                                                  inputs.transactions(spark, data_dir))


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening balance, money in and out and closing balance per customer, currency and month."""
    return statements.account_statements(inputs.transactions(spark, data_dir), rate_load(spark, data_dir))


def currency_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.currency_net_position(inputs.transactions(spark, data_dir))


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.approx_quantiles(inputs.transactions(spark, data_dir), ["currency"], "amount",
                                         [0.5, 0.9, 0.99])


def heavy_hitter_customers(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    return distribution.heavy_hitters(inputs.transactions(spark, data_dir), "customer_id", min_share)


# ---------------------------------------------------------------- rates

def rate_evolution(spark: SparkSession, data_dir: str, days: int = 15) -> DataFrame:
    """Relative change of each currency's quote between a day and ``days`` later; also the view ``rate_evolution``."""
    return named_view(rate_ops.evolution(rate_load(spark, data_dir), days), "rate_evolution")


def rate_evolution_page(spark: SparkSession, data_dir: str, offset: int = 0, n: int = 100) -> DataFrame:
    return rate_ops.page(rate_evolution(spark, data_dir), ["currency", "today_date"], n, offset)


def rate_evolution_horizons(spark: SparkSession, data_dir: str,
                            horizons: tuple[int, ...] = (1, 7, 15, 30)) -> DataFrame:
    return rate_ops.evolution(rate_load(spark, data_dir), list(horizons), with_horizon=True)


def rate_series_15d(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2023, 3, 1),
                    days: int = 15) -> DataFrame:
    return rate_ops.series_from(rate_load(spark, data_dir), start, days)


def monthly_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_ops.monthly_stats(rate_load(spark, data_dir))


def rolling_rate_volatility(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    return rate_ops.rolling_volatility(rate_load(spark, data_dir), days)


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_ops.cross_rates(rate_load(spark, data_dir))


def rate_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_ops.gap_fill(rate_load(spark, data_dir))


def missing_rate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    q = rate_load(spark, data_dir).persist()
    span = q.agg(F.min("effective_date"), F.max("effective_date")).first()
    if span[0] is None:
        return q.select(F.col("to_currency").alias("currency"), F.col("effective_date").alias("rate_date"),
                        F.lit("missing").alias("reason")).where(F.lit(False))
    return rate_ops.missing_days(q, rate_conflicts(spark, data_dir), span[0], span[1])


def rate_jump_alerts(spark: SparkSession, data_dir: str, threshold: float = 0.02) -> DataFrame:
    return rate_ops.jump_alerts(rate_load(spark, data_dir), threshold)


def cross_base_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_ops.cross_base_fill(inputs.raw_rates(spark, data_dir), rate_load(spark, data_dir))


# ---------------------------------------------------------------- topic records

def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_transactions(inputs.messages(spark, data_dir))


def decode_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_rates(inputs.messages(spark, data_dir))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.message_rejects(inputs.messages(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.duplicate_deliveries(inputs.messages(spark, data_dir))


def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    m = inputs.messages(spark, data_dir)
    return topics.partition_stats(m, decode.message_rejects(m))


def late_arrivals(spark: SparkSession, data_dir: str, allowed_days: int = 2) -> DataFrame:
    m = inputs.messages(spark, data_dir).where(F.col("topic") == schemas.TRANSACTIONS_TOPIC)
    parsed = decode.accepted(decode.parse_messages(m, schemas.TRANSACTIONS_TOPIC))
    return topics.late_messages(parsed, allowed_days)


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.reject_counts(decode.message_rejects(inputs.messages(spark, data_dir), with_published=True))


def topic_file_reconciliation(spark: SparkSession, data_dir: str,
                              period_start: dt.date = dt.date(2023, 7, 1)) -> DataFrame:
    cols = schemas.TOPIC_FIELDS[schemas.TRANSACTIONS_TOPIC]
    in_period = F.col("transaction_date") >= F.lit(period_start)
    file_rows = inputs.transactions(spark, data_dir).where(in_period)
    bus_rows = decode.decode_transactions(inputs.messages(spark, data_dir)).where(in_period)
    return topics.reconcile(file_rows, bus_rows, cols)


# ---------------------------------------------------------------- models

def rate_forecast(spark: SparkSession, data_dir: str, horizon: int = 15, half_life: int = forecast.HALF_LIFE) -> DataFrame:
    """Each currency's quote for the ``horizon`` days after its last quote (linear trend)."""
    return forecast.linear_trend(rate_load(spark, data_dir), horizon, half_life)


def rate_forecast_accuracy(spark: SparkSession, data_dir: str, cut: dt.date = dt.date(2023, 11, 30)) -> DataFrame:
    """What the forecast would have said on day ``cut``, beside the quotes that followed."""
    return forecast.forecast_errors(rate_load(spark, data_dir), cut)


def constant_currency_summary(spark: SparkSession, data_dir: str, base_day: dt.date = dt.date(2022, 1, 2)) -> DataFrame:
    """Monthly EUR totals per country at each day's quotes and at those of ``base_day``."""
    facts = backfill_facts(spark, data_dir, extra=["amount", "currency"])
    return summary.constant_currency(facts, rate_load(spark, data_dir), base_day)


def transaction_anomalies(spark: SparkSession, data_dir: str, z_threshold: float = 3.0) -> DataFrame:
    """Converted transactions scored against their customer's usual size and currencies."""
    from fxflow.operators.anomalies import score
    return score(backfill_facts(spark, data_dir, extra=["currency"]), z_threshold)


def pass_through_accounts(spark: SparkSession, data_dir: str, minimum: int = 100) -> DataFrame:
    """Customers whose incoming money, at least ``minimum`` EUR a day, leaves again within a week."""
    from fxflow.operators.anomalies import pass_through
    return pass_through(backfill_facts(spark, data_dir, extra=["transaction_type"]), minimum)
