"""Batch jobs agree with their plain-SQL statements, run on DuckDB."""

import pytest

from fxflow.plans import batch
from fxflow.plans import reference_sql as R
from tests.compare import assert_same, duck

CASES = [
    (batch.customer_load, R.CUSTOMER_LOAD_SQL),
    (batch.rate_load, R.RATE_LOAD_SQL),
    (batch.transactions_in_eur_backfill, R.EUR_FACTS_SQL),
    (batch.monthly_country_summary, R.MONTHLY_COUNTRY_SUMMARY_SQL),
    (batch.rate_evolution, R.RATE_EVOLUTION_SQL),
    (batch.customer_conflicts, R.CUSTOMER_CONFLICTS_SQL),
    (batch.currency_net_position, R.CURRENCY_NET_POSITION_SQL),
    (batch.customers_without_transactions, R.CUSTOMERS_WITHOUT_TRANSACTIONS_SQL),
    (batch.daily_country_totals, R.DAILY_COUNTRY_TOTALS_SQL),
    (batch.customer_eur_totals, R.CUSTOMER_EUR_TOTALS_SQL),
    (batch.monthly_median_amount, R.MONTHLY_MEDIAN_AMOUNT_SQL),
    (batch.monthly_rate_stats, R.MONTHLY_RATE_STATS_SQL),
    (batch.unconverted_transactions, R.UNCONVERTED_TRANSACTIONS_SQL),
    (batch.repeated_transaction_ids, R.REPEATED_TRANSACTION_IDS_SQL),
    (batch.rolling_active_customers, R.ROLLING_ACTIVE_CUSTOMERS_SQL),
    (batch.pass_through_accounts, R.PASS_THROUGH_ACCOUNTS_SQL),
    (batch.account_statements, R.ACCOUNT_STATEMENTS_SQL),
    (batch.rate_series_15d, R.RATE_SERIES_SQL),
    (batch.rolling_rate_volatility, R.ROLLING_RATE_VOLATILITY_SQL),
    (batch.cross_rates, R.CROSS_RATES_SQL),
    (batch.rate_gap_fill, R.RATE_GAP_FILL_SQL),
    (batch.missing_rate_days, R.MISSING_RATE_DAYS_SQL),
    (batch.rate_conflicts, R.RATE_CONFLICTS_SQL),
    (batch.rate_jump_alerts, R.RATE_JUMP_ALERTS_SQL),
    (batch.monthly_growth, R.MONTHLY_GROWTH_SQL),
    (batch.ytd_country_totals, R.YTD_COUNTRY_TOTALS_SQL),
    (batch.amount_histogram, R.AMOUNT_HISTOGRAM_SQL),
    (batch.customer_demographics, R.CUSTOMER_DEMOGRAPHICS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    import os
    data_dir = os.path.join(data_root, folder)
    df = job(spark, data_dir)
    rows = duck(data_dir).execute(sql).fetchall()
    assert_same(df, rows)
