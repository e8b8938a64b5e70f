"""Plan shape: no Python evaluation, no Cartesian products, quotes broadcast, pushdown."""

import pytest

from fxflow.plans import batch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [batch.transactions_in_eur_backfill, batch.monthly_country_summary,
                                 batch.unconverted_transactions, batch.top_customers_monthly,
                                 batch.message_rejects, batch.customer_history, batch.rate_evolution])
def test_no_python_or_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_quotes_are_broadcast_and_columns_pruned(spark, sf001):
    df = batch.transactions_in_eur_backfill(spark, sf001)
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "ReadSchema: struct<transaction_id:string,customer_id:string,amount:decimal(18,2)," in plan


def test_topic_filter_reaches_scan(spark, sf001):
    plan = _plan(batch.decode_transactions(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,fx.transactions)]" in plan
