"""Customer reports on hand-worked facts, the spread customer join, and published views."""

import datetime as dt

from pyspark.sql import functions as F

from fxflow import schemas
from fxflow.operators import summary
from fxflow.operators.joins import skew_aware_join
from fxflow.plans import batch


def _facts(spark):
    rows = [("a", "c1", dt.date(2022, 1, 3), "France", 1.0), ("b", "c1", dt.date(2022, 3, 3), "France", 2.0),
            ("c", "c2", dt.date(2022, 3, 9), "france", 1.0), ("d", "c1", dt.date(2022, 3, 9), "France", None),
            ("e", None, dt.date(2022, 3, 9), "France", 1.0), ("f", "c3", None, "France", 1.0)]
    return spark.createDataFrame(rows, schemas.FACTS)


def test_new_and_returning(spark):
    got = sorted(map(tuple, summary.new_vs_returning(_facts(spark)).collect()))
    assert got == [(2022, 1, "France", 1, 1, 0), (2022, 3, "France", 2, 1, 1)]


def test_cohorts(spark):
    got = sorted(map(tuple, summary.cohorts(_facts(spark)).collect()))
    assert got == [(dt.date(2022, 1, 1), 0, 1, 1), (dt.date(2022, 1, 1), 2, 1, 1), (dt.date(2022, 3, 1), 0, 1, 1)]


def test_transactions_are_read_once(spark, sf001):
    for job in (batch.new_vs_returning_customers, batch.monthly_cohorts, batch.spend_by_age_band,
                batch.unconverted_transactions):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [transaction_id") == 1, job


def test_dominant_and_null_customers_are_spread(spark):
    """Made-up rows, of which one customer and no customer hold most."""
    big = spark.range(8000).select("id", F.when(F.col("id") % 4 == 0, None).when(F.col("id") % 4 < 3, "hot")
                                   .otherwise(F.concat(F.lit("c"), "id")).alias("customer_id"))
    dim = spark.createDataFrame([("hot", "FR"), ("c3", "DE")], "customer_id string, country string")
    joined = skew_aware_join(big, dim, "customer_id", "left", max_rows=0)
    assert {r[0]: r[1] for r in joined.groupBy("country").count().collect()} == {"FR": 4000, "DE": 1, None: 3999}
    assert "_part" in joined._jdf.queryExecution().optimizedPlan().toString()


def test_reports_are_views(spark, sf001):
    for job, name in ((batch.monthly_country_summary, "monthly_country_summary"), (batch.rate_evolution, "rate_evolution")):
        assert job(spark, sf001).count() == spark.table(name).count() > 0
