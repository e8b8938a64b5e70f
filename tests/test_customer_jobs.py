"""Churn estimates and shareable facts. Rows and the secret are made up here, or changed from the test tables."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fxflow.operators import churn, sharing
from fxflow.plans import batch, customers

CUT = dt.date(2023, 9, 30)


def test_churn_ranks_better_than_fewest_transactions(spark, sf001, tmp_path):
    rows = customers.customer_churn_forecast(spark, sf001, CUT, str(tmp_path)).collect()
    assert len(rows) > 500 and all(0 <= r.churn_probability <= 1 for r in rows)
    assert abs(sum(r.churn_probability - r.churned for r in rows)) < 0.1 * len(rows)
    quality = dict(map(tuple, spark.read.parquet(str(tmp_path / "quality")).collect()))
    assert quality["model"] > quality["fewest_transactions"] > 0.5

    # The stored model scores customers without another fit, and never sees what comes after the cut.
    past = spark.read.parquet(os.path.join(sf001, "account_transactions.parquet")).where(F.col("transaction_date") <= F.lit(CUT))
    again = churn.score(PipelineModel.load(str(tmp_path / "model")), churn.activity(past, CUT))
    want = {r.customer_id: r.churn_probability for r in rows}
    assert {r.customer_id: r.churn_probability for r in again.collect()} == pytest.approx(want)
    refitted = churn.score(churn.fit(past, CUT), churn.activity(past, CUT))
    assert {r.customer_id: r.churn_probability for r in refitted.collect()} == pytest.approx(want)


def test_churn_without_a_past(spark, sf001):
    transactions = spark.read.parquet(os.path.join(sf001, "account_transactions.parquet"))
    first = transactions.agg(F.min("transaction_date")).first()[0]
    scored = churn.score(churn.fit(transactions, first), churn.activity(transactions, first)).collect()
    assert scored and all(0 <= r.churn_probability <= 1 for r in scored)


def _facts(spark, people):
    """Two facts for each (country, age, gender, number of customers)."""
    rows = [(f"{i}-{n}", country, age, gender, CUT, amount) for i, (country, age, gender, size) in enumerate(people)
            for n in range(size) for amount in (1.5, None)]
    return spark.createDataFrame(rows, "customer_id string, country string, customer_age int, customer_gender string, "
                                       "transaction_date date, eur_amount double")


@pytest.mark.parametrize("rare, kept", [(1, 0), (2, 3)])
def test_details_of_few_customers(spark, rare, kept):
    """Groups of two and more are shown; a lone customer appears without details if another does as well."""
    people = [("Spain", 31, "F", 1), ("SPAIN ", 39, "F", 1), ("Peru", 200, None, 2), ("Peru", 20, "M", 1)]
    people += [(None, None, None, 2)] if rare == 2 else []
    rows = sharing.shareable_facts(_facts(spark, people), "made-up secret", k=2).collect()
    groups = defaultdict(set)
    for r in rows:
        groups[r.country, r.age_band, r.customer_gender].add(r.pseudonym)
    sizes = {group: len(names) for group, names in groups.items()}
    assert sizes == {("SPAIN ", 30, "F"): 2, ("Peru", None, None): 2} | ({(None, None, None): kept} if kept else {})
    assert len(rows) == 2 * sum(sizes.values())


def test_shared_facts_of_the_test_tables(spark, sf001, tmp_path):
    shared = customers.shareable_facts(spark, sf001, "made-up secret", run_dir=str(tmp_path))
    groups = shared.groupBy("country", "age_band", "customer_gender").agg(F.count_distinct("pseudonym").alias("n"))
    assert groups.agg(F.min("n")).first()[0] >= 5 and groups.count() > 5
    facts = batch.backfill_facts(spark, sf001)
    assert shared.count() == facts.count()  # so many customers have rare details that none is left out
    assert shared.select("pseudonym").distinct().count() == facts.select("customer_id").distinct().count()
