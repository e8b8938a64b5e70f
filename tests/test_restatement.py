"""Restated facts equal facts converted anew; months without changes are left alone. All rows are made up."""

import datetime as dt
import os
import re
from decimal import Decimal

import pytest

from fxflow import schemas
from fxflow.operators import conversion, restatement
from fxflow.plans import inputs
from fxflow.plans.restatement import fact_restatement, known_customers, published_quotes
from fxflow.sinks import loads
from tests.compare import normalize
from tests.events import logged_events, plans

JAN, FEB, MAR = dt.date(2023, 1, 5), dt.date(2023, 2, 5), dt.date(2023, 3, 5)


def _quotes(spark, *rows):
    return spark.createDataFrame([(c, d, Decimal(r)) for c, d, r in rows], schemas.STORED_RATES)


@pytest.fixture
def transactions(spark):
    rows = [("t1", "c1", "USD", JAN), ("t1", "c1", "USD", JAN), ("t2", "c1", "USD", FEB), ("t3", "new", "GBP", FEB),
            ("t4", "c1", "JPY", FEB), ("t5", "c1", "GBP", MAR), ("t6", None, "GBP", FEB), ("t7", "c1", "EUR", None), ("t8", "new", "USD", MAR)]
    return spark.createDataFrame([(t, c, "in", Decimal(12), cur, d) for t, c, cur, d in rows], schemas.TRANSACTIONS)


def test_only_changed_months_are_written(spark, tmp_path, transactions, monkeypatch):
    store = str(tmp_path)
    before = _quotes(spark, ("EUR", JAN, "1.2"), ("USD", JAN, "1.5"), ("EUR", FEB, "1.2"), ("USD", FEB, "1.5"))
    after = before.where("effective_date <> date'2023-02-05'").union(
        _quotes(spark, ("EUR", FEB, "1.2"), ("USD", FEB, "2"), ("JPY", FEB, "3"), ("EUR", MAR, "1.5")))
    old = spark.createDataFrame([("c1", "France", 30, "F")], schemas.CUSTOMERS)
    new = old.union(spark.createDataFrame([("new", "Japan", 30, "F")], schemas.CUSTOMERS))
    restatement.first_load(transactions, old, before, store)
    first = restatement.stored_facts(spark, store)
    assert normalize(first.collect()) == normalize(conversion.convert(transactions, old, before).collect())
    assert {(r.transaction_id, r.reason) for r in restatement.waiting_transactions(spark, store).collect()} == {
        ("t3", "unknown_customer"), ("t5", "no_eur_quote"), ("t6", "unknown_customer"), ("t7", "no_eur_quote"), ("t8", "unknown_customer")}

    # A run that stops before its last step changes nothing for readers, and the next one adds nothing twice.
    written = loads._replace
    monkeypatch.setattr(loads, "_replace", lambda df, path, *a: path.endswith("/loads") and 1 / 0 or written(df, path, *a))
    with pytest.raises(ZeroDivisionError):
        restatement.restate(spark, store, new, before, after)
    monkeypatch.undo()
    assert restatement.stored_facts(spark, store).count() == 4
    changes = restatement.restate(spark, store, new, before, after).collect()
    assert {(r.transaction_id, r.change): (r.old_eur_amount, r.new_eur_amount) for r in changes} == {
        ("t2", "corrected"): pytest.approx((9.6, 7.2)), ("t3", "added"): (None, pytest.approx(14.4)),
        ("t4", "filled"): (None, pytest.approx(4.8)), ("t5", "added"): (None, pytest.approx(18.0)), ("t8", "added"): (None, None)}
    want = normalize(conversion.convert(transactions, new, after).collect())
    assert len(changes) == 5 and normalize(restatement.stored_facts(spark, store).collect()) == want
    assert {r.transaction_id for r in restatement.waiting_transactions(spark, store).collect()} == {"t6", "t7"}
    assert sorted(os.listdir(tmp_path / "facts" / "load=1" / "year=2023")) == ["month=2", "month=3"]
    # Once applied, the same quotes change nothing more.
    assert restatement.restate(spark, store, new, after, after).count() == 0


def test_months_are_written_without_a_sort(spark, tmp_path, transactions):
    quotes = _quotes(spark, ("EUR", JAN, "1.2"), ("USD", JAN, "1.5"), ("EUR", FEB, "1.2"))
    customers = spark.createDataFrame([("c1", "France", 30, "F")], schemas.CUSTOMERS)
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    with logged_events(spark, tmp_path / "log") as events:
        restatement.first_load(transactions.coalesce(1), customers, quotes, str(tmp_path / "store"))
    written = [p for p in plans(events) if "InsertIntoHadoopFsRelationCommand" in p]
    assert len(written) == 3 and not any(re.search(r"WriteFiles.*\n\W*Sort", p) for p in written)
    assert spark.conf.get(key) == before
    assert restatement.stored_facts(spark, str(tmp_path / "store")).count() == 4
    assert restatement.waiting_transactions(spark, str(tmp_path / "store")).count() == 5


def test_changes_turn_first_facts_into_a_full_rebuild(spark, sf001, tmp_path):
    changes = fact_restatement(spark, sf001, str(tmp_path))
    want = conversion.convert(inputs.transactions(spark, sf001), known_customers(spark, sf001), published_quotes(spark, sf001))
    assert changes.count() > 0
    assert normalize(restatement.stored_facts(spark, str(tmp_path)).collect()) == normalize(want.collect())
