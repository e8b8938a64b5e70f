"""Totals at constant exchange rates, worked by hand on rows made up here."""

import datetime as dt
from decimal import Decimal

from fxflow import schemas
from fxflow.operators import conversion, summary

BASE, DAY = dt.date(2023, 1, 2), dt.date(2023, 2, 3)


def test_totals_at_two_days_quotes(spark):
    quotes = spark.createDataFrame([(c, d, Decimal(r)) for c, d, r in [
        ("EUR", BASE, "1"), ("USD", BASE, "2"), ("EUR", DAY, "2"), ("USD", DAY, "2"), ("JPY", DAY, "4")]], schemas.STORED_RATES)
    customers = spark.createDataFrame([("c1", "Spain", 1, "F"), ("c2", "SPAIN ", 1, "F"), ("c3", "Peru", 1, "F")], schemas.CUSTOMERS)
    rows = [("t1", "c1", "USD", 10), ("t1", "c1", "USD", 10), ("t2", "c2", "GBP", 10), ("t3", "c2", "JPY", 8), ("t4", "c1", "EUR", 5),
            ("t5", "c3", "JPY", 8), ("t6", "c3", "XXX", 8)]
    tx = spark.createDataFrame([(t, c, "in", Decimal(a), cur, DAY) for t, c, cur, a in rows], schemas.TRANSACTIONS)
    facts = conversion.convert(tx, customers, quotes, extra=["amount", "currency"])
    got = {r.country: tuple(r)[:2] + tuple(r)[3:] for r in summary.constant_currency(facts, quotes, BASE).collect()}
    assert got == {"SPAIN ": (2023, 2, 4, 1, 45.0, 25.0), "Peru": (2023, 2, 0, 1, None, None)}
