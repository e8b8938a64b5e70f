"""Column profiles against plain counts, and their sketched form against the exact one."""

import datetime as dt
from decimal import Decimal

from fxflow import schemas
from fxflow.operators.quality import column_estimates, column_profile
from fxflow.plans import inputs


def test_made_up_rows(spark):
    day = dt.date(2023, 1, 2)
    rows = [("b", "  ", None, Decimal("9.50"), "é", day), ("b", "", None, Decimal("10.00"), "z", day), ("a", " x", None, Decimal("-1"), "é", None),
            ("a", "\t", None, None, "Z", dt.date(2022, 1, 2))]
    got = {r.column_name: r[2:] for r in column_profile(spark.createDataFrame(rows, schemas.TRANSACTIONS), "t").collect()}
    assert got == {
        "transaction_id": (4, 0, 0, 2, "a", "b", "a", 2), "customer_id": (4, 0, 2, 4, "", " x", "", 1),
        "transaction_type": (4, 4, 0, 0, None, None, None, 0), "amount": (4, 1, 0, 3, "-1.00", "10.00", "-1.00", 1),
        "currency": (4, 0, 0, 3, "Z", "é", "é", 2), "transaction_date": (4, 1, 0, 2, "2022-01-02", "2023-01-02", "2023-01-02", 2)}
    empty = column_profile(spark.createDataFrame([], schemas.TRANSACTIONS), "t").collect()
    assert {r[2:] for r in empty} == {(0, 0, 0, 0, None, None, None, 0)} and len(empty) == 6


def test_sketches_are_near_exact_figures(spark, sf001):
    tx = inputs.transactions(spark, sf001)
    exact = {r.column_name: r for r in column_profile(tx, "t").collect()}
    for r in column_estimates(tx, "t").collect():
        want = exact[r.column_name]
        assert r[:5] == want[:5] and (r.min_value, r.max_value) == (want.min_value, want.max_value)
        assert abs(r.distinct_count - want.distinct_count) <= 4 * 0.02 * want.distinct_count
        if want.top_count > want.row_count / 1000:
            assert (r.top_value, r.top_count) == (want.top_value, want.top_count)
