"""Customer versions from the file row and change messages. All rows are made up for the test."""

import datetime as dt

from fxflow import schemas
from fxflow.operators import customers as cust_ops

T = dt.datetime


def _inputs(spark):
    clean = spark.createDataFrame([("c1", "France", 30, "F"), ("c2", "Japan", 40, "M")], schemas.CUSTOMERS)
    msgs = spark.createDataFrame(
        [(0, 1, T(2023, 1, 1), "c1", "France", 30, "F"),      # same as the file row: skipped
         (0, 2, T(2023, 2, 1), "c1", "Spain", 30, "F"),
         (0, 3, T(2023, 3, 1), "c1", "Spain", 31, "F"),
         (1, 9, T(2023, 3, 1), "c1", "Italy", 31, "F"),       # same instant, later in order: current
         (0, 4, T(2023, 1, 5), "c3", "Brazil", None, None)],  # only in the topic
        "topic_partition int, message_offset bigint, published_at timestamp, customer_id string, "
        "country string, customer_age int, customer_gender string")
    return clean, msgs


def test_history_versions(spark):
    clean, msgs = _inputs(spark)
    rows = {(r["customer_id"], r["version"]): r for r in cust_ops.history(clean, msgs).collect()}
    assert sorted(rows) == [("c1", 1), ("c1", 2), ("c1", 3), ("c1", 4), ("c2", 1), ("c3", 1)]
    assert rows[("c1", 1)]["valid_from"] is None and rows[("c1", 1)]["valid_to"] == T(2023, 2, 1)
    assert rows[("c1", 3)]["valid_to"] == T(2023, 3, 1) and not rows[("c1", 3)]["is_current"]
    assert rows[("c1", 4)]["country"] == "Italy" and rows[("c1", 4)]["is_current"]
    assert rows[("c2", 1)]["is_current"] and rows[("c3", 1)]["valid_from"] == T(2023, 1, 5)


def test_latest_details(spark):
    clean, msgs = _inputs(spark)
    got = {r["customer_id"]: (r["country"], r["updated_at"]) for r in cust_ops.latest(clean, msgs).collect()}
    assert got == {"c1": ("Italy", T(2023, 3, 1)), "c2": ("Japan", None), "c3": ("Brazil", T(2023, 1, 5))}


def test_in_force_at_midnight_utc(spark):
    clean, msgs = _inputs(spark)
    versions = cust_ops.history(clean, msgs)
    tx = spark.createDataFrame([("t1", "c1", dt.date(2023, 1, 31)), ("t2", "c1", dt.date(2023, 2, 1)),
                                ("t3", "c3", dt.date(2023, 1, 4)), ("t4", "c1", dt.date(2023, 3, 1))],
                               "transaction_id string, customer_id string, transaction_date date")
    got = {r["transaction_id"]: r["country"] for r in cust_ops.in_force(tx, versions).collect()}
    assert got == {"t1": "France", "t2": "Spain", "t4": "Italy"}
