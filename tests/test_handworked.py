"""Small hand-worked cases for cleaning, conversion and the reports.

All rows below are made up for the test.
"""

import datetime as dt


from fxflow import schemas
from fxflow.operators import conversion, dimensions, distribution, summary

D = dt.date


def _customers(spark):
    rows = [("1", "France", 30, "F"), ("1", "France", 30, "F"), ("2", "Japan", 40, "M"), ("3", "USA", 50, None),
            ("4", "germany", 20, "F"), ("4", "Germany", 99, "M"), ("5", None, None, None), ("5", "Spain", 1, "X")]
    return spark.createDataFrame(rows, schemas.CUSTOMERS)


def _rates(spark):
    rows = [("r1", "GBP", "GBP", D(2022, 1, 3), 1), ("r2", "GBP", "EUR", D(2022, 1, 3), 1.25),
            ("r2", "GBP", "EUR", D(2022, 1, 3), 1.25), ("r3", "GBP", "JPY", D(2022, 1, 3), 160),
            ("r4", "GBP", "JPY", D(2022, 1, 4), 161), ("r5", "GBP", "EUR", D(2022, 1, 5), 1),
            ("r6", "GBP", "EUR", D(2022, 1, 18), 1.5), ("r7", "GBP", "JPY", D(2022, 1, 18), 152),
            ("r8", "GBP", "CHF", D(2022, 1, 3), 0), ("r9", "gbp", "USD", D(2022, 1, 3), 1.3),
            ("c1", "GBP", "SEK", D(2022, 1, 3), 11), ("c2", "GBP", "SEK", D(2022, 1, 3), 12)]
    import decimal
    rows = [(a, b, c, d, decimal.Decimal(str(e))) for a, b, c, d, e in rows]
    return spark.createDataFrame(rows, schemas.RATES)


def _transactions(spark):
    import decimal
    rows = [("t1", "1", "out", 100, "EUR", D(2022, 1, 3)), ("t2", "1", "out", 100, "GBP", D(2022, 1, 3)),
            ("t3", "2", "in", 16000, "JPY", D(2022, 1, 3)), ("t4", "3", "in", 50, "USD", D(2022, 1, 3)),
            ("t5", "1", "in", 10, "EUR", D(2022, 1, 4)), ("t6", "9", "in", 10, "EUR", D(2022, 1, 3)),
            ("t7", "1", "in", 10, "GBP", D(2022, 1, 5)), ("t8", "2", "in", 10, "CHF", D(2022, 1, 3)),
            ("t9", None, "in", 10, "EUR", D(2022, 1, 3)), ("t10", "4", "in", None, "EUR", D(2022, 1, 3)),
            ("t11", "1", "out", 100, "EUR", D(2022, 1, 3))]
    rows = [(a, b, c, decimal.Decimal(d) if d is not None else None, e, f) for a, b, c, d, e, f in rows]
    return spark.createDataFrame(rows, schemas.TRANSACTIONS)


def test_clean_customers_smallest_row_wins(spark):
    got = {r["customer_id"]: tuple(r)[1:] for r in dimensions.clean_customers(_customers(spark)).collect()}
    assert got["1"] == ("France", 30, "F")
    assert got["4"] == ("Germany", 99, "M")  # 'G' < 'g' in code-point order
    assert got["5"] == ("Spain", 1, "X")     # null is larger than any value


def test_clean_rates(spark):
    got = {(r[0], r[1]): float(r[2]) for r in dimensions.clean_rates(_rates(spark)).collect()}
    assert ("GBP", D(2022, 1, 3)) not in got          # identity
    assert ("EUR", D(2022, 1, 5)) not in got          # parity quote is removed too
    assert ("SEK", D(2022, 1, 3)) not in got          # conflicting quotes
    assert ("USD", D(2022, 1, 3)) not in got          # other base
    assert got[("EUR", D(2022, 1, 3))] == 1.25 and got[("CHF", D(2022, 1, 3))] == 0


def test_conversion(spark):
    cust = dimensions.clean_customers(_customers(spark))
    q = dimensions.clean_rates(_rates(spark))
    facts = {r["transaction_id"]: r for r in conversion.convert(_transactions(spark), cust, q).collect()}
    assert set(facts) == {"t1", "t2", "t3", "t4", "t8", "t10", "t11"}
    assert facts["t1"]["eur_amount"] == 100 and facts["t2"]["eur_amount"] == 125
    assert facts["t3"]["eur_amount"] == 125 and facts["t4"]["eur_amount"] is None
    assert facts["t8"]["eur_amount"] is None and facts["t10"]["eur_amount"] is None
    reasons = {r["transaction_id"]: r["reason"] for r in
               conversion.annotate_conversion(_transactions(spark), cust, q).collect()}
    assert reasons == {"t1": None, "t2": None, "t3": None, "t4": "no_source_quote", "t5": "no_eur_quote",
                       "t6": "unknown_customer", "t7": "no_eur_quote", "t8": "zero_source_quote",
                       "t9": "unknown_customer", "t10": "null_amount", "t11": None}


def test_monthly_summary(spark):
    cust = dimensions.clean_customers(_customers(spark))
    q = dimensions.clean_rates(_rates(spark))
    facts = conversion.convert(_transactions(spark), cust, q)
    got = {r["country"]: tuple(r) for r in summary.monthly_summary(facts).collect()}
    assert got["France"] == (1, 2022, 3, "France", 1, 325.0)
    assert got["Japan"] == (1, 2022, 2, "Japan", 1, 125.0)
    assert got["USA"] == (1, 2022, 1, "USA", 1, None)


def test_country_groups_merge_case_and_trailing_blanks(spark):
    rows = [("a", "c1", D(2022, 1, 3), "France", 1.005), ("b", "c2", D(2022, 1, 3), "france ", 2.0),
            ("c", "c3", D(2022, 1, 3), " France", 1.0), ("d", "c4", D(2022, 1, 3), None, 0.125)]
    facts = spark.createDataFrame(rows, schemas.FACTS)
    got = sorted((r["country"] or "", r["number_of_transactions"]) for r in summary.monthly_summary(facts).collect())
    assert got == [("", 1), (" France", 1), ("France", 2)]


def test_exact_median_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = [("a" if i % 3 else "b", float(rnd.randint(-50, 500))) for i in range(2001)]
    rows += [("c", 5.0)] * 4 + [("c", 7.0)] * 3 + [("d", 1.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median_eur"] for r in distribution.exact_median(df, ["g"], "v").collect()}
    import statistics
    for g in {"a", "b", "c", "d"}:
        assert got[g] == statistics.median([v for k, v in rows if k == g])


def test_heavy_hitters_exact(spark):
    rows = [("hot",)] * 40 + [(f"c{i}",) for i in range(60)] + [(None,)] * 5
    got = {r[0]: r[1] for r in distribution.heavy_hitters(spark.createDataFrame(rows, "customer_id string"),
                                                          "customer_id", 0.01).collect()}
    assert got["hot"] == 40 and "c1" not in got and None not in got


def test_conversion_with_customers_spread(spark):
    """The shuffle path, forced, gives the rows of the broadcast path."""
    cust = dimensions.clean_customers(_customers(spark))
    q = dimensions.clean_rates(_rates(spark))
    tx = _transactions(spark)
    small = sorted(map(tuple, conversion.convert(tx, cust, q).collect()))
    split = sorted(map(tuple, conversion.convert(tx, cust, q, max_broadcast_rows=0).collect()))
    assert small == split
    a = sorted(map(tuple, conversion.annotate_conversion(tx, cust, q).collect()), key=str)
    b = sorted(map(tuple, conversion.annotate_conversion(tx, cust, q, max_broadcast_rows=0).collect()), key=str)
    assert a == b
