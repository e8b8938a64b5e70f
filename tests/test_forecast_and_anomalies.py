"""Rate forecasts, anomaly flags, and streams that begin at a topic's end."""

import datetime as dt

from pyspark.sql import functions as F

from fxflow.operators.anomalies import score
from fxflow.operators.forecast import forecast_errors, linear_trend, mean_errors
from fxflow.plans import batch, monitoring


def test_forecast_continues_a_line(spark):
    day = dt.date(2023, 1, 1)
    rows = [("EUR", day + dt.timedelta(days=i), 1.0 + 0.01 * i) for i in range(90)] + [("USD", day, 1.25)]
    got = linear_trend(spark.createDataFrame(rows, "to_currency string, effective_date date, rate double"), horizon=2)
    rates = {(r.currency, r.horizon_days): round(r.forecast_rate, 6) for r in got.collect()}
    assert rates == {("EUR", 1): 1.9, ("EUR", 2): 1.91, ("USD", 1): 1.25, ("USD", 2): 1.25}
    assert {r.currency: r.fit_points for r in got.collect()} == {"EUR": 90, "USD": 1}


def test_held_out_errors(spark):
    day, schema = dt.date(2023, 1, 1), "to_currency string, effective_date date, rate double"
    rows = [("EUR", day + dt.timedelta(days=i), 1.0 + 0.01 * i) for i in range(50) if i != 39] + [
        ("USD", day, 2.0), ("USD", day + dt.timedelta(days=41), 2.5), ("JPY", day + dt.timedelta(days=41), 3.0)]
    cut = day + dt.timedelta(days=39)
    errors = forecast_errors(spark.createDataFrame(rows, schema), cut, horizon=5).collect()
    got = {(r.currency, (r.rate_date - cut).days): (round(r.forecast_rate, 9), round(r.relative_error, 9), round(r.baseline_error, 9))
           for r in errors}
    # A line goes on without error; the last quote before the cut, 1.38, falls behind.
    want = {("EUR", i): (round(1.39 + 0.01 * i, 9), 0.0, round((0.01 + 0.01 * i) / (1.39 + 0.01 * i), 9)) for i in range(1, 6)}
    assert got == want | {("USD", 2): (2.0, 0.2, 0.2)}
    later = [(c, d, r if d <= cut else 99.0) for c, d, r in rows]  # later quotes reach no forecast
    again = forecast_errors(spark.createDataFrame(later, schema), cut, horizon=5).collect()
    assert {r.forecast_rate for r in again} == {r.forecast_rate for r in errors}


def test_forecast_is_not_much_worse_than_the_last_quote(spark, sf001):
    overall = mean_errors(batch.rate_forecast_accuracy(spark, sf001)).where("currency is null").first()
    assert overall.days > 100 and overall.relative_error <= 1.5 * overall.baseline_error


def test_anomaly_flag_is_never_null(spark):
    day = dt.date(2023, 1, 1)
    rows = [(f"t{i}", "c1", day, "EUR" if i else None, 10.0 + i % 3) for i in range(60)]
    rows += [("big", "c1", day, "EUR", 1e9), ("none", "c2", day, None, None)]
    facts = spark.createDataFrame(
        rows, "transaction_id string, customer_id string, transaction_date date, currency string, eur_amount double")
    flags = {r.transaction_id: r.is_anomaly for r in score(facts).collect()}
    assert len(flags) == 62 and None not in flags.values()
    assert {t for t, f in flags.items() if f} == {"t0", "big"}  # a currency used once in 61, and an unusual size


def test_first_start_is_kept(spark, tmp_path):
    first = monitoring._first_start(spark, str(tmp_path))
    assert monitoring._first_start(spark, str(tmp_path)) == first
    assert spark.range(1).select(F.unix_timestamp() >= F.lit(int(first))).first()[0]
