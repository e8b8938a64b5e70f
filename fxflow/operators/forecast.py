"""Rate forecasts from each currency's quote history.

A per-currency least-squares line over the whole history, in which a quote
counts half as much for every ``half_life`` days it is older (ordinary sums with
partial aggregation), gives the slope; the forecast goes on with it from the last quote.
A line's own value there would be worse: quotes wander and seldom return to their trend.
The quote table is bounded by currencies x days, so this is cheap at any
transaction volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


HALF_LIFE = 60


def fit_trends(quotes: DataFrame, half_life: int = HALF_LIFE) -> DataFrame:
    """Per currency, the last quote and the slope of the quotes before it, which is null for a single one."""
    last = F.max("effective_date").over(Window.partitionBy("to_currency"))
    aged = quotes.withColumn("_x", -F.datediff(last, "effective_date").cast("double"))
    aged = aged.withColumns({"_w": F.pow(F.lit(2.0), F.col("_x") / half_life), "_y": F.col("rate").cast("double")})
    w, x, y = F.col("_w"), F.col("_x"), F.col("_y")
    sums = (aged.groupBy("to_currency")
            .agg(F.max("effective_date").alias("last_quote_date"), F.count(F.lit(1)).alias("fit_points"),
                 F.max_by("_y", "effective_date").alias("last_rate"), F.count_distinct("effective_date").alias("_days"),
                 F.sum(w).alias("_sw"), F.sum(w * x).alias("_sx"), F.sum(w * y).alias("_sy"),
                 F.sum(w * x * x).alias("_sxx"), F.sum(w * x * y).alias("_sxy")))
    slope = F.when(F.col("_days") > 1, F.expr("(_sw * _sxy - _sx * _sy) / (_sw * _sxx - _sx * _sx)"))
    return sums.select("to_currency", "last_quote_date", "last_rate", "fit_points", slope.alias("_slope"))


def _rate_on(day: Column) -> Column:
    """The forecast for ``day``; one quote alone is forecast flat."""
    return F.col("last_rate") + F.coalesce("_slope", F.lit(0.0)) * F.datediff(day, F.col("last_quote_date"))


def linear_trend(quotes: DataFrame, horizon: int = 15, half_life: int = HALF_LIFE) -> DataFrame:
    """Forecast each currency's quote for the ``horizon`` days after its last quote."""
    steps = fit_trends(quotes, half_life).withColumn("horizon_days", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    day = F.date_add("last_quote_date", F.col("horizon_days"))
    return steps.select(F.col("to_currency").alias("currency"), "last_quote_date", "last_rate",
                        F.col("horizon_days").cast("int"), day.alias("forecast_date"),
                        _rate_on(day).alias("forecast_rate"), "fit_points")


def forecast_errors(quotes: DataFrame, cut: dt.date, horizon: int = 15, half_life: int = HALF_LIFE) -> DataFrame:
    """Forecasts made on day ``cut`` beside the quotes of the ``horizon`` days after it.

    Only quotes up to ``cut`` are fitted.  ``baseline_error`` is that of expecting the last quote to stay.
    """
    day = F.col("effective_date")
    later = quotes.where(day.between(F.date_add(F.lit(cut), 1), F.date_add(F.lit(cut), horizon)))
    actual = F.col("rate").cast("double")
    error = lambda value: F.try_divide(F.abs(value - actual), F.when(actual != 0, actual))
    return later.join(fit_trends(quotes.where(day <= F.lit(cut)), half_life), "to_currency").select(
        F.col("to_currency").alias("currency"), day.alias("rate_date"), actual.alias("actual_rate"),
        _rate_on(day).alias("forecast_rate"), error(_rate_on(day)).alias("relative_error"),
        error(F.col("last_rate")).alias("baseline_error"))


def mean_errors(errors: DataFrame) -> DataFrame:
    """Mean errors per currency, and over all of them in the row without a currency."""
    return errors.rollup("currency").agg(F.avg("relative_error").alias("relative_error"), F.avg("baseline_error").alias("baseline_error"),
                                         F.count(F.lit(1)).alias("days"))
