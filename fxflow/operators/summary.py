"""Reports over EUR facts, grouped by country group and calendar periods.

Country groups ignore case and trailing blanks (``functions.values.country_key``)
and show the smallest label of the group.  Totals sum cent-rounded amounts.
Every report here is a hash aggregation with map-side partial aggregation, so
a customer holding a large share of all rows collapses to one partial row per
task before any shuffle; distinct counts are planned by Spark as a two-level
aggregation on (group, customer).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxflow.functions.values import cents, cents_to_amount, country_key, rounded_total
from fxflow.operators import conversion


def with_periods(facts: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Add ``year``, ``month`` and the country grouping key ``_key``."""
    return (facts.withColumn("year", F.year(date_col).cast("int"))
            .withColumn("month", F.month(date_col).cast("int"))
            .withColumn("_key", country_key(F.col("country"))))


def measures(amount: str = "eur_amount") -> list[Column]:
    """Measures over fact rows (used where no label is aggregated)."""
    return [F.count(F.lit(1)).alias("number_of_transactions"),
            F.count_distinct("customer_id").alias("number_of_customers"),
            rounded_total(F.col(amount)).alias("total_amount_eur")]


def pre_aggregate(facts: DataFrame, keys: list[str], amount: str = "eur_amount") -> DataFrame:
    """Collapse facts to one row per (keys, label, customer) with count and cents.

    Only fixed-width buffers are used, so Spark runs a hash aggregation with
    map-side combining over the full fact volume; string minima (the shown
    label) and distinct counts then work on this much smaller set.
    """
    return (facts.groupBy(*keys, "country", "customer_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum(cents(F.col(amount))).alias("_c")))


def measures_of_partials() -> list[Column]:
    """Measures over ``pre_aggregate`` rows (same values as ``measures`` over facts)."""
    return [F.sum("_n").alias("number_of_transactions"),
            F.count_distinct("customer_id").alias("number_of_customers"),
            cents_to_amount(F.sum("_c")).alias("total_amount_eur")]


def monthly_summary(facts: DataFrame, keep_key: bool = False) -> DataFrame:
    """Count, distinct customers and EUR total per year, month and country group."""
    keys = ["year", "month", "_key"]
    pre = pre_aggregate(with_periods(facts.where(F.col("transaction_date").isNotNull())), keys)
    agg = pre.groupBy(*keys).agg(F.min("country").alias("country"), *measures_of_partials())
    cols = ["month", "year", "number_of_transactions", "country", "number_of_customers",
            "total_amount_eur"]
    return agg.select(*cols, *(["_key"] if keep_key else []))


def report_order(summary: DataFrame) -> DataFrame:
    """The report's row order: lower-case country, then month, then year."""
    return summary.orderBy(F.lower("country"), "month", "year")


def summary_by(facts: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Monthly summary split further by ``extra_keys`` (e.g. transaction_type)."""
    keys = ["year", "month", "_key", *extra_keys]
    pre = pre_aggregate(with_periods(facts.where(F.col("transaction_date").isNotNull())), keys)
    return (pre.groupBy(*keys).agg(F.min("country").alias("country"), *measures_of_partials())
            .select("year", "month", "country", *extra_keys, "number_of_transactions",
                    "number_of_customers", "total_amount_eur"))


def daily_totals(facts: DataFrame) -> DataFrame:
    keys = ["transaction_date", "_key"]
    pre = pre_aggregate(facts.where(F.col("transaction_date").isNotNull())
                        .withColumn("_key", country_key(F.col("country"))), keys)
    return (pre.groupBy(*keys).agg(F.min("country").alias("country"), *measures_of_partials())
            .select("transaction_date", "country", "number_of_transactions",
                    "number_of_customers", "total_amount_eur"))


def rollup(facts: DataFrame) -> DataFrame:
    """Measures at four levels: (month, country), month, country and all."""
    pre = pre_aggregate(with_periods(facts.where(F.col("transaction_date").isNotNull())),
                        ["year", "month", "_key"])
    sets = [[F.col("year"), F.col("month"), F.col("_key")], [F.col("year"), F.col("month")],
            [F.col("_key")], []]
    agg = (pre.groupingSets(sets, "year", "month", "_key")
           .agg(F.grouping_id().alias("_gid"), F.min("country").alias("country"), *measures_of_partials()))
    # grouping_id bits (year, month, _key): 0 -> all three, 1 -> year+month,
    # 6 -> _key only, 7 -> none.
    level = (F.when(F.col("_gid") == 0, "month_country").when(F.col("_gid") == 1, "month")
             .when(F.col("_gid") == 6, "country").otherwise("all"))
    return agg.select(level.alias("rollup_level"), "year", "month",
                      F.when(F.col("_gid").isin(0, 6), F.col("country")).alias("country"),
                      "number_of_transactions", "number_of_customers", "total_amount_eur")


def monthly_growth(summary_with_key: DataFrame) -> DataFrame:
    """Each summary row with the same group's values for the calendar month before."""
    cur = summary_with_key.withColumn("_m", F.col("year") * 12 + F.col("month") - 1)
    prev = cur.select("_key", (F.col("_m") + 1).alias("_m"),
                      F.col("total_amount_eur").alias("prev_total_eur"),
                      F.col("number_of_transactions").alias("prev_transactions"))
    joined = cur.join(prev, cur["_key"].eqNullSafe(prev["_key"]) & (cur["_m"] == prev["_m"]), "left")
    change = F.try_divide(F.col("total_amount_eur") - F.col("prev_total_eur"),
                          F.when(F.col("prev_total_eur") != 0, F.col("prev_total_eur")))
    return joined.select("year", "month", "country", "total_amount_eur", "prev_total_eur",
                         "number_of_transactions", "prev_transactions", change.alias("total_change"))


def ytd_totals(summary_with_key: DataFrame) -> DataFrame:
    w = (Window.partitionBy("_key", "year").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return summary_with_key.select(
        "year", "month", "country",
        F.sum("number_of_transactions").over(w).alias("ytd_transactions"),
        F.sum("total_amount_eur").over(w).alias("ytd_total_eur"))


def currency_mix(facts_with_currency: DataFrame) -> DataFrame:
    base = with_periods(facts_with_currency.where(F.col("transaction_date").isNotNull()))
    pre = (base.groupBy("year", "month", "_key", "currency", "country")
           .agg(F.count(F.lit(1)).alias("_n"), F.sum(cents(F.col("eur_amount"))).alias("_c")))
    agg = (pre.groupBy("year", "month", "_key", "currency")
           .agg(F.min("country").alias("_label"), F.sum("_n").alias("number_of_transactions"),
                F.sum("_c").alias("_cents")))
    w = Window.partitionBy("year", "month", "_key")
    total = F.sum("_cents").over(w)
    share = F.try_divide(F.col("_cents").cast("double"), F.when(total != 0, total.cast("double")))
    return agg.select("year", "month", F.min("_label").over(w).alias("country"), "currency",
                      "number_of_transactions", cents_to_amount(F.col("_cents")).alias("total_amount_eur"),
                      share.alias("share_of_total"))


def customer_totals(facts: DataFrame) -> DataFrame:
    # A customer's facts all carry the same country, so grouping by both keeps
    # every buffer fixed-width (hash aggregation) without changing the groups.
    return (facts.groupBy("customer_id", "country")
            .agg(F.count(F.lit(1)).alias("number_of_transactions"),
                 rounded_total(F.col("eur_amount")).alias("total_amount_eur"),
                 F.min("transaction_date").alias("first_date"),
                 F.max("transaction_date").alias("last_date")))


def top_customers(facts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` customers by EUR total per year, month and country group.

    ``row_number() <= k`` lets Spark insert a group limit before the window's
    shuffle, so each task forwards at most ``k`` customers per group.
    """
    keys = ["year", "month", "_key"]
    pre = pre_aggregate(with_periods(facts.where(F.col("transaction_date").isNotNull())), keys)
    per = (pre.groupBy(*keys, "customer_id")
           .agg(F.sum("_c").alias("_cents"), F.sum("_n").alias("number_of_transactions"))
           .where(F.col("_cents").isNotNull()))
    labels = pre.groupBy(*keys).agg(F.min("country").alias("country"))
    w = Window.partitionBy("year", "month", "_key").orderBy(F.desc("_cents"), F.asc("customer_id"))
    ranked = per.withColumn("customer_rank", F.row_number().over(w)).where(F.col("customer_rank") <= k)
    cond = ((ranked["year"] == labels["year"]) & (ranked["month"] == labels["month"])
            & ranked["_key"].eqNullSafe(labels["_key"]))
    return (ranked.join(labels, cond, "inner")
            .select(ranked["year"], ranked["month"], "country", F.col("customer_rank").cast("int"),
                    "customer_id",
                    cents_to_amount(F.col("_cents")).alias("total_amount_eur"),
                    "number_of_transactions"))


def _first_month(month: Column) -> Column:
    """The first of a customer's active months (counted since year 0), over rows reduced to months."""
    return F.min(month).over(Window.partitionBy("customer_id"))


def new_vs_returning(facts: DataFrame) -> DataFrame:
    active = (with_periods(facts.where(F.col("transaction_date").isNotNull()
                                       & F.col("customer_id").isNotNull()))
              .groupBy("year", "month", "_key", "customer_id", F.col("country").alias("_label")).count()
              .drop("count"))
    month = F.col("year") * 12 + F.col("month") - 1
    joined = active.withColumn("_first", _first_month(month))
    is_new = month == F.col("_first")
    return (joined.groupBy("year", "month", "_key")
            .agg(F.min("_label").alias("country"), F.count_distinct("customer_id").alias("active_customers"),
                 F.count_distinct(F.when(is_new, F.col("customer_id"))).alias("new_customers"))
            .select("year", "month", "country", "active_customers", "new_customers",
                    (F.col("active_customers") - F.col("new_customers")).alias("returning_customers")))


def rolling_active(facts: DataFrame) -> DataFrame:
    """Distinct customers of the trailing 30 and 7 days, per day and country group, where the 30 days have any.

    A customer's days are never copied into the windows they belong to.  Each active day starts a stretch that ends
    after the window or at the customer's next active day; the day's count is the number of stretches begun less those
    ended, so only changes per group and day leave the tasks.
    """
    active = (facts.where(F.col("transaction_date").isNotNull() & F.col("customer_id").isNotNull())
              .select("customer_id", "country", F.col("transaction_date").alias("_day")).distinct()
              .withColumn("_key", country_key(F.col("country"))))
    following = F.lead("_day").over(Window.partitionBy("_key", "customer_id").orderBy("_day"))

    def change(day: Column, month: int, week: int) -> Column:
        return F.struct(day.alias("_day"), F.lit(month).alias("_month"), F.lit(week).alias("_week"))

    def end(days: int) -> Column:
        return F.least(F.date_add("_day", days), "_next")

    stretches = active.withColumn("_next", following).select(
        "_key", "country", F.inline(F.array(change(F.col("_day"), 1, 1), change(end(30), -1, 0), change(end(7), 0, -1))))
    sums = [F.sum(c).alias(c) for c in ("_month", "_week")]
    begun = F.max(F.col("_month") + F.col("_week") == 2).alias("_active")
    changes = (stretches.groupBy("_key", "country", "_day").agg(*sums, begun)
               .groupBy("_key", "_day").agg(F.min("country").alias("_label"), *sums, F.max("_active").alias("_active")).persist())
    last = changes.where("_active").agg(F.max("_day")).first()[0]

    group = Window.partitionBy("_key")
    by_day = group.orderBy("_day")
    counts = changes.select(
        "_day", F.lead("_day").over(by_day).alias("_next"), F.min("_label").over(group).alias("country"),
        F.sum("_month").over(by_day).alias("active_30_days"), F.sum("_week").over(by_day).alias("active_7_days"))
    days = F.sequence("_day", F.least(F.date_sub("_next", 1), F.lit(last).cast("date")))
    return (counts.where((F.col("active_30_days") > 0) & (F.col("_day") <= F.lit(last).cast("date")))
            .select(F.explode(days).alias("activity_date"), "country", "active_30_days", "active_7_days"))


def cohorts(facts: DataFrame) -> DataFrame:
    active = (facts.where(F.col("transaction_date").isNotNull() & F.col("customer_id").isNotNull())
              .select("customer_id",
                      (F.year("transaction_date") * 12 + F.month("transaction_date") - 1).alias("_m"))
              .distinct())
    joined = active.withColumn("_first", _first_month(F.col("_m")))
    counts = (joined.groupBy("_first", (F.col("_m") - F.col("_first")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    w = Window.partitionBy("_first")
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(w)
    month = F.make_date((F.col("_first") / 12).cast("int"), (F.col("_first") % 12 + 1).cast("int"), F.lit(1))
    return counts.select(month.alias("cohort_month"), F.col("months_since").cast("int"),
                         size.alias("cohort_size"), "active_customers")


def amount_histogram(facts: DataFrame) -> DataFrame:
    """Rounded amounts bucketed by powers of ten, signs apart.

    The bucket comes from the digit count of the integral cents, so no
    floating-point logarithm can put a value such as 1000.00 one bucket low.
    """
    c = cents(F.col("eur_amount"))
    base = facts.where(F.col("eur_amount").isNotNull()).select(c.alias("_c"))
    digits = F.length(F.abs(F.col("_c")).cast("string"))
    sign = F.when(F.col("_c") < 0, "negative").when(F.col("_c") == 0, "zero").otherwise("positive")
    low = F.when(F.col("_c") == 0, F.lit(0.0)).otherwise(F.pow(F.lit(10.0), digits - 3))
    return (base.groupBy(sign.alias("amount_sign"), low.alias("bucket_low"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 cents_to_amount(F.sum("_c")).alias("total_eur")))


def constant_currency(facts: DataFrame, quotes: DataFrame, base_day: dt.date) -> DataFrame:
    """EUR totals per month and country group, as they were and at the quotes of ``base_day``.

    ``facts`` carry ``amount`` and ``currency``.  Both totals are over the same rows: those with an amount at either
    day's quotes; ``left_out`` counts the others.  What is left between two months' constant totals is growth, the rest
    of the change comes from the rates.
    """
    actual = with_periods(facts.where(F.col("transaction_date").isNotNull() & F.col("eur_amount").isNotNull()))
    then = quotes.where(F.col("effective_date") == F.lit(base_day))
    both = conversion.reconvert(actual.withColumns({"_actual": F.col("eur_amount"), "transaction_date": F.lit(base_day)}), then)
    known = F.col("eur_amount").isNotNull()
    pre = both.groupBy("year", "month", "_key", "country").agg(
        F.count_if(known).alias("_n"), F.count_if(~known).alias("_out"), F.sum(F.when(known, cents(F.col("_actual")))).alias("_a"),
        F.sum(cents(F.col("eur_amount"))).alias("_c"))
    return (pre.groupBy("year", "month", "_key")
            .agg(F.min("country").alias("country"), F.sum("_n").alias("number_of_transactions"), F.sum("_out").alias("left_out"),
                 cents_to_amount(F.sum("_a")).alias("total_amount_eur"), cents_to_amount(F.sum("_c")).alias("constant_amount_eur"))
            .drop("_key"))
