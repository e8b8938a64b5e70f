"""Which active customers will stop: a logistic regression on their recent activity.

The model learns from the past alone.  It looks at the customers who were active before an earlier day, and at who of
them had stopped by the cut date; then it judges the customers of the cut date by the same figures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIVE_DAYS, AHEAD_DAYS, KNOWN_DAYS = 90, 60, 365
FEATURES = ["recent", "earlier"]


def activity(transactions: DataFrame, cut: dt.date) -> DataFrame:
    """Figures of each customer with a transaction in the 90 days up to ``cut``, and whether none follows in 60 days.

    ``transactions`` counts the distinct ids of the 90 days.  All columns but ``churned`` depend on rows up to ``cut`` only.
    """
    day = F.datediff("transaction_date", F.lit(cut))  # 0 on the cut date, positive after it
    recent = (day > -ACTIVE_DAYS) & (day <= 0)
    known = transactions.where(F.col("customer_id").isNotNull() & day.between(1 - KNOWN_DAYS, AHEAD_DAYS))
    return (known.groupBy("customer_id")
            .agg(F.count_distinct(F.when(recent, F.col("transaction_id"))).alias("transactions"),
                 F.log1p(F.count_if(day <= -ACTIVE_DAYS)).alias("earlier"), F.count_if(recent).alias("_rows"),
                 (F.count_if(day > 0) == 0).alias("churned"))
            .where("_rows > 0").drop("_rows").withColumn("recent", F.log1p("transactions")))


def fit(transactions: DataFrame, cut: dt.date) -> PipelineModel:
    """A model of who stops, from transactions up to ``cut``.

    One made-up customer who stops and one who stays are added, so that a model comes out even where there is no past.
    """
    past = activity(transactions.where(F.col("transaction_date") <= F.lit(cut)), cut - dt.timedelta(days=AHEAD_DAYS))
    rows = past.select(*FEATURES, F.col("churned").cast("double").alias("label"))
    two = transactions.sparkSession.range(2).select(*[F.lit(0.0).alias(f) for f in FEATURES], F.col("id").cast("double").alias("label"))
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(labelCol="label", regParam=1e-4)]
    return Pipeline(stages=stages).fit(rows.unionByName(two))


def score(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """``activity`` rows with their ``churn_probability``."""
    scored = model.transform(customers)
    return scored.select(*customers.columns, vector_to_array("probability")[1].alias("churn_probability"))


def ranking_quality(scored: DataFrame) -> dict[str, float]:
    """The share of pairs of a churned and another customer that are ranked rightly, by the model and by fewest transactions."""
    rows = scored.select(F.col("churned").cast("double").alias("label"), "churn_probability", (-F.col("transactions")).cast("double").alias("few"))
    return {name: BinaryClassificationEvaluator(rawPredictionCol=column, numBins=0).evaluate(rows)
            for name, column in (("model", "churn_probability"), ("fewest_transactions", "few"))}
