"""Jobs about customers that store what they make: churn estimates with their model, and facts to share."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession

from fxflow.operators import churn, conversion, sharing
from fxflow.plans import inputs
from fxflow.workspace import new_run_dir


def customer_churn_forecast(spark: SparkSession, data_dir: str, cut: dt.date = dt.date(2023, 9, 30),
                            run_dir: str | None = None) -> DataFrame:
    """The chance that each customer active at ``cut`` makes no transaction in the next sixty days, and what happened.

    Stores the fitted ``model``, which ``operators.churn.score`` applies to later customers, and its ``quality``.
    """
    run = run_dir or new_run_dir(spark, "customer_churn_forecast")
    transactions = inputs.transactions(spark, data_dir)
    model = churn.fit(transactions, cut)
    model.write().overwrite().save(f"{run}/model")
    churn.score(model, churn.activity(transactions, cut)).write.mode("overwrite").parquet(f"{run}/scores")
    scores = spark.read.parquet(f"{run}/scores")
    quality = list(churn.ranking_quality(scores).items())
    spark.createDataFrame(quality, "ranking string, pairs_in_order double").write.mode("overwrite").parquet(f"{run}/quality")
    return scores.select("customer_id", "churn_probability", "churned")


def shareable_facts(spark: SparkSession, data_dir: str, secret: str | None = None, k: int = 5,
                    run_dir: str | None = None) -> DataFrame:
    """EUR facts under pseudonyms, with customer details that at least ``k`` customers share, as a table of their own.

    Whoever has the ``secret`` can tell which customer a pseudonym stands for.  Without one, a new one is drawn and
    forgotten, so pseudonyms of two runs do not match.
    """
    run = run_dir or new_run_dir(spark, "shareable_facts")
    facts = conversion.convert(inputs.transactions(spark, data_dir), inputs.customers(spark, data_dir),
                               inputs.quotes(spark, data_dir), details=("customer_age", "customer_gender"))
    shared = sharing.shareable_facts(facts, secret or secrets.token_hex(32), k)
    shared.write.mode("overwrite").parquet(f"{run}/facts")
    return spark.read.schema(shared.schema).parquet(f"{run}/facts")
