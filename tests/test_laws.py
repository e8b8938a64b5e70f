"""Identities that tie the jobs together, checked on sf0.01."""

from pyspark.sql import functions as F

from fxflow import schemas
from fxflow.operators import conversion, decode
from fxflow.operators import customers as cust_ops
from fxflow.plans import batch, inputs
from tests.compare import normalize


def test_horizon_15_equals_rate_evolution(spark, sf001):
    h = batch.rate_evolution_horizons(spark, sf001).where("horizon_days = 15").drop("horizon_days")
    assert normalize(h.collect()) == normalize(batch.rate_evolution(spark, sf001).collect())


def test_target_eur_equals_backfill(spark, sf001):
    t = batch.transactions_in_target_currency(spark, sf001, "EUR").drop("target_currency")
    assert normalize(t.collect()) == normalize(batch.transactions_in_eur_backfill(spark, sf001).collect())


def test_input_is_converted_plus_unconverted(spark, sf001):
    n = inputs.transactions(spark, sf001).count()
    converted = batch.transactions_in_eur_backfill(spark, sf001).where(F.col("eur_amount").isNotNull()).count()
    assert converted + batch.unconverted_transactions(spark, sf001).count() == n


def test_as_of_without_messages_equals_backfill(spark, sf001):
    no_messages = inputs.messages(spark, sf001).where(F.lit(False))
    versions = cust_ops.history(batch.customer_load(spark, sf001), decode.decode_customers(no_messages))
    tx = cust_ops.in_force(inputs.transactions(spark, sf001), versions)
    as_of = conversion.convert(tx, None, inputs.quotes(spark, sf001))
    assert normalize(as_of.collect()) == normalize(batch.transactions_in_eur_backfill(spark, sf001).collect())


def test_summary_by_type_adds_up(spark, sf001):
    by_type = (batch.monthly_summary_by_type(spark, sf001).groupBy("year", "month", F.lower(F.rtrim("country")))
               .agg(F.sum("number_of_transactions").alias("n")))
    total = batch.monthly_country_summary(spark, sf001).select(
        "year", "month", F.lower(F.rtrim("country")), F.col("number_of_transactions").alias("n"))
    assert normalize(by_type.collect()) == normalize(total.collect())


def test_rejects_and_decoded_cover_the_topic(spark, sf001):
    topic = schemas.TRANSACTIONS_TOPIC
    n = inputs.messages(spark, sf001).where(F.col("topic") == topic).count()
    rej = batch.message_rejects(spark, sf001).where(F.col("topic") == topic).count()
    assert batch.decode_transactions(spark, sf001).count() + rej == n
