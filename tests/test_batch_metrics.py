"""Figures of every micro-batch of the ingest streams."""

from pyspark.sql import functions as F

from fxflow import schemas
from fxflow.plans import inputs, monitoring


def test_every_message_is_counted_once(spark, sf001):
    got = monitoring.ingest_batch_metrics(spark, sf001).groupBy("stream").agg(
        F.sum("output_rows"), F.max("input_rows"), F.count_distinct("query")).collect()
    messages = {r.topic: r["count"] for r in inputs.messages(spark, sf001).groupBy("topic").count().collect()}
    seen = {r.stream: (r[2], r[3]) for r in got}
    assert seen == {"transactions_in_eur": (messages[schemas.TRANSACTIONS_TOPIC], 2),
                    "rate_ingest": (messages[schemas.RATES_TOPIC], 2)}
