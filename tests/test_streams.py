"""Streams equal batch, however the input is cut and across restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from fxflow.operators import summary
from fxflow.plans import inputs, streams
from fxflow.streaming import ingest
from fxflow.streaming.source import TopicSource
from tests.compare import normalize


@pytest.fixture(scope="module")
def topic_parts(data_root):
    """The sf0.01 topic records split into four files by publish order."""
    table = pq.read_table(os.path.join(data_root, "sf0.01", "topic_messages.parquet"))
    table = table.sort_by("published_at")
    folder = tempfile.mkdtemp(prefix="fxflow-topic-")
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    paths = []
    for i in range(4):
        p = os.path.join(folder, f"part-{i}.parquet")
        paths.append((table.slice(cuts[i], cuts[i + 1] - cuts[i]), p))
    return folder, paths


def _run_in_two_steps(spark, job, data_dir, topic_parts):
    """Run on three files one per batch, stop, add the fourth and restart."""
    _, parts = topic_parts
    folder = tempfile.mkdtemp(prefix="fxflow-stream-")
    for table, p in parts[:3]:
        pq.write_table(table, os.path.join(folder, os.path.basename(p)))
    source = TopicSource(folder, file_glob="part-*.parquet", options={"maxFilesPerTrigger": "1"})
    run = tempfile.mkdtemp(prefix="fxflow-run-")
    job(spark, data_dir, source=source, run_dir=run).count()
    table, p = parts[3]
    pq.write_table(table, os.path.join(folder, os.path.basename(p)))
    return job(spark, data_dir, source=source, run_dir=run)


def _batch_outcomes(spark, data_dir):
    return ingest.transaction_outcomes(inputs.messages(spark, data_dir), inputs.customers(spark, data_dir),
                                       inputs.quotes(spark, data_dir))


def test_transactions_stream_equals_batch(spark, sf001, topic_parts):
    got = _run_in_two_steps(spark, streams.transactions_in_eur, sf001, topic_parts)
    want = ingest.facts_of(_batch_outcomes(spark, sf001)).drop("year", "month")
    assert normalize(got.collect()) == normalize(want.collect())


def test_monthly_summary_stream_equals_batch(spark, sf001, topic_parts):
    got = _run_in_two_steps(spark, streams.monthly_summary_stream, sf001, topic_parts)
    want = summary.monthly_summary(ingest.facts_of(_batch_outcomes(spark, sf001)))
    assert normalize(got.select(*want.columns).collect()) == normalize(want.collect())


def test_rate_upsert_equals_batch(spark, sf001, topic_parts):
    got = _run_in_two_steps(spark, streams.rate_upsert, sf001, topic_parts)
    from fxflow.operators import decode
    d = decode.decode_rates(inputs.messages(spark, sf001))
    d = d.where((F.col("from_currency") == "GBP") & F.col("rate").isNotNull() & (F.col("rate") != 1))
    w = Window.partitionBy("to_currency", "effective_date").orderBy(
        F.desc("published_at"), F.desc("topic_partition"), F.desc("message_offset"))
    want = (d.withColumn("rn", F.row_number().over(w)).where("rn = 1")
            .select("to_currency", "effective_date", "rate", "exchange_rate_id", "published_at"))
    assert normalize(got.collect()) == normalize(want.collect())


def test_rate_ingest_keeps_every_delivery(spark, sf001):
    got = streams.rate_ingest(spark, sf001)
    from fxflow.operators import decode
    d = decode.decode_rates(inputs.messages(spark, sf001))
    want = (d.where((F.col("from_currency") == "GBP") & F.col("rate").isNotNull() & (F.col("rate") != 1))
            .select("to_currency", "effective_date", "rate"))
    assert normalize(got.collect()) == normalize(want.collect())


def test_streamed_rates_equal_batch_with_final_quotes(spark, sf001, topic_parts):
    from fxflow.operators import conversion, decode
    from fxflow.streaming.revisit import latest_quotes
    got = _run_in_two_steps(spark, streams.transactions_in_eur_streamed_rates, sf001, topic_parts)
    msgs = inputs.messages(spark, sf001)
    quotes = ingest.accepted_rates(ingest.rate_outcomes(msgs)).select(
        "to_currency", "effective_date", "rate", "published_at", "topic_partition", "message_offset")
    want = conversion.convert(decode.decode_transactions(msgs), inputs.customers(spark, sf001),
                              latest_quotes(quotes))
    assert normalize(got.collect()) == normalize(want.collect())
