"""Streams over topics that are empty or have other names. All rows are made up."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fxflow import cli, schemas
from fxflow.operators import decode
from fxflow.plans import streams
from fxflow.sinks.topics import to_messages
from fxflow.streaming import revisit
from fxflow.streaming.source import TopicSource


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A data folder with one customer, one quote, one transaction and no messages."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = {"customer_profiles": (schemas.CUSTOMERS, "'c1', 'France', 30, 'F'"),
            "exchange_rates": (schemas.RATES, "'x', 'GBP', 'EUR', date'2023-01-02', 1.25"),
            "account_transactions": (schemas.TRANSACTIONS, "'t1', 'c1', 'in', 8.00, 'GBP', date'2023-01-02'")}
    for name, (schema, values) in rows.items():
        (spark.sql(f"select {values}").toDF(*schema.names).select([F.col(f.name).cast(f.dataType) for f in schema])
         .write.parquet(f"{folder}/{name}.parquet"))
    spark.createDataFrame([], schemas.MESSAGES).write.parquet(f"{folder}/topic_messages.parquet")
    return folder


@pytest.mark.parametrize("job, rows", [
    (streams.transactions_in_eur, 0), (streams.rate_ingest, 0), (streams.rate_upsert, 0), (streams.customer_change_ingest, 1),
    (streams.customer_history_merge, 1), (streams.monthly_summary_stream, 0), (streams.daily_totals_stream, 0),
    (streams.message_dedup_stream, 0), (streams.transactions_in_eur_streamed_rates, 0)])
def test_empty_topic(spark, tables, tmp_path, job, rows):
    assert job(spark, tables, TopicSource(f"{tables}/topic_messages.parquet"), str(tmp_path)).count() == rows


@pytest.mark.parametrize("whole", [True, False])
def test_topic_stored_as_file_or_folder(spark, tables, tmp_path, whole):
    tx = to_messages(spark.read.parquet(f"{tables}/account_transactions.parquet"), schemas.TRANSACTIONS_TOPIC)
    rates = to_messages(spark.read.parquet(f"{tables}/exchange_rates.parquet"), schemas.RATES_TOPIC)
    messages = spark.createDataFrame([], schemas.MESSAGES).unionByName(tx.unionByName(rates), allowMissingColumns=True)
    path = tmp_path / "topic_messages.parquet"
    if whole:
        pq.write_table(messages.toArrow(), path)
    else:
        messages.write.parquet(str(path))
    spark.read.parquet(f"{tables}/customer_profiles.parquet").write.parquet(str(tmp_path / "customer_profiles.parquet"))
    assert [r.eur_amount for r in streams.transactions_in_eur_streamed_rates(spark, str(tmp_path)).collect()] == [10.0]
    assert streams.rate_ingest(spark, str(tmp_path)).count() == 1


def test_streamed_conversion_decodes_messages_once(spark, tables, tmp_path, monkeypatch):
    rows = spark.read.parquet(f"{tables}/account_transactions.parquet")
    undated = rows.withColumn("transaction_date", F.lit(None).cast("date"))  # dropped at once
    tx = to_messages(rows.unionByName(rows).unionByName(undated), schemas.TRANSACTIONS_TOPIC)
    rates = to_messages(spark.read.parquet(f"{tables}/exchange_rates.parquet"), schemas.RATES_TOPIC)
    messages = tx.unionByName(rates).unionByName(rates)
    (spark.createDataFrame([], schemas.MESSAGES).unionByName(messages, allowMissingColumns=True).coalesce(1)
     .write.parquet(str(tmp_path / "topic")))
    counts = {name: spark.sparkContext.accumulator(0) for name in ("transactions", "quotes")}

    def counted(function, name, column):
        count = counts[name]

        @F.udf("boolean")
        def seen(_):
            count.add(1)
            return True

        return lambda rows: function(rows).where(seen(column))

    monkeypatch.setattr(decode, "decode_transactions", counted(decode.decode_transactions, "transactions", "transaction_id"))
    monkeypatch.setattr(revisit, "latest_quotes", counted(revisit.latest_quotes, "quotes", "rate"))
    facts = streams.transactions_in_eur_streamed_rates(spark, tables, TopicSource(str(tmp_path / "topic")), str(tmp_path / "run"))
    assert [r.eur_amount for r in facts.collect()] == [10.0, 10.0]
    assert {name: count.value for name, count in counts.items()} == {"transactions": 2, "quotes": 1}


def test_topic_with_another_name(spark, tables, tmp_path):
    tx = spark.read.parquet(f"{tables}/account_transactions.parquet")
    named = to_messages(tx, schemas.TRANSACTIONS_TOPIC).withColumn("topic", F.lit("bank.moves"))
    other = to_messages(tx, schemas.TRANSACTIONS_TOPIC)
    empty = spark.createDataFrame([], schemas.MESSAGES)
    empty.unionByName(named.unionByName(other), allowMissingColumns=True).write.parquet(str(tmp_path / "topic"))
    cli.main(["transactions-in-eur", "--topics-dir", str(tmp_path / "topic"), "--topic", "bank.moves",
              "--customers", f"{tables}/customer_profiles.parquet", "--rates", f"{tables}/exchange_rates.parquet",
              *(x for name in ("facts", "quarantine", "checkpoint") for x in (f"--{name}", str(tmp_path / name)))])
    assert [r.eur_amount for r in spark.read.parquet(str(tmp_path / "facts")).collect()] == [10.0]
