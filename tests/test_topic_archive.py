"""The archive keeps messages as they were, and its days can be run again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxflow import schemas
from fxflow.plans import inputs, streams
from fxflow.streaming.archive import ArchivedDays
from fxflow.streaming.source import TopicSource
from tests.compare import normalize


@pytest.fixture(scope="module")
def messages(spark, sf001):
    """The stored topics' messages of three weeks."""
    return inputs.messages(spark, sf001).where(F.to_date("published_at").between("2023-08-25", "2023-09-15")).cache()


@pytest.fixture(scope="module")
def archive(spark, messages, tmp_path_factory):
    """These messages, archived in four batches and two runs."""
    folder, run = tmp_path_factory.mktemp("topic"), tmp_path_factory.mktemp("run")
    source = TopicSource(str(folder), options={"maxFilesPerTrigger": "1"})
    for half in range(2):
        part = messages.where(F.pmod(F.hash("message_offset"), F.lit(2)) == half)
        part.repartition(2).write.mode("append").parquet(str(folder))
        rows = streams.topic_archive(spark, "", source, str(run))
    return rows, str(run / "archive")


def test_every_message_as_received(messages, archive):
    rows, _ = archive
    same = F.sum(F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in schemas.MESSAGES.names if c != "headers"],
                            F.to_json("headers"), F.col("headers").isNull()).cast("decimal(38,0)"))
    assert rows.agg(F.count("*"), same).first() == messages.agg(F.count("*"), same).first()
    assert rows.where("published_date <> to_date(date_format(published_at, 'yyyy-MM-dd'))").count() == 0  # the session is in UTC


def test_made_up_odd_messages(spark, tmp_path):
    late = dt.datetime(2023, 5, 1, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    rows = [(None, b"\xff\x00", schemas.RATES_TOPIC, 0, 1, late, 0, None), (b"k", b"", schemas.RATES_TOPIC, 0, 2, late, 0, []),
            (None, b"not json", schemas.CUSTOMERS_TOPIC, 1, 1, late, 1, [("b", b"\x01"), ("a", None)])]
    spark.createDataFrame(rows, schemas.MESSAGES).write.parquet(str(tmp_path / "topic"))
    got = streams.topic_archive(spark, "", TopicSource(str(tmp_path / "topic")), str(tmp_path / "run"))
    assert {r.published_date for r in got.collect()} == {dt.date(2023, 5, 1)}
    want = spark.createDataFrame(rows, schemas.MESSAGES).orderBy("topic", "message_offset").collect()
    assert got.select(schemas.MESSAGES.names).orderBy("topic", "message_offset").collect() == want


def test_days_run_again_give_the_same_rows(spark, messages, archive, tmp_path):
    first, last = dt.date(2023, 8, 28), dt.date(2023, 9, 5)
    days = ArchivedDays(archive[1], first, last)
    assert "PartitionFilters: [isnotnull(published_date" in days.batch(spark, [schemas.RATES_TOPIC])._jdf.queryExecution().toString()
    again = streams.rate_ingest(spark, "", days, str(tmp_path / "again"))
    messages.where(F.to_date("published_at").between(first, last)).write.parquet(str(tmp_path / "live"))
    want = streams.rate_ingest(spark, "", TopicSource(str(tmp_path / "live")), str(tmp_path / "once"))
    assert want.count() > 100 and normalize(again.collect()) == normalize(want.collect())
