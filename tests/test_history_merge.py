"""The stored customer history equals the one computed at once, however its messages arrive. All rows are made up."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from fxflow import schemas
from fxflow.operators import customers as cust_ops
from fxflow.operators import decode
from fxflow.sinks.topics import to_messages
from fxflow.streaming import history
from fxflow.streaming.source import TopicSource
from tests.compare import normalize


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame([("c1", "France", 30, "F"), ("c2", "Japan", 40, "M"), ("c9", None, None, None)], schemas.CUSTOMERS)


@pytest.fixture(scope="module")
def messages(spark):
    """Sixty versions of eight customers, many of them equal to the one before, some at the same instant."""
    rng = random.Random(4)
    rows = [(f"c{rng.randrange(1, 9)}", rng.choice(["France", "Japan", None]), rng.choice([30, 31]), "F") for _ in range(60)]
    times = [dt.datetime(2023, 1, rng.randrange(1, 28)) for _ in rows]
    places = spark.createDataFrame([(i % 3, i // 3, t, *r) for i, (t, r) in enumerate(zip(times, rows))],
                                   "topic_partition int, message_offset long, published_at timestamp, customer_id string, "
                                   "country string, customer_age int, customer_gender string")
    lines = to_messages(places.select("customer_id", "country", "customer_age", "customer_gender"), schemas.CUSTOMERS_TOPIC)
    values = [r.message_value for r in lines.collect()]
    position = [r[:3] for r in places.collect()]
    return spark.createDataFrame([(None, bytes(v), schemas.CUSTOMERS_TOPIC, *p, 0, None) for v, p in zip(values, position)],
                                 schemas.MESSAGES)


@pytest.mark.parametrize("order", ["published_at desc", "hash(message_value, message_offset)"])
def test_any_order_and_cut_of_the_stream(spark, tmp_path, customers, messages, order):
    rows = messages.orderBy(F.expr(order.removesuffix(" desc")).desc() if order.endswith("desc") else F.expr(order)).collect()
    folder, path = str(tmp_path / "topic"), str(tmp_path / "history")
    source = TopicSource(folder, options={"maxFilesPerTrigger": "1"})

    def publish(part):
        spark.createDataFrame(part, schemas.MESSAGES).coalesce(1).write.mode("append").parquet(folder)

    def merge():
        history.start_history_merge(spark, source, customers, path, str(tmp_path / "checkpoint"), snapshot_every=2).awaitTermination()

    # Several files and so several batches a run, and restarts between the runs.
    for run in itertools.batched(itertools.batched(rows, 15), 2):
        for part in run:
            publish(part)
        merge()
    want = normalize(cust_ops.history(customers, decode.decode_customers(messages)).collect())
    assert len(want) > 20 and normalize(history.customer_versions(spark, path).collect()) == want


def test_batch_run_twice(spark, tmp_path, customers, messages, monkeypatch):
    folder, path = str(tmp_path / "topic"), str(tmp_path / "history")
    messages.coalesce(1).write.parquet(folder)
    written = history.changelog.write_batch

    def fails_after_writing(*args):
        written(*args)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(history.changelog, "write_batch", fails_after_writing)
    with pytest.raises(Exception, match="stopped by the test"):
        history.start_history_merge(spark, TopicSource(folder), customers, path, str(tmp_path / "checkpoint")).awaitTermination()
    monkeypatch.undo()
    history.start_history_merge(spark, TopicSource(folder), customers, path, str(tmp_path / "checkpoint")).awaitTermination()
    want = normalize(cust_ops.history(customers, decode.decode_customers(messages)).collect())
    assert normalize(history.customer_versions(spark, path).collect()) == want
