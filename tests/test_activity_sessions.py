"""Sessions kept by a stream equal those computed at once, however the messages arrive. All rows are made up."""

import datetime as dt
import itertools
import random
from decimal import Decimal

import duckdb
import pytest

from fxflow import schemas
from fxflow.plans.reference_sql import CUSTOMER_ACTIVITY_SESSIONS_SQL
from fxflow.sinks.topics import to_messages
from fxflow.streaming import activity
from fxflow.streaming.source import TopicSource
from tests.compare import normalize

START = dt.datetime(2023, 1, 2)


@pytest.fixture(scope="module")
def tables(spark):
    customers = spark.createDataFrame([(f"c{i}", "France", 30, "F") for i in range(4)], schemas.CUSTOMERS)
    days = [(START + dt.timedelta(days=d)).date() for d in range(0, 150, 2)]  # no quotes on the other days
    quotes = spark.createDataFrame([(c, d, Decimal(r)) for d in days for c, r in [("EUR", "1.25"), ("USD", "1.5")]], schemas.STORED_RATES)
    return customers, quotes


def _published(spark, rows):
    """Messages of (published_at, transaction) rows, each at its own offset."""
    lines = to_messages(spark.createDataFrame([r[1] for r in rows], schemas.TRANSACTIONS).coalesce(1), schemas.TRANSACTIONS_TOPIC)
    times = {r[1][0]: r[0] for r in rows}
    values = {bytes(v.message_value).decode().split(",")[0].strip('"\\'): bytes(v.message_value) for v in lines.collect()}
    return [(None, values[k], schemas.TRANSACTIONS_TOPIC, 0, i, times[k], 0, None) for i, k in enumerate(times)]


@pytest.fixture(scope="module")
def messages(spark):
    """Two hundred transactions: unknown and missing customers, currencies without a quote, some just a gap apart."""
    rng = random.Random(7)
    rows = []
    for i in range(200):
        at = START + dt.timedelta(days=rng.randrange(140), hours=rng.choice([0, 0, 5]))
        customer = rng.choice(["c0", "c1", "c2", "c3", "unknown", None])
        rows.append((at, (f"t{i}", customer, "in", rng.choice([None, Decimal("7.10"), Decimal("0.03")]), rng.choice(["EUR", "USD", "JPY"]),
                          at.date())))
    return _published(spark, rows)


def _at_once(spark, tables, messages):
    rows = activity.customer_activity(spark.createDataFrame(messages, schemas.MESSAGES), *tables)
    frame = rows.selectExpr("customer_id", "cast(published_at as timestamp_ntz) published_at", "eur_amount").toArrow()
    with duckdb.connect() as con:
        con.register("activity", frame)
        return normalize(con.execute(CUSTOMER_ACTIVITY_SESSIONS_SQL).fetchall())


def _run(spark, source, tables, tmp_path):
    activity.start_sessions(spark, source, *tables, str(tmp_path / "sessions"), str(tmp_path / "checkpoint"),
                            snapshot_every=2).awaitTermination()


@pytest.mark.parametrize("order", ["newest first", "mixed"])
def test_any_order_and_cut_of_the_stream(spark, tmp_path, tables, messages, order):
    rows = sorted(messages, key=lambda r: r[5], reverse=True)
    if order == "mixed":
        random.Random(1).shuffle(rows)
    folder = str(tmp_path / "topic")
    for run in itertools.batched(itertools.batched(rows, 40), 3):
        for part in run:
            spark.createDataFrame(part, schemas.MESSAGES).coalesce(1).write.mode("append").parquet(folder)
        _run(spark, TopicSource(folder, options={"maxFilesPerTrigger": "1"}), tables, tmp_path)
    want = _at_once(spark, tables, messages)
    assert len(want) > 20 and normalize(activity.stored_sessions(spark, str(tmp_path / "sessions")).collect()) == want


@pytest.mark.parametrize("step", ["write_changes", "write_whole"])
def test_batch_run_twice(spark, tmp_path, tables, messages, monkeypatch, step):
    folder = str(tmp_path / "topic")
    for part in itertools.batched(messages, 100):
        spark.createDataFrame(part, schemas.MESSAGES).coalesce(1).write.mode("append").parquet(folder)
    source = TopicSource(folder, options={"maxFilesPerTrigger": "1"})
    written = getattr(activity.changelog, step)

    def fails_after_writing(*args):
        written(*args)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(activity.changelog, step, fails_after_writing)
    with pytest.raises(Exception, match="stopped by the test"):
        _run(spark, source, tables, tmp_path)
    monkeypatch.undo()
    _run(spark, source, tables, tmp_path)
    assert normalize(activity.stored_sessions(spark, str(tmp_path / "sessions")).collect()) == _at_once(spark, tables, messages)


def test_sessions_by_hand(spark, tmp_path, tables):
    """A message exactly the gap after another starts a session; one read later joins both sides of its gap."""
    def tx(name, days, **time):
        at = START + dt.timedelta(days=days, **time)
        return at, (name, "c1", "in", Decimal("2.00"), "EUR", START.date())

    parts = [[tx("a", 0), tx("b", 7), tx("c", 30), tx("d", 40)], [tx("e", 35)]]
    got = []
    for i, part in enumerate(parts):
        rows = spark.createDataFrame(_published(spark, part), schemas.MESSAGES)
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
        _run(spark, TopicSource(str(tmp_path / "topic")), tables, tmp_path)
        found = activity.stored_sessions(spark, str(tmp_path / "sessions")).orderBy("session_start")
        got.append([(r.number_of_transactions, r.total_amount_eur) for r in found.collect()])
    assert got == [[(1, 2.0), (1, 2.0), (1, 2.0), (1, 2.0)], [(1, 2.0), (1, 2.0), (3, 6.0)]]
