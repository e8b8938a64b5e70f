"""Message wire format: decoding rules and the publish/decode round trip."""

import os

import pytest
from pyspark.sql import functions as F

from fxflow import schemas
from fxflow.functions import messages
from fxflow.operators import decode
from fxflow.plans import batch, publish
from fxflow.sources import read_table

# Invented message values, one per decoding rule.
CASES = [
    ('"t1,1,out,100,EUR,2022-01-03\\n"', None, "out", "2022-01-03"),
    ('"t1,1,out,100,EUR,2022-01-03"', None, "out", "2022-01-03"),
    ('"t1,1,out,100,EUR,2022-01-03\\r\\n"', None, "out", "2022-01-03"),
    ('"t1,1,\\"out,card\\",100,EUR,2022-01-03\\n"', None, "out,card", "2022-01-03"),
    ('"t1,1,\\"say \\"\\"hi\\"\\"\\",100,EUR,2022-01-03\\n"', None, 'say "hi"', "2022-01-03"),
    ('"transaction_id,customer_id,transaction_type,amount,currency,transaction_date\\n"', "header", None, None),
    ('"t1,1,out,abc,EUR,2022-01-03\\n"', "bad_number", None, None),
    ('"t1,1,out,NaN\\u20ac,EUR,2022-01-03\\n"', "bad_number", None, None),
    ('"t1,1,out,100,EUR,2022-13-45\\n"', "bad_date", None, None),
    ('"t1,1,out,100,EUR,2022-02-30\\n"', "bad_date", None, None),
    ('"t1,1\\n"', "field_count", None, None),
    ('"t1,1,out,100,EUR,2022-01-03,x\\n"', "field_count", None, None),
    ('{bad', "not_json", None, None),
    ('"a" "b"', "not_json", None, None),
    ('"t1,,out,,,\\n"', None, "out", None),
    ('",1,out,100,EUR,2022-01-03\\n"', None, "out", "2022-01-03"),
    ('"t1,1,out,100,EUR,2022-01-03\\n"] junk', "not_json", None, None),
]


def _messages(spark, values):
    rows = [(v.encode("utf-8"), schemas.TRANSACTIONS_TOPIC, 0, i) for i, v in enumerate(values)]
    return (spark.createDataFrame(rows, "message_value binary, topic string, topic_partition int, "
                                        "message_offset bigint")
            .withColumn("published_at", F.current_timestamp()))


def test_decode_rules(spark):
    parsed = decode.parse_messages(_messages(spark, [c[0] for c in CASES]), schemas.TRANSACTIONS_TOPIC)
    got = {r["message_offset"]: r for r in parsed.collect()}
    for i, (value, reason, ttype, date) in enumerate(CASES):
        r = got[i]
        assert r["reason"] == reason, value
        if reason is None:
            assert r["transaction_type"] == ttype, value
            assert (str(r["transaction_date"]) if r["transaction_date"] else None) == date, value


def test_empty_fields_are_null(spark):
    parsed = decode.parse_messages(_messages(spark, ['"t1,,out,,,\\n"']), schemas.TRANSACTIONS_TOPIC).first()
    assert parsed["customer_id"] is None and parsed["amount"] is None and parsed["currency"] is None


def test_accepted_plus_rejected_is_input(spark, sf001):
    msgs = read_table(spark, sf001, "topic_messages")
    for topic in schemas.TOPIC_FIELDS:
        n = msgs.where(F.col("topic") == topic).count()
        ok = decode.accepted(decode.parse_messages(msgs.where(F.col("topic") == topic), topic)).count()
        rej = decode.message_rejects(msgs).where(F.col("topic") == topic).count()
        assert ok + rej == n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transaction_round_trip(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    msgs = publish.topic_publish(spark, data_dir)
    staged = msgs.select("topic", "message_value", F.lit(0).alias("topic_partition"),
                         F.monotonically_increasing_id().alias("message_offset"),
                         F.current_timestamp().alias("published_at"))
    decoded = decode.decode_transactions(staged).drop("topic_partition", "message_offset")
    original = read_table(spark, data_dir, "account_transactions")
    assert decoded.exceptAll(original).count() == 0
    assert original.exceptAll(decoded).count() == 0


def test_rate_round_trip(spark, sf001):
    msgs = publish.rate_publish(spark, sf001)
    staged = msgs.select("topic", "message_value", F.lit(0).alias("topic_partition"),
                         F.monotonically_increasing_id().alias("message_offset"),
                         F.current_timestamp().alias("published_at"))
    decoded = decode.decode_rates(staged).drop("topic_partition", "message_offset", "published_at")
    original = read_table(spark, sf001, "exchange_rates")
    assert decoded.exceptAll(original).count() == 0
    assert original.exceptAll(decoded).count() == 0
    lines = {r[0] for r in msgs.select(F.col("message_value").cast("string")).collect()}
    assert any(v.endswith(',1\\n"') for v in lines)


def test_rejects_cover_each_reason(spark, sf001):
    reasons = {r[0] for r in batch.message_rejects(spark, sf001).select("reason").distinct().collect()}
    assert {"not_json", "header"} <= reasons


def test_control_characters_are_written_by_code(spark):
    line = 'a\tb\bc\fd\\t"\n'  # made up: one of each character that has a short escape
    row = spark.createDataFrame([(line,)], "line string").select(messages.wrap_message(F.col("line")).alias("v")).first()
    assert bytes(row.v).decode() == '"a\\u0009b\\u0008c\\u000Cd\\\\t\\"\\n"'


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_text_without_exponents(spark, ansi):
    values = ["0", "0.00000001", "-0.00000120", "1.5", "1200", "-9999999999.99999999", None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        text = rows.select("i", messages.plain_decimal_text(F.col("v").cast("decimal(18,8)")).alias("t")).orderBy("i").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert [r.t for r in text] == ["0", "0.00000001", "-0.0000012", "1.5", "1200", "-9999999999.99999999", None]
