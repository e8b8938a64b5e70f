"""Decode bus messages into typed rows, with a reason for every reject.

Each topic carries one CSV line per message (see ``functions.messages``).
``parse_messages`` adds the typed columns and a ``reason`` column that is null
for accepted messages, so accepted rows and rejects come from one pass and
always add up to the input.  Reasons, first that applies:

``not_json``     the value is not exactly one JSON string
``field_count``  the line has the wrong number of CSV fields
``header``       the first field is the first column name (a header line)
``bad_number``   a non-empty amount/rate that is not a decimal, or a bad age
``bad_date``     a non-empty date that is not a valid yyyy-MM-dd day
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxflow import schemas
from fxflow.functions import messages as M

_POSITION = ["topic", "topic_partition", "message_offset"]


def _typed(topic: str, vals: Column) -> tuple[dict[str, Column], list[tuple[str, str]]]:
    """Typed columns of a topic, and (raw, typed) column pairs for the number and date checks."""
    names = schemas.TOPIC_FIELDS[topic]
    cols = {n: F.get(vals, i) for i, n in enumerate(names)}
    if topic == schemas.TRANSACTIONS_TOPIC:
        cols["amount"] = M.parse_decimal(cols["amount"], 18, 2)
        cols["transaction_date"] = M.parse_date(cols["transaction_date"])
        checks = [("amount", "number"), ("transaction_date", "date")]
    elif topic == schemas.RATES_TOPIC:
        cols["rate"] = M.parse_decimal(cols["rate"], 18, 8)
        cols["effective_date"] = M.parse_date(cols["effective_date"])
        checks = [("rate", "number"), ("effective_date", "date")]
    elif topic == schemas.CUSTOMERS_TOPIC:
        cols["customer_age"] = M.parse_int(cols["customer_age"])
        checks = [("customer_age", "number")]
    else:
        raise ValueError(f"unknown topic {topic!r}")
    return cols, checks


def parse_messages(messages: DataFrame, topic: str, keep: list[str] | None = None) -> DataFrame:
    """Messages of one topic with typed columns, ``raw`` text and ``reason``.

    ``keep`` lists message columns to carry along (default: position and
    ``published_at``).  Accepted rows have a null ``reason``.  The JSON
    parse, the field split and the unquoting each run once per message.
    """
    keep = keep if keep is not None else ["topic_partition", "message_offset", "published_at"]
    names = schemas.TOPIC_FIELDS[topic]
    base = messages.select(*keep, M.message_text(F.col("message_value")).alias("raw"))
    base = base.withColumn("_arr", M.json_string_array(F.col("raw")))
    # The line and its fields are produced by a generator over a one-element
    # array: filters on the result (e.g. on ``reason``) cannot be pushed below
    # it, so the JSON parse and the regular expressions run once per message
    # instead of once per reference.
    line = M.strip_line_end(M.unwrap_parsed(F.col("raw"), F.col("_arr")))
    parsed = F.transform(F.array(line), lambda l: F.struct(
        l.alias("_line"), M.field_values(M.csv_fields(l)).alias("_vals")))
    base = base.select(*keep, "raw", F.inline(parsed))
    cols, checks = _typed(topic, F.col("_vals"))
    typed = base.select(*keep, "raw", "_line", "_vals", *[cols[n].alias(n) for n in names])
    bad_number = F.lit(False)
    bad_date = F.lit(False)
    for name, kind in checks:
        raw_value = F.get(F.col("_vals"), names.index(name))
        bad = raw_value.isNotNull() & F.col(name).isNull()
        if kind == "number":
            bad_number = bad_number | bad
        else:
            bad_date = bad_date | bad
    reason = (F.when(F.col("_line").isNull(), "not_json")
              .when(F.size("_vals") != len(names), "field_count")
              .when(F.get(F.col("_vals"), 0) == names[0], "header")
              .when(bad_number, "bad_number")
              .when(bad_date, "bad_date"))
    return typed.select(*keep, "raw", *names, reason.alias("reason"))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason")


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Typed transaction rows of the transaction topic, with message position."""
    topic = schemas.TRANSACTIONS_TOPIC
    parsed = parse_messages(messages.where(F.col("topic") == topic), topic)
    return accepted(parsed).select("topic_partition", "message_offset",
                                   *schemas.TOPIC_FIELDS[topic])


def decode_rates(messages: DataFrame) -> DataFrame:
    """Typed quote rows of the rate topic, unfiltered, with position and publish time."""
    topic = schemas.RATES_TOPIC
    parsed = parse_messages(messages.where(F.col("topic") == topic), topic)
    return accepted(parsed).select("topic_partition", "message_offset",
                                   *schemas.TOPIC_FIELDS[topic], "published_at")


def decode_customers(messages: DataFrame) -> DataFrame:
    """Typed customer versions of the customer topic, with position and publish time."""
    topic = schemas.CUSTOMERS_TOPIC
    parsed = parse_messages(messages.where(F.col("topic") == topic), topic)
    return accepted(parsed).select("topic_partition", "message_offset", "published_at",
                                   *schemas.TOPIC_FIELDS[topic])


def message_rejects(messages: DataFrame, with_published: bool = False) -> DataFrame:
    """Every message of the three topics that cannot be decoded, with its reason.

    Each topic is parsed by its own layout and the results are unioned; the
    filters on ``topic`` reach the scan, so each branch reads only its topic.
    """
    keep = ["topic", "topic_partition", "message_offset"] + (["published_at"] if with_published else [])
    parts = []
    for topic in schemas.TOPIC_FIELDS:
        parsed = parse_messages(messages.where(F.col("topic") == topic), topic, keep=keep)
        parts.append(parsed.where(F.col("reason").isNotNull()).select(*keep, "raw", "reason"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
