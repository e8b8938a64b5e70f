"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["customer_profiles", "exchange_rates", "account_transactions", "topic_messages", "country_currency"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v + 0.0:.9g}" if v != 0 else "0")
    if isinstance(v, decimal.Decimal):
        return (1, f"{float(v):.12g}")
    if isinstance(v, bool):
        return (2, str(v))
    if isinstance(v, int):
        return (1, f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    return (5, str(v))


def normalize(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, duck_rows, columns: list[str] | None = None):
    cols = columns or spark_df.columns
    got = normalize([tuple(r[c] for c in cols) for r in spark_df.collect()])
    want = normalize(duck_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"
