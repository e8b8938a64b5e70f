"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxflow.workspace import new_run_dir

#: Tables of at most this many rows may be broadcast, after their rows are counted.
MAX_BROADCAST_ROWS = 500_000

#: Entries of at most 50 bytes that the lists in such a table may hold in all.
MAX_BROADCAST_ENTRIES = 2_000_000

#: Characters of scripts that put no blanks between words, as a range in regular expressions.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def stored(df: DataFrame, name: str, group_bytes: int | None = None) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage: later steps read the files, also after executors
    were lost, and rows whose order was arbitrary stay as they were written.
    A reader holds thousands of rows at once, but only of one row group; ``group_bytes`` keeps
    these groups small where single rows are large.
    """
    path = new_run_dir(df.sparkSession, name)
    writer = df.write if group_bytes is None else df.write.option("parquet.block.size", group_bytes)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """What runs meanwhile hands rows to Python in batches of about ``size`` bytes; afterwards the session's own bound holds again.

    Spark's usual batches of 10,000 rows are tens of MB of text.  Executors and their Python workers hold
    several copies of a batch and keep most of that memory for later ones.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def map_keeping_ids(df: DataFrame, run, schema: str, *ids: str) -> DataFrame:
    """``df.mapInPandas(run, schema)`` in which the columns ``ids`` travel as text.

    pandas holds whole numbers beside missing ones as floating point, which rounds large ids.  ``schema`` leaves these
    columns out; they come first in the result, with the types they had.
    """
    columns = [F.col(c).cast("string").alias(c) if c in ids else F.col(c) for c in df.columns]
    mapped = df.select(columns).mapInPandas(run, ", ".join([*(f"{c} string" for c in ids), schema]))
    return mapped.withColumns({c: F.col(c).cast(df.schema[c].dataType) for c in ids})


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, lists: str | None = None) -> DataFrame:
    """Mark a stored table for broadcast if its counted rows, and the entries of its column ``lists``, allow it; else joins shuffle."""
    entries = F.size(lists) if lists else F.lit(0)
    rows, held = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(entries), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and held <= MAX_BROADCAST_ENTRIES else df


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
