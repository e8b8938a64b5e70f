"""Monthly tables on plain Parquet whose months are replaced by whole loads.

A load writes the new rows of some months beside the old ones and then, as its last step, one small file that says
which months it replaced.  Until that file is there, readers see the table as before, so a load that stopped half-way
is simply run again.  Rows without a date form a month of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH = ["year", "month"]
_MONTHS = T.StructType([*[T.StructField(c, T.IntegerType()) for c in MONTH], T.StructField("load", T.IntegerType())])


@contextmanager
def _months_side_by_side(spark: SparkSession, most: int = 1000) -> Iterator[None]:
    """What is written meanwhile goes to its month's file row by row; afterwards the session's own setting holds again.

    Otherwise each task first sorts its rows by month.  It then holds them whole, many times their size in a file, and
    spills.  Open files hold encoded columns only.  A task with over ``most`` months sorts the rest of its rows.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    spark.conf.set(key, most)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _replace(df: DataFrame, path: str, load: int, *partitions: str) -> None:
    with _months_side_by_side(df.sparkSession):
        (df.withColumn("load", F.lit(load)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load", *partitions).parquet(path))


def write_load(store: str, load: int, tables: dict[str, DataFrame], months: DataFrame | None = None) -> None:
    """Replace ``months`` (default: those of the rows) of all ``tables`` in the folder ``store`` by load ``load``.

    The rows have the columns ``year`` and ``month``.  All tables change at once.
    """
    for name, rows in tables.items():
        _replace(rows, f"{store}/{name}", load, *MONTH)
    if months is None:
        spark = next(iter(tables.values())).sparkSession
        written = [spark.read.schema(_MONTHS).parquet(f"{store}/{name}").where(F.col("load") == load) for name in tables]
        months = written[0]
        for more in written[1:]:
            months = months.unionByName(more)
    _replace(months.select(*MONTH).distinct().coalesce(1), f"{store}/loads", load)


def loaded_months(spark: SparkSession, store: str) -> DataFrame:
    """The load that each month's rows are from; one row for each month."""
    return spark.read.schema(_MONTHS).parquet(f"{store}/loads").groupBy(*MONTH).agg(F.max("load").alias("load"))


def last_load(spark: SparkSession, store: str) -> int:
    return loaded_months(spark, store).agg(F.max("load")).first()[0]


def read_loaded(spark: SparkSession, store: str, name: str, schema: T.StructType, months: DataFrame | None = None) -> DataFrame:
    """The rows of a table now, or of some ``months`` of it; other months' files are not read."""
    rows = spark.read.schema(T.StructType([*schema.fields, *_MONTHS.fields])).parquet(f"{store}/{name}")
    wanted = loaded_months(spark, store)
    if months is not None:
        wanted = _semi(wanted, months, MONTH)
    return _semi(rows, wanted, _MONTHS.names).drop("load")


def _semi(rows: DataFrame, months: DataFrame, on: list[str]) -> DataFrame:
    names = [f"_{c}" for c in on]
    same = [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(on, names)]
    return rows.join(F.broadcast(months.select(*on).toDF(*names)), same, "left_semi")
