"""Upserts on plain Parquet: an idempotent changelog with a latest-row view.

A streaming job hands over, per micro-batch, all rows of every key that the batch changed.
``write_batch`` stores them under the batch id (a dynamic overwrite of that batch's partition only), so replaying
a batch after a failure rewrites identical rows instead of adding them.  ``current`` reads the table as of now: per
key, the rows of the latest batch.  From time to time a batch also stores the whole table, and later reads begin there,
so their cost does not grow with the age of the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH, WHOLE = "_batch", "_whole"
SNAPSHOT_EVERY = 50


def declare(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create the table with these columns, so that it can be read before any batch; keeps rows that are there."""
    empty = spark.createDataFrame([], schema)
    empty.write.mode("overwrite").parquet(f"{path}/columns")
    _write(empty, F.lit(False), 0, path)


def _write(df: DataFrame, whole: Column, batch_id: int, path: str) -> None:
    (df.withColumns({WHOLE: whole, BATCH: F.lit(batch_id).cast("long")})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(WHOLE, BATCH).parquet(f"{path}/rows"))


def write_batch(df: DataFrame, batch_id: int, path: str, keys: list[str], snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Store the rows of all keys that batch ``batch_id`` changed."""
    write_changes(df, batch_id, path)
    if is_due(batch_id, snapshot_every):
        write_whole(current(df.sparkSession, path, keys, batch_id), batch_id, path)


def write_changes(df: DataFrame, batch_id: int, path: str) -> None:
    """Store the rows of batch ``batch_id`` and nothing else."""
    _write(df, F.lit(False), batch_id, path)


def is_due(batch_id: int, snapshot_every: int) -> bool:
    """Whether the whole table is to be stored with this batch."""
    return batch_id % snapshot_every == snapshot_every - 1


def write_whole(df: DataFrame, batch_id: int, path: str) -> None:
    """Store the whole table as of batch ``batch_id``; later reads begin there."""
    _write(df, F.lit(True), batch_id, path)


def last_batch(spark: SparkSession, path: str) -> int | None:
    """The latest batch that has stored rows."""
    return _rows(spark, path).agg(F.max(BATCH)).first()[0]


def _rows(spark: SparkSession, path: str) -> DataFrame:
    columns = spark.read.parquet(f"{path}/columns").schema
    schema = T.StructType([*columns.fields, T.StructField(WHOLE, T.BooleanType()), T.StructField(BATCH, T.LongType())])
    return spark.read.schema(schema).parquet(f"{path}/rows")


def recent(spark: SparkSession, path: str, up_to: int | None = None) -> DataFrame:
    """The whole table as last stored and the rows of every later batch; ``up_to`` limits batch ids."""
    log = _rows(spark, path)
    if up_to is not None:
        log = log.where(F.col(BATCH) <= up_to)
    snapshot = log.where(WHOLE).agg(F.max(BATCH)).first()[0]
    changed = log.where(~F.col(WHOLE))
    if snapshot is not None:
        changed = changed.where(F.col(BATCH) > snapshot).unionByName(log.where(F.col(WHOLE) & (F.col(BATCH) == snapshot)))
    return changed.drop(WHOLE)


def current(spark: SparkSession, path: str, keys: list[str], up_to: int | None = None) -> DataFrame:
    """Latest rows per key (null keys compare equal); ``up_to`` limits batch ids."""
    latest = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return recent(spark, path, up_to).withColumn("_rank", F.rank().over(latest)).where("_rank = 1").drop("_rank", BATCH)
