"""Database tables over JDBC, re-runnable without loss or duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                  batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Replace a table's rows with ``df`` in one write.

    Overwrite with ``truncate`` keeps the table definition; a run that stops
    part-way leaves a partial table that the next run replaces wholly, so
    re-running never loses or doubles rows.  ``num_partitions`` caps the
    number of concurrent connections.
    """
    w = (df.write.format("jdbc").option("url", url).option("dbtable", table)
         .option("truncate", "true").option("batchsize", batch_size).mode("overwrite"))
    if num_partitions:
        w = w.option("numPartitions", num_partitions)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def read_back(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r.load()
