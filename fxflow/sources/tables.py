"""Batch table readers with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fxflow import schemas

# Declared schema of each input table, by table name.
TABLE_SCHEMAS = {
    "customer_profiles": schemas.CUSTOMERS,
    "exchange_rates": schemas.RATES,
    "account_transactions": schemas.TRANSACTIONS,
    "topic_messages": schemas.MESSAGES,
    "country_currency": schemas.COUNTRY_CURRENCY,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table of ``data_dir`` with its declared schema.

    Binding the schema up front skips footer inference on every file and
    keeps column pruning and filter pushdown to the Parquet scan.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read delimited files with a header, binding columns by header name.

    Every column is read as text and then cast by name, so files whose
    columns come in another order still load correctly; unparsable values
    become null rather than failing the job.
    """
    raw = (spark.read.option("header", True).option("mode", "PERMISSIVE")
           .option("enforceSchema", False).csv(path))
    return schemas.conform(raw, schema)


RAW = "_raw"
_NULL = "\0null\0"  # stands for an empty field while records are read, to tell it from empty text in quotes


def read_csv_records(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The named columns of delimited files with a header, as text exactly as it stands, whatever their order.

    Quoted fields may hold commas, doubled quotes and line breaks, so each file is read by one task.  ``_raw`` is the
    text of a record whose number of fields is not the header's, else null.  All files of ``path`` have one header; the
    read fails if one differs, rather than mixing columns up.  Raises ValueError if a column is missing.
    """
    options = {"header": True, "multiLine": True, "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": RAW,
               "enforceSchema": False, "nullValue": _NULL, "emptyValue": ""}
    names = spark.read.options(**options).csv(path).columns
    if missing := set(columns) - set(names):
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*names, RAW]])
    return spark.read.options(**options).schema(schema).csv(path).select(*columns, RAW)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table, in parallel ranges when a partition column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions))
    return reader.load()
