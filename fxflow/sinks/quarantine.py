"""Quarantine of rejected input, with the raw text and one reason per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxflow import schemas


def as_rejects(df: DataFrame, topic: str) -> DataFrame:
    """Conform rejected rows to the quarantine schema (topic, position, raw, reason)."""
    cols = []
    for f in schemas.REJECTS.fields:
        if f.name == "topic" and "topic" not in df.columns:
            cols.append(F.lit(topic).alias("topic"))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def write_quarantine(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
