"""Results published under a name for SQL users of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame


def named_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as the session's view ``name``, replacing an earlier one, and return it."""
    df.createOrReplaceTempView(name)
    return df
