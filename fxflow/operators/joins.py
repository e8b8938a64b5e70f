"""Join helpers that keep the large side where it is."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row bound for broadcasting a dimension.  Daily quotes are
# (currencies x days): tens of thousands of rows for decades of history.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Persist a dimension and mark it for broadcast when it is proven small.

    The row count is measured (one cheap job over the persisted result).
    Beyond ``max_rows`` the frame is returned unhinted, so Spark plans a
    shuffle join instead of shipping an unbounded table to every executor.
    Streaming frames cannot be counted and are returned as they are.
    """
    if df.isStreaming:
        return df
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def skew_aware_join(big: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                    max_rows: int = MAX_BROADCAST_ROWS, spread: int = 16) -> DataFrame:
    """Join a large table or stream to a static dimension with one row per ``key``.

    - Dimension proven small (counted): broadcast hash join, no shuffle of ``big``.
    - Otherwise a shuffle join in which every key is spread over ``spread`` parts: rows of
      ``big`` by their own hash, the dimension, which is far smaller, by copies.  No key, and
      not the null key either, gathers in one task, and ``big`` is read once.
    """
    dim = dim.persist(StorageLevel.MEMORY_AND_DISK)
    if dim.count() <= max_rows:
        return big.join(F.broadcast(dim), key, how)
    parts = big.withColumn("_part", F.pmod(F.xxhash64(*big.columns), F.lit(spread)).cast("int"))
    copies = dim.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return parts.join(copies, [key, "_part"], how).drop("_part")
