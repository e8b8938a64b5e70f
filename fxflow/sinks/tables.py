"""Table writers for batch and streaming results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def trigger_options(trigger: str | None) -> dict:
    """``None``/``"available_now"`` drains what is there and stops; else an interval."""
    if trigger in (None, "available_now"):
        return {"availableNow": True}
    return {"processingTime": trigger}


def append_stream(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                  trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table, exactly once.

    The file sink commits each micro-batch in its metadata log together with
    the source offsets in ``checkpoint``; readers going through Spark see
    only committed files, so a restart neither loses nor repeats rows.
    """
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    return w.start(path)


def write_months(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("year", "month")) -> None:
    """Write facts partitioned by year and month, replacing only the months present."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
