"""Watching the ingest streams: per-batch metrics and start-at-latest consumers."""

from __future__ import annotations

import threading
import time
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from fxflow import schemas
from fxflow.operators import conversion
from fxflow.plans import inputs
from fxflow.plans.streams import topic_source
from fxflow.streaming import ingest
from fxflow.streaming.source import TopicSource
from fxflow.workspace import new_run_dir

FIGURES_SCHEMA = ("run_id string, batch_id bigint, input_rows bigint, output_rows bigint, "
                  "duration_ms bigint, add_batch_ms bigint, input_rows_per_second double, "
                  "processed_rows_per_second double, batch_timestamp string")
FIGURES_COLUMNS = [field.split()[0] for field in FIGURES_SCHEMA.split(", ")]


class BatchFigures(StreamingQueryListener):
    """Appends one row to the table at ``path`` for every micro-batch, as it ends.

    Each run is told apart by its id.  ``input_rows`` counts the messages of the stream's own topic,
    ``output_rows`` what the query wrote: accepted rows or rejected ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._ended: set[str] = set()
        self._change = threading.Condition()
        spark.createDataFrame([], FIGURES_SCHEMA).write.parquet(path)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        seen = {k: v for row in p.observedMetrics.values() for k, v in row.asDict().items()}
        figures = (str(p.runId), p.batchId, seen.get("messages"), seen.get("accepted", seen.get("rejected")),
                   p.durationMs.get("triggerExecution"), p.durationMs.get("addBatch"), p.inputRowsPerSecond,
                   p.processedRowsPerSecond, p.timestamp)
        self._spark.createDataFrame([figures], FIGURES_SCHEMA).coalesce(1).write.mode("append").parquet(self._path)

    def onQueryTerminated(self, event) -> None:
        with self._change:
            self._ended.add(str(event.runId))
            self._change.notify_all()

    def await_end(self, queries: list[StreamingQuery], timeout: float = 600) -> None:
        """Wait until the figures of these ended queries are written."""
        runs = {str(q.runId) for q in queries}
        with self._change:
            if not self._change.wait_for(lambda: runs <= self._ended, timeout):
                raise TimeoutError("the figures of some batches were not reported")


def ingest_batch_metrics(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Run both ingest streams over the stored topic and report every micro-batch."""
    opts = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    source = topic_source(data_dir, **opts)
    run = new_run_dir(spark, "ingest_batch_metrics")
    figures = BatchFigures(spark, f"{run}/figures")
    spark.streams.addListener(figures)
    try:
        tx = ingest.start_transactions_in_eur(spark, source, inputs.customers(spark, data_dir),
                                              inputs.quotes(spark, data_dir), f"{run}/facts",
                                              f"{run}/tx_quarantine", f"{run}/tx_checkpoints")
        rates = ingest.start_rate_ingest(spark, source, f"{run}/rates", f"{run}/rate_quarantine",
                                         f"{run}/rate_checkpoints")
        ingest.await_all(tx + rates)
        figures.await_end(tx + rates)
    finally:
        spark.streams.removeListener(figures)
    names = [("transactions_in_eur", "facts"), ("transactions_in_eur", "quarantine"),
             ("rate_ingest", "rates"), ("rate_ingest", "quarantine")]
    runs = spark.createDataFrame([(str(q.runId), *n) for q, n in zip(tx + rates, names)],
                                 "run_id string, stream string, query string")
    return (spark.read.schema(FIGURES_SCHEMA).parquet(f"{run}/figures").join(F.broadcast(runs), "run_id")
            .select("stream", "query", *[c for c in FIGURES_COLUMNS if c != "run_id"]))


def _first_start(spark: SparkSession, run_dir: str) -> float:
    """When the stream in ``run_dir`` was first started; stored there, so restarts go on from it."""
    path, schema = f"{run_dir}/first_start", "started double"
    try:
        return spark.read.schema(schema).parquet(path).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    started = time.time()
    spark.createDataFrame([(started,)], schema).write.parquet(path)
    return started


def start_at_latest(spark: SparkSession, source: TopicSource, customers: DataFrame, quotes: DataFrame,
                    run_dir: str, trigger: str | None = None) -> list[StreamingQuery]:
    """Start the EUR fact stream at the end of the topic, skipping its backlog.

    On Kafka this is ``startingOffsets=latest``.  On stored topic records the
    backlog is every message published before the first start in ``run_dir``; what
    is published while the stream is stopped is read after a restart.
    """
    if source.fmt == "kafka":
        src = replace(source, starting="latest")
    else:
        started = _first_start(spark, run_dir)

        class _FromNow(TopicSource):
            def stream(self, spark_, topics):
                df = super().stream(spark_, topics)
                return df.where(F.col("published_at") >= F.timestamp_seconds(F.lit(started)))

        src = _FromNow(**vars(source))
    return ingest.start_transactions_in_eur(spark, src, customers, quotes, f"{run_dir}/facts",
                                            f"{run_dir}/quarantine", f"{run_dir}/checkpoints", trigger)


def stream_start_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new consumer at the end of the stored topic: the backlog yields no facts."""
    run = new_run_dir(spark, "stream_start_latest")
    qs = start_at_latest(spark, topic_source(data_dir), inputs.customers(spark, data_dir),
                         inputs.quotes(spark, data_dir), run)
    ingest.await_all(qs)
    return spark.read.schema(schemas.FACTS).parquet(f"{run}/facts").select(*conversion.FACT_COLUMNS)
