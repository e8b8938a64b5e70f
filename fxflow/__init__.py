"""fxflow: multi-currency transaction analytics on Apache Spark.

The package turns a transaction file, a daily exchange-rate file, a customer
master file and the raw records of a message bus into EUR (or any reporting
currency) facts, and reports on them: monthly country summaries, rate
evolution, data-quality audits and streaming ingest jobs.

Layout:

- ``functions``: column expressions (wire format, CSV fields, money, labels).
- ``sources``:   readers for Parquet/CSV tables and message topics.
- ``sinks``:     writers for partitioned tables, quarantine, JDBC and topics.
- ``operators``: DataFrame -> DataFrame building blocks (cleaning, decoding,
                 conversion, reports).
- ``plans``:     runnable jobs of the form ``job(spark, data_dir)``.
- ``streaming``: Structured Streaming ingest and stateful jobs.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
