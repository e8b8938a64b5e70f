"""Structured Streaming jobs over the message bus.

Stateless ingest (``ingest``) appends to Parquet tables through the
exactly-once file sink.  Stateful jobs (``stateful``) keep their state in
Spark's state store and publish changed keys through an idempotent
changelog (``sinks.changelog``), so results do not depend on how the stream
is cut into micro-batches, and a restart on the same checkpoint neither loses
nor repeats anything.
"""
