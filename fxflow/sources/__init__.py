"""Readers: tables (Parquet, CSV, JDBC) and message topics (Kafka or files)."""

from fxflow.sources.tables import read_csv, read_jdbc, read_table, table_path
from fxflow.sources.topics import read_topic

__all__ = ["read_csv", "read_jdbc", "read_table", "table_path", "read_topic"]
