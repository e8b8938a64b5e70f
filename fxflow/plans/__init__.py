"""Runnable jobs: ``job(spark, data_dir, ...) -> DataFrame``.

``data_dir`` holds the input tables as ``<name>.parquet``.  Each job reads
what it needs with declared schemas and returns its result lazily unless it
has to write (streams, exports), in which case it returns the written table
read back.
"""
